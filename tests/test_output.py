from pathlib import Path
from types import SimpleNamespace

import pytest
from garrigue.session import materialize, scratch_space, get_checkpoint_dir
from garrigue.sources import output
from garrigue.sources.output import JobOutput, Table
from garrigue.sources.tables import SchemaError, fingerprint, read_table
from tests.support import create_df, setting, collect_tuples, write_tables

DDL = "id int, dep string, value string"


def get_data_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def test_special_partition_values_round_trip(spark, out_dir):
    rows = [
        (n, dep, "x")
        for n, dep in enumerate(["06", "6", None, "2A/2B = 100%", "[*]{a,b}é"])
    ]
    Table(spark, out_dir, ["dep"]).write(create_df(spark, DDL, rows))
    reopened = Table(spark, out_dir)
    assert collect_tuples(reopened.read()) == rows
    assert collect_tuples(reopened.read({("06",), (None,)})) == [rows[0], rows[2]]
    assert all(collect_tuples(reopened.read({row[1:2]})) == [row] for row in rows)
    assert reopened.read(set()).dtypes == reopened.read().dtypes


def test_failed_write_preserves_previous_version(spark, out_dir):
    table = Table(spark, out_dir)
    table.write(spark.range(3))
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "if(id = 7, raise_error('disk full'), id) AS id"
    )
    with pytest.raises(Exception, match="disk full"):
        table.write(failing_df)
    assert collect_tuples(Table(spark, out_dir).read()) == [(0,), (1,), (2,)]


def test_append_skips_repeated_batch_id(spark, out_dir):
    for batch_id in (0, 0, 1):
        Table(spark, out_dir).append(spark.range(2), batch_id)
    assert Table(spark, out_dir).read().count() == 4


def test_appended_versions_are_compacted_in_tiers(spark, out_dir, monkeypatch):
    monkeypatch.setattr(output, "MERGED_AT_ONCE", 3)
    dir_counts = []
    for batch_id in range(10):
        table = Table(spark, out_dir, ["dep"])
        for _ in range(2):
            assert (
                table.append(
                    create_df(spark, DDL, [(batch_id, str(batch_id % 2), "x")]),
                    batch_id,
                )
                == 1
            )
        dir_counts.append(len(table.folders()))
    assert dir_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert collect_tuples(table.read(), "id") == [(batch_id,) for batch_id in range(10)]


def test_plain_csv_reader_never_sees_superseded_rows(spark, out_dir):
    for run in ("old", "new"):
        job_output = JobOutput(spark, out_dir, "job")
        rows = [(1, "13", run), (2, "06", run)] if run == "old" else [(1, "13", run)]
        job_output.csv("rows", ["dep"]).replace({("13",)}, create_df(spark, DDL, rows))
        job_output.report()
    assert (
        spark.read.schema(DDL)
        .csv(f"{job_output.path}/rows", recursiveFileLookup=True)
        .isEmpty()
    )
    current_dirs = job_output.document("report").load()["folders"]["rows"]
    csv_df = spark.read.csv(
        current_dirs, sep=";", header=True, recursiveFileLookup=True
    )
    assert collect_tuples(csv_df) == [("1", "new"), ("2", "old")]


def test_scratch_space_deletes_only_its_own_tables_on_exit(spark, scratch_dir):
    (scratch_dir / "foreign.txt").touch()
    with scratch_space(spark):
        with pytest.raises(ZeroDivisionError), scratch_space(spark) as retain:
            retained_df = retain(materialize(spark.range(0, 3, 1, 1)))
            assert len(get_data_file_mtimes(scratch_dir)) == 2
            raise ZeroDivisionError
        assert (retained_df.count(), len(get_data_file_mtimes(scratch_dir))) == (3, 1)
    assert [path.name for path in scratch_dir.iterdir()] == ["foreign.txt"]


def test_scratch_tables_fall_back_to_output_dir_without_checkpoint_dir(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr("garrigue.session._configured_folder", lambda spark: None)
    with JobOutput(spark, out_dir, "job").scratch():
        materialize(spark.range(1))
        assert get_data_file_mtimes(out_dir)
    assert not get_data_file_mtimes(out_dir)


def test_conflicting_concurrent_write_is_rejected(spark, out_dir):
    Table(spark, out_dir).write(spark.range(1))
    first_writer = Table(spark, out_dir)
    second_writer = Table(spark, out_dir)
    first_writer.append(spark.range(1, 2))
    with pytest.raises(FileExistsError):
        second_writer.append(spark.range(2, 3))
    assert collect_tuples(Table(spark, out_dir).read()) == [(0,), (1,)]


def test_output_defaults_to_checkpoint_dir(spark):
    assert JobOutput(spark, None, "job").path.startswith(get_checkpoint_dir(spark))


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_read_table_validates_column_names_and_types(spark, tmp_path):
    write_tables(
        tmp_path,
        town_coords=create_df(spark, "ville string, latitude string", []).toArrow(),
    )
    with pytest.raises(SchemaError, match="lacks the column.s. longitude"):
        read_table(spark, tmp_path, "town_coords")
    with pytest.raises(SchemaError, match="latitude is string, not double"):
        read_table(spark, tmp_path, "town_coords", ["latitude"])
    assert read_table(
        spark, tmp_path, "town_coords", ["ville"], ["longitude"]
    ).columns == ["ville"]


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    original = fingerprint(spark, write_tables(tmp_path, town_coords=[]), "town_coords")
    assert fingerprint(spark, tmp_path, "town_coords") == original
    assert (
        fingerprint(spark, write_tables(tmp_path, town_coords=[]), "town_coords")
        != original
    )


def test_file_listing_parallelism_is_capped_after_partition_overwrite(spark, out_dir):
    context = spark.sparkContext
    table = Table(spark, out_dir, ["dep"])
    n_partitions = context.defaultParallelism + 35
    table.write(
        create_df(spark, DDL, [(n, str(n), "old") for n in range(n_partitions)])
    )
    table.replace({("0",)}, create_df(spark, DDL, [(0, "0", "new")]))
    context.setLocalProperty("spark.jobGroup.id", out_dir)
    try:
        df = table.read()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert df.count() == n_partitions
    tracker = context.statusTracker()
    (job_id,) = tracker.getJobIdsForGroup(out_dir)
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks == context.defaultParallelism


def test_large_table_writes_one_file_per_small_partition(spark, out_dir):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "xxhash64(id) AS value", "id % 30 AS dep"
    )
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k"):
        assert Table(spark, out_dir, ["dep"]).write(df) == 60_000
    assert len(get_data_file_mtimes(out_dir)) == 30
