"""Test that streaming results match batch regardless of arrival order, batching and failures."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from garrigue.jobs import JOBS
from garrigue.sources.output import JobOutput, Table
from garrigue.streaming.runner import TriggerConfig
from tests.support import (
    assert_same_rows,
    load_table,
    run_statement,
    stopped_before_publishing,
    write_tables,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def split_into_random_thirds(data_dir, name):
    table = load_table(data_dir, name)
    shuffled_indices = np.random.default_rng(len(name)).permutation(table.num_rows)
    return [table.take(indices) for indices in np.array_split(shuffled_indices, 3)]


def run_with_failure_and_resume(spark, job, batches, input_dir, out_dir, last_table):
    """Process batch 1, fail batch 2 before `last_table` is published, then resume with batch 3."""
    write_tables(input_dir, **batches[0])
    JOBS[job](spark, input_dir, out_dir, ONE_FILE_PER_BATCH)
    write_tables(input_dir, **batches[1])
    with stopped_before_publishing(last_table):
        JOBS[job](spark, input_dir, out_dir, ONE_FILE_PER_BATCH)
    write_tables(input_dir, **batches[2])
    return JOBS[job](spark, input_dir, out_dir, ONE_FILE_PER_BATCH)


@pytest.mark.parametrize(
    ("job", "inputs", "last_table"),
    [
        ("stream_weather_ingest", ["weather_files"], "readings"),
        ("stream_monthly_fire_counts", ["fires"], "seen_fires"),
        ("stream_fire_intervals", ["fires"], "seen_fires"),
        ("stream_fire_weather_join", ["fires", "station_days"], "seen_fires"),
        ("stream_town_state", ["town_days"], "towns"),
    ],
)
def test_stream_handles_out_of_order_data_and_recovers_from_failure(
    spark, data_dir, tmp_path, out_dir, scratch_dir, job, inputs, last_table
):
    splits = zip(*(split_into_random_thirds(data_dir, name) for name in inputs))
    batches = [dict(zip(inputs, tables)) for tables in splits]
    result_df = run_with_failure_and_resume(
        spark, job, batches, tmp_path, out_dir, last_table
    )
    assert list(scratch_dir.iterdir()) == []
    assert_same_rows(result_df, run_statement(data_dir, job))

    out = JobOutput(spark, out_dir, job)
    if job == "stream_weather_ingest":
        audit = run_statement(data_dir, "weather_file_audit").to_pandas()
        assert (
            out.table("quarantine_files").read().count()
            == audit.kept_lines.isna().sum()
        )
        n_lines = (
            result_df.toPandas().n_versions.sum()
            + out.table("quarantine_lines").read().count()
        )
        assert n_lines == audit.kept_lines.sum() + audit.long_lines.sum()
    if job == "stream_monthly_fire_counts":
        fires = run_statement(data_dir, "timed_fires").to_pandas()
        n_invalid = (fires.departement.isna() | fires.alert_time.isna()).sum()
        assert out.table("quarantine").read().count() == n_invalid


ONE_ALERT = {
    "numero": -1,
    "departement": "13",
    "code_insee": "13001",
    "date_alerte": "2023-07-14 12:00:00",
}
ONE_LINE = {
    "file_id": -1,
    "dep": "13",
    "file_text": "POSTE;DATE;RR\n13000001;20250101;1",
}


def generate_yearly_station_files():
    def build_csv(station_id):
        lines = (f"{station_id};2025{month:02d}01;1" for month in range(1, 13))
        return "\n".join(["POSTE;DATE;RR", *lines])

    return [
        {"file_id": n, "dep": "13", "file_text": build_csv(13_000_000 + n)}
        for n in range(500)
    ]


@pytest.mark.parametrize(
    ("job", "inputs", "delivery"),
    [
        ("stream_weather_ingest", [], {"weather_files": [ONE_LINE]}),
        ("stream_monthly_fire_counts", ["fires"], {"fires": [ONE_ALERT]}),
        ("stream_fire_intervals", ["fires"], {"fires": [ONE_ALERT]}),
        ("stream_fire_weather_join", ["fires", "station_days"], {"fires": [ONE_ALERT]}),
    ],
)
def test_single_row_batch_reads_and_writes_small_fraction_of_history(
    spark, data_dir, tmp_path, out_dir, monkeypatch, job, inputs, delivery
):
    def count_rows(files):
        return sum(pq.ParquetFile(file).metadata.num_rows for file in files)

    def record_reads(table, versions):
        folders = find_folders(table, versions)
        reads.append(
            {file for folder in folders for file in Path(folder).rglob("*.parquet")}
        )
        return folders

    history = {name: load_table(data_dir, name) for name in inputs}
    write_tables(
        tmp_path, **history or {"weather_files": generate_yearly_station_files()}
    )
    JOBS[job](spark, tmp_path, out_dir)
    old_files = set(Path(out_dir).rglob("*.parquet"))
    reads = []
    find_folders = Table._folders
    monkeypatch.setattr(Table, "_folders", record_reads)
    monkeypatch.setattr(Table, "folders", lambda table: [])
    JOBS[job](spark, write_tables(tmp_path, **delivery), out_dir)
    *batch_reads, _ = reads
    assert count_rows(set().union(*batch_reads)) < 0.08 * count_rows(old_files)
    assert (
        0
        < count_rows(set(Path(out_dir).rglob("*.parquet")) - old_files)
        < 0.08 * count_rows(old_files)
    )


def test_stream_starts_with_empty_source_directory(spark, tmp_path, out_dir):
    (tmp_path / "fires.parquet").mkdir()
    assert JOBS["stream_fire_intervals"](spark, tmp_path, out_dir).isEmpty()
    fire = {"numero": 1, "code_insee": "2A004", "date_alerte": "01/07/2020 14:00"}
    write_tables(tmp_path, fires=[fire])
    assert JOBS["stream_fire_intervals"](spark, tmp_path, out_dir).count() == 1
