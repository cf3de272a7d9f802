"""Tests for the shuffle, memory and collect costs of pipeline steps."""

from threading import Barrier

import pytest

from garrigue.columns import MEASURES
from garrigue.functions.text import parse_decimal
from garrigue.operators.rows import first_known, merge_duplicates
from garrigue.operators.skew import skew_aware_join, prepare_lookup_table
from garrigue.plans.weather import valid_readings
from garrigue.session import materialize, scratch_space, run_concurrently
from tests.support import create_df, get_executed_plan, setting, collect_tuples


@pytest.fixture
def no_automatic_broadcast(spark):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield


def count_shuffles(df):
    return get_executed_plan(df).count("Exchange hashpartitioning")


def test_steps_run_concurrently_in_shared_scratch_space(spark, scratch_dir):
    barrier = Barrier(2, timeout=30)

    def run_step(n_rows):
        barrier.wait()
        return materialize(spark.range(n_rows)).count()

    with scratch_space(spark):
        assert run_concurrently(spark, lambda: run_step(2), lambda: run_step(3)) == [
            2,
            3,
        ]
    assert not list(scratch_dir.iterdir())
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_join_shuffles_only_when_lookup_exceeds_broadcast_limit(
    spark, no_automatic_broadcast
):
    df = spark.range(3)
    lookup_df = spark.range(2).selectExpr("id", "string(id) AS name")
    broadcast_df, shuffled_df = (
        skew_aware_join(df, prepare_lookup_table(lookup_df, max_rows), ["id"])
        for max_rows in (2, 1)
    )
    assert (count_shuffles(broadcast_df), count_shuffles(shuffled_df)) == (0, 2)
    assert (
        collect_tuples(broadcast_df)
        == collect_tuples(shuffled_df)
        == [(0, "0"), (1, "1"), (2, None)]
    )


def test_wide_readings_match_parse_decimal_without_per_cell_regex(spark):
    # Synthetic values, most of them deliberately malformed.
    cells = [
        "1,5",
        " -0.25 ",
        "+3",
        "007",
        "9" * 400,
        "0.1234567890123456789",
        "NaN",
        "1e3",
        ".5",
    ]
    cells += [
        "5.",
        "1,2,3",
        "-",
        "",
        "1\n",
        "\t1",
        "\N{ARABIC-INDIC DIGIT THREE}",
        "1d",
        None,
    ]
    raw_df = create_df(spark, "row_id bigint, cell string", enumerate(cells * 2))
    key_exprs = "row_id", "'6001001' AS poste", "'20240101' AS date_txt"
    readings_df = valid_readings(
        raw_df.selectExpr(*key_exprs, *(f"cell AS {name}" for name in MEASURES))
    )
    assert get_executed_plan(readings_df).count("RLIKE") == 2
    assert "Arrow" not in get_executed_plan(readings_df.select("poste"))
    expected_df = raw_df.selectExpr("row_id", *[parse_decimal("cell")] * len(MEASURES))
    assert collect_tuples(readings_df, "row_id", *MEASURES) == collect_tuples(
        expected_df
    )


@pytest.mark.parametrize("most_hashes", [0, 100], ids=["shuffled", "broadcast"])
def test_aggregates_only_rows_with_duplicate_keys(
    spark, monkeypatch, no_automatic_broadcast, most_hashes
):
    duplicates = [(1, 2, 5.0), (1, 1, None), (None, 3, 1.0), (None, 4, 2.0)]
    df = create_df(
        spark,
        "key int, arrival int, x double",
        [*duplicates, (2, 5, 3.0), (3, None, 4.0)],
    )
    aggregated_counts = []
    merge_args = (["key"], "arrival", ["x"])

    def count_and_merge(input_df, *args):
        aggregated_counts.append(input_df.count())
        return first_known(input_df, *args)

    monkeypatch.setattr("garrigue.operators.rows.first_known", count_and_merge)
    monkeypatch.setattr("garrigue.operators.rows._MOST_BROADCAST_HASHES", most_hashes)
    merged_df = merge_duplicates(df, *merge_args, {"count(*) AS n": "1L"})
    assert collect_tuples(merged_df) == collect_tuples(
        first_known(df, *merge_args, "count(*) AS n")
    )
    assert aggregated_counts == [len(duplicates)]
