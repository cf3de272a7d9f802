"""Tests for the contents of the tables and files that jobs write."""

import csv
from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.compute as pc
import pytest

from garrigue.jobs import JOBS
from garrigue.statements import build_statement
from tests.support import (
    assert_same_rows,
    load_table,
    intercept_writes,
    get_executed_plan,
    read_report,
    run_sql,
    run_statement,
    stored,
    write_tables,
)


def count(data_dir, name, condition="true"):
    source = (
        name
        if Path(data_dir, f"{name}.parquet").exists()
        else f"({build_statement(name)})"
    )
    return run_sql(data_dir, f"SELECT count(*) FROM {source} WHERE {condition}")[0][
        0
    ].as_py()


def assert_table_matches(table_df, result_df):
    assert_same_rows(table_df.select(result_df.columns), result_df)


def test_cleaned_weather_is_exported_without_shuffle_or_copy(
    spark, data_dir, tmp_path, out_dir
):
    inputs = ("station_days", "communes")
    write_tables(tmp_path, **{name: load_table(data_dir, name) for name in inputs})
    plans = []
    with intercept_writes(spark, lambda df: plans.append(get_executed_plan(df))):
        JOBS["weather_clean_mainland"](spark, tmp_path, out_dir)
    export_plan, _quarantine_plan = plans
    assert "Exchange" not in export_plan.replace("BroadcastExchange", "")


def test_island_cleaning_reports_invalid_readings_and_duplicate_codes(
    spark, data_dir, out_dir
):
    readings_df = JOBS["weather_clean_island"](spark, data_dir, out_dir)
    read_table = partial(stored, spark, out_dir, "weather_clean_island")
    n_valid = readings_df.select("row_id").distinct().count()
    assert n_valid + read_table("quarantine").count() == count(
        data_dir, "station_days", "dep = '20'"
    )
    codes_sql = build_statement("commune_codes_scrape")
    duplicates_sql = f"SELECT code_insee, count(*) AS count FROM ({codes_sql}) GROUP BY 1 HAVING count(*) > 1"
    assert_same_rows(read_table("repeated_codes"), run_sql(data_dir, duplicates_sql))
    assert not read_table("repeated_codes").isEmpty()


def test_archive_upsert_quarantines_invalid_rows_lines_and_files(
    spark, data_dir, out_dir
):
    JOBS["weather_archive_upsert"](spark, data_dir, out_dir)
    read_table = partial(stored, spark, out_dir, "weather_archive_upsert")
    n_invalid = count(data_dir, "station_days") - count(data_dir, "valid_readings")
    audit = run_statement(data_dir, "weather_file_audit").to_pandas()
    n_lines = audit.kept_lines.sum() + audit.long_lines.sum()
    n_rejected_lines = n_lines - count(data_dir, "downloaded_readings")
    assert read_table("quarantine_rows").count() == n_invalid > 0
    assert read_table("quarantine_lines").count() == n_rejected_lines > 0
    assert read_table("quarantine_files").count() == audit.kept_lines.isna().sum()


def test_hot_spots_exclude_noise_points(spark, data_dir, out_dir):
    points_df = JOBS["fire_clusters"](spark, data_dir, out_dir)
    hot_spots_df = stored(spark, out_dir, "fire_clusters", "hot_spots")
    assert_same_rows(hot_spots_df, points_df.where("point_role != 'noise'"))
    assert 0 < hot_spots_df.count() < points_df.count()


@pytest.mark.parametrize(
    ("job", "source"),
    [
        ("rescue_sites_classify", "rescue_sites"),
        ("coordinates_supplement", "town_days"),
    ],
)
def test_rows_without_location_are_reported_as_dropped(
    spark, data_dir, out_dir, job, source
):
    n_dropped = count(data_dir, source) - JOBS[job](spark, data_dir, out_dir).count()
    assert read_report(spark, out_dir, job)["dropped_rows"] == n_dropped > 0
