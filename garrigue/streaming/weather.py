"""Streaming ingestion of weather files into a cleaned table of daily station readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from garrigue.columns import MEASURES
from garrigue.operators.rows import get_last_row_per_key
from garrigue.operators.upsert import upsert
from garrigue.plans.weather import (
    DOWNLOAD_ORDER,
    STATION_DAY,
    downloaded_readings,
    get_rejected_lines,
)
from garrigue.session import materialize
from garrigue.sources.output import JobOutput
from garrigue.sources.weather_files import file_lines, skipped_files
from garrigue.streaming.runner import (
    TriggerConfig,
    build_bucket_expr,
    read_stream,
    run_stream,
)


def stream_weather_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    n_buckets: int = 64,
) -> DataFrame:
    """Upsert the latest reading and version count per station and date as files arrive.

    Late-arriving files never overwrite newer data. ``readings`` is partitioned by year and into
    ``n_buckets`` by station, so each file (one station-year) rewrites only one small partition.
    Invalid input is appended to ``quarantine_files`` and ``quarantine_lines``.
    """
    output = JobOutput(spark, out_dir, "stream_weather_ingest")
    readings_table = output.table("readings", ["annee", "bucket"])
    bucket_expr = build_bucket_expr("poste", n_buckets, output)
    quarantine_files_table = output.table("quarantine_files")
    quarantine_lines_table = output.table("quarantine_lines")

    def get_latest_readings(versions_df: DataFrame) -> DataFrame:
        columns = ["dep", *DOWNLOAD_ORDER, *MEASURES]
        version_count_expr = "sum(n_versions) AS n_versions"
        latest_df = get_last_row_per_key(
            versions_df, STATION_DAY, DOWNLOAD_ORDER, columns, version_count_expr
        )
        return latest_df.selectExpr("*", "year(obs_date) AS annee", bucket_expr)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = materialize(file_lines(batch_df))
        quarantine_files_table.append(skipped_files(batch_df), batch_id)
        quarantine_lines_table.append(get_rejected_lines(lines_df), batch_id)
        updates_df = downloaded_readings(lines_df).selectExpr("*", "1L AS n_versions")
        upsert(
            readings_table,
            get_latest_readings(updates_df),
            STATION_DAY,
            get_latest_readings,
            batch_id,
        )

    stream_df = read_stream(spark, data_dir, "weather_files", trigger)
    readings_df = run_stream(stream_df, process_batch, readings_table, output, trigger)
    return readings_df.selectExpr(
        *STATION_DAY, "dep", "file_id", "n_versions", *MEASURES
    )
