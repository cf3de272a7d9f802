"""Helpers for reading input tables as streams and running micro-batch jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from garrigue.sources.files import HadoopPath
from garrigue.sources.output import JobOutput, Table
from garrigue.sources.tables import get_declared_schema, table_path


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size limits and trigger mode. By default, the job stops once it has caught up.

    ``files_per_batch`` takes precedence over ``bytes_per_batch``. If ``every`` is set to an
    interval such as ``"5 minutes"``, the job polls for new files until it is stopped.
    """

    files_per_batch: int | None = None
    bytes_per_batch: int = 64 << 30
    every: str | None = None


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    trigger: TriggerConfig,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read an input table as a stream using its declared schema."""
    path = table_path(data_dir, name)
    if not HadoopPath(spark, path).is_folder():
        # The file source requires a directory or a glob, so use a glob for a single-file table.
        path = path.removesuffix(".parquet") + ".{parquet}"
    # By default, Spark ignores files more than a week older than the newest one.
    reader = spark.readStream.schema(get_declared_schema(name, columns)).option(
        "maxFileAge", "36500d"
    )
    if trigger.files_per_batch:
        return reader.option("maxFilesPerTrigger", trigger.files_per_batch).parquet(
            path
        )
    return reader.option("maxBytesPerTrigger", trigger.bytes_per_batch).parquet(path)


def build_bucket_expr(key: str, n_buckets: int, output: JobOutput) -> str:
    """Return SQL that hashes ``key`` to a ``bucket``. The first run fixes the bucket count."""
    bucket_count_doc = output.document("buckets")
    if bucket_count_doc.load() is None:
        bucket_count_doc.save(n_buckets)
    return f"int(pmod(xxhash64({key}), {bucket_count_doc.load()})) AS bucket"


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    result_table: Table,
    output: JobOutput,
    trigger: TriggerConfig,
) -> DataFrame:
    """Run the stream from the job's ``progress`` checkpoint, then read ``result_table``."""

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with output.scratch():
            process_batch(batch_df, batch_id)
        output.report(last_batch=batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(run_batch)
    trigger_options = (
        {"processingTime": trigger.every} if trigger.every else {"availableNow": True}
    )
    query = (
        writer.trigger(**trigger_options)
        .option("checkpointLocation", f"{output.path}/progress")
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not result_table.exists():
        # No files have arrived yet. Run an empty batch to initialize the table schemas.
        run_batch(output.spark.createDataFrame([], stream_df.schema), -1)
    return result_table.read()
