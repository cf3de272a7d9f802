"""Stratified sharding: every training shard preserves the corpus's source distribution.

Rows are randomly ordered within their source and given a fractional rank between 0 and 1. Sorting
by that rank interleaves the sources proportionally, so any contiguous range, including every shard
and shard prefix, has the overall distribution. Both rankings are computed in buckets offset by
cumulative counts, so no task has to process an entire source or shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from garrigue.functions.expressions import quoted
from garrigue.session import materialize, get_shuffle_partitions

_SLICES_PER_TASK = 16


def assign_shards(
    df: DataFrame,
    n_shards: int,
    id_column: str = "doc_id",
    source_column: str = "source",
    seed: int = 42,
) -> DataFrame:
    """Add each row's ``shard`` and its position in it (``slot``), both consecutive from 0.

    Shard sizes differ by at most one row, so some are empty if there are fewer rows than shards.
    The result is deterministic for a given input and seed, regardless of partitioning. All rows are
    kept: null sources form their own stratum, and a content hash breaks ties between duplicate or
    null ids.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1.")
    bucket_bits = (
        _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    ).bit_length()
    dtypes = df.drop("shard", "slot").dtypes
    hashable_columns = (
        name for name, dtype in dtypes if "map<" not in dtype and "variant" not in dtype
    )
    sort_key = F.xxhash64(F.lit(seed), quoted(id_column))
    keyed_df = df.select(
        F.struct(*(quoted(name) for name, _ in dtypes)).alias("row"),
        F.expr(f"coalesce('+' || string({quoted(source_column)}), '')").alias(
            "stratum"
        ),
        F.shiftright(sort_key, 64 - bucket_bits).alias("slice"),
        sort_key.alias("key"),
        F.xxhash64(F.lit(seed), *map(quoted, hashable_columns)).alias("content"),
    )
    slice_offsets = materialize(
        _with_cumulative_counts(
            keyed_df.groupBy("stratum", "slice").count(), "slice", "stratum"
        )
    )
    slice_window = Window.partitionBy("stratum", "slice").orderBy("key", "content")
    rank = F.col("before") + F.row_number().over(slice_window) - 1
    ranked_df = keyed_df.join(slice_offsets, ["stratum", "slice"]).select(
        "row", "stratum", _fractional_rank(rank, seed).alias("fraction")
    )

    # The slice counts determine which ranks exist, so count the bands without rescanning the input.
    ranks = slice_offsets.withColumn(
        "rank", F.expr("explode(sequence(before, before + count - 1))")
    )
    band_counts = ranks.groupBy(
        F.floor(_fractional_rank(F.col("rank"), seed) * 2**bucket_bits).alias("band")
    ).count()
    band_offsets = F.broadcast(_with_cumulative_counts(band_counts, "band"))
    band_window = Window.partitionBy("band").orderBy("fraction", "stratum")
    sharded_df = (
        ranked_df.withColumn("band", F.floor(F.col("fraction") * 2**bucket_bits))
        .join(band_offsets, "band")
        .withColumn("position", F.col("before") + F.row_number().over(band_window) - 1)
        .withColumn("shard", F.expr(f"position * {n_shards} DIV total"))
    )
    shard_start = f"(shard * total + {n_shards - 1}) DIV {n_shards}"
    return sharded_df.selectExpr(
        "row.*", "int(shard) AS shard", f"position - {shard_start} AS slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard`` with files sorted by ``slot``."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _with_cumulative_counts(
    counts: DataFrame, order_column: str, *partition_columns: str
) -> DataFrame:
    """Add each partition's ``total`` count and the cumulative count ``before`` each row.

    The input is pre-aggregated to a few rows per task, so the windows stay small.
    """
    window = Window.partitionBy(*partition_columns)
    offset = F.sum("count").over(window.orderBy(order_column)) - F.col("count")
    return counts.withColumns({"before": offset, "total": F.sum("count").over(window)})


def _fractional_rank(rank: Column, seed: int) -> Column:
    # Add per-source jitter; otherwise all very small sources would land in the middle shard.
    jitter = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "stratum"), 11) / 2.0**53
    return (rank + jitter) / F.col("total")
