"""Row-level operators for deduplication, replication and frequency ranking."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garrigue.functions.expressions import to_columns
from garrigue.operators.series import position, series_total, with_series_features
from garrigue.operators.skew import key_hash, prepare_lookup_table
from garrigue.session import materialize, get_shuffle_partitions

_MIN_COPIES_PER_CHUNK = 4096
_MOST_BROADCAST_HASHES = 3_000_000


def first_known(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    columns: Sequence[str],
    *extra_aggs: str,
) -> DataFrame:
    """Return one row per key with each column's first non-null value, ordered by ``order_by``.

    ``extra_aggs`` are additional aggregate expressions. Partial aggregation runs before the
    shuffle, so duplicates are cheap.
    """
    first_aggs = (
        f"min_by({name}, if({name} IS NULL, NULL, {order_by})) AS {name}"
        for name in columns
    )
    return df.groupBy(*keys).agg(*to_columns(*extra_aggs, *first_aggs))


def merge_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    columns: Sequence[str],
    extra_aggs: Mapping[str, str],
) -> DataFrame:
    """Deduplicate wide, materialized rows like ``first_known``, aggregating only duplicate keys.

    ``extra_aggs`` maps each additional aggregate to its value for a row with a unique key.
    Duplicates are detected by key hash; a collision only causes a unique row to be aggregated too.
    """
    hashed = df.selectExpr("*", f"{key_hash(keys)} AS _hash")
    counts = hashed.groupBy("_hash").count()
    duplicate_hashes = prepare_lookup_table(
        counts.where("count > 1").select("_hash"), _MOST_BROADCAST_HASHES
    )
    merged = first_known(
        hashed.join(duplicate_hashes, "_hash", "left_semi"),
        keys,
        order_by,
        columns,
        *extra_aggs,
    )
    value_exprs = (f"if({order_by} IS NULL, NULL, {name})" for name in columns)
    unique_df = hashed.join(duplicate_hashes, "_hash", "left_anti").selectExpr(
        *keys, *extra_aggs.values(), *value_exprs
    )
    return merged.union(unique_df)


def get_last_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    *extra_aggs: str,
) -> DataFrame:
    """Return ``columns`` from the last row of each key, ordered by ``order_by`` with nulls first.

    ``extra_aggs`` are additional aggregate expressions. Partial aggregation runs before the
    shuffle, so duplicates are cheap.
    """
    last_row_agg = f"max_by(struct({', '.join(columns)}), struct({', '.join(order_by)})) AS _winner"
    merged = df.groupBy(*keys).agg(*to_columns(*extra_aggs, last_row_agg))
    return merged.selectExpr("* EXCEPT (_winner)", "_winner.*")


def repeat_rows(df: DataFrame, count: str, index_column: str) -> DataFrame:
    """Repeat each row ``count`` times, numbered from 1. Large counts are split across tasks."""
    # Chunking keeps both exploded arrays to roughly sqrt(count) elements for large counts.
    chunk_size = f"greatest({_MIN_COPIES_PER_CHUNK}, ceil(sqrt({count})))"
    chunk_starts = f"explode(sequence(1L, {count}, {chunk_size})) AS _start"
    chunks = df.where(f"{count} > 0").selectExpr("*", chunk_starts)
    copy_indices = (
        f"explode(sequence(_start, least(_start + {chunk_size} - 1, {count})))"
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks.columns
    )
    return repartitioned.selectExpr(*df.columns, f"{copy_indices} AS {index_column}")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct non-null value with its ``count``."""
    return df.where(f"{column} IS NOT NULL").groupBy(column).count()


def ranked_counts(df: DataFrame, column: str) -> DataFrame:
    """Return ``value_counts`` with ``total`` and ``rank_no`` (by descending count, then value)."""
    counts = materialize(value_counts(df, column)).selectExpr("*", "-count AS _falling")
    features = position("rank_no", start=1), series_total("total", "count")
    ranked = with_series_features(counts, [], ["_falling", column], *features)
    return ranked.selectExpr(column, "count", "int(rank_no) AS rank_no", "total")


def top_counts(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the top ``limit`` rows of ``ranked_counts``, with their sum as ``top_total``."""
    counts = value_counts(df, column)
    top = counts.orderBy(F.desc("count"), column).limit(limit)
    return top.withColumn("total", counts.agg(F.sum("count")).scalar()).selectExpr(
        "*",
        f"row_number() OVER (ORDER BY count DESC, {column}) AS rank_no",
        "sum(count) OVER () AS top_total",
    )
