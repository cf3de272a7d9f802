"""Hot-key detection and skew-aware joins."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garrigue.session import materialize, get_shuffle_partitions

# Config key and default for the hot-key threshold. Keys with at most this many rows are not split.
HOT_KEY_ROWS_CONF_KEY = "spark.garrigue.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Keep splits smaller than an average task, so a task that receives several is not overloaded.
_SPLITS_PER_TASK = 6

# Lookup tables of names or positions are broadcast up to this row count.
_MAX_BROADCAST_ROWS = 200_000


@dataclass(frozen=True)
class HotKeys:
    """Row counts of hot keys by ``key_hash``, and the average rows per task (``fair_share``)."""

    keys: Sequence[str]
    sizes: Mapping[int, int]
    fair_share: float

    @property
    def condition(self) -> str:
        """SQL predicate that matches hot-key rows. Never evaluates to null."""
        return f"{key_hash(self.keys)} IN ({', '.join(map(str, self.sizes))})"

    @property
    def n_rows(self) -> int:
        return sum(self.sizes.values())

    def pieces(self, n_rows: int) -> int:
        """Return the number of splits for ``n_rows`` rows, at most a few per shuffle partition."""
        return math.ceil(_SPLITS_PER_TASK * n_rows / self.fair_share)


def key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys) or 0})"


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Find keys whose row count exceeds the hot-key threshold and reaches the per-task average.

    There is at most one hot key per shuffle partition, so they can be inlined as literals. Keys
    are compared by hash; a collision only causes a regular key to be treated as hot.
    """
    spark = df.sparkSession
    n_partitions = get_shuffle_partitions(spark)
    threshold = int(spark.conf.get(HOT_KEY_ROWS_CONF_KEY, str(DEFAULT_HOT_KEY_ROWS)))
    key_counts = (
        df.groupBy(F.expr(key_hash(keys))).count().where(f"count > {threshold}")
    )
    candidates = key_counts.orderBy(F.desc("count")).limit(n_partitions).collect()
    rows_per_task = df.count() / n_partitions if candidates else 0
    hot_counts = {
        hash_value: count for hash_value, count in candidates if count >= rows_per_task
    }
    return HotKeys(keys, hot_counts, rows_per_task) if hot_counts else None


def skew_aware_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a hot key of ``left``.

    Spark only splits a skewed partition when both inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning. Neither holds next to an aggregation or window on
    the same keys. Adding the key hash as a join key gives the join its own partitioning. Spark
    still broadcasts a side it knows to be small. Key types must match on both sides.
    """
    hash_column = F.expr(key_hash(keys))
    hashed_left = left.withColumn("_route", hash_column)
    return hashed_left.join(
        right.withColumn("_route", hash_column), ["_route", *keys], how
    ).drop("_route")


def prepare_lookup_table(
    df: DataFrame, max_broadcast_rows: int = _MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a narrow lookup table and, if small, broadcast it to avoid a shuffle."""
    materialized = materialize(df)
    return (
        F.broadcast(materialized)
        if materialized.count() <= max_broadcast_rows
        else materialized
    )


def salted_full_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a full outer equi-join, salting hot keys because AQE never splits this join type."""
    keys = list(keys)
    hot_keys = find_hot_keys(left.select(*keys).union(right.select(*keys)), keys)
    if hot_keys is None:
        return left.join(right, keys, "full")
    # Materialize the row IDs that the salts derive from, so task retries produce the same salts.
    row_id = F.monotonically_increasing_id()
    left, right = (
        materialize(side.withColumn("_row", row_id)) for side in (left, right)
    )
    not_hot = f"NOT {hot_keys.condition}"
    joined = (
        left.where(not_hot)
        .drop("_row")
        .join(right.where(not_hot).drop("_row"), keys, "full")
    )

    left, right = left.where(hot_keys.condition), right.where(hot_keys.condition)
    # Safe to broadcast: one row per hot key on both sides, bounded by the shuffle partition count.
    grids = F.broadcast(materialize(_build_salt_grids(left, right, keys)))
    unmatched = (
        side.drop("_row").join(grids, keys, "left_anti") for side in (left, right)
    )
    for part in (
        _join_on_salt_cells(left.join(grids, keys), right.join(grids, keys), keys),
        *unmatched,
    ):
        joined = joined.unionByName(part, allowMissingColumns=True)
    return joined


def _build_salt_grids(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Size each key's salt grid: ``_lines`` left-side buckets by ``_columns`` right-side buckets.

    Each row is replicated across all buckets of the other side. The grid's aspect ratio matches
    the ratio of row counts, which minimizes replication: a much larger side is not replicated.
    """
    n_cells = _SPLITS_PER_TASK * get_shuffle_partitions(left.sparkSession)
    left_counts = left.groupBy(*keys).agg(F.expr("count(*) AS n_left"))
    right_counts = right.groupBy(*keys).agg(F.expr("count(*) AS n_right"))
    n_left_buckets = f"least(ceil(sqrt({n_cells} * n_left / n_right)), {n_cells})"
    shape = f"{n_left_buckets} AS _lines", f"{n_cells} DIV {n_left_buckets} AS _columns"
    return left_counts.join(right_counts, keys).selectExpr(*keys, *shape)


def _join_on_salt_cells(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    salted_keys = [*keys, "_line", "_column"]

    def add_salts(df: DataFrame, hashed_salt: str, exploded_salt: str) -> DataFrame:
        replicated = df.selectExpr(
            "* EXCEPT (_row, _lines, _columns)",
            f"pmod(xxhash64(_row), {hashed_salt}s) AS {hashed_salt}",
            f"explode(sequence(0L, {exploded_salt}s - 1)) AS {exploded_salt}",
        )
        # Small inputs can fan out hugely, so the partition count must not depend on input size.
        return replicated.repartition(
            get_shuffle_partitions(df.sparkSession), *salted_keys
        )

    joined = add_salts(left, "_line", "_column").join(
        add_salts(right, "_column", "_line"), salted_keys
    )
    return joined.drop("_line", "_column")
