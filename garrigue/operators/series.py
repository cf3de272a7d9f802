"""Window features over ordered series: streaks, counters, running totals and moving averages.

All features requested in one call share a single shuffle and sort. A series that is too large for
one task is split into slices without changing the results:

* running sums are computed per slice, then offset by the totals of the preceding slices;
* moving averages use overlap rows copied from beyond both ends of each slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from garrigue.functions.expressions import all_not_null, to_columns, with_exprs
from garrigue.operators.moving_means import SERIES_START_COLUMN, with_centred_means
from garrigue.operators.skew import HotKeys, find_hot_keys, key_hash
from garrigue.session import materialize

# Placeholder for the series' PARTITION BY and ORDER BY clauses in feature expressions.
_WINDOW_PLACEHOLDER = "<series>"
_CUMULATIVE_WINDOW = (
    f"OVER ({_WINDOW_PLACEHOLDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)
_PRECEDING_WINDOW = (
    f"OVER ({_WINDOW_PLACEHOLDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
_FULL_WINDOW = f"OVER ({_WINDOW_PLACEHOLDER} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"


@dataclass(frozen=True)
class RunningSum:
    """A running sum of ``step``, with the total for the whole series in ``{name}_total``.

    If a ``reset`` condition is given, the sum resets to 0 on each matching row, and steps must be
    non-negative.
    """

    name: str
    step: str
    reset: str | None = None


@dataclass(frozen=True)
class Feature:
    """Output columns derived from running sums and from rows at an offset of at most ``reach``.

    ``sweep`` is an optional transformation that adds intermediate columns for the outputs. Its
    input is sorted, with the first row of each series flagged in ``SERIES_START_COLUMN``.
    """

    outputs: Mapping[str, str]
    tallies: Sequence[RunningSum] = ()
    sweep: Callable[[DataFrame], DataFrame] | None = None
    reach: int = 0


def position(name: str, start: int = 0) -> Feature:
    """Number the rows of each series, beginning at ``start``."""
    return Feature(
        {name: f"_for_{name} + {start - 1}"}, [RunningSum(f"_for_{name}", "1")]
    )


def running_total(name: str, amount: str) -> Feature:
    """Sum ``amount``, which must be non-null, up to and including the current row."""
    return Feature({name: f"_for_{name}"}, [RunningSum(f"_for_{name}", amount)])


def series_total(name: str, amount: str) -> Feature:
    """Sum ``amount``, which must be non-null, over the whole series."""
    return Feature({name: f"_for_{name}_total"}, [RunningSum(f"_for_{name}", amount)])


def streak(name: str, condition: str) -> Feature:
    """Count the consecutive rows that satisfy ``condition``, ending at the current row.

    A row where the condition is null gets null and neither extends nor resets the streak.
    """
    running_sum = RunningSum(
        f"_for_{name}", f"if({condition}, 1, 0)", f"NOT ({condition})"
    )
    return Feature(
        {name: f"if(({condition}) IS NULL, NULL, int(_for_{name}))"}, [running_sum]
    )


def rows_between_events(name: str, event: str) -> Feature:
    """Count rows since the latest event; null before the first event and from the final one on."""
    rows_since = f"_for_{name}"
    event_count = f"_for_{name}_events"
    return Feature(
        {
            name: f"if({event_count} > 0 AND {event_count} < {event_count}_total, int({rows_since}), NULL)"
        },
        [
            RunningSum(rows_since, "1", event),
            RunningSum(event_count, f"if({event}, 1, 0)"),
        ],
    )


def trailing_mean(name: str, column: str, window_size: int) -> Feature:
    """Average the non-null values in the current row and the preceding ``window_size - 1`` rows."""
    frame = f"OVER ({_WINDOW_PLACEHOLDER} ROWS BETWEEN {window_size - 1} PRECEDING AND CURRENT ROW)"
    return Feature({name: f"avg({column}) {frame}"}, reach=window_size - 1)


def centred_means(columns: Sequence[str], window_sizes: Sequence[int]) -> Feature:
    """Compute a centred moving average, ``{column}_avg_{size}``, per column and window size.

    Each series is padded with its first and last values. A null in the window gives null. Means
    are rounded half to even to two decimals. Each window is summed from short blocks fully
    contained in it, so even extreme values outside the window cannot affect the result, and the
    cost grows only with the square root of the window size.
    """
    if any(size < 1 or size % 2 == 0 for size in window_sizes):
        raise ValueError(
            f"Only an odd number of rows has a centre; got {list(window_sizes)}."
        )
    if not columns:
        return Feature({})
    means = {
        f"{name}_avg_{size}": f"_{name}_{size}"
        for name in columns
        for size in window_sizes
    }

    def add_means(df: DataFrame) -> DataFrame:
        mean_fields = (StructField(name, DoubleType()) for name in means.values())
        schema = StructType([*df.schema, *mean_fields])
        return df.mapInArrow(partial(with_centred_means, columns, window_sizes), schema)

    return Feature(means, sweep=add_means, reach=max(window_sizes) // 2)


def with_series_features(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *features: Feature,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add features to each series, partitioned by ``keys`` and sorted ascending by ``order_by``.

    ``order_by`` must be unique within a series. Rows with a null key belong to no series and get
    null features. The keys are scanned once up front to detect series that need slicing. If ``df``
    is expensive to compute twice, pass a ``source`` with the same rows or a superset to scan
    instead.
    """
    hot_keys = find_hot_keys((source or df).where(all_not_null(keys)), keys)
    if hot_keys and source:
        df = materialize(df)
    running_sums = [rs for feature in features for rs in feature.tallies]
    window = _Window(["_slice", *keys], order_by)
    slice_expr = f"if({all_not_null(keys)}, {key_hash(keys)}, {key_hash(order_by)})"

    def compute_outputs(rows: DataFrame) -> DataFrame:
        sums_since_reset = {
            rs.name: f"{rs.name} - coalesce({rs.name}_base, 0)"
            for rs in running_sums
            if rs.reset
        }
        rows = with_exprs(rows, sums_since_reset)
        outputs = {
            name: f"if({all_not_null(keys)}, {expr}, NULL)"
            for feature in features
            for name, expr in feature.outputs.items()
        }
        # Spark loses track of the sort order after ``Feature.sweep``, so evaluate windows first.
        sweep_features = [feature for feature in features if feature.sweep]
        sweep_outputs = {
            name: outputs[name]
            for feature in sweep_features
            for name in feature.outputs
        }
        window_outputs = {
            name: expr for name, expr in outputs.items() if name not in sweep_outputs
        }
        rows = window.add(
            rows,
            window_outputs
            | {SERIES_START_COLUMN: f"row_number() OVER ({_WINDOW_PLACEHOLDER}) = 1"},
        )
        if sweep_features:
            required_columns = dict.fromkeys(
                [*df.columns, *window_outputs, "_borrowed", SERIES_START_COLUMN]
            )
            rows = rows.sortWithinPartitions(*window.partition, *order_by).select(
                *required_columns
            )
            for feature in sweep_features:
                rows = feature.sweep(rows)
        passthrough_columns = [name for name in df.columns if name not in outputs]
        return (
            with_exprs(rows, sweep_outputs)
            .where("NOT _borrowed")
            .selectExpr(*passthrough_columns, *outputs)
        )

    unsliced = (
        df.where(f"NOT {hot_keys.condition} OR NOT {all_not_null(keys)}")
        if hot_keys
        else df
    )
    unsliced = with_exprs(unsliced, {"_slice": slice_expr, "_borrowed": "false"})
    result = compute_outputs(_with_slice_running_sums(unsliced, window, running_sums))
    if hot_keys is None:
        return result
    overlap = max(feature.reach for feature in features)
    return result.unionByName(
        compute_outputs(_slice_hot_series(df, hot_keys, window, running_sums, overlap))
    )


@dataclass(frozen=True)
class _Window:
    partition: Sequence[str]
    order: Sequence[str]

    def add(self, df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        partition = (
            f"PARTITION BY {', '.join(self.partition)}" if self.partition else ""
        )
        spec = f"{partition} ORDER BY {', '.join(self.order)}"
        return with_exprs(
            df,
            {
                name: expr.replace(_WINDOW_PLACEHOLDER, spec)
                for name, expr in columns.items()
            },
        )


def _with_slice_running_sums(
    df: DataFrame, window: _Window, running_sums: Sequence[RunningSum]
) -> DataFrame:
    """Add each running sum per slice, with its total and value at the latest reset (``_base``)."""
    sums = {rs.name: f"sum({rs.step}) {_CUMULATIVE_WINDOW}" for rs in running_sums}
    totals = {
        f"{rs.name}_total": f"sum({rs.step}) {_FULL_WINDOW}" for rs in running_sums
    }
    bases = {
        f"{rs.name}_base": f"max(if({rs.reset}, {rs.name}, NULL)) {_CUMULATIVE_WINDOW}"
        for rs in running_sums
        if rs.reset
    }
    return window.add(window.add(df, sums | totals), bases)


def _slice_hot_series(
    df: DataFrame,
    hot_keys: HotKeys,
    window: _Window,
    running_sums: Sequence[RunningSum],
    overlap: int,
) -> DataFrame:
    """Split hot-key series into slices, with running sums that continue across slices."""
    keys = hot_keys.keys
    n_slices = hot_keys.pieces(hot_keys.n_rows)
    hot_df = df.where(f"{hot_keys.condition} AND {all_not_null(keys)}")
    # Range boundaries are non-deterministic, so materialize the slice assignments.
    repartitioned = hot_df.repartitionByRange(n_slices, *keys, *window.order)
    hot_df = materialize(repartitioned.withColumn("_slice", F.spark_partition_id()))
    running_sums = [*running_sums, RunningSum("_place", "1")]
    hot_df = _propagate_slice_totals(
        _with_slice_running_sums(hot_df, window, running_sums), keys, running_sums
    )
    if not overlap:
        return hot_df.withColumn("_borrowed", F.lit(False))
    slice_size = max(hot_keys.n_rows // n_slices, 2 * overlap)
    slice_ids = f"sequence((_place - {overlap}) DIV {slice_size}, (_place + {overlap}) DIV {slice_size})"
    replicated = hot_df.withColumn("_slice", F.expr(f"explode({slice_ids})"))
    return replicated.withColumn(
        "_borrowed", F.expr(f"_slice != _place DIV {slice_size}")
    )


def _propagate_slice_totals(
    df: DataFrame, keys: Sequence[str], running_sums: Sequence[RunningSum]
) -> DataFrame:
    names = [rs.name for rs in running_sums]
    reset_names = [rs.name for rs in running_sums if rs.reset]
    slices = df.groupBy("_slice", *keys).agg(
        *to_columns(*(f"max({name}_total) AS {name}_added" for name in names)),
        *to_columns(*(f"max({name}_base) AS {name}_reset" for name in reset_names)),
    )
    window = _Window(keys, ["_slice"])
    offsets = {
        f"{name}_start": f"coalesce(sum({name}_added) {_PRECEDING_WINDOW}, 0)"
        for name in names
    }
    totals = {f"{name}_whole": f"sum({name}_added) {_FULL_WINDOW}" for name in names}
    resets = {
        f"{name}_reset": f"max({name}_start + {name}_reset) {_PRECEDING_WINDOW}"
        for name in reset_names
    }
    slices = window.add(window.add(slices, offsets | totals), resets)
    # Safe to broadcast: one row per slice and hot key, both bounded by the shuffle partition count.
    joined = df.join(F.broadcast(slices), ["_slice", *keys])
    return with_exprs(
        joined,
        {name: f"{name}_start + {name}" for name in names}
        | {f"{name}_total": f"{name}_whole" for name in names}
        | {
            f"{n}_base": f"coalesce({n}_start + {n}_base, {n}_reset)"
            for n in reset_names
        },
    )
