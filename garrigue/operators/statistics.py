"""Exact descriptive statistics computed from value counts.

Spark's exact ``percentile`` and ``mode`` collect all values of a column in one task. Here the
counts stay distributed, regardless of cardinality.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garrigue.functions.expressions import (
    to_columns,
    literal,
    to_sql_literals,
    quoted,
    with_exprs,
)
from garrigue.operators.series import running_total, series_total, with_series_features

# Spark skips whole-stage codegen above 100 columns, so wide tables are scanned in column batches.
_COLUMNS_PER_SCAN = 24

# Beyond this many bandwidths, a Gaussian kernel is below 1e-17 of its peak.
_KERNEL_CUTOFF = 9


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each value, including null, per column. Returns ``name``, ``value`` and ``n``."""
    unpivoted = df.selectExpr(
        f"posexplode(array({', '.join(columns)})) AS (column_no, value)"
    )
    counts = unpivoted.groupBy("column_no", "value").count()
    names = f"array({to_sql_literals(columns)})"
    return counts.selectExpr(f"{names}[column_no] AS name", "value", "count AS n")


def fill_missing_names(summary: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the summary rows for ``names``, with a row of nulls for each name without data."""
    names_df = summary.sparkSession.sql(
        f"SELECT explode(array({to_sql_literals(names)})) AS name"
    )
    return names_df.join(summary, "name", "left")


def count_nulls(df: DataFrame) -> DataFrame:
    """Return ``n_null`` and ``null_pct`` per ``column_name`` with nulls, plus a ``*`` total row."""
    batches = []
    for start in range(0, len(df.columns), _COLUMNS_PER_SCAN):
        count_structs = ", ".join(
            f"struct({literal(name)} AS name, count({quoted(name)}) AS known, count(*) AS cells)"
            for name in df.columns[start : start + _COLUMNS_PER_SCAN]
        )
        batches.append(
            df.selectExpr(f"array({count_structs}) AS figures").selectExpr(
                "inline(figures)"
            )
        )
    grouped = reduce(DataFrame.union, batches).rollup("name")
    null_counts = grouped.agg(
        *to_columns("sum(cells - known) AS n_null", "sum(cells) AS cells")
    )
    null_counts = with_exprs(null_counts, {"column_name": "coalesce(name, '*')"})
    return null_counts.where("n_null > 0 OR column_name = '*'").selectExpr(
        "column_name", "n_null", "try_divide(100D * n_null, cells) AS null_pct"
    )


def describe_text(counts: DataFrame) -> DataFrame:
    """Return non-null, null and distinct counts and the mode (smallest if tied) per ``name``."""
    summary = counts.groupBy("name").agg(
        *to_columns(
            "sum(if(value IS NULL, 0, n)) AS n_values",
            "sum(if(value IS NULL, n, 0)) AS n_null",
            "count(value) AS n_distinct",
            "min(if(value IS NULL, NULL, struct(-n AS rarity, value))) AS top",
        )
    )
    return summary.selectExpr(
        "* EXCEPT (top)",
        "top.value AS top_value",
        "coalesce(-top.rarity, 0) AS top_count",
    )


def describe_numbers(counts: DataFrame, n_bins: int = 0) -> DataFrame:
    """Summarise the non-null values of each ``name``. ``counts`` is read more than once.

    Returns ``n_values``, ``n_distinct``, ``mean_value``, ``squares`` (sum of squared deviations
    from the mean), ``min_value``, ``max_value`` and the linearly interpolated quartiles ``q25``,
    ``q50`` and ``q75``. If ``n_bins`` is set, ``bin_ends`` lists the maximum value in each of up
    to ``n_bins`` equal-frequency bins.
    """
    cumulative = with_series_features(
        counts.where("value IS NOT NULL"),
        ["name"],
        ["value"],
        running_total("upto", "n"),
        series_total("total", "n"),
        series_total("mass", "n * value"),
    )
    aggs = [
        "sum(n) AS n_values",
        "count(*) AS n_distinct",
        "max(mass / total) AS mean_value",
        "if(count(*) = 1, 0, sum(n * pow(value - mass / total, 2))) AS squares",
        "min(value) AS min_value",
        *(f"{_quantile(percent / 100)} AS q{percent}" for percent in (25, 50, 75)),
        "max(value) AS max_value",
    ]
    if n_bins:
        is_bin_end = f"upto * {n_bins} DIV total > (upto - n) * {n_bins} DIV total"
        aggs.append(
            f"sort_array(collect_list(if({is_bin_end}, value, NULL))) AS bin_ends"
        )
    return cumulative.groupBy("name").agg(*to_columns(*aggs))


def _quantile(fraction: float) -> str:
    index = f"{fraction}D * (total - 1)"
    lower, upper = (
        f"min(if(upto > {round_fn}({index}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * max({index} - floor({index}))"


def compute_histograms(counts: DataFrame, n_bins: int) -> DataFrame:
    """Compute ``n_bins`` equal-width bins over each name's range, including empty bins.

    Bins include their lower edge; the last also includes its upper edge. A zero-width range is
    first padded by 0.5 on each side. ``counts`` must have no nulls and is read more than once.
    """
    margin = "if(min(value) = max(value), 0.5D, 0D)"
    ranges = counts.groupBy("name").agg(
        *to_columns(f"min(value) - {margin} AS low", f"max(value) + {margin} AS high")
    )

    def bin_edge(index: str) -> str:
        return (
            f"if({index} = {n_bins}, high, low + (high - low) * ({index}) / {n_bins})"
        )

    # Rounding can put a boundary value in the wrong bin, so check the estimate against the edges.
    estimated_bin = f"int((value - low) * {n_bins} / (high - low))"
    corrected_bin = f"guess - int(value < {bin_edge('guess')}) + int(value >= {bin_edge('guess + 1')})"
    estimates = _join_column_stats(counts, ranges).selectExpr(
        "*", f"{estimated_bin} AS guess"
    )
    binned = with_exprs(estimates, {"bin_no": f"least({corrected_bin}, {n_bins - 1})"})
    empty_bins = ranges.selectExpr(
        "*", f"explode(sequence(0, {n_bins - 1})) AS bin_no", "0L AS n"
    )
    bins = empty_bins.union(binned.select(*empty_bins.columns)).groupBy(
        "name", "low", "high", "bin_no"
    )
    return bins.agg(F.expr("sum(n) AS n_values")).selectExpr(
        "name",
        "bin_no",
        f"{bin_edge('bin_no')} AS bin_low",
        f"{bin_edge('bin_no + 1')} AS bin_high",
        "n_values",
    )


def compute_kde_curves(counts: DataFrame, n_points: int) -> DataFrame:
    """Evaluate a Gaussian KDE with Scott's bandwidth on a uniform grid over each name's range.

    Each distinct value contributes to the grid points within the kernel cutoff. Names with one
    distinct value have no curve. ``counts`` must have no nulls and is read more than once.
    """
    stats = describe_numbers(counts).where("n_distinct > 1")
    stats = stats.selectExpr(
        "name",
        "n_values",
        "min_value AS low",
        "max_value AS high",
        f"(max_value - min_value) / {n_points - 1} AS step",
        "sqrt(squares / (n_values - 1)) * pow(n_values, -0.2D) AS width",
    )
    first = f"greatest(floor((value - {_KERNEL_CUTOFF} * width - low) / step), 0)"
    last = (
        f"least(ceil((value + {_KERNEL_CUTOFF} * width - low) / step), {n_points - 1})"
    )
    # Explode the minimum value over the whole grid, so points far from any value still appear.
    points = (
        f"explode(sequence(int({first}), int(if(value = low, {n_points - 1}, {last}))))"
    )
    exploded = _join_column_stats(counts, stats).selectExpr(
        "*", f"{points} AS point_no"
    )
    grid_value = (
        f"if(point_no = {n_points - 1}, high, low + point_no * step) AS grid_value"
    )
    kernel = f"exp(-pow((grid_value - value) / width, 2) / 2) / (width * {math.sqrt(2 * math.pi)}D)"
    grid = exploded.selectExpr("*", grid_value).groupBy(
        "name", "point_no", "grid_value"
    )
    return grid.agg(F.expr(f"sum(n / n_values * {kernel}) AS density"))


def _join_column_stats(counts: DataFrame, stats: DataFrame) -> DataFrame:
    # Safe to broadcast: one row per summarised column, regardless of data size.
    return counts.join(F.broadcast(stats), "name")
