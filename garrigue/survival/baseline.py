"""Nelson-Aalen estimation of the baseline cumulative hazard for durations in days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from garrigue.functions.expressions import to_columns

# Forecast horizons for fire probabilities, in days.
HORIZONS = (7, 30, 60, 90, 180)
PROBABILITY_COLUMNS = tuple(f"proba_{horizon}" for horizon in HORIZONS)


def compute_hazard_curve(
    df: DataFrame, time_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute event, censored and at-risk counts, cumulative hazard and survival per duration.

    Records are aggregated first, so each window has one row per duration regardless of input size.
    """
    counts_df = df.groupBy(*by, time_column).agg(
        *to_columns(
            "count_if(has_event) AS n_events", "count_if(NOT has_event) AS n_censored"
        )
    )
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    at_risk_expr = f"sum(n_events + n_censored) OVER ({partition_clause} ORDER BY {time_column} DESC) AS at_risk"
    hazard_expr = f"sum(n_events / at_risk) OVER ({partition_clause} ORDER BY {time_column}) AS cum_hazard"
    curve_df = counts_df.selectExpr("*", at_risk_expr).selectExpr("*", hazard_expr)
    return curve_df.selectExpr("*", "exp(-cum_hazard) AS survival")


def evaluate_curve_at_horizons(
    curve_df: DataFrame,
    time_column: str,
    by: Sequence[str] = (),
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Evaluate a ``compute_hazard_curve`` step function at each horizon (null before it starts)."""
    exploded_df = curve_df.selectExpr(
        "*", f"explode(array({', '.join(map(str, horizons))})) AS horizon"
    )
    horizons_df = exploded_df.groupBy(*by, "horizon").agg(
        *to_columns(
            f"max(if({time_column} >= horizon, at_risk, 0)) AS at_risk",
            f"max(if({time_column} <= horizon, cum_hazard, NULL)) AS cum_hazard",
        )
    )
    return horizons_df.selectExpr(
        "*", "exp(-cum_hazard) AS survival", "1 - exp(-cum_hazard) AS fire_probability"
    )
