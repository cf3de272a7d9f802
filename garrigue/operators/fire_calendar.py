"""Daily features derived from each town's fire dates, independent of row order.

Rows are first aggregated by town and month. Window functions run only on these aggregates, at most
twelve rows per town and year regardless of skew, and the results are joined back to the daily rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from garrigue.columns import TOWN_KEY
from garrigue.functions.expressions import all_not_null, to_columns, with_exprs
from garrigue.operators.skew import skew_aware_join

_MONTH_INDEX_EXPR = "12 * year(obs_date) + month(obs_date) - 1 AS _month"

# Bit d of _fire_days is set if the town had a fire on day d of the month. After shifting out past
# days, the number of trailing zeros is the number of days until the next fire.
_REMAINING_FIRE_DAYS_MASK = "shiftright(_fire_days, day(obs_date))"
_DAYS_TO_NEXT_FIRE_EXPR = (
    f"if({_REMAINING_FIRE_DAYS_MASK} > 0, bit_count(({_REMAINING_FIRE_DAYS_MASK} & -{_REMAINING_FIRE_DAYS_MASK}) - 1),"
    " datediff(_fire_after_month, obs_date))"
)

CALENDAR_FEATURES = {
    "next_fire_date": "date_add(obs_date, _countdown)",
    "countdown": "_countdown",
    "fire_ahead": "int(_countdown IS NOT NULL)",
    "has_event": "_countdown IS NOT NULL",
    "duration": "coalesce(_countdown, 0)",
    "observed_days": "coalesce(_countdown, datediff(_last_day, obs_date))",
    "annee": "year(obs_date)",
    "mois": "month(obs_date)",
    "fires_in_year": "_year_fires",
    "fires_in_month": "_month_fires",
}
FIRE_TOTAL_COLUMNS = ("annee", "mois", "fires_in_year", "fires_in_month")
SURVIVAL_TARGETS = ("has_event", "duration", "observed_days")


def with_fire_calendar(
    df: DataFrame,
    *features: str,
    source: DataFrame | None = None,
    count_filter: str = "true",
) -> DataFrame:
    """Add named ``CALENDAR_FEATURES`` to rows with ``dep``, ``ville``, ``obs_date`` and ``feux``.

    * ``next_fire_date``, ``countdown``: the town's first fire on or after ``obs_date`` and the
      calendar days until then, or null. ``fire_ahead`` and ``has_event`` flag whether one exists.
    * ``duration``, ``observed_days``: the countdown as a survival time. With no further fire,
      ``duration`` is 0 and ``observed_days`` is censored at the town's last observation date.
    * ``fires_in_year``, ``fires_in_month``: the number of fire rows for the town in the row's
      ``annee`` and ``mois``, including later dates.

    Rows with a null town key have no next fire and null totals. Fire dates can be read from a
    separate ``source`` containing a superset of the rows. Only source rows matching
    ``count_filter`` contribute to the totals.
    """
    monthly_stats = _aggregate_town_months(
        (source or df).selectExpr("*", _MONTH_INDEX_EXPR), count_filter
    )
    joined = skew_aware_join(
        df.selectExpr("*", _MONTH_INDEX_EXPR), monthly_stats, [*TOWN_KEY, "_month"]
    )
    input_columns = [name for name in df.columns if name not in features]
    feature_exprs = [f"{CALENDAR_FEATURES[name]} AS {name}" for name in features]
    return with_exprs(joined, {"_countdown": _DAYS_TO_NEXT_FIRE_EXPR}).selectExpr(
        *input_columns, *feature_exprs
    )


def _aggregate_town_months(df: DataFrame, count_filter: str) -> DataFrame:
    aggregations = to_columns(
        "bit_or(if(feux = 1, shiftleft(1L, day(obs_date)), 0L)) AS _fire_days",
        "min(if(feux = 1, obs_date, NULL)) AS first_fire",
        f"sum(if({count_filter}, feux, 0)) AS _month_fires",
        "max(obs_date) AS last_day",
    )
    monthly_stats = (
        df.where(all_not_null(TOWN_KEY)).groupBy(*TOWN_KEY, "_month").agg(*aggregations)
    )
    town_window = f"PARTITION BY {', '.join(TOWN_KEY)}"
    future_window = f"{town_window} ORDER BY _month DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return monthly_stats.selectExpr(
        *TOWN_KEY,
        "_month",
        "_fire_days",
        "_month_fires",
        f"min(first_fire) OVER ({future_window}) AS _fire_after_month",
        f"max(last_day) OVER ({town_window}) AS _last_day",
        f"sum(_month_fires) OVER ({town_window}, _month DIV 12) AS _year_fires",
    )
