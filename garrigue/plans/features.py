"""Town-day labels and features: countdowns, streaks, totals and their distributions.

A town is keyed by ``dep`` and ``ville``. Its rows are ordered by date, then ingestion order;
duplicate dates remain separate rows and missing dates are not filled in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garrigue.columns import (
    COORDINATES,
    DAY_ORDER,
    MEASURES,
    TOWN_KEY,
    TOWN_DAY_KEY,
    TOWN_ROW_COLUMNS,
)
from garrigue.functions.expressions import to_columns, with_exprs
from garrigue.operators.fire_calendar import FIRE_TOTAL_COLUMNS, with_fire_calendar
from garrigue.operators.rows import get_last_row_per_key, merge_duplicates, value_counts
from garrigue.operators.series import (
    Feature,
    rows_between_events,
    streak,
    trailing_mean,
    with_series_features,
)
from garrigue.operators.skew import skew_aware_join
from garrigue.operators.statistics import compute_kde_curves, compute_histograms
from garrigue.operators.upsert import upsert
from garrigue.session import materialize, scratch_space
from garrigue.sources.output import JobOutput, Table
from garrigue.sources.tables import read_table

HOT_DAY_CELSIUS = 30

ROWS_SINCE_FIRE = rows_between_events("counter", "feux = 1")
COUNTER_TRANSFORMS = {
    "counter_log": "ln(1 + counter)",
    "counter_sq": "bigint(counter) * counter",
}

# Lower bounds of the dry streak bins used to compare fire rates.
DRY_STREAK_BINS = (0, 1, 7, 30)


def drought_features(prefix: str = "") -> dict[str, Feature]:
    """Return dry streak, hot streak and weekly evapotranspiration features, keyed by measure."""
    return {
        "rr": streak("dry_days", f"{prefix}rr = 0"),
        "tx": streak("hot_days", f"{prefix}tx > {HOT_DAY_CELSIUS}"),
        "etpgrille": trailing_mean("etp_7", f"{prefix}etpgrille", 7),
    }


DRY_DAYS, HOT_DAYS, ETP_7 = drought_features().values()


def read_town_days(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the row ID, town key, date and the given columns from ``town_days``."""
    return read_table(spark, data_dir, "town_days", [*TOWN_ROW_COLUMNS, *columns])


def with_town_features(
    days: DataFrame, features: Sequence[Feature], source: DataFrame | None = None
) -> DataFrame:
    """Apply ``with_series_features`` per town; ``ROWS_SINCE_FIRE`` also adds its log and square."""
    features_df = with_series_features(
        days, TOWN_KEY, DAY_ORDER, *features, source=source
    )
    return (
        with_exprs(features_df, COUNTER_TRANSFORMS)
        if ROWS_SINCE_FIRE in features
        else features_df
    )


def days_to_next_fire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each town-day with the calendar days until the town's next fire, 0 on a fire day."""
    days = read_town_days(spark, data_dir, "feux")
    return with_fire_calendar(days, "next_fire_date", "countdown", "fire_ahead").drop(
        "feux"
    )


def fire_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class balance of the fire-day and future-fire labels per department and year.

    The share of rows with a future fire falls towards the end of the data (right censoring), which
    a model may mistake for declining risk.
    """
    days = with_fire_calendar(
        read_town_days(spark, data_dir, "feux"), "annee", "fire_ahead"
    )
    return days.groupBy("dep", "annee").agg(
        *to_columns(
            "count(*) AS n_rows",
            "sum(feux) AS fire_rows",
            "sum(fire_ahead) AS fire_ahead_rows",
            "avg(feux) AS fire_share",
            "avg(fire_ahead) AS fire_ahead_share",
        )
    )


def town_fire_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the town's fire counts for the full calendar year and month to each town-day."""
    return with_fire_calendar(
        read_town_days(spark, data_dir, "feux"), *FIRE_TOTAL_COLUMNS
    ).drop("feux")


def rows_since_fire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows since a town's last fire (only between two fires), and add the log and square."""
    return with_town_features(
        read_town_days(spark, data_dir, "feux"), [ROWS_SINCE_FIRE]
    ).drop("feux")


def dry_and_hot_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each town's streaks of dry readings and of readings above 30 degrees Celsius.

    A null reading yields null and neither extends nor resets a streak.
    """
    days = read_town_days(spark, data_dir, "rr", "tx")
    return with_town_features(days, [DRY_DAYS, HOT_DAYS]).drop("rr", "tx")


def trailing_evapotranspiration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each town's seven-row trailing mean of evapotranspiration, ignoring nulls."""
    days = read_town_days(spark, data_dir, "etpgrille")
    return with_town_features(days, [ETP_7]).drop("etpgrille")


def town_day_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by town and date, keeping each column's first non-null value by ``row_id``."""
    columns = ["feux", *COORDINATES, *MEASURES]
    days = read_town_days(spark, data_dir, *columns).where("ville IS NOT NULL")
    return merge_duplicates(
        days, TOWN_DAY_KEY, "row_id", columns, {"count(*) AS n_rows": "1L"}
    )


def longest_dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each town's longest run of dry calendar days per year, and count its fire days.

    Rain, null rainfall or a missing date ends a spell. A spell is assigned to its start year.
    """
    readings = read_town_days(spark, data_dir, "rr", "feux").where("ville IS NOT NULL")
    days = readings.groupBy(*TOWN_DAY_KEY).agg(
        *to_columns("every(rr = 0) AS dry", "any(feux = 1) AS burnt")
    )
    # Gaps and islands: date minus row number is constant only within a run of consecutive dry days.
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(TOWN_KEY)} ORDER BY obs_date)"
    )
    dry_days = days.where("dry").selectExpr(
        "*", f"date_sub(obs_date, {row_number_expr}) AS spell"
    )
    aggregations = {
        "first_day": "min(obs_date)",
        "last_day": "max(obs_date)",
        "n_days": "int(count(*))",
        "fire_days": "int(count_if(burnt))",
    }
    spells = dry_days.groupBy(*TOWN_KEY, "spell").agg(
        F.expr("year(min(obs_date)) AS annee"),
        *to_columns(*(f"{expr} AS {name}" for name, expr in aggregations.items())),
    )
    return get_last_row_per_key(
        spells,
        [*TOWN_KEY, "annee"],
        ["n_days", "-unix_date(first_day)"],
        list(aggregations),
    )


def fire_rate_by_dry_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fire rate by department, dry streak bin and hot-day flag.

    ``lift`` is the ratio of a group's rate to the department's overall rate.
    """
    days = read_town_days(spark, data_dir, "rr", "tx", "feux")
    streaks = with_town_features(days, [DRY_DAYS, HOT_DAYS]).dropna(
        subset=["dry_days", "hot_days"]
    )
    bin_cases = " ".join(
        f"WHEN dry_days >= {min_days} THEN {min_days}"
        for min_days in reversed(DRY_STREAK_BINS)
    )
    grouped = streaks.groupBy(
        *to_columns(
            "dep", f"CASE {bin_cases} END AS dry_band", "hot_days > 0 AS is_hot"
        )
    )
    counts = grouped.agg(
        *to_columns("count(*) AS n_rows", "count_if(feux = 1) AS fire_rows")
    )
    base_rate = (
        "sum(fire_rows) OVER (PARTITION BY dep) / sum(n_rows) OVER (PARTITION BY dep)"
    )
    return counts.selectExpr(
        "*",
        "fire_rows / n_rows AS fire_rate",
        f"try_divide(fire_rows / n_rows, {base_rate}) AS lift",
    )


def counter_histograms(
    spark: SparkSession, data_dir: str, n_bins: int = 50
) -> DataFrame:
    """Compute histograms of the rows-since-fire counter, its square and its logarithm."""
    counts = _counter_values(spark, data_dir)
    return compute_histograms(counts, n_bins).withColumnRenamed("name", "feature_name")


def counter_density(
    spark: SparkSession, data_dir: str, n_points: int = 200
) -> DataFrame:
    """Compute kernel density estimates of the rows-since-fire counter, its square and its log."""
    counts = _counter_values(spark, data_dir)
    return compute_kde_curves(counts, n_points).withColumnRenamed(
        "name", "feature_name"
    )


def _counter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = materialize(value_counts(rows_since_fire(spark, data_dir), "counter"))
    transformed = with_exprs(counts.withColumnRenamed("count", "n"), COUNTER_TRANSFORMS)
    return transformed.unpivot("n", ["counter", *COUNTER_TRANSFORMS], "name", "value")


def countdown_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    recent_days: int = 90,
) -> DataFrame:
    """Incrementally update the countdown ``labels`` table and return the changed rows.

    The first run initializes the table from all but the last ``recent_days`` days. Changes are new
    rows, including late arrivals (``appended``), and existing rows relabelled by a new fire
    (``closed``). The job is idempotent: a rerun returns no changes.
    """
    output = JobOutput(spark, out_dir, "countdown_refresh")
    labels = output.table("labels", ["annee"])
    all_days = read_town_days(spark, data_dir, "feux")
    days = all_days.where("ville IS NOT NULL")
    if not labels.exists():
        (max_epoch_day,) = all_days.selectExpr(
            "coalesce(unix_date(max(obs_date)), 0)"
        ).first()
        history = days.where(
            f"obs_date <= date_from_unix_date({max_epoch_day - recent_days})"
        )
        labels.write(with_fire_calendar(history, "countdown", "annee").drop("feux"))
    changes = refresh_countdowns(labels, days)
    output.report(changed_rows=changes.count())
    return changes


def refresh_countdowns(labels: Table, batch: DataFrame) -> DataFrame:
    """Upsert a batch of town-days into the countdown table, and return inserted or updated rows.

    An existing row is not recomputed if its next fire precedes its town's earliest new date.
    """
    with scratch_space(batch.sparkSession) as persist_result:
        new_rows = materialize(batch.join(labels.read(), "row_id", "left_anti"))
        first_new_dates = new_rows.groupBy(*TOWN_KEY).agg(
            F.expr("min(obs_date) AS first_day")
        )
        existing_rows = skew_aware_join(
            labels.read(), first_new_dates, TOWN_KEY, "inner"
        )
        affected_rows = existing_rows.where(
            "countdown IS NULL OR date_add(obs_date, countdown) >= first_day"
        )
        update_candidates = affected_rows.selectExpr(
            *TOWN_ROW_COLUMNS,
            "int(countdown <=> 0) AS feux",
            "countdown AS before",
            "'closed' change_kind",
        )
        inserts = new_rows.selectExpr("*", "'appended' AS change_kind")
        rows_to_label = materialize(
            update_candidates.unionByName(inserts, allowMissingColumns=True)
        )
        relabelled = with_fire_calendar(rows_to_label, "countdown", "annee")
        changed_rows = relabelled.where(
            "change_kind = 'appended' OR NOT countdown <=> before"
        )
        changes = persist_result(
            changed_rows.selectExpr(
                *TOWN_ROW_COLUMNS, "countdown", "annee", "change_kind"
            )
        )
    upsert(labels, changes.drop("change_kind"), ["row_id"])
    return changes.drop("annee")
