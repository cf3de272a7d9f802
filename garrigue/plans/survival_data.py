"""Build survival records and features from town days, and compute non-parametric statistics."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garrigue.columns import (
    MOVING_AVERAGE_WINDOWS,
    AVERAGED_MEASURES,
    MOVING_AVERAGE_COLUMNS,
    COORDINATES,
    TOWN_ROW_COLUMNS,
)
from garrigue.operators.fire_calendar import (
    FIRE_TOTAL_COLUMNS,
    SURVIVAL_TARGETS,
    with_fire_calendar,
)
from garrigue.operators.series import centred_means
from garrigue.plans.features import (
    ROWS_SINCE_FIRE,
    drought_features,
    read_town_days,
    with_town_features,
)
from garrigue.sources.output import JobOutput
from garrigue.sources.tables import fingerprint, read_table
from garrigue.survival.baseline import evaluate_curve_at_horizons, compute_hazard_curve
from garrigue.survival.concordance import concordance
from garrigue.survival.scaling import fit_scales
from garrigue.survival.splits import training_cutoff, with_test_flag

WEATHER_FEATURES = ("rr", "um", "etpmon", "tn", "tx")
DROUGHT_FEATURES = ("dry_days", "hot_days", "etp_7")

# Centred moving averages, fire totals and the counter all leak future information.
ALL_FEATURES = (
    *WEATHER_FEATURES,
    *MOVING_AVERAGE_COLUMNS,
    *FIRE_TOTAL_COLUMNS,
    *DROUGHT_FEATURES,
    "counter",
    "counter_log",
)
FORECAST_FEATURES = (*WEATHER_FEATURES, *DROUGHT_FEATURES, "mois")


def read_days_with_town(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read town days with the given columns, dropping rows with a null town."""
    return read_town_days(spark, data_dir, *columns).where("ville IS NOT NULL")


def read_survival_records(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Add ``has_event``, ``duration`` and ``observed_days`` to ``read_days_with_town`` rows."""
    town_days = read_days_with_town(spark, data_dir, "feux", *columns)
    return with_fire_calendar(town_days, *SURVIVAL_TARGETS).drop("feux")


def build_feature_table(town_days: DataFrame) -> DataFrame:
    """Return coordinates, survival targets and the ``ALL_FEATURES`` derivable from the input."""
    averaged_measures = [
        name for name in AVERAGED_MEASURES if name in town_days.columns
    ]
    drought_specs = [
        feature
        for name, feature in drought_features().items()
        if name in town_days.columns
    ]
    days_with_town = town_days.where("ville IS NOT NULL")
    records = with_town_features(
        days_with_town,
        [
            centred_means(averaged_measures, MOVING_AVERAGE_WINDOWS),
            *drought_specs,
            ROWS_SINCE_FIRE,
        ],
    )
    records = with_fire_calendar(
        records, *SURVIVAL_TARGETS, *FIRE_TOTAL_COLUMNS, source=days_with_town
    )
    return records.selectExpr(
        *TOWN_ROW_COLUMNS,
        *COORDINATES,
        *SURVIVAL_TARGETS,
        *get_available_features(records),
    )


def get_available_features(records: DataFrame) -> list[str]:
    return [name for name in ALL_FEATURES if name in records.columns]


def remove_target_leakage(records: DataFrame) -> DataFrame:
    """Drop features that leak future data, and give censored rows their observed duration."""
    leaky_features = set(ALL_FEATURES) - set(FORECAST_FEATURES)
    return records.drop(*leaky_features).withColumn("duration", F.col("observed_days"))


def read_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[DataFrame, str]:
    """Return the stored feature table, rebuilt if stale, and the ``town_days`` fingerprint."""
    input_fingerprint = fingerprint(spark, data_dir, "town_days")
    table = JobOutput(spark, out_dir, "survival_feature_table").table("features")
    if not table.has_stamp(input_fingerprint):
        required_columns = [*TOWN_ROW_COLUMNS, *COORDINATES, "feux"]
        optional_columns = [*WEATHER_FEATURES, "ffm", "etpgrille"]
        town_days = read_table(
            spark, data_dir, "town_days", required_columns, optional_columns
        )
        table.write(build_feature_table(town_days), input_fingerprint)
    return table.read(), input_fingerprint


def survival_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert town days to survival records with an event indicator and days to the next fire.

    Censored rows (no subsequent fire) have ``duration`` 0, while ``observed_days`` counts the days
    to the end of the town's time series.
    """
    return read_survival_records(spark, data_dir)


def survival_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assemble the 22 model features and the survival target for every town day.

    Writes the ``features`` table, which is reused by model jobs with the same ``out_dir``.
    """
    records, _ = read_feature_table(spark, data_dir, out_dir)
    return records.drop(*COORDINATES, "observed_days")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a reproducible random 30% of the town days as test rows."""
    return with_test_flag(read_days_with_town(spark, data_dir))


def features_impute_scale(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute and standardise the weather features using statistics from the earliest 70% of rows.

    Saves the medians, means and standard deviations to the ``scales`` document.
    """
    town_days = read_days_with_town(spark, data_dir, *WEATHER_FEATURES)
    cutoff = training_cutoff(town_days)
    records = town_days.withColumn("is_train", F.col("obs_date") <= F.lit(cutoff))
    scales = fit_scales(records.where("is_train"), WEATHER_FEATURES)
    scales_document = JobOutput(spark, out_dir, "features_impute_scale").document(
        "scales"
    )
    scales_document.save(
        {"cutoff": cutoff, "scales": [asdict(scale) for scale in scales]}
    )
    scaled_exprs = (f"{scale.scaled()} AS {scale.name}_scaled" for scale in scales)
    return records.selectExpr("row_id", "is_train", *scaled_exprs)


def estimate_baseline_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative hazard and survival curve for the time to the next fire."""
    return compute_hazard_curve(read_survival_records(spark, data_dir), "duration")


def estimate_baseline_survival_horizons(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Estimate each department's baseline fire probability within 7, 30, 60, 90 and 180 days.

    Rows with no subsequent fire are right-censored at the end of their town's time series.
    """
    curve = compute_hazard_curve(
        read_survival_records(spark, data_dir), "observed_days", ["dep"]
    )
    return evaluate_curve_at_horizons(curve, "observed_days", ["dep"])


def compute_concordance_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact time-to-fire C-index for each of temperature, wind and evapotranspiration."""
    score_columns = ("tx", "ffm", "etpmon")
    records = read_survival_records(spark, data_dir, *score_columns)
    return concordance(
        records, dict(zip(score_columns, score_columns))
    ).withColumnRenamed("name", "score_name")
