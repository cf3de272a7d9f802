"""Streaming jobs that maintain fire counts, intervals and weather matches from incoming alerts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garrigue.columns import CORE_MEASURES
from garrigue.functions.dates import alert_time
from garrigue.functions.expressions import all_not_null, to_columns, with_exprs
from garrigue.functions.text import (
    normalize_department_code,
    extract_commune_code,
    to_weather_department,
)
from garrigue.operators.skew import skew_aware_join
from garrigue.operators.upsert import upsert
from garrigue.plans.weather import valid_readings
from garrigue.session import materialize
from garrigue.sources.output import JobOutput, Table
from garrigue.streaming.runner import (
    TriggerConfig,
    build_bucket_expr,
    read_stream,
    run_stream,
)

_MONTH_KEY = ("departement", "annee", "mois")
_COMMUNE_DAY_KEY = ("code_insee", "obs_date")
_YEAR_MONTH = "100 * year(obs_date) + month(obs_date) AS year_month"


def _read_alerts(
    spark: SparkSession, data_dir: str, trigger: TriggerConfig, *columns: str
) -> DataFrame:
    """Read the fires table as a stream, adding the alert date as ``obs_date``."""
    fires = read_stream(
        spark, data_dir, "fires", trigger, ["numero", "date_alerte", *columns]
    )
    return with_exprs(fires, {"obs_date": f"date({alert_time('date_alerte')})"})


def _get_history_table(
    output: JobOutput, name: str, partition_column: str = "year_month"
) -> Table:
    return output.table(name, [partition_column], order=["obs_date"])


def _read_overlapping_history(history_table: Table, df: DataFrame) -> DataFrame:
    """Read the stored rows within the partitions and date range of ``df``."""
    min_date, max_date = df.selectExpr("min(obs_date)", "max(obs_date)").first()
    return history_table.read(history_table.partitions_of(df)).where(
        F.col("obs_date").between(min_date, max_date)
    )


@contextmanager
def _deduplicate_across_batches(
    fires: DataFrame, seen: Table, batch_id: int
) -> Iterator[DataFrame]:
    """Yield the fires not present in earlier batches, then append them to ``seen``.

    Duplicates share the same date, so the lookup is limited to the batch's date range. Because
    ``seen`` is written last, replaying a failed batch yields the same new fires.
    """
    new_fires_df = fires.distinct()
    if seen.exists():
        new_fires_df = new_fires_df.join(
            _read_overlapping_history(seen, fires), "numero", "left_anti"
        )
    new_fires_df = materialize(new_fires_df)
    yield new_fires_df
    seen.append(new_fires_df, batch_id)


def stream_monthly_fire_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain deduplicated fire counts and burnt area per department and month.

    Updates ``counts``. Fires without a parseable alert time or a department go to ``quarantine``.
    """
    output = JobOutput(spark, out_dir, "stream_monthly_fire_counts")
    counts_table = output.table("counts", ["annee"])
    seen_fires_table = _get_history_table(output, "seen_fires")
    quarantine_table = output.table("quarantine")
    is_valid = all_not_null(["departement", "obs_date"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        reason_expr = "if(departement IS NULL, 'no_department', 'no_time') AS reason"
        rejected_df = batch_df.where(f"NOT {is_valid}").selectExpr(
            "* EXCEPT (obs_date)", reason_expr
        )
        quarantine_table.append(rejected_df, batch_id)
        valid_df = batch_df.where(is_valid).selectExpr(
            "* EXCEPT (date_alerte)", _YEAR_MONTH
        )
        with _deduplicate_across_batches(valid_df, seen_fires_table, batch_id) as fires:
            increments_df = fires.selectExpr(
                f"{normalize_department_code('departement')} AS departement",
                "year(obs_date) AS annee",
                "month(obs_date) AS mois",
                "1L AS n_fires",
                "coalesce(surface_m2, 0) AS burnt_m2",
                "surface_m2 AS largest_m2",
            )
            upsert(
                counts_table,
                _aggregate_monthly_totals(increments_df),
                _MONTH_KEY,
                _aggregate_monthly_totals,
                batch_id,
            )

    stream_df = _read_alerts(spark, data_dir, trigger, "departement", "surface_m2")
    return run_stream(stream_df, process_batch, counts_table, output, trigger)


def _aggregate_monthly_totals(parts: DataFrame) -> DataFrame:
    agg_exprs = (
        "sum(n_fires) AS n_fires",
        "sum(burnt_m2) AS burnt_m2",
        "max(largest_m2) AS largest_m2",
    )
    return parts.groupBy(*_MONTH_KEY).agg(*to_columns(*agg_exprs))


def stream_fire_intervals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
    n_buckets: int = 32,
) -> DataFrame:
    """Maintain the intervals between fire dates per commune; late alerts split existing intervals.

    Updates ``intervals``, hash-partitioned by commune into ``n_buckets``. Each batch reads and
    rewrites only the affected buckets.
    """
    output = JobOutput(spark, out_dir, "stream_fire_intervals")
    intervals_table = output.table("intervals", ["bucket"])
    seen_fires_table = _get_history_table(output, "seen_fires", "bucket")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with _deduplicate_across_batches(batch_df, seen_fires_table, batch_id) as fires:
            days = fires.selectExpr(*_COMMUNE_DAY_KEY, "bucket", "1L AS n_fires")
            upsert(
                intervals_table,
                _link_successive_days(days),
                _COMMUNE_DAY_KEY,
                _link_successive_days,
                batch_id,
            )

    alerts_df = (
        _read_alerts(spark, data_dir, trigger, "code_insee")
        .drop("date_alerte")
        .dropna()
    )
    stream_df = alerts_df.selectExpr(
        "*", build_bucket_expr("code_insee", n_buckets, output)
    )
    return run_stream(
        stream_df, process_batch, intervals_table, output, trigger
    ).selectExpr(
        "code_insee",
        "obs_date AS fire_date",
        "n_fires",
        "next_date AS next_fire_date",
        "datediff(next_date, obs_date) AS wait_days",
    )


def _link_successive_days(days: DataFrame) -> DataFrame:
    daily_counts_df = days.groupBy(*_COMMUNE_DAY_KEY, "bucket").agg(
        F.expr("sum(n_fires) AS n_fires")
    )
    # After aggregation, each commune has at most one row per calendar day.
    next_date_expr = (
        "lead(obs_date) OVER (PARTITION BY code_insee ORDER BY obs_date) AS next_date"
    )
    return daily_counts_df.selectExpr("*", next_date_expr)


def stream_fire_weather_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Join the fire alert and weather reading streams on commune and date.

    Either side can arrive arbitrarily late. Each match is appended to ``matches`` once, when both
    rows have arrived. History is partitioned by month, and a batch reads only the affected months.
    """
    output = JobOutput(spark, out_dir, "stream_fire_weather_join")
    seen_fires_table = _get_history_table(output, "seen_fires")
    seen_readings_table = _get_history_table(output, "seen_readings")
    matches_table = output.table("matches")

    alerts_df = (
        _read_alerts(spark, data_dir, trigger, "code_insee")
        .drop("date_alerte")
        .dropna()
    )
    commune_code_expr = (
        f"concat({to_weather_department('left(code_insee, 2)')}, substr(code_insee, 3))"
    )
    alerts_df = with_exprs(alerts_df, {"code_insee": commune_code_expr}).selectExpr(
        "*", _YEAR_MONTH
    )
    raw_columns = ["row_id", "poste", "date_txt", *CORE_MEASURES]
    weather_df = valid_readings(
        read_stream(spark, data_dir, "station_days", trigger, raw_columns)
    )
    keyed_weather_df = weather_df.selectExpr(
        "*", f"{extract_commune_code('poste')} AS code_insee", _YEAR_MONTH
    )

    def join_readings_to_fires(readings_df: DataFrame, fires: DataFrame) -> DataFrame:
        joined_df = skew_aware_join(
            readings_df, fires.drop("year_month"), _COMMUNE_DAY_KEY, "inner"
        )
        return joined_df.selectExpr("numero", *weather_df.columns)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        readings_df = batch_df.where("numero IS NULL").selectExpr(
            *keyed_weather_df.columns
        )
        seen_readings_table.append(readings_df, batch_id)
        new_alerts_df = batch_df.where("numero IS NOT NULL").selectExpr(
            *alerts_df.columns
        )
        with _deduplicate_across_batches(
            new_alerts_df, seen_fires_table, batch_id
        ) as fires:
            matches_df = join_readings_to_fires(
                _read_overlapping_history(seen_readings_table, fires), fires
            )
            if seen_fires_table.exists():
                matches_df = matches_df.union(
                    join_readings_to_fires(
                        readings_df,
                        _read_overlapping_history(seen_fires_table, readings_df),
                    )
                )
            matches_table.append(matches_df, batch_id)

    stream_df = alerts_df.unionByName(keyed_weather_df, allowMissingColumns=True)
    return run_stream(stream_df, process_batch, matches_table, output, trigger)
