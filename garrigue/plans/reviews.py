"""Annual reports: fire seasons by department, and weather versus climate normals by station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from garrigue.functions.expressions import to_columns
from garrigue.functions.text import normalize_department_code
from garrigue.plans.weather import STATION_DAY, read_raw_readings, valid_readings
from garrigue.sources.tables import read_table

M2_PER_HECTARE = 10_000
# Burnt area thresholds: a fire is small below the first and large above the second.
SMALL_FIRE_M2 = M2_PER_HECTARE
LARGE_FIRE_M2 = 10 * M2_PER_HECTARE


def build_fire_campaign_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate burnt area, small, large and largest fires, and human causes by department and year.

    Fires are deduplicated first. Any recorded cause other than ``Naturelle`` counts as human.
    """
    columns = ["numero", "departement", "annee", "nom_commune", "surface_m2", "nature"]
    fires = (
        read_table(spark, data_dir, "fires", columns)
        .dropna(subset="departement")
        .distinct()
    )

    def sum_hectares(condition: str) -> str:
        return f"coalesce(sum(if({condition}, double(surface_m2), NULL)), 0) / {M2_PER_HECTARE}"

    is_small = f"surface_m2 < {SMALL_FIRE_M2}"
    is_large = f"surface_m2 > {LARGE_FIRE_M2}"
    size_sort_key = "if(surface_m2 IS NULL, NULL, struct(surface_m2, ~numero))"
    annual_stats = fires.groupBy(
        *to_columns(
            f"{normalize_department_code('departement')} AS departement", "annee"
        )
    ).agg(
        *to_columns(
            "count(*) AS n_fires",
            f"{sum_hectares('true')} AS burnt_ha",
            f"count_if({is_small}) AS n_small",
            f"{sum_hectares(is_small)} AS small_ha",
            f"count_if({is_large}) AS n_large",
            f"{sum_hectares(is_large)} AS large_ha",
            f"max_by(struct(numero, nom_commune, surface_m2), {size_sort_key}) AS largest",
            "avg(int(lower(nullif(trim(nature), '')) != 'naturelle')) AS human_share",
        )
    )
    return annual_stats.selectExpr(
        "* EXCEPT (largest, human_share)",
        "largest.numero AS largest_numero",
        "largest.nom_commune AS largest_town",
        f"largest.surface_m2 / {M2_PER_HECTARE} AS largest_ha",
        "try_divide(largest_ha, burnt_ha) AS largest_share",
        "human_share",
    )


def compare_weather_to_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's annual rainfall and mean maximum temperature with its normals.

    The daily normal is the station's mean for that calendar month across all years. Null values are
    excluded from both actuals and normals. Duplicate station days keep the last reading to arrive.
    """
    measures = ("rr", "tx")
    readings = valid_readings(read_raw_readings(spark, data_dir, measures))
    latest_exprs = (f"max_by({name}, row_id) AS {name}" for name in measures)
    daily_readings = readings.groupBy(*STATION_DAY).agg(*to_columns(*latest_exprs))
    month_keys = "poste", "year(obs_date) AS annee", "month(obs_date) AS mois"
    total_exprs = (
        f"{agg_func}({name}) AS {name}_{agg_func}"
        for name in measures
        for agg_func in ("sum", "count")
    )
    monthly_totals = daily_readings.groupBy(*to_columns(*month_keys)).agg(
        *to_columns(*total_exprs)
    )

    def build_monthly_normal_expr(name: str) -> str:
        # The window input is already aggregated to one row per station, year and month.
        window_spec = "OVER (PARTITION BY poste, mois)"
        daily_normal = (
            f"sum({name}_sum) {window_spec} / sum({name}_count) {window_spec}"
        )
        return f"if({name}_count > 0, {name}_count * {daily_normal}, NULL) AS {name}_normal"

    normal_exprs = map(build_monthly_normal_expr, measures)
    return (
        monthly_totals.selectExpr("*", *normal_exprs)
        .groupBy("poste", "annee")
        .agg(
            *to_columns(
                "int(sum(rr_count)) AS rr_days",
                "sum(rr_sum) AS rain_mm",
                "sum(rr_normal) AS normal_mm",
                "try_divide(100 * sum(rr_sum), sum(rr_normal)) AS pct_of_normal",
                "int(sum(tx_count)) AS tx_days",
                "try_divide(sum(tx_sum), sum(tx_count)) AS mean_tx",
                "try_divide(sum(tx_normal), sum(tx_count)) AS normal_tx",
            )
        )
    )
