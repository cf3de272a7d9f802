"""Data quality profiles of the raw tables: missing, malformed, duplicate and outlier values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garrigue.columns import MEASURES
from garrigue.functions.expressions import to_columns, to_sql_literals
from garrigue.functions.text import (
    is_plain_decimal,
    parse_decimal,
    extract_commune_code,
)
from garrigue.operators.statistics import (
    count_nulls,
    count_values,
    describe_numbers,
    describe_text,
    fill_missing_names,
)
from garrigue.plans.weather import STATION_DAY, read_raw_readings, valid_readings
from garrigue.session import materialize
from garrigue.sources.tables import SCHEMAS, read_table

# The rank error of an approximate quartile is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 1000


def build_weather_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts for each weather archive column that has nulls, plus a total (``*``)."""
    return count_nulls(read_table(spark, data_dir, "station_days"))


def validate_weather_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank, valid and malformed cells per department and measure, with an example."""
    raw_readings = read_raw_readings(spark, data_dir)
    cells = raw_readings.selectExpr(
        "dep", f"posexplode(array({', '.join(MEASURES)})) AS (measure_no, cell)"
    )
    # Normalize well-formed cells to one placeholder per format to reduce grouping cardinality.
    normalized_expr = f"""CASE
        WHEN {is_plain_decimal("cell")} THEN if(contains(cell, ','), '0,0', '0')
        WHEN trim(cell) = '' THEN ''
        ELSE cell
    END AS cell"""
    cell_counts = cells.groupBy(
        *to_columns("dep", "measure_no", normalized_expr)
    ).count()
    is_malformed = "cell NOT IN ('0,0', '0', '')"
    conditions = {
        "n_null": "cell IS NULL",
        "n_blank": "cell = ''",
        "n_valid": "cell IN ('0,0', '0')",
        "n_malformed": is_malformed,
        "n_comma": "cell = '0,0'",
    }
    measure_expr = f"array({to_sql_literals(MEASURES)})[measure_no] AS measure_name"
    count_exprs = (
        f"sum(if({condition}, count, 0)) AS {name}"
        for name, condition in conditions.items()
    )
    example_expr = f"min(if({is_malformed}, cell, NULL)) AS bad_example"
    return cell_counts.groupBy(*to_columns("dep", measure_expr)).agg(
        *to_columns(*count_exprs, example_expr)
    )


def profile_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts, mean, standard deviation, min, max and quartiles for each measure."""
    raw_counts = count_values(read_raw_readings(spark, data_dir), MEASURES)
    grouped = raw_counts.groupBy(
        *to_columns("name", f"{parse_decimal('value')} AS value")
    )
    summary = describe_numbers(materialize(grouped.agg(F.expr("sum(n) AS n"))))
    return fill_missing_names(summary, MEASURES).selectExpr(
        "name AS measure_name",
        "coalesce(n_values, 0) AS n_values",
        "coalesce(n_distinct, 0) AS n_distinct",
        "mean_value",
        "sqrt(try_divide(squares, n_values - 1)) AS std_value",
        *("min_value", "q25", "q50", "q75", "max_value"),
    )


def weather_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rain, temperature, wind and humidity quartiles per department and calendar month."""
    measures = ("rr", "tx", "ffm", "um")
    readings = valid_readings(read_raw_readings(spark, data_dir, measures))
    quantile_structs = ", ".join(
        f"struct('{name}' AS measure_name, count({name}) AS n_values,"
        f" approx_percentile({name}, array(0.25, 0.5, 0.75), {_QUANTILE_ACCURACY}) AS q)"
        for name in measures
    )
    grouped = readings.groupBy(*to_columns("dep", "month(obs_date) AS mois"))
    wide_df = grouped.agg(F.expr(f"array({quantile_structs}) AS measures"))
    long_df = wide_df.selectExpr("dep", "mois", "inline(measures)").where(
        "n_values > 0"
    )
    return long_df.selectExpr(
        "* EXCEPT (q)", "q[0] AS q25", "q[1] AS q50", "q[2] AS q75"
    )


def compute_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations, communes and duplicated station-days per department and year."""
    readings = valid_readings(read_raw_readings(spark, data_dir, ()))
    daily_counts = readings.groupBy("dep", *STATION_DAY).count()
    station_stats = daily_counts.groupBy(
        *to_columns("dep", "year(obs_date) AS annee", "poste")
    ).agg(
        *to_columns(
            "sum(count) AS n_readings",
            "count(*) AS n_days",
            "count_if(count > 1) AS n_repeated",
            "min(obs_date) AS first_day",
            "max(obs_date) AS last_day",
        )
    )
    return station_stats.groupBy("dep", "annee").agg(
        *to_columns(
            "sum(n_readings) AS n_readings",
            "count(*) AS n_stations",
            f"count(DISTINCT {extract_commune_code('poste')}) AS n_communes",
            "sum(n_days) AS n_station_days",
            "sum(n_repeated) AS n_repeated",
            "min(first_day) AS first_day",
            "max(last_day) AS last_day",
        )
    )


def find_station_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in each station's time series, where rolling averages span too many days."""
    days = (
        valid_readings(read_raw_readings(spark, data_dir, ()))
        .select(*STATION_DAY)
        .distinct()
    )
    # After deduplication, each station's window partition has at most one row per calendar day.
    next_day_expr = (
        "lead(obs_date) OVER (PARTITION BY poste ORDER BY obs_date) AS next_day"
    )
    gaps = days.selectExpr("*", next_day_expr).selectExpr(
        "poste",
        "date_add(obs_date, 1) AS first_missing",
        "date_sub(next_day, 1) AS last_missing",
        "datediff(next_day, obs_date) - 1 AS n_days",
    )
    return gaps.where("n_days > 0")


def profile_fire_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the register's string columns: populated, missing and distinct counts, and mode."""
    string_columns = [
        name for name, data_type in SCHEMAS["fires"].items() if data_type == "string"
    ]
    summary = describe_text(
        count_values(
            read_table(spark, data_dir, "fires", string_columns), string_columns
        )
    )
    return (
        fill_missing_names(summary, string_columns)
        .withColumnRenamed("name", "column_name")
        .fillna(0)
    )
