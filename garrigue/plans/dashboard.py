"""Fire counts by time, cause and department, for the exploratory charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garrigue.columns import CORSICA_DEPARTMENTS
from garrigue.functions.dates import month_name
from garrigue.functions.expressions import (
    to_columns,
    literal,
    to_sql_literals,
    with_exprs,
)
from garrigue.functions.text import normalize_department_code
from garrigue.operators.rows import ranked_counts, top_counts
from garrigue.operators.statistics import count_values
from garrigue.plans.register import clean_fires, read_fire_history
from garrigue.session import materialize
from garrigue.sources.output import JobOutput, log
from garrigue.sources.tables import read_table

# Maps each chart to its grouping expression.
CHART_DIMENSIONS = {
    "year": "left(string(alert_time), 4)",
    "month": "left(string(alert_time), 7)",
    "cause": "nature",
    "department": "departement",
}

# An HLL sketch of this size stays sparse for up to 196,608 hashed codes, far more than there are
# communes. In sparse mode it uses four bytes per code, and its estimate is independent of row order.
_SKETCH_BITS = 21


def _read_named_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_fires(read_table(spark, data_dir, "fires"))


def fire_dashboard_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count historical fires by year, month, cause and department in a single pass.

    Writes one table per chart, overwriting the previous version.
    """
    buckets = count_values(
        with_exprs(read_fire_history(spark, data_dir), CHART_DIMENSIONS),
        list(CHART_DIMENSIONS),
    )
    counts = buckets.where("value IS NOT NULL").toDF("chart", "bucket", "n_fires")
    # Small enough to broadcast: one row per chart.
    totals = F.broadcast(counts.groupBy("chart").agg(F.expr("sum(n_fires) AS total")))
    share_expr = "n_fires / total AS fire_share"
    shares = materialize(
        counts.join(totals, "chart").selectExpr(*counts.columns, share_expr)
    )
    output = JobOutput(spark, out_dir, "fire_dashboard_refresh")
    row_counts = {
        chart: output.table(chart).write(shares.where(f"chart = '{chart}'"))
        for chart in CHART_DIMENSIONS
    }
    if not any(row_counts.values()):
        log.warning("The fire history is empty, and so are all charts.")
    output.report(buckets=row_counts)
    return shares


def fire_cause_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank fires by their recorded cause, with each cause's percentage."""
    causes = ranked_counts(_read_named_fires(spark, data_dir), "nature")
    return causes.selectExpr(
        "nature", "count AS n_fires", "100D * count / total AS pct", "rank_no"
    )


def fires_month_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fires by month for each year with fires, zero-filling months so years are comparable."""
    fires = _read_named_fires(spark, data_dir).where("alert_time IS NOT NULL")
    counts = fires.groupBy(
        *to_columns("year(alert_time) AS annee", "month(alert_time) AS mois")
    ).count()
    monthly_sums = ", ".join(
        f"sum(if(mois = {month}, count, 0))" for month in range(1, 13)
    )
    yearly_counts = counts.groupBy("annee").agg(
        *to_columns(f"array({monthly_sums}) AS months", "sum(count) AS total")
    )
    return yearly_counts.selectExpr(
        "*", "posexplode(months) AS (at, n_fires)"
    ).selectExpr(
        "annee",
        "at + 1 AS mois",
        f"{month_name('at + 1')} AS month_name",
        "n_fires",
        "total AS year_total",
    )


def top_departments_share(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Rank the top departments by fire count, with their share of the overall and top-N totals."""
    return top_counts(
        _read_named_fires(spark, data_dir), "departement", limit
    ).selectExpr(
        "departement",
        "rank_no",
        "count AS n_fires",
        "count / total AS share_total",
        "count / top_total AS share_top",
    )


def top_departments_island_merged(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Rank the top areas by fire count, treating Corsica's two departments as one."""
    corsica_code = literal("/".join(CORSICA_DEPARTMENTS))
    area_expr = f"if(departement IN ({to_sql_literals(CORSICA_DEPARTMENTS)}), {corsica_code}, departement)"
    areas = _read_named_fires(spark, data_dir).selectExpr(f"{area_expr} AS area_code")
    top_areas = top_counts(areas, "area_code", limit)
    return top_areas.selectExpr(
        "area_code",
        "rank_no",
        "count AS n_fires",
        "format_number(count, 0) AS count_label",
    )


def burnt_towns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct communes with fires by department and year, with subtotals and a total.

    HLL sketches are built once from the register, then merged for the coarser grains.
    """
    fires = read_table(spark, data_dir, "fires", ["departement", "annee", "code_insee"])
    valid_fires = fires.dropna(subset=["departement", "code_insee"])
    grouped = valid_fires.groupBy(
        *to_columns(
            f"{normalize_department_code('departement')} AS departement", "annee"
        )
    )
    # Hash first: HLL sketches ignore empty strings, which count as a distinct code here.
    sketch_expr = f"hll_sketch_agg(xxhash64(code_insee), {_SKETCH_BITS}) AS sketch"
    cube = grouped.agg(*to_columns("count(*) AS n", sketch_expr)).cube(
        "departement", "annee"
    )
    estimates = cube.agg(
        *to_columns(
            "array('department_year', 'department', 'year', 'all')[int(grouping_id())] AS grain",
            "sum(n) AS n_rows",
            "hll_sketch_estimate(hll_union_agg(sketch)) AS n_communes",
        )
    )
    return estimates.selectExpr("grain", "* EXCEPT (grain)")
