"""Town geocoding: find pending lookups and apply saved geocoder responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from garrigue.columns import COORDINATES, TOWN_KEY, TOWN_ROW_COLUMNS
from garrigue.functions.expressions import all_not_null, to_columns, with_exprs
from garrigue.operators.rows import get_last_row_per_key
from garrigue.operators.skew import skew_aware_join, prepare_lookup_table
from garrigue.session import materialize
from garrigue.sources.fire_exports import export_lines, exported_fires
from garrigue.sources.geocoder import (
    commune_hits,
    feature_position,
    town_supplement,
    with_features,
)
from garrigue.sources.output import JobOutput
from garrigue.sources.tables import get_declared_schema, has_table, read_table

HAS_COORDINATES = all_not_null(COORDINATES)


def deduplicate_town_coords(town_coords: DataFrame) -> DataFrame:
    """Keep one coordinate pair per town name, choosing the lowest latitude, then longitude."""
    return get_last_row_per_key(
        town_coords.where(HAS_COORDINATES),
        ["ville"],
        ["-latitude", "-longitude"],
        COORDINATES,
    )


def find_towns_missing_coords(days: DataFrame) -> DataFrame:
    """Return towns with any null latitude, with their missing and total row counts."""
    count_exprs = to_columns(
        "count_if(latitude IS NULL) AS rows_missing", "count(*) AS n_rows"
    )
    return (
        days.where("ville IS NOT NULL")
        .groupBy(*TOWN_KEY)
        .agg(*count_exprs)
        .where("rows_missing > 0")
    )


def _read_geocoder_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geocoder_replies", spread=True)


def read_geocoded_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one geocoded position per town, or no rows if the response table does not exist."""
    if not has_table(spark, data_dir, "geocoder_replies"):
        return spark.createDataFrame(
            [], get_declared_schema("town_days", [*TOWN_KEY, *COORDINATES])
        )
    return prepare_lookup_table(
        town_supplement(_read_geocoder_responses(spark, data_dir))
    )


def with_geocoded_coords(days: DataFrame, geocoded_coords: DataFrame) -> DataFrame:
    """Override coordinates with geocoded ones where available, and add ``coord_source``."""
    lookup = geocoded_coords.selectExpr(
        *TOWN_KEY, "struct(latitude, longitude) AS _found"
    )
    coord_exprs = {name: f"coalesce(_found.{name}, {name})" for name in COORDINATES}
    source_expr = "if(_found IS NULL, 'own', 'supplement') AS coord_source"
    return with_exprs(skew_aware_join(days, lookup, TOWN_KEY), coord_exprs).selectExpr(
        *days.columns, source_expr
    )


def geocoder_supplement_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten saved geocoder responses into commune matches within the requested department.

    Writes ``supplement`` as CSV partitioned by department, and counts malformed or empty responses.
    """
    output = JobOutput(spark, out_dir, "geocoder_supplement_build")
    responses = _read_geocoder_responses(spark, data_dir)
    hits = materialize(commune_hits(responses))
    output.report(
        hits=output.csv("supplement", ["dep"], ["reply_id"], separator=",").write(hits),
        unusable_replies=with_features(responses)
        .where("nvl(array_size(features), 0) = 0")
        .count(),
    )
    return hits


def geocode_backlog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the town names in the fire register or its new exports that were never looked up.

    Names with a previous failed lookup are excluded. Writes ``backlog`` as CSV.
    """
    register_names = _town_names(read_table(spark, data_dir, "fires"))
    lines = export_lines(read_table(spark, data_dir, "fire_exports"))
    export_names = _town_names(exported_fires(lines))
    names = register_names.selectExpr("*", "false AS fresh").union(
        export_names.selectExpr("*", "true")
    )
    count_exprs = to_columns(
        "count_if(NOT fresh) AS register_rows", "count_if(fresh) AS export_rows"
    )
    attempted_names = read_table(spark, data_dir, "town_coords", ["ville"]).distinct()
    backlog = materialize(
        names.groupBy("ville")
        .agg(*count_exprs)
        .join(attempted_names, "ville", "left_anti")
    )
    output = JobOutput(spark, out_dir, "geocode_backlog")
    output.report(towns=output.csv("backlog", order=["ville"]).write(backlog))
    return backlog


def geocode_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append saved geocoder results for the register's new towns to the ``coordinates`` table.

    The table is initialized from ``town_coords`` (outcome ``kept``), or empty if that is missing. A
    town's first response marks it ``found`` or ``failed``, and later runs skip it. Towns without a
    response are returned as ``pending`` but not written.
    """
    output = JobOutput(spark, out_dir, "geocode_resume")
    coords_table = output.table("coordinates")
    if not coords_table.exists():
        if has_table(spark, data_dir, "town_coords"):
            initial_coords = read_table(spark, data_dir, "town_coords")
        else:
            initial_coords = spark.createDataFrame(
                [], get_declared_schema("town_coords")
            )
        coords_table.write(initial_coords.selectExpr("*", "'kept' AS outcome"))

    responses = with_features(_read_geocoder_responses(spark, data_dir))
    responses = with_exprs(responses, feature_position("get(features, 0)"))
    results = get_last_row_per_key(
        responses, ["ville"], ["-reply_id"], COORDINATES
    ).selectExpr(
        "ville",
        *(f"if({HAS_COORDINATES}, {name}, NULL) AS {name}" for name in COORDINATES),
        f"if({HAS_COORDINATES}, 'found', 'failed') AS outcome",
    )
    towns = _town_names(read_table(spark, data_dir, "fires")).distinct()
    new_towns = towns.join(
        coords_table.read().select("ville").distinct(), "ville", "left_anti"
    )
    new_towns = materialize(
        new_towns.join(results, "ville", "left").fillna({"outcome": "pending"})
    )
    output.report(
        finished_towns=coords_table.append(new_towns.where("outcome != 'pending'"))
    )
    return coords_table.read().unionByName(new_towns.where("outcome = 'pending'"))


def _town_names(fires: DataFrame) -> DataFrame:
    return fires.selectExpr("trim(nom_commune) AS ville").where("ville != ''")


def towns_to_geocode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List towns with missing coordinates. Writes ``towns`` as CSV partitioned by department."""
    days = read_table(spark, data_dir, "town_days", [*TOWN_KEY, "latitude"])
    towns = materialize(find_towns_missing_coords(days))
    output = JobOutput(spark, out_dir, "towns_to_geocode")
    output.report(towns=output.csv("towns", ["dep"], ["ville"]).write(towns))
    return towns


def coordinates_supplement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply geocoded coordinates to town-days; drop and count rows still missing coordinates."""
    days = read_table(spark, data_dir, "town_days", [*TOWN_ROW_COLUMNS, *COORDINATES])
    enriched_days = with_geocoded_coords(days, read_geocoded_coords(spark, data_dir))
    output = JobOutput(spark, out_dir, "coordinates_supplement")
    output.report(dropped_rows=enriched_days.where(f"NOT {HAS_COORDINATES}").count())
    return enriched_days.where(HAS_COORDINATES)
