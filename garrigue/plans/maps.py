"""Map datasets: fire locations, hot spots, firefighting sites and department boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garrigue.columns import COORDINATES
from garrigue.functions.expressions import to_columns, with_exprs
from garrigue.functions.sphere import great_circle_km
from garrigue.functions.text import label_by_keyword, parse_decimal, map_with_default
from garrigue.operators.density import NOISE_CLUSTER, with_clusters, with_neighbourhood
from garrigue.operators.polygons import covering_polygons
from garrigue.operators.rows import repeat_rows, value_counts
from garrigue.operators.skew import skew_aware_join
from garrigue.operators.tiles import GREAT_CIRCLE, find_nearest_places
from garrigue.plans.geocoding import HAS_COORDINATES
from garrigue.plans.register import clean_fires, read_fire_history
from garrigue.session import materialize, scratch_space
from garrigue.sources.outlines import parse_department_boundaries
from garrigue.sources.output import JobOutput
from garrigue.sources.tables import read_table

HOT_SPOT_RADIUS_KM = 5.0
HOT_SPOT_FIRES = 20

# Keywords that identify a site's category, in order of precedence, and each category's map symbol.
SITE_CATEGORIES = {
    "centre": "Centre d'incendie et de secours",
    "base": "Base forestière",
    "sslia": "SSLIA (aérodromes)",
    "citerne": "Citerne",
    "borne": "Borne incendie",
}
OTHER_CATEGORY = "Autre"
SITE_SYMBOLS = {
    "Centre d'incendie et de secours": "🚒",
    "Base forestière": "🌲",
    "SSLIA (aérodromes)": "✈️",
    "Citerne": "💦",
}
OTHER_SYMBOL = "❓"

_LOCATION_KEY = ("ville", *COORDINATES)


def count_fires_by_location(fires: DataFrame, town_coords: DataFrame) -> DataFrame:
    """Count fires per town name and position. Duplicate coordinate rows multiply the count."""
    counts = value_counts(fires, "nom_commune").withColumnRenamed(
        "nom_commune", "ville"
    )
    joined = skew_aware_join(
        town_coords.where(HAS_COORDINATES), counts, ["ville"], "inner"
    )
    return joined.groupBy(*_LOCATION_KEY).agg(F.expr("sum(count) AS n_fires"))


def classify_sites(sites: DataFrame) -> DataFrame:
    """Parse the coordinates (null if malformed), and add ``categorie`` and ``symbol``."""
    coord_exprs = {name: parse_decimal(name) for name in COORDINATES}
    category_expr = {
        "categorie": label_by_keyword("nom", SITE_CATEGORIES, OTHER_CATEGORY)
    }
    symbol_expr = {"symbol": map_with_default("categorie", SITE_SYMBOLS, OTHER_SYMBOL)}
    return with_exprs(with_exprs(sites, coord_exprs | category_expr), symbol_expr)


def _read_fire_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    fires = read_table(spark, data_dir, "fires", ["nom_commune"])
    return count_fires_by_location(fires, read_table(spark, data_dir, "town_coords"))


def fire_points_expanded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fires per geocoded town, and explode the counts into one map point per fire."""
    points = repeat_rows(_read_fire_locations(spark, data_dir), "n_fires", "copy_no")
    return points.selectExpr(*_LOCATION_KEY, "copy_no", "n_fires")


def fire_neighbourhood_density(
    spark: SparkSession, data_dir: str, radius_km: float = HOT_SPOT_RADIUS_KM
) -> DataFrame:
    """Count the fire locations, and their fires, within ``radius_km`` of each fire location."""
    points = materialize(_read_fire_locations(spark, data_dir))
    return with_neighbourhood(points, "n_fires", radius_km).selectExpr(
        *_LOCATION_KEY,
        "n_fires",
        "n_neighbours",
        "weight_nearby AS fires_nearby",
        "nearest_km",
    )


def fire_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    radius_km: float = HOT_SPOT_RADIUS_KM,
    min_fires: int = HOT_SPOT_FIRES,
) -> DataFrame:
    """Find hot spots: connected locations with at least ``min_fires`` fires within ``radius_km``.

    Labels each location ``core``, ``border`` or ``noise``. Writes non-noise rows to ``hot_spots``.
    """
    clustered = _cluster_fire_locations(spark, data_dir, radius_km, min_fires)
    output = JobOutput(spark, out_dir, "fire_clusters")
    output.report(
        points=output.table("hot_spots").write(
            clustered.where(f"cluster_no != {NOISE_CLUSTER}")
        )
    )
    return clustered


def fire_cluster_summary(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = HOT_SPOT_RADIUS_KM,
    min_fires: int = HOT_SPOT_FIRES,
) -> DataFrame:
    """Summarize each hot spot: size, fire-weighted centroid, radius and town with the most fires."""
    points = _cluster_fire_locations(spark, data_dir, radius_km, min_fires)
    points = points.where(f"cluster_no != {NOISE_CLUSTER}")
    clusters = points.groupBy("cluster_no").agg(
        *to_columns(
            "count(*) AS n_points",
            "count_if(point_role = 'core') AS n_core",
            "sum(n_fires) AS n_fires",
            *(
                f"sum({name} * n_fires) / sum(n_fires) AS centre_{name}"
                for name in COORDINATES
            ),
            "min_by(ville, struct(-n_fires, ville)) AS top_ville",
        )
    )
    members = skew_aware_join(
        points.select("cluster_no", *COORDINATES), clusters, ["cluster_no"]
    )
    distance_expr = great_circle_km("centre_latitude", "centre_longitude", *COORDINATES)
    radius_expr = F.expr(f"round(max({distance_expr}), 3) AS radius_km")
    summary = members.groupBy(clusters.columns).agg(radius_expr)
    return summary.selectExpr("* EXCEPT (top_ville)", "top_ville")


def _cluster_fire_locations(
    spark: SparkSession, data_dir: str, radius_km: float, min_fires: int
) -> DataFrame:
    with scratch_space(spark) as persist_result:
        points = materialize(_read_fire_locations(spark, data_dir))
        return persist_result(
            with_clusters(points, "n_fires", radius_km, min_fires, _LOCATION_KEY)
        )


def rescue_sites_classify(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add a category and map symbol to each site; drop and count sites without coordinates."""
    sites = classify_sites(read_table(spark, data_dir, "rescue_sites"))
    output = JobOutput(spark, out_dir, "rescue_sites_classify")
    output.report(dropped_rows=sites.where(f"NOT {HAS_COORDINATES}").count())
    return sites.where(HAS_COORDINATES)


def find_nearest_rescue_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fire location's nearest firefighting site per category, with no distance limit."""
    sites = classify_sites(read_table(spark, data_dir, "rescue_sites"))
    sites = (
        sites.where("abs(latitude) <= 90 AND abs(longitude) <= 180")
        .drop("symbol")
        .distinct()
    )
    categories = F.lit([*SITE_CATEGORIES.values(), OTHER_CATEGORY])
    points = materialize(_read_fire_locations(spark, data_dir))
    query_points = points.withColumn("categorie", F.explode(categories))
    nearest_sites = find_nearest_places(
        query_points, sites, ["categorie"], "nom", GREAT_CIRCLE
    )
    return skew_aware_join(
        query_points, nearest_sites, ["categorie", *COORDINATES], "inner"
    ).selectExpr(
        *_LOCATION_KEY, "categorie", "n_fires", "place.nom AS site_nom", "distance_km"
    )


def build_department_fire_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join department fire counts to their boundaries for a choropleth map."""
    counts = value_counts(
        clean_fires(read_table(spark, data_dir, "fires")), "departement"
    )
    boundaries = parse_department_boundaries(read_table(spark, data_dir, "web_files"))
    vertex_count_expr = "array_size(flatten(flatten(polygons))) AS n_vertices"
    boundary_expr = (
        f"struct(dep_name, geometry_type, {vertex_count_expr}, geometry_json)"
    )
    first_boundaries = boundaries.groupBy(F.expr("code AS departement"))
    first_boundaries = first_boundaries.agg(
        F.expr(f"min_by({boundary_expr}, struct(file_name, feature_no)) AS outline")
    )
    joined = counts.join(first_boundaries, "departement", "left")
    return joined.selectExpr("departement", "count AS n_fires", "outline.*")


def find_fires_outside_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fire locations outside their recorded department, and report which one contains them.

    Towns were geocoded by name only, so most mismatches come from other towns with the same name.
    """
    boundaries = parse_department_boundaries(read_table(spark, data_dir, "web_files"))
    boundaries = materialize(
        boundaries.select("code", "file_name", "feature_no", "polygons")
    )
    location_key = ["departement", "nom_commune", *COORDINATES]
    geocoded_fires = read_fire_history(spark, data_dir).where(HAS_COORDINATES)
    locations = geocoded_fires.groupBy(location_key).agg(F.expr("count(*) AS n_fires"))
    departments_with_boundary = boundaries.selectExpr("code AS departement")
    locations = materialize(
        skew_aware_join(
            locations, departments_with_boundary, ["departement"], "left_semi"
        )
    )

    feature_key = ["code", "file_name", "feature_no"]
    polygons = boundaries.selectExpr(
        *feature_key, "posexplode(polygons) AS (polygon_no, rings)"
    )
    polygon_matches = covering_polygons(
        locations, polygons, [*feature_key, "polygon_no"]
    )
    containment = skew_aware_join(locations, polygon_matches, COORDINATES).groupBy(
        *location_key, "n_fires"
    )
    containment = containment.agg(
        *to_columns("min(code) AS found_in", "any(code <=> departement) AS at_home")
    )
    return containment.where("NOT at_home").drop("at_home")
