"""Neighbourhood counts and density clustering (DBSCAN) of weighted geographic points.

Points with identical coordinates are aggregated first, and weights are summed rather than expanded
into repeated rows. Neighbour search uses a tile index to avoid listing all pairs in dense areas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garrigue.columns import COORDINATES
from garrigue.functions.expressions import to_columns, literal
from garrigue.operators.components import connected_components
from garrigue.operators.series import position, with_series_features
from garrigue.operators.skew import skew_aware_join
from garrigue.operators.tiles import TileIndex, assign_place_numbers
from garrigue.session import materialize

NOISE_CLUSTER = -1

_PART_KEY = ["level", "part_no"]


def with_neighbourhood(
    points: DataFrame, weight_column: str, radius_km: float
) -> DataFrame:
    """Add neighbourhood statistics within ``radius_km``. ``points`` is read more than once.

    Adds ``n_neighbours`` (excluding the point itself), ``weight_nearby`` (including its own weight)
    and ``nearest_km`` (null if it has no neighbour).
    """
    locations, index = _build_location_index(points, weight_column)
    queries = locations.select("place_no", *COORDINATES)
    totals = index.within(queries, radius_km).groupBy("place_no")
    totals = totals.agg(
        *to_columns(
            "sum(part_n_points) - 1 AS n_neighbours",
            "sum(part_weight) AS weight_nearby",
        )
    )
    nearest = index.nearest(queries, other_name=True).select("place_no", "distance_km")
    nearest_in_radius = nearest.where(f"distance_km <= {literal(radius_km)}")
    joined = locations.join(totals, "place_no").join(
        nearest_in_radius, "place_no", "left"
    )
    nearest_km = "if(n_points > 1, 0D, distance_km) AS nearest_km"
    stats = joined.selectExpr(*COORDINATES, "n_neighbours", "weight_nearby", nearest_km)
    return skew_aware_join(points, stats, COORDINATES, "inner")


def with_clusters(
    points: DataFrame,
    weight_column: str,
    radius_km: float,
    min_weight: int,
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``point_role`` and ``cluster_no``. ``points`` is read more than once.

    A point is ``core`` if the total weight within ``radius_km``, including its own, is at least
    ``min_weight``. Connected core points form clusters, numbered from 0 by their first core point
    when sorted by ``order_by``. A non-core point with a core neighbour is a ``border`` point of the
    lowest-numbered neighbouring cluster; all other points are ``noise``.
    """
    locations, index = _build_location_index(points, weight_column)
    nearby_parts = materialize(
        index.within(locations.select("place_no", *COORDINATES), radius_km)
    )
    nearby_weights = nearby_parts.groupBy("place_no").agg(
        F.expr("sum(part_weight) AS nearby")
    )
    core_locations = materialize(
        nearby_weights.where(f"nearby >= {min_weight}").select("place_no")
    )
    components = connected_components(
        _build_core_edges(index, nearby_parts, core_locations)
    )

    labelled = skew_aware_join(
        points, locations.select(*COORDINATES, "place_no"), COORDINATES, "inner"
    )
    location_components = components.withColumnRenamed("node", "place_no")
    labelled = materialize(skew_aware_join(labelled, location_components, ["place_no"]))
    core_points = labelled.where("component IS NOT NULL")
    first_points = core_points.groupBy("component").agg(
        F.expr(f"min(struct({', '.join(order_by)})) first")
    )
    cluster_ids = with_series_features(
        first_points, [], ["first"], position("cluster_no")
    ).drop("first")
    core_points = materialize(
        skew_aware_join(core_points, cluster_ids, ["component"], "inner")
    )

    min_cluster = F.expr("min(cluster_no) AS cluster_no")
    part_clusters = (
        index.enclosing_parts(core_points).groupBy(*_PART_KEY).agg(min_cluster)
    )
    nearby_clusters = (
        skew_aware_join(nearby_parts, part_clusters, _PART_KEY, "inner")
        .groupBy("place_no")
        .agg(min_cluster)
    )
    non_core_points = skew_aware_join(
        labelled.where("component IS NULL"), nearby_clusters, ["place_no"]
    )
    return core_points.unionByName(non_core_points).selectExpr(
        *points.columns,
        "CASE WHEN component IS NOT NULL THEN 'core' WHEN cluster_no IS NOT NULL THEN 'border'"
        " ELSE 'noise' END AS point_role",
        f"int(coalesce(cluster_no, {NOISE_CLUSTER})) AS cluster_no",
    )


def _build_location_index(
    points: DataFrame, weight_column: str
) -> tuple[DataFrame, TileIndex]:
    aggregations = to_columns("count(*) AS n_points", f"sum({weight_column}) AS weight")
    locations = assign_place_numbers(points.groupBy(*COORDINATES).agg(*aggregations))
    return locations, TileIndex(
        locations, [], locations.count(), "place_no", ["n_points", "weight"]
    )


def _build_core_edges(
    index: TileIndex, nearby_parts: DataFrame, core_locations: DataFrame
) -> DataFrame:
    """Build a sparse edge list with the same connectivity as all pairs of core neighbours.

    A core location whose radius covers a whole tile is a neighbour of every core location in it.
    It is enough to connect that location and the tile's core locations to the tile's first one.
    """
    members = index.enclosing_parts(core_locations)
    covered_parts = nearby_parts.join(core_locations, "place_no", "left_semi").select(
        *members.columns
    )
    covered_members = skew_aware_join(
        members, covered_parts.select(*_PART_KEY).distinct(), _PART_KEY, "left_semi"
    )
    representatives = members.groupBy(*_PART_KEY).agg(F.expr("min(place_no) AS b"))
    sources = covered_parts.unionByName(covered_members).withColumnRenamed(
        "place_no", "a"
    )
    return skew_aware_join(sources, representatives, _PART_KEY, "inner")
