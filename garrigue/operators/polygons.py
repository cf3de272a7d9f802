"""Point-in-polygon tests using a grid-based spatial join between points and polygon edges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garrigue.columns import COORDINATES
from garrigue.functions.expressions import to_columns
from garrigue.operators.skew import skew_aware_join

# Points and edges are joined on grid cells of 1 degree of longitude by 1/16 degree of latitude.
_BANDS_PER_DEGREE = 16


def covering_polygons(
    points: DataFrame, polygons: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Pair each distinct location with the ``keys`` of every polygon that covers it.

    ``polygons`` has one row per ``keys`` with ``rings`` of [longitude, latitude] pairs, outer ring
    first. A polygon covers points that are inside or on its outer ring and not strictly inside a
    hole, in planar coordinates. Uses ray casting: a point is inside a ring if an eastward ray from
    it crosses the ring an odd number of times.
    """
    cell_exprs = (
        f"floor(latitude * {_BANDS_PER_DEGREE}) AS band",
        "floor(longitude) AS zone",
    )
    locations = points.select(*COORDINATES).distinct().selectExpr("*", *cell_exprs)
    pairs = skew_aware_join(
        locations, _edges(polygons, keys), ["band", "zone"], "inner"
    )
    cross_product = "((x2 - x1) * (latitude - y1) - (y2 - y1) * (longitude - x1))"
    crosses = (
        f"(y1 > latitude) != (y2 > latitude) AND ({cross_product} > 0) = (y2 > y1)"
    )
    touches = (
        f"{cross_product} = 0 AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2)"
        " AND latitude BETWEEN least(y1, y2) AND greatest(y1, y2)"
    )
    rings = pairs.groupBy(*COORDINATES, *keys, "ring_no").agg(
        *to_columns(
            f"count_if({crosses}) % 2 = 1 AS inside", f"bool_or({touches}) AS on_edge"
        )
    )
    covered = (
        "bool_or(ring_no = 0 AND (inside OR on_edge))"
        " AND NOT bool_or(ring_no > 0 AND inside AND NOT on_edge) AS covered"
    )
    return (
        rings.groupBy(*COORDINATES, *keys)
        .agg(F.expr(covered))
        .where("covered")
        .drop("covered")
    )


def _edges(polygons: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replicate each edge to every grid cell of its ring from which an eastward ray may hit it."""
    rings = polygons.selectExpr(*keys, "posexplode(rings) AS (ring_no, ring)")
    rings = rings.selectExpr(
        "*", "array_min(transform(ring, corner -> get(corner, 0))) AS west"
    )
    edge = "struct(get(a, 0) AS x1, get(a, 1) AS y1, get(b, 0) AS x2, get(b, 1) AS y2)"
    next_vertices = "concat(slice(ring, 2, size(ring)), slice(ring, 1, 1))"
    edges = rings.selectExpr(
        *keys,
        "ring_no",
        "west",
        f"inline(zip_with(ring, {next_vertices}, (a, b) -> {edge}))",
    )
    bands = (
        f"sequence(floor(y1 * {_BANDS_PER_DEGREE}), floor(y2 * {_BANDS_PER_DEGREE}))"
    )
    zones = "sequence(floor(west), floor(greatest(x1, x2)))"
    edges_by_band = edges.selectExpr("*", f"explode({bands}) AS band")
    return edges_by_band.selectExpr("* EXCEPT (west)", f"explode({zones}) AS zone")
