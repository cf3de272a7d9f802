"""Exact nearest-neighbour and radius joins that use a spatial index to avoid a cross join.

Places are sorted along a Z-order curve and packed into fixed-size tiles. Tiles are recursively
packed into larger ones until each group has a single root tile. A search joins each position with
its group's root tile, prunes the parts that cannot contain a match, and descends into the rest.
Because tiles are split by count rather than by area, a position in a dense region expands only a
few more tiles than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garrigue.columns import COORDINATES
from garrigue.functions.ellipsoid import geodesic_km, longest_geodesic, surface_point
from garrigue.functions.expressions import to_columns, literal, with_exprs
from garrigue.functions.sphere import (
    chord_length,
    great_circle_km,
    unit_vector,
    z_order,
)
from garrigue.operators.series import position, with_series_features
from garrigue.operators.skew import skew_aware_join, key_hash
from garrigue.session import materialize, get_shuffle_partitions

# Maximum parts (children) per tile and per root tile. These bound every array built here.
TILE_PARTS = 32
TOP_TILE_PARTS = 256

_AXES = "xyz"
_ROUNDING_TOLERANCE = 1e-12
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_ENDPOINT_COLUMNS = ("latitude", "longitude", "place.latitude", "place.longitude")

# Squared Euclidean distances from a position to a part's sample place, to the nearest point of the
# part's bounding box, and to that box's farthest corner.
_SQUARED_DIST_TO_SAMPLE = " + ".join(f"pow(part.{a} - _{a}, 2)" for a in _AXES)
_MIN_SQUARED_DIST_TO_BOX = " + ".join(
    f"pow(greatest(part.{a}0 - _{a}, _{a} - part.{a}1, 0D), 2)" for a in _AXES
)
_MAX_SQUARED_DIST_TO_BOX = " + ".join(
    f"pow(greatest(_{a} - part.{a}0, part.{a}1 - _{a}), 2)" for a in _AXES
)

# A day-of-year bitset is stored as an array of 64-bit words with these indices.
_DAY_BITSET_WORDS = range(6)
_IS_OPEN = "getbit(part.open_days[day_no DIV 64], day_no % 64) = 1"


@dataclass(frozen=True)
class Metric:
    """A surface ``distance`` in km, with the Euclidean bound used to prune a search.

    ``point`` converts a position to Cartesian coordinates. Given the Euclidean distance to one
    place, ``reach`` returns the Euclidean radius beyond which no place can be as near along the
    surface.
    """

    distance: Callable[[str, str, str, str], Column]
    point: Callable[[str, str], dict[str, str]]
    reach: Callable[[str], str]


GREAT_CIRCLE = Metric(
    lambda *coords: F.expr(great_circle_km(*coords)), unit_vector, lambda chord: chord
)
GEODESIC = Metric(geodesic_km, surface_point, longest_geodesic)


def find_nearest_places(
    positions: DataFrame,
    places: DataFrame,
    keys: Sequence[str],
    name: str,
    metric: Metric,
    k: int = 1,
    other_name: bool = False,
) -> DataFrame:
    """Find each distinct position's ``k`` nearest places with matching ``keys``, at any distance.

    Both inputs need the ``keys`` columns and non-null ``latitude`` and ``longitude``; places must
    be unique on those columns plus ``name``. Ties are broken by ascending ``name``, nulls last.
    With ``other_name``, positions also need a ``name``, and places with the same name (compared
    by 64-bit hash) are excluded. If places have ``open_days`` (see ``day_bitset_agg``), positions
    need a ``day_no`` and are matched to the single nearest place open on that day.

    Returns the position's columns, the ``place`` as a struct, ``distance_km`` and ``rank_no``.
    """
    places = materialize(places)
    max_group_size = places.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    by_day = "open_days" in places.columns
    if by_day and (k > 1 or other_name):
        raise ValueError("A search by day finds the nearest place only.")
    if max_group_size > TOP_TILE_PARTS:
        # Among places with identical coordinates, only the first few by name can be returned.
        window_spec = f"PARTITION BY {', '.join([*keys, *COORDINATES])} ORDER BY {name} NULLS LAST"
        candidates = (
            _keep_first_place_per_day(places, window_spec)
            if by_day
            else _first(places, window_spec, k + other_name)
        )
        places = assign_place_numbers(candidates, keys, [name], source=places)
    index = TileIndex(places, keys, max_group_size, name, metric=metric)
    filter_columns = [name] if other_name else ["day_no"] if by_day else []
    return index.nearest(
        positions.select(*keys, *COORDINATES, *filter_columns).distinct(), k, other_name
    )


def day_bitset_agg(day_no: str) -> str:
    """Return a SQL aggregate that collects days of the year into an ``open_days`` bitset."""
    bit = f"shiftleft(1L, {day_no} % 64)"
    return _build_day_bitset(
        lambda word: f"bit_or(if({day_no} DIV 64 = {word}, {bit}, 0L))"
    )


def _build_day_bitset(word_expr: Callable[[int], str]) -> str:
    return f"array({', '.join(map(word_expr, _DAY_BITSET_WORDS))})"


def _first(places: DataFrame, window_spec: str, count: int) -> DataFrame:
    numbered = places.selectExpr("*", f"row_number() OVER ({window_spec}) AS _order")
    return numbered.where(f"_order <= {count}").drop("_order")


def _keep_first_place_per_day(places: DataFrame, window_spec: str) -> DataFrame:
    preceding = f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    uncovered_days = _build_day_bitset(
        lambda w: f"open_days[{w}] & ~coalesce(bit_or(open_days[{w}]) {preceding}, 0L)"
    )
    return with_exprs(places, {"open_days": uncovered_days}).where(
        "exists(open_days, word -> word != 0)"
    )


def assign_place_numbers(
    places: DataFrame,
    keys: Sequence[str] = (),
    tiebreakers: Sequence[str] = (),
    source: DataFrame | None = None,
) -> DataFrame:
    """Add a zero-based ``place_no`` within each group, in Z-order to preserve spatial locality."""
    with_z_order = with_exprs(places, {"_curve": z_order(*COORDINATES)})
    order_by = ["_curve", *COORDINATES, *tiebreakers]
    numbered = with_series_features(
        with_z_order, keys, order_by, position("place_no"), source=source
    )
    return materialize(numbered.drop("_curve"))


class TileIndex:
    """A spatial index of nested tiles, for groups of at most ``max_group_size`` places.

    Level 0 parts are single places. At higher levels, part ``n`` is the tile whose children start
    at part ``n * TILE_PARTS`` of the level below. Places must come from ``assign_place_numbers``,
    except for ``nearest`` when every group fits in its root tile. ``weights`` are summed per part.
    """

    def __init__(
        self,
        places: DataFrame,
        keys: Sequence[str],
        max_group_size: int,
        name: str,
        weights: Sequence[str] = (),
        metric: Metric = GREAT_CIRCLE,
    ):
        self._by = list(keys)
        self._name = name
        self._weights = list(weights)
        self._metric = metric
        self._by_day = "open_days" in places.columns
        self._described = [
            column for column in places.columns if column not in (*keys, "open_days")
        ]
        index_exprs = {**metric.point(*COORDINATES), "label": f"xxhash64({name})"}
        self._places = with_exprs(
            places, {f"_{field}": expr for field, expr in index_exprs.items()}
        )
        self.top_level = 0
        while max_group_size > TOP_TILE_PARTS * TILE_PARTS**self.top_level:
            self.top_level += 1

    def nearest(
        self, positions: DataFrame, k: int = 1, other_name: bool = False
    ) -> DataFrame:
        """Run the ``find_nearest_places`` search on positions that are already deduplicated."""
        candidates = with_exprs(self._start(positions), {"_bound": "double('inf')"})
        if other_name:
            candidates = with_exprs(candidates, {"_label": f"xxhash64({self._name})"})
        limit = {
            "_limit": f"pow({self._metric.reach('sqrt(_bound)')} + {literal(_ROUNDING_TOLERANCE)}, 2)"
        }
        query_partition = f"PARTITION BY _asker, {', '.join(positions.columns)}"
        for level in range(self.top_level, -1, -1):
            is_eligible, upper_bound = self._offer(level, other_name)
            bounds = f"transform(_parts, part -> {upper_bound})"
            sorted_bounds = f"sort_array(array_compact({bounds}))"
            kth_bound = (
                f"array_min({bounds})" if k == 1 else f"get({sorted_bounds}, {k - 1})"
            )
            # Each bound guarantees a matching place, so anything beyond the k-th can be pruned.
            candidates = with_exprs(
                self._open(candidates, level), {"_bound": f"least(_bound, {kth_bound})"}
            )
            candidates = _explode_parts_in_range(
                with_exprs(candidates, limit), level, is_eligible
            )
            if 0 < level < self.top_level:
                # Tighten the bound across all branches of a search before expanding more tiles.
                query_window = f"OVER ({query_partition} ORDER BY {upper_bound} {_UNBOUNDED_FRAME})"
                shared_bound = f"least(_bound, nth_value({upper_bound}, {k}) IGNORE NULLS {query_window})"
                candidates = with_exprs(
                    with_exprs(candidates, {"_bound": shared_bound}), limit
                )
                candidates = candidates.where(f"{_MIN_SQUARED_DIST_TO_BOX} <= _limit")
        pairs = candidates.selectExpr(
            "_asker", *positions.columns, "part.place AS place"
        )
        rank = (
            f"row_number() OVER ({query_partition} ORDER BY distance_km,"
            f" place.{self._name} NULLS LAST, place.latitude, place.longitude) AS rank_no"
        )
        with_distance = pairs.withColumn(
            "distance_km", self._metric.distance(*_ENDPOINT_COLUMNS)
        )
        return (
            with_distance.selectExpr("*", rank).where(f"rank_no <= {k}").drop("_asker")
        )

    def within(self, positions: DataFrame, radius_km: float) -> DataFrame:
        """Join each position to parts that cover every place within the radius exactly once.

        Requires the ``GREAT_CIRCLE`` metric. Tiles fully inside the radius are not expanded, so
        dense regions yield few rows. Returns the position's columns, ``level``, ``part_no`` and
        ``part_{weight}``.
        """
        chord = chord_length(radius_km)
        candidates = with_exprs(
            self._start(positions),
            {"_limit": literal((chord + _ROUNDING_TOLERANCE) ** 2)},
        )
        fully_inside = f"{_MAX_SQUARED_DIST_TO_BOX} <= {literal(max(chord - _ROUNDING_TOLERANCE, 0) ** 2)}"
        results = []
        for level in range(self.top_level, -1, -1):
            candidates = _explode_parts_in_range(self._open(candidates, level), level)
            if level:
                matched, struct_column, id_field = (
                    candidates.where(fully_inside),
                    "part",
                    "part_no",
                )
                candidates = candidates.where(f"NOT {fully_inside}")
            else:
                within_radius = (
                    f"{great_circle_km(*_ENDPOINT_COLUMNS)} <= {literal(radius_km)}"
                )
                matched = candidates.selectExpr("*", "part.place AS place").where(
                    within_radius
                )
                struct_column, id_field = "place", "place_no"
            weights = (
                f"{struct_column}.{weight} AS part_{weight}" for weight in self._weights
            )
            part_exprs = (
                f"{level} AS level",
                f"{struct_column}.{id_field} AS part_no",
                *weights,
            )
            results.append(matched.selectExpr(*positions.columns, *part_exprs))
        return reduce(DataFrame.union, results)

    def enclosing_parts(self, places: DataFrame) -> DataFrame:
        """Explode each numbered place into one row per enclosing part (``level``, ``part_no``)."""
        parts = ", ".join(
            f"struct({level} AS level, place_no DIV {TILE_PARTS**level} AS part_no)"
            for level in range(self.top_level + 1)
        )
        return places.selectExpr("*", f"inline(array({parts}))")

    def _offer(self, level: int, other_name: bool) -> tuple[str, str]:
        """Return SQL for whether a part may contain a match, and a bound on the match's distance.

        The bound is a squared distance within which a match is guaranteed, or null if unknown.
        """
        if other_name:
            is_eligible = f"part.label != _label{' OR part.mixed' if level else ''}"
            return (
                is_eligible,
                f"if(part.label = _label, NULL, {_SQUARED_DIST_TO_SAMPLE})",
            )
        if self._by_day:
            return (
                _IS_OPEN,
                f"if({_IS_OPEN}, {_MAX_SQUARED_DIST_TO_BOX if level else _SQUARED_DIST_TO_SAMPLE}, NULL)",
            )
        return "true", _SQUARED_DIST_TO_SAMPLE

    def _start(self, positions: DataFrame) -> DataFrame:
        # Positions are small but CPU-intensive, so partitions must not be coalesced by size.
        n_partitions = get_shuffle_partitions(positions.sparkSession)
        hashed = with_exprs(positions, {"_asker": key_hash(positions.columns)})
        repartitioned = hashed.repartition(n_partitions, "_asker")
        vector = {
            f"_{axis}": expr for axis, expr in self._metric.point(*COORDINATES).items()
        }
        return with_exprs(repartitioned, vector)

    def _open(self, df: DataFrame, level: int) -> DataFrame:
        """Add the children of each row's current tile as ``_parts``.

        With an inner join, Spark might broadcast the positions and run the whole search in the
        single task that holds the root tile. A left join prevents that.
        """
        parts = self._parts(level)
        parts_agg = F.expr("collect_list(part) AS _parts")
        if level < self.top_level:
            part_no = "part.part_no" if level else "part.place.place_no"
            tile_no = F.expr(f"{part_no} DIV {TILE_PARTS} AS _tile")
            df = df.selectExpr("* EXCEPT (part)", "part.part_no AS _tile")
            tiles = parts.groupBy(*self._by, tile_no).agg(parts_agg)
            return skew_aware_join(df, tiles, [*self._by, "_tile"]).drop("_tile")
        if self._by:
            return skew_aware_join(
                df, parts.groupBy(*self._by).agg(parts_agg), self._by
            )
        return df.withColumn("_parts", parts.agg(parts_agg).scalar())

    def _parts(self, level: int) -> DataFrame:
        sample_fields = [*_AXES, "label"]
        if not level:
            fields = [f"_{field} AS {field}" for field in sample_fields] + [
                "open_days"
            ] * self._by_day
            fields.append(f"struct({', '.join(self._described)}) AS place")
            return self._places.selectExpr(
                *self._by, f"struct({', '.join(fields)}) AS part"
            )
        places_per_part = TILE_PARTS**level
        centre_offset = (
            f"abs(4 * (place_no % {places_per_part}) - {2 * places_per_part - 1})"
        )
        fields = {
            **{field: f"min_by(_{field}, {centre_offset})" for field in sample_fields},
            **{f"{axis}0": f"min(_{axis})" for axis in _AXES},
            **{f"{axis}1": f"max(_{axis})" for axis in _AXES},
            "mixed": "min(_label) != max(_label)",
            **{weight: f"sum({weight})" for weight in self._weights},
        }
        if self._by_day:
            fields["open_days"] = _build_day_bitset(
                lambda word: f"bit_or(open_days[{word}])"
            )
        tiles = self._places.groupBy(
            *self._by, F.expr(f"place_no DIV {places_per_part} AS part_no")
        )
        parts = tiles.agg(
            *to_columns(*(f"{expr} AS {field}" for field, expr in fields.items()))
        )
        return parts.selectExpr(
            *self._by, f"struct(part_no, {', '.join(fields)}) AS part"
        )


def _explode_parts_in_range(
    df: DataFrame, level: int, is_eligible: str = "true"
) -> DataFrame:
    parts_in_range = f"filter(_parts, part -> ({is_eligible}) AND {_MIN_SQUARED_DIST_TO_BOX if level else _SQUARED_DIST_TO_SAMPLE} <= _limit)"
    return df.selectExpr("* EXCEPT (_parts)", f"explode({parts_in_range}) AS part")
