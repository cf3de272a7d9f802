import numpy as np
import pytest

from garrigue.columns import CORE_MEASURES
from garrigue.operators import tiles
from garrigue.operators.components import connected_components
from garrigue.operators.density import with_clusters, with_neighbourhood
from garrigue.operators.polygons import covering_polygons
from tests import brute_force
from tests.support import day, create_df, setting, collect_tuples

PLACES_DDL = "kind int, name string, latitude double, longitude double"
POINTS_DDL = "name string, latitude double, longitude double, fires bigint"


@pytest.fixture(params=["flat", "nested"])
def tile_sizes(request, monkeypatch):
    """Run the test with a single top-level tile, then with three levels of small tiles."""
    monkeypatch.setattr(
        tiles, "TOP_TILE_PARTS", 12 if request.param == "nested" else 10_000
    )
    monkeypatch.setattr(tiles, "TILE_PARTS", 8)


def generate_positions(seed, n):
    """Generate clustered, duplicate, antimeridian, polar and uniformly random coordinates."""
    rng = np.random.default_rng(seed)
    groups = [
        rng.normal((42, 9), 0.01, (n, 2)),
        rng.normal((43, 5), 0.12, (n, 2)),
        np.tile((44.0, 4.0), (n // 4, 1)),
        rng.normal((10, 180), 0.05, (n // 2, 2)),
        rng.uniform((89.9, -180), (90, 180), (n // 2, 2)),
        rng.uniform((-90, -180), (90, 180), (n // 2, 2)),
    ]
    return [
        (lat, (lon + 180) % 360 - 180) for lat, lon in np.concatenate(groups).tolist()
    ]


def test_nearest_place_can_differ_between_geodesic_and_great_circle(spark):
    places_df = create_df(
        spark, PLACES_DDL, [(0, "north", 1.003, 0.0), (0, "east", 0.0, 1.0)]
    )
    query_df = create_df(spark, PLACES_DDL, [(0, None, 0.0, 0.0)])
    for metric, expected_name in (
        (tiles.GREAT_CIRCLE, "east"),
        (tiles.GEODESIC, "north"),
    ):
        nearest_df = tiles.find_nearest_places(
            query_df, places_df, ["kind"], "name", metric
        )
        assert nearest_df.first().place.name == expected_name


def generate_weighted_points():
    chain = [(-20.0, 30 + 0.04 * step) for step in range(60)]
    positions = generate_positions(3, 120) + chain
    rng = np.random.default_rng(4)
    weights = [
        *rng.integers(1, 6, len(positions) - len(chain)).tolist(),
        *[8] * len(chain),
    ]
    names = (f"p{n:03d}" for n in rng.permutation(len(positions)))
    return sorted(
        (name, *coords, weight)
        for name, coords, weight in zip(names, positions, weights)
    )


def test_neighbourhoods_match_brute_force_distance_matrix(spark, tile_sizes):
    points = generate_weighted_points()
    distances_km = brute_force.distance_matrix([point[1:3] for point in points])
    within_radius = distances_km <= 5
    nearest_km = np.where(
        within_radius & ~np.eye(len(points), dtype=bool), distances_km, np.inf
    ).min(axis=1)
    result = (
        with_neighbourhood(create_df(spark, POINTS_DDL, points), "fires", 5)
        .orderBy("name")
        .toPandas()
    )
    assert result.n_neighbours.tolist() == (within_radius.sum(axis=1) - 1).tolist()
    assert (
        result.weight_nearby.tolist()
        == (within_radius @ [point[3] for point in points]).tolist()
    )
    assert result.nearest_km.fillna(np.inf).to_numpy() == pytest.approx(nearest_km)


def test_clusters_match_reference_dbscan(spark, tile_sizes):
    points = generate_weighted_points()
    expected = brute_force.dbscan(
        [p[1:3] for p in points], [p[3] for p in points], 5, 20
    )
    assert {role for role, _ in expected} == {"core", "border", "noise"}
    result_df = with_clusters(
        create_df(spark, POINTS_DDL, points), "fires", 5, 20, ["name"]
    )
    assert [
        row[1:] for row in collect_tuples(result_df, "name", "point_role", "cluster_no")
    ] == expected


def test_connected_components_are_merged_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("garrigue.operators.components._LINKS_PER_TASK", 1)
    nodes = np.random.default_rng(6).permutation(3000).reshape(3, -1).tolist()
    edges = [pair for chain in nodes[:2] for pair in zip(chain, chain[1:])]
    edges += [(max(nodes[2]), leaf) for leaf in nodes[2]] + [(5000, 5000)]
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 3),
    ):
        labels = collect_tuples(
            connected_components(create_df(spark, "a bigint, b bigint", edges))
        )
    assert labels == sorted(
        (node, min(component)) for component in [*nodes, [5000]] for node in component
    )


def test_polygons_cover_their_edges_but_not_their_holes(spark):
    exterior = [[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [2.0, 3.0], [0.0, 4.0], [0.0, 0.0]]
    hole = [[1.0, 1.0], [2.0, 1.0], [2.0, 2.0], [1.0, 2.0], [1.0, 1.0]]
    ddl = "code string, rings array<array<array<double>>>"
    polygons_df = spark.createDataFrame([("a", [exterior, hole])], ddl)
    covered = [
        (0.5, 1.0),
        (0.0, 2.0),
        (4.0, 4.0),
        (1.0, 1.5),
        (2.0, 2.0),
        (1.0, 3.5),
        (0.5, 3.0),
    ]
    uncovered = [
        (1.5, 1.5),
        (2.0, 3.5),
        (-0.5, 0.0),
        (-3.0, 2.0),
        (4.5, 2.0),
        (1.0, 4.0),
    ]
    points_df = create_df(
        spark, "longitude double, latitude double", covered + uncovered
    )
    matched_df = covering_polygons(points_df, polygons_df, ["code"])
    assert collect_tuples(matched_df, "longitude", "latitude") == sorted(covered)


def generate_moving_towns(n_towns, max_offset):
    """Generate 80 days around New Year per town, with jittered coordinates and ~50% null weather."""
    rng = np.random.default_rng(n_towns)
    centres = rng.uniform(43, 44, (n_towns, 2))
    rows = []
    for town_id, centre in enumerate(centres):
        for day_index in range(80):
            lat, lon = (
                (43.5, 43.5)
                if day_index == 7
                else centre + rng.uniform(-max_offset, max_offset, 2)
            )
            location = {
                "dep": "13",
                "ville": f"T{town_id}",
                "latitude": lat,
                "longitude": lon,
            }
            weather = dict.fromkeys(CORE_MEASURES, 1.0 if rng.random() < 0.5 else None)
            rows.append(
                {
                    "row_id": len(rows),
                    "obs_date": day(326 + day_index),
                    **location,
                    **weather,
                }
            )
    return rows
