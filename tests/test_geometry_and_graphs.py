"""Test the spatial and graph operators against brute-force reference implementations."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import rand

from citylake.operators.graph import connected_components, page_rank
from citylake.operators.nearest import with_nearest_zone
from citylake.operators.proximity import group_by_proximity
from tests.builders import taxi_zones
from tests.support import assert_rows_equal, collect_rows

POINT_SCHEMA = "id bigint, latitude double, longitude double"
DEGREES_PER_METRE = np.degrees(1 / 6_371_000)


def haversine_distances_km(points, other_points):
    (lat1, lon1), (lat2, lon2) = (
        np.array([point[1:] for point in side]).T for side in (points, other_points)
    )
    # Subtract in degrees so that a point midway between two others gets exactly equal distances.
    sin_half_dlat = np.sin(np.radians(lat2 - lat1[:, None]) / 2)
    sin_half_dlon = np.sin(np.radians(lon2 - lon1[:, None]) / 2)
    cos_lat_products = np.outer(np.cos(np.radians(lat1)), np.cos(np.radians(lat2)))
    return (
        2
        * 6371
        * np.arcsin(np.sqrt(sin_half_dlat**2 + cos_lat_products * sin_half_dlon**2))
    )


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    "max_inline_zones", [1_000, 3], ids=["small lookup", "large lookup"]
)
def test_nearest_zone_matches_brute_force(table, max_inline_zones):
    rng = random.Random(3)
    zones = [
        (100 - n, rng.uniform(40.6, 40.9), rng.uniform(-74.1, -73.8)) for n in range(60)
    ]
    zones += [(1, *zones[0][1:]), (3, 45.0, -73.5), (2, 45.0, -74.5)]
    points = [
        (n, rng.uniform(40.4, 41.1), rng.uniform(-74.3, -73.6)) for n in range(200)
    ]
    points += [
        (200, *zones[0][1:]),
        (201, 45.0, -74.0),
        (202, -35.0, 110.0),
        (203, *points[0][1:]),
    ]
    expected = [
        (point[0], zones[nearest_idx][0])
        for point, nearest_idx in zip(
            points, haversine_distances_km(points, zones).argmin(1), strict=True
        )
    ]

    matched_df = with_nearest_zone(
        table(POINT_SCHEMA, *points, (300, None, -74.0)),
        taxi_zones(*zones),
        max_inline_zones,
    )

    expected_rows = [(point, zone, f"Zone {zone}", "North") for point, zone in expected]
    assert_rows_equal(
        matched_df.drop("latitude", "longitude"),
        [*expected_rows, (300, None, "Unknown", "Unknown")],
    )


def test_nearest_zone_is_unknown_when_lookup_is_empty(table):
    matched_df = with_nearest_zone(table(POINT_SCHEMA, (1, 40.7, -74.0)), taxi_zones())
    assert_rows_equal(matched_df, [(1, 40.7, -74.0, None, "Unknown", "Unknown")])


def test_group_by_proximity_matches_brute_force(table):
    rng = random.Random(4)

    def sample_offsets(count, north, east, width_m):
        return [
            (north + rng.uniform(0, width_m), east + rng.uniform(0, width_m))
            for _ in range(count)
        ]

    scattered = sample_offsets(400, 0, 0, 200)
    clusters_just_outside_radius = sample_offsets(150, 1000, 0, 2) + sample_offsets(
        150, 1012.05, 0, 2
    )
    clusters_just_within_radius = sample_offsets(150, 2000, 0, 2) + sample_offsets(
        150, 2011.7, 0, 2
    )
    chain = [(3000 + 9.99 * step, 0) for step in range(40)]
    offsets = (
        scattered
        + clusters_just_outside_radius
        + clusters_just_within_radius
        + chain
        + [(5000, 0)] * 50
    )
    coords = [
        (40.7 + north * DEGREES_PER_METRE, -74 + east * DEGREES_PER_METRE)
        for north, east in offsets
    ]
    coords += [(0.0, 179.99998), (0.0, -179.99998), (90.0, 0.0), (90.0, 120.0)]
    rng.shuffle(coords)
    points = [(n, *coord) for n, coord in enumerate(coords)]
    expected = brute_force_components(
        range(len(points)),
        np.argwhere(haversine_distances_km(points, points) <= 0.01).tolist(),
    )

    groups_df = group_by_proximity(
        table(POINT_SCHEMA, *points, (-1, None, -74.0), (-2, 40.7, None)), "id", 0.01
    )

    assert_rows_equal(groups_df, [*expected.items(), (-1, -1), (-2, -2)])


def test_groups_dense_cluster_too_large_for_pairwise_join(spark):
    width_deg = 12 * float(DEGREES_PER_METRE)
    points_df = spark.range(200_000).withColumns(
        {"latitude": 40.7 + rand(1) * width_deg, "longitude": rand(2) * width_deg}
    )
    assert_rows_equal(
        group_by_proximity(points_df, "id", 0.01).groupBy("group_id").count(),
        [(0, 200_000)],
    )


def test_connected_components_handles_long_chain_self_loops_and_duplicate_edges(table):
    rng = random.Random(5)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        (200, 200),
        (201, 202),
        (202, 201),
        (201, 202),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)]
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(table("a bigint, b bigint", *edges))
    assert_rows_equal(
        components_df,
        [(node, min_node) for node, min_node in expected.items() if node != min_node],
    )


def test_page_rank_matches_exact_solution_with_dangling_nodes_and_self_loops(table):
    rng = random.Random(6)
    weights = np.array(
        [[rng.choice([0, 1, 5, 20]) for _ in range(12)] for _ in range(12)]
    )
    weights[[0, 1]] = 0
    weights[1, 1], weights[2, 2] = 7, 5_000
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / 12
    )
    expected = np.linalg.solve(
        np.eye(12) - 0.85 * transition_matrix.T, np.full(12, 0.15 / 12)
    )

    edges = [(a, b, int(weights[a, b])) for a, b in np.argwhere(weights).tolist()]
    scores = dict(
        collect_rows(
            page_rank(table("source bigint, target bigint, weight bigint", *edges))
        )
    )

    assert scores == pytest.approx(dict(enumerate(expected)), rel=1e-8)
