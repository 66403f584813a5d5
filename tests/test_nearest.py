"""Tests for nearest-neighbour search against a brute-force comparison of all pairs."""

import math
import random

import pytest

from fibrescout.functions.geo import EARTH_RADIUS_M
from fibrescout.operators import nearest
from fibrescout.operators.nearest import find_nearest_within_radius

POINT_SCHEMA = "id int, latitude double, longitude double"


def haversine(point1: tuple, point2: tuple) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*point1, *point2))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_M
        * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))
    )


def assert_nearest_matches(
    spark, query_points: list[tuple], candidates: list[tuple]
) -> None:
    expected = []
    for query_id, query_point in enumerate(query_points):
        distance, nearest_id = min(
            (round(haversine(query_point, point), 3), i)
            for i, point in enumerate(candidates)
        )
        expected.append(
            (query_id, nearest_id, distance)
            if distance <= 200
            else (query_id, None, None)
        )
    datasets = (
        [(i, *point) for i, point in enumerate(points)]
        for points in (query_points, candidates)
    )
    result_df = find_nearest_within_radius(
        *(spark.createDataFrame(rows, POINT_SCHEMA) for rows in datasets), 200.0
    )
    assert sorted(result_df.collect()) == expected


def generate_random_points(
    rng: random.Random,
    count: int,
    latitude: float,
    longitude: float,
    span_degrees: float,
) -> list[tuple]:
    return [
        (
            latitude + rng.uniform(0, span_degrees),
            longitude + rng.uniform(0, span_degrees),
        )
        for _ in range(count)
    ]


def test_matches_brute_force_on_random_points(spark):
    rng = random.Random(1)
    assert_nearest_matches(
        spark,
        generate_random_points(rng, 400, -33.4, -70.6, 0.05),
        generate_random_points(rng, 200, -33.4, -70.6, 0.05),
    )


def test_handles_antimeridian_poles_ties_and_radius_boundary(spark):
    degrees_per_metre = math.degrees(1 / EARTH_RADIUS_M)
    query_points = [
        (10.0, 179.9995),
        (89.9995, 10.0),
        (-90.0, 1.0),
        (5.0, 5.0),
        (20.0, 20.0),
        (30.0, 30.0),
    ]
    candidates = [
        (10.0, -179.9995),
        (89.9995, -170.0),
        (-89.999, 99.0),
        (5.0, 5.001),
        (5.0, 4.999),
        (5.0, 4.999),
    ]
    assert_nearest_matches(
        spark,
        query_points,
        [
            *candidates,
            (20 + 200.0004 * degrees_per_metre, 20.0),
            (30 + 200.0006 * degrees_per_metre, 30.0),
        ],
    )


@pytest.mark.parametrize("crowd_degrees", [1e-3, 1e-5])
def test_subdividing_dense_cells_preserves_results(spark, monkeypatch, crowd_degrees):
    monkeypatch.setattr(nearest, "POINTS_PER_CELL", 40)
    rng = random.Random(2)
    candidates = generate_random_points(
        rng, 300, -33.4, -70.6, crowd_degrees
    ) + generate_random_points(rng, 30, -33.405, -70.605, 0.01)
    query_points = generate_random_points(
        rng, 100, -33.4, -70.6, crowd_degrees
    ) + generate_random_points(rng, 300, -33.406, -70.606, 0.012)
    assert_nearest_matches(spark, query_points, candidates)
