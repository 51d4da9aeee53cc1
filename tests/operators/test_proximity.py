"""Test nearest-neighbor searches against brute-force references."""

import random
from collections import Counter

import pytest

from hailgrid.operators import proximity, stands
from hailgrid.runtime.session import create_small_df
from tests import naive
from tests.builders import TIMES_SQUARE, trip, make_trips_df
from tests.compare import collect_sorted


def random_positions(seed, n, lat_range, lon_range):
    rng = random.Random(seed)
    return [(rng.uniform(*lat_range), rng.uniform(*lon_range)) for _ in range(n)]


def table(spark, positions, id_column):
    rows = [(row_id, *position) for row_id, position in enumerate(positions)]
    return create_small_df(spark, rows, f"{id_column} long, lat double, lon double")


@pytest.mark.parametrize(
    ("lat_range", "lon_range"),
    [
        pytest.param((89.9998, 90), (-180, 180), id="around the pole"),
        pytest.param((0, 0.0003), (179.9998, 180.0002), id="across the antimeridian"),
        pytest.param((42, 42.0000005), (-73, -72.9999995), id="a crowd of ties"),
    ],
)
@pytest.mark.parametrize("down_all_levels", [False, True])
def test_nearest_points_match_brute_force(
    spark, monkeypatch, lat_range, lon_range, down_all_levels
):
    if down_all_levels:
        monkeypatch.setattr(proximity, "_FEW_PAIRS", 0)
    points = random_positions(0, 400, lat_range, lon_range)
    points += points[:1] * 100
    probes = [
        *random_positions(1, 40, lat_range, lon_range),
        points[0],
        (lat_range[0] - 8e-5, lon_range[0]),
    ]
    expected = []
    for probe_id, probe in enumerate(probes):
        ranked = sorted(
            (round(100 * naive.haversine_metres(probe, p)), i)
            for i, p in enumerate(points)
        )
        matches = enumerate(ranked[:3], start=1)
        expected += [
            (probe_id, rank, point_id, cm)
            for rank, (cm, point_id) in matches
            if cm <= 1000
        ]
    input_dfs = table(spark, probes, "probe_id"), table(spark, points, "point_id")
    assert collect_sorted(proximity.nearest_points(*input_dfs)) == expected


@pytest.mark.parametrize("n_stands", [20, 2000])
def test_assigns_pickups_to_nearest_stand(spark, n_stands):
    stand_positions = random_positions(0, n_stands, (42.17, 42.19), (-73.14, -73.12))
    pickups = random_positions(1, 200, (42.15, 42.21), (-73.16, -73.10))
    nearest = [
        min(
            (naive.haversine_metres(p, stand), i)
            for i, stand in enumerate(stand_positions)
        )
        for p in pickups
    ]
    expected = Counter(stand_id for metres, stand_id in nearest if metres <= 1000)
    trips = make_trips_df(
        spark, [trip(pickup=pickup, dropoff=TIMES_SQUARE) for pickup in pickups]
    )
    actual = stands.nearest_stand_counts(
        table(spark, stand_positions, "stand_id"), trips
    )
    assert collect_sorted(actual, "stand_id", "pickups", "pickup_share") == [
        (stand_id, n, n / len(pickups)) for stand_id, n in sorted(expected.items())
    ]
