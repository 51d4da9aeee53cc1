"""Tests for grid arithmetic against slow but exact reference implementations."""

import math
import random

import pytest
from pyspark.sql.functions import col

from hailgrid.functions import grid, morton, sphere
from hailgrid.functions.grid import GridCell
from hailgrid.runtime.session import create_small_df
from hailgrid.sources.tables import read_table
from tests import naive
from tests.builders import write_tables
from tests.compare import collect_sorted


def generate_boundary_positions():
    rng = random.Random(0)
    for _ in range(100):
        grid_size = 2 ** rng.randint(2, 30)
        lat, lon = (
            rng.randrange(1, grid_size) / grid_size * span - span / 2
            for span in (180, 360)
        )
        yield lat, lon
        yield math.nextafter(lat, -90), math.nextafter(lon, -180)
        yield rng.uniform(-90, 90), rng.uniform(-180, 180)


@pytest.mark.parametrize("precision", [1, 2, 5, 6, 7, 12])
def test_cell_id_geohash_matches_bisection_reference(spark, precision):
    positions = list(generate_boundary_positions())
    cell_ids = create_small_df(spark, positions, "lat double, lon double").select(
        grid.cell_id_at("lat", "lon", precision).alias("cell_id")
    )
    actual = [
        row[0]
        for row in cell_ids.select(grid.cell_from_id(precision).geohash).collect()
    ]
    assert actual == [naive.geohash(lat, lon, precision) for lat, lon in positions]


def test_morton_key_decode_encode_round_trip(spark):
    rng = random.Random(0)
    keys = [rng.randint(morton.MIN_KEY, morton.MAX_KEY) for _ in range(500)]
    keys += [morton.MIN_KEY, -1, 0, morton.MAX_KEY]
    x, y = morton.decode_key(col("zkey"))
    decoded = create_small_df(spark, zip(keys), "zkey long").select(
        x.alias("x"), y.alias("y")
    )
    rows = decoded.select(
        "x", "y", GridCell(col("x"), col("y"), 64).first_key
    ).collect()
    assert [row[2] for row in rows] == keys
    assert [morton.literal_key(row.x, row.y) for row in rows] == keys


@pytest.mark.parametrize("precision", [0, 13])
def test_rejects_out_of_range_precision(precision):
    with pytest.raises(ValueError, match="1 to 12"):
        grid.precision_bits(precision)


def test_detects_nan_omitted_from_parquet_statistics(spark, tmp_path):
    rows = [(1, 1.0, 1.0, None), (2, math.nan, 1.0, None)]
    points = read_table(
        spark, write_tables(tmp_path, {"gps_points": rows}), "gps_points"
    )
    lat, lon = col("lat"), col("lon")
    for is_valid in (sphere.is_finite(lat), sphere.is_valid_position(lat, lon)):
        assert collect_sorted(points.where(~is_valid), "point_id") == [(2,)]
