"""Tests for Z-order keys, key ranges and spatial searches."""

import random
import re

import pytest
from pyspark.sql.functions import count, count_if

from hailgrid.operators import zorder
from hailgrid.operators.zorder import Rectangle
from hailgrid.runtime.session import create_small_df
from hailgrid.sources.tables import SCHEMAS, read_table
from tests import naive
from tests.builders import TIMES_SQUARE
from tests.compare import get_plan, collect_sorted


def make_probe_df(spark, position, bits=None):
    return create_small_df(spark, [(1, *position, bits)], SCHEMAS["search_probes"])


def key(hex_digits):
    return hex_digits and int(hex_digits.ljust(16, "0"), 16) - 2**63


def test_known_position_encodes_to_key_and_decodes_to_cell_corner(spark):
    (row,) = zorder.with_positions(
        zorder.with_keys(make_probe_df(spark, TIMES_SQUARE))
    ).collect()
    assert row.zkey == key("65cb7d1f62c2f58b")
    assert (row.lat, row.lon) == (40.75799998361617, -73.98550000973046)


@pytest.mark.parametrize(
    ("position", "bits", "ranges"),
    [
        (
            TIMES_SQUARE,
            30,
            [
                ("65cb7d10", "65cb7d20"),
                ("65cb7d30", "65cb7d38"),
                ("65cb7d40", "65cb7d44"),
                ("65cb7d48", "65cb7d4c"),
                ("65cb7d60", "65cb7d64"),
            ],
        ),
        ((-90.0, -180.0), 4, [(None, "4"), ("a", "c")]),
        ((89.0, 179.0), 4, [("4", "6"), ("c", None)]),
        (TIMES_SQUARE, 2, [(None, None)]),
    ],
)
def test_block_ranges_match_known_values(spark, position, bits, ranges):
    actual = collect_sorted(
        zorder.block_ranges(make_probe_df(spark, position, bits)),
        "range_no",
        "lo",
        "hi",
    )
    assert actual == [
        (range_no, key(lo), key(hi)) for range_no, (lo, hi) in enumerate(ranges)
    ]


@pytest.mark.parametrize("bits", [0, 1, 3, 45, 64])
def test_block_search_matches_block_counts(spark, odd_dir, bits):
    points_df = read_table(spark, odd_dir, "zkey_points")
    positions = (-90.0, -180.0), (42.1875, -73.125), (3.0, 179.99999), (89.99997, 10.0)
    rows = [(probe_id, *position, bits) for probe_id, position in enumerate(positions)]
    probes_df = create_small_df(spark, rows, SCHEMAS["search_probes"])
    matches_by_probe = zorder.block_search(probes_df, points_df, bits).groupBy(
        "probe_id"
    )
    counts_df = (
        zorder.block_counts(probes_df, points_df).where("block_points > 0").drop("bits")
    )
    assert collect_sorted(
        matches_by_probe.agg(count_if("same_square"), count("*"))
    ) == collect_sorted(counts_df)


def test_small_searches_push_down_key_range_filters(spark, odd_dir):
    points_df = read_table(spark, odd_dir, "zkey_points")
    for result_df in (
        zorder.block_search(make_probe_df(spark, TIMES_SQUARE), points_df),
        zorder.rectangle_search(points_df, Rectangle(40, 41, -74, -73)),
    ):
        assert "GreaterThanOrEqual(zkey," in get_plan(result_df)


def test_many_clustered_probes_scan_only_their_region(spark, odd_dir):
    probes_df = spark.range(5000).selectExpr(
        "id AS probe_id", "42 + id / 9e3 AS lat", "-73.1D AS lon"
    )
    plan = get_plan(
        zorder.block_search(probes_df, read_table(spark, odd_dir, "zkey_points"))
    )
    bounds = [int(bound) for bound in re.findall(r"ThanOrEqual\(zkey,(-?\d+)\)", plan)]
    assert 0 < max(bounds) - min(bounds) < 2**64 / 500


@pytest.mark.parametrize(
    "box",
    [
        Rectangle(-11.25, 22.5, -45, 11.25),
        Rectangle(0.1, 60, 150, -170.3),
        Rectangle(-90, 90, -180, 180),
        Rectangle(5, 5, -180, 180),
    ],
    ids=str,
)
def test_rectangle_search_includes_south_and_west_edges(spark, box):
    rng = random.Random(0)
    positions = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(1000)]
    positions += [(11.25 * y, 11.25 * x) for y in range(-8, 8) for x in range(-16, 16)]
    keys = [None, *(naive.zkey(*position) for position in positions)]
    points_df = create_small_df(spark, enumerate(keys), SCHEMAS["zkey_points"])

    def is_inside(lat, lon):
        lon_checks = lon >= box.west, lon < box.east
        return box.south <= lat < box.north and (all if box.west <= box.east else any)(
            lon_checks
        )

    all_points = collect_sorted(zorder.with_positions(points_df.dropna()))
    expected = [row for row in all_points if is_inside(*row[2:])]
    assert collect_sorted(zorder.rectangle_search(points_df, box)) == expected
