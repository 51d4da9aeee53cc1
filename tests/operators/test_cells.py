"""Test geohash cell and area operators against known values."""

import math

import pytest

from hailgrid.functions.grid import ALPHABET
from hailgrid.operators import areas, cells
from hailgrid.runtime.session import create_small_df
from tests.compare import collect_sorted


def listed(spark, *geohashes):
    return create_small_df(
        spark, [(1, cell) for cell in geohashes], "area_id long, cell string"
    )


def test_known_geohashes(spark):
    expected = {
        (57.64911, 10.40744): ("u4pruy", "ok"),
        (0.0, 0.0): ("s00000", "ok"),
        (-1e-20, -1e-20): ("7zzzzz", "ok"),
        (-90.0, -180.0): ("000000", "ok"),
        (-90.0, 180.0): ("000000", "ok"),
        (40.758, 286.0145): ("dr5ru7", "ok"),
        (90.0, 0.0): (None, "invalid"),
        (0.0, math.inf): (None, "invalid"),
        (math.nan, None): (None, "missing"),
    }
    actual = cells.assign_cells(
        create_small_df(spark, expected, "lat double, lon double"), (6,)
    )
    assert actual.select("cell_6", "status").collect() == list(expected.values())


def test_centers_and_bounds_of_valid_empty_and_invalid_geohashes(spark):
    df = listed(spark, "ezs42", "", "EZS42").drop("area_id")
    assert cells.with_centers(df).collect() == [
        ("ezs42", 42.60498046875, -5.60302734375, 0.02197265625, 0.02197265625),
        ("", 0, 0, 90, 180),
        ("EZS42", None, None, None, None),
    ]
    assert cells.with_bounds(df).collect() == [
        ("ezs42", True, 42.5830078125, -5.625, 42.626953125, -5.5810546875),
        ("", True, -90, -180, 90, 180),
        ("EZS42", False, None, None, None, None),
    ]


@pytest.mark.parametrize(
    ("cell", "neighbors"),
    [
        ("dr5ru7", "dr5ru5 dr5rue dr5ruh dr5ruk dr5rus dr5ru4 dr5ru6 dr5rud"),
        ("ezs42", "ezefr ezs43 ezefx ezs48 ezs49 ezefp ezs40 ezs41"),
        ("zz", "zx bp zw zy bn"),
        ("0", "p 1 r 2 3"),
    ],
)
def test_neighbors_wrap_at_antimeridian_but_not_at_poles(spark, cell, neighbors):
    edges = cells.adjacency(listed(spark, cell, cell))
    assert collect_sorted(edges, "pos", "neighbor") == list(
        enumerate(neighbors.split())
    )


def test_compaction_merges_multiple_levels_and_is_idempotent(spark):
    subcells = [
        *("dr" + digit for digit in ALPHABET[1:]),
        *("dr0" + digit for digit in ALPHABET),
    ]
    compacted = areas.compact(listed(spark, *subcells, "dr1xyz", "dq0", "dq0"))
    assert collect_sorted(compacted, "cell") == [("dq0",), ("dr",)]
    assert collect_sorted(areas.compact(compacted)) == collect_sorted(compacted)
