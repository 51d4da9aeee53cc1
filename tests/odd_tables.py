"""Small tables of edge cases. All rows, the corrupted ones too, are made up for the tests."""

import datetime as dt
import math
import random
from itertools import product

from hailgrid.functions.grid import ALPHABET
from hailgrid.functions.morton import MAX_KEY, MIN_KEY
from tests import naive
from tests.builders import Position, Trip, at, trip, make_trip_tables

NAN, INF = math.nan, math.inf

# A busy taxi stand, and a cell corner shared by every geohash precision.
TAXI_STAND = (42.1406, -73.0547)
CELL_CORNER = (42.1875, -73.125)

_INVALID_POSITIONS = [
    (None, -73.1),
    (42.1, None),
    (NAN, -73.1),
    (42.1, NAN),
    (INF, -73.1),
    (42.1, -INF),
    (0.0, 0.0),
    (-73.1, 42.1),
    (35.0, -73.1),
    (50.0, -73.1),
    (42.1, -80.0),
    (42.1, -50.0),
    (404.7, -73.1),
]
_BOUNDARY_POSITIONS = [
    (math.nextafter(35, 50), -79.99),
    (49.99, math.nextafter(-50, -80)),
    (45, -67.5),
]

# Timestamps near rollovers, period ends or DST transitions, each with its source file month.
_EDGE_CASE_TIMES = [
    ("1969-12-31 23:00", "2014-01"),
    ("1968-06-01 00:00", "2015-01"),
    ("2013-12-31 23:00", "2013-12"),
    ("2014-01-31 23:00", "2014-01"),
    ("2014-03-09 02:00", "2014-03"),
    ("2014-07-04 12:00", "2014-07"),
    ("2014-11-02 01:00", "2014-12"),
    ("2014-12-20 23:00", "2014-12"),
    ("2014-12-31 23:00", "2015-01"),
    ("2015-07-04 12:00", "2014-07"),
    ("2015-12-31 23:00", "2015-12"),
    ("2021-05-05 05:00", "2015-01"),
]

_WORLD_POSITIONS = [
    *_INVALID_POSITIONS,
    (90.0, 0.0),
    (-90.0, -180.0),
    (-90.0, 180.0),
    (math.nextafter(90, 0), math.nextafter(180, 0)),
    (-1e-20, -1e-20),
    (-0.0, -0.0),
    (5e-324, -5e-324),
    (10.0, 540.0),
    (10.0, -900.5),
    (1.0, 1e15),
    (89.99997, 10.0),
    (89.99997, -170.0),
    (-89.99998, 77.0),
    (3.0, 179.99999),
    (3.0, -179.99999),
]

_HEADER = (
    "id,pickup_datetime,dropoff_datetime,"
    "pickup_latitude,pickup_longitude,dropoff_latitude,dropoff_longitude"
)
_TIMES = "2014-03-09 02:30:00,2014-03-09 02:45:00"
_COORDINATES = "42.18,-73.13,42.18,-73.13"
_LINES = [
    f"1,{_TIMES},{_COORDINATES}",
    f"1,{_TIMES},{_COORDINATES}",
    f"+2,{_TIMES},{_COORDINATES},,,surplus",
    f'"a, ""b"", c",{_TIMES}," 42.18 ", -7.313e1 ,"42.18",-73.13',
    f'"open,{_TIMES},{_COORDINATES}',
    f"{'x' * 20_000},{_TIMES},{_COORDINATES}",
    f"3,{_TIMES},42.,-73.,.5,1e999",
    f"4,{_TIMES},NaN,Infinity,42.1d,0x10",
    f"5,{_TIMES},N/A,４２,42.1\t,4 2",
    f"6,2014-02-30 10:00:00,2014-03-01 24:00:00,{_COORDINATES}",
    f"7,2014-3-1 10:00:00,2014-03-01T10:00:00,{_COORDINATES}",
    f"8,2014-03-01 10:00:00.5,2014-03-01 10:00:60,{_COORDINATES}",
    f"9,0000-01-01 00:00:00,1582-10-10 00:00:00,{_COORDINATES}",
    f"10,{_TIMES},0,0,0,0",
    "11,2014-03-09 02:30:00",
    ",,,,,,",
    "",
    "   ",
    "\t",
]


def _random_position_near(
    rng: random.Random, center: Position, degrees: float
) -> Position:
    return tuple(coord + rng.uniform(-degrees, degrees) for coord in center)


def trips() -> list[Trip]:
    """Build a few hundred trips, a third from one taxi stand, with invalid and duplicate rows."""
    rng = random.Random(1)

    def sample_position() -> Position:
        choices = (
            TAXI_STAND,
            CELL_CORNER,
            _random_position_near(rng, CELL_CORNER, 0.008),
            _random_position_near(rng, CELL_CORNER, 0.05),
        )
        edge_cases = rng.choice(_INVALID_POSITIONS), rng.choice(_BOUNDARY_POSITIONS)
        return rng.choices([*choices, *edge_cases], [33, 5, 40, 14, 6, 2])[0]

    def sample_offset() -> dt.timedelta:
        return dt.timedelta(
            seconds=900 * rng.randrange(8) + rng.choice([0, 0, 1, -1, 0.25])
        )

    rows = []
    for (timestamp, month), _ in product(_EDGE_CASE_TIMES, range(50)):
        start = (
            at(timestamp)
            + sample_offset()
            + dt.timedelta(hours=rng.choice([0, 0, 0, 3, 24, 168]))
        )
        end = start + sample_offset() * rng.choice([1, 1, 1, 2, -1])
        start, end = (None if rng.random() < 0.02 else time for time in (start, end))
        fleet = "green" if month < "2014" else rng.choice(["yellow", "green"])
        rows.append(
            trip(start, sample_position(), end, sample_position(), fleet, month)
        )
    rows += rng.sample(rows, 30)
    rows += [
        row._replace(fleet="green", file_month="2015-02")
        for row in rng.sample(rows, 20)
    ]
    rows += [
        trip("0001-01-01 00:00", TAXI_STAND, "9999-12-31 23:59:59", TAXI_STAND),
        trip("1582-10-10 10:00"),
    ]
    rows += [trip(fleet="green", month=label) for label in ("", "2014/1 é:%")]
    return [*rows, trip(None, month="2014-05")]


def csv_lines() -> list[tuple]:
    """Build CSV file lines that pair each header variant with the same malformed records."""
    columns = _HEADER.split(",")
    headers = {
        "a/yellow_tripdata_2014-03.csv": ", ".join(columns),
        "b/yellow_tripdata_2014-03.csv": _HEADER.upper().replace(
            "PICKUP_DATE", "TPEP_PICKUP_DATE"
        ),
        "a/green_tripdata_2014-03.csv": ",".join(f'"{name}"' for name in columns),
        "a/green_tripdata_2014-04.csv": f"{_HEADER},pickup_latitude,,Lpep_dropoff_datetime",
        "a/green_tripdata_2014-05.csv": ",".join(reversed(columns)),
        "a/green_tripdata_2014-06.csv": "id,pickup_datetime,dropoff_datetime,from_zone,to_zone",
        "a/green_tripdata_2014-07.csv": "",
        "a/green_tripdata_2014-08.csv": None,
        "2014-09.csv/undated é.csv": _HEADER,
    }
    rows = [("a/green_tripdata_2014-10.csv", 1, _HEADER)]
    for path, header in headers.items():
        numbered_lines = enumerate([header, *_LINES, header], start=1)
        rows += [
            (path, line_no, line)
            for line_no, line in numbered_lines
            if line is not None
        ]
    return rows


def demand_archive() -> list[tuple]:
    """Build demand rows with few latitudes, tied counts, negative hours and out-of-range years."""
    rng = random.Random(2)
    rows = [
        (
            year,
            rng.randint(1, 12),
            rng.randrange(-400, 8760),
            rng.choice([0.0, -0.0, -42.5, 42.18, 42.19 if year == 2015 else 42.18]),
            rng.randrange(7) / 100 - 73.13,
            rng.choice([1, 1, 2, rng.randrange(500), 2**40]),
            rng.choice([1, 1, 1, 2, 10, rng.randrange(-3, 30)]),
        )
        for year in [2014, 2015] * 150 + [2013, 2016] * 5
    ]
    bad_values = [
        *((column_index, None) for column_index in range(2, 7)),
        (3, NAN),
        (4, INF),
    ]
    invalid_rows = [
        (*row[:i], value, *row[i + 1 :])
        for row, (i, value) in product(rows[:2], bad_values)
    ]
    return [*rows, *rows[:20], *invalid_rows, (2017, 1, None, None, None, None, None)]


def make_positions(seed: int) -> list[Position]:
    """Build extreme positions, a cluster a few metres wide and duplicates at the taxi stand."""
    rng = random.Random(seed)
    cluster = [_random_position_near(rng, CELL_CORNER, 0.00003) for _ in range(60)]
    return [*_WORLD_POSITIONS, *cluster, *[TAXI_STAND] * 40]


def area_cells() -> list[tuple]:
    """Build areas with nested cells, fully covered parents, polar cells or no valid cells."""
    children = [f"drkp{digit}" for digit in ALPHABET]
    areas = [
        ["drkp9x", "drkp9x", "drkp9", "drkp9xzz", naive.geohash(*CELL_CORNER, 12)],
        [*children[1:], *(children[0] + digit for digit in ALPHABET)],
        children[1:],
        list(ALPHABET),
        ["zz", "0", "bp", "zzzzzzzzzzzz", "000000000000", "pb"],
        [None, "", "DRKP9X", " drkp9x", "drkp9x\n", "drkp9a", "drkp9é", "d" * 13],
        ["", "drkp9x", "drkp9w", "dr"],
    ]
    return [
        (area_id - 2, cell) for area_id, cells in enumerate(areas) for cell in cells
    ]


def taxi_stands() -> list[tuple]:
    """Build stands with duplicate or invalid positions, or radii that match no or all points."""
    rng = random.Random(3)
    stands = [
        (*_random_position_near(rng, CELL_CORNER, 0.02), rng.choice([50, 400, 1500]))
        for _ in range(20)
    ]
    stands += [(*TAXI_STAND, radius) for radius in (0, 0, -1, None, 100, 100)]
    stands += [(*position, 500) for position in _INVALID_POSITIONS]
    stands += [(42.17, 286.88, 2000), (-42.0, 107.0, 2**31 - 1), (90.0, 0.0, 10**7)]
    return [(100 - 2 * i, "Gare é ", *stand) for i, stand in enumerate(stands)]


def make_all_tables() -> dict[str, list[tuple]]:
    """Return the rows of every edge-case table, keyed by table name."""
    keys = [
        naive.zkey(*position)
        for position in make_positions(4)
        if naive.is_valid_position(*position)
    ]
    bits = [None, -1, 0, 1, 2, 3, 4, 5, 29, 30, 45, 50, 63, 64, 65]
    probes = [
        *product(_WORLD_POSITIONS, bits),
        *zip(make_positions(5)[-70:], bits * 5, strict=False),
    ]
    return {
        **make_trip_tables(trips()),
        "trip_csv_lines": csv_lines(),
        "demand_archive": demand_archive(),
        "gps_points": [
            (50 - i, *point, "é" * i or None)
            for i, point in enumerate(make_positions(6))
        ],
        "zkey_points": list(enumerate([*keys, None, MIN_KEY, MIN_KEY, MAX_KEY, -1, 0])),
        "search_probes": [
            (i, *point, key_bits) for i, (point, key_bits) in enumerate(probes)
        ],
        "area_cells": area_cells(),
        "taxi_stands": taxi_stands(),
    }
