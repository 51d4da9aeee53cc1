"""Test rebalancing plans against a maximum bipartite matching of individual taxis."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from hailgrid.functions.grid import GridCell, cell_from_id
from hailgrid.operators.rebalancing import plan_moves
from hailgrid.queries import shared_sql as sql
from hailgrid.queries.flows import taxi_rebalancing
from hailgrid.runtime.session import create_small_df
from tests.compare import run_sql


def touch(cell_a, cell_b):
    return max(abs(cell_a[0] - cell_b[0]), abs(cell_a[1] - cell_b[1])) == 1


def max_matching_size(surplus):
    """Return the maximum matching size between taxi surpluses and deficits, keyed by ``(x, y)``."""
    deficit_slots = [(cell, i) for cell, n in surplus.items() for i in range(-n)]
    matches = {}

    def try_augment(cell, visited):
        for slot in deficit_slots:
            if touch(cell, slot[0]) and slot not in visited:
                visited.add(slot)
                if slot not in matches or try_augment(matches[slot], visited):
                    matches[slot] = cell
                    return True
        return False

    return sum(
        try_augment(cell, set()) for cell, n in surplus.items() for _ in range(n)
    )


def assert_feasible_and_near_optimal(surplus, moves, min_ratio):
    moved_by_cell = Counter()
    for origin, destination, taxis in moves:
        assert (
            touch(origin, destination)
            and surplus[origin] > 0 > surplus[destination]
            and taxis > 0
        )
        moved_by_cell.update({origin: taxis, destination: taxis})
    assert all(n <= abs(surplus[cell]) for cell, n in moved_by_cell.items())
    assert moved_by_cell.total() / 2 >= min_ratio * max_matching_size(surplus)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_hourly_plans_are_feasible_and_near_optimal(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    balances_sql = f"""{sql.with_trips()}
        SELECT hour_start, cell, floor(any_value(lon) / 360 * 32768) AS x,
               floor(any_value(lat) / 180 * 32768) AS y, sum(if(kind = 'dropoff', 1, -1))::INT AS n
        FROM ends GROUP BY hour_start, cell"""
    surplus = defaultdict(dict)
    coords = {}
    moves = defaultdict(list)
    for row in run_sql(data_dir, balances_sql).to_pylist():
        coords[row["cell"]] = row["x"], row["y"]
        surplus[row["hour_start"]][row["x"], row["y"]] = row["n"]
    for row in taxi_rebalancing(spark, data_dir).collect():
        origin = coords[row.origin]
        destination = coords[row.destination]
        cells = surplus[row.hour_start]
        assert (row.spare, -row.shortfall) == (cells[origin], cells[destination])
        moves[row.hour_start].append((origin, destination, row.taxis))
    for hour, cells in surplus.items():
        assert_feasible_and_near_optimal(cells, moves[hour], 0.99)


def test_plan_is_near_optimal_with_small_tiles(spark):
    rng = random.Random(0)
    surplus = {
        (x, y): rng.randint(-2, 2) for x in range(100, 120) for y in range(100, 120)
    }
    rows = [(0, *cell, n) for cell, n in surplus.items()]
    cells = create_small_df(spark, rows, "h long, x long, y long, n long")
    cell_id = GridCell(F.col("x"), F.col("y"), 30).id
    moves = plan_moves(
        cells.select("h", cell_id, "n").toDF("epoch_hour", "cell_id", "spare"), 6, 3
    )
    endpoints = (
        struct(cell_from_id(6, col).x, cell_from_id(6, col).y)
        for col in ("origin", "target")
    )
    assert_feasible_and_near_optimal(
        surplus, moves.select(*endpoints, "taxis").collect(), 0.98
    )
