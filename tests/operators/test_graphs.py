"""Test connected regions, shortest paths and district (community) detection."""

import random
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import col

from hailgrid.functions.grid import GridCell
from hailgrid.operators import districts, flows, regions
from hailgrid.queries import shared_sql as sql
from hailgrid.queries.flows import flow_districts
from hailgrid.runtime.session import create_small_df
from tests.builders import trip, make_trips_df
from tests.compare import collect_sorted, run_sql


def flood_fill(cells):
    unvisited, components = set(cells), set()
    while unvisited:
        component = [unvisited.pop()]
        for x, y in component:
            neighbors = unvisited & set(
                product(range(x - 1, x + 2), range(y - 1, y + 2))
            )
            unvisited -= neighbors
            component += neighbors
        components.add(frozenset(component))
    return components


def test_regions_merge_across_tile_boundaries(spark):
    rng = random.Random(0)
    coords = {
        (rng.randrange(1000, 1050), rng.randrange(1000, 1050)) for _ in range(1100)
    }
    coords |= {(step, step) for step in range(2000, 2300)}
    cell_id = GridCell(col("x"), col("y"), 25).id
    cells = create_small_df(spark, coords, "x long, y long").withColumn(
        "cell_id", cell_id
    )
    actual = defaultdict(set)
    for row in regions.with_component_labels(cells, 5, first_tile_bits=4).collect():
        actual[row.label].add((row.x, row.y))
    assert set(map(frozenset, actual.values())) == flood_fill(coords)


def test_shortest_paths_break_ties_by_fewest_hops(spark):
    edges = [
        (1, 2, 5),
        (2, 3, 5),
        (1, 3, 10),
        (3, 4, 1),
        (1, 4, 99),
        (4, 1, 1),
        (9, 1, 1),
    ]
    paths = flows.shortest_paths(
        create_small_df(spark, edges, "origin long, destination long, seconds long"),
        create_small_df(spark, [(1,)], "cell_id long"),
    )
    assert collect_sorted(paths) == [(1, 0, 0), (2, 5, 1), (3, 10, 1), (4, 11, 2)]


def modularity_and_best_merge(rides, get_district):
    weights = Counter(frozenset(map(get_district, ride)) for ride in rides)
    degrees = Counter(get_district(cell) for ride in rides for cell in ride)
    share = {district: n / (2 * len(rides)) for district, n in degrees.items()}
    modularity = sum(
        weights[frozenset([d])] / len(rides) - share[d] ** 2 for d in share
    )
    pairs = ((*pair, n) for pair, n in weights.items() if len(pair) == 2)
    gains = (n / len(rides) - 2 * share[a] * share[b] for a, b, n in pairs)
    return modularity, max(gains, default=0)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_district_modularity_beats_coarse_grid_with_no_merge_gain(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    routes = run_sql(
        data_dir, f"{sql.with_trips()} SELECT origin, destination FROM rides"
    )
    rides = [tuple(route.values()) for route in routes.to_pylist()]
    actual = collect_sorted(flow_districts(spark, data_dir))
    district_by_cell = {cell: district for cell, _, district in actual}

    degrees = Counter(cell for ride in rides for cell in ride)
    assert [row[:2] for row in actual] == sorted(degrees.items())
    assert all(
        district_by_cell[label] == label <= cell
        for cell, label in district_by_cell.items()
    )
    modularity, max_merge_gain = modularity_and_best_merge(rides, district_by_cell.get)
    assert modularity >= modularity_and_best_merge(rides, lambda cell: cell[:5])[0]
    assert max_merge_gain <= 0.001


def test_districts_group_by_trip_flow_not_proximity(spark):
    groups = [
        [(42 + 0.1 * step, -73 + 0.1 * group) for step in range(4)]
        for group in range(2)
    ]
    rides = [
        trip(pickup=a, dropoff=b) for group in groups for a, b in product(group, group)
    ]
    actual = districts.flow_districts(make_trips_df(spark, rides))
    assert [row["count"] for row in actual.groupBy("district").count().collect()] == [
        4,
        4,
    ]
