"""Test the physical plan properties that query performance depends on at scale."""

import re

import pytest

from hailgrid.queries.catalog import all_queries
from tests.builders import session_settings
from tests.compare import get_plan

QUERIES = all_queries()

# The JVM interprets methods above this bytecode size and never JIT-compiles them.
JIT_LIMIT_BYTES = 8000

# Queries whose final plan does heavy arithmetic, parsing or joining for every input row.
NARROW_QUERIES = [
    "area_buffer",
    "assign_cells",
    "cell_adjacency",
    "cell_bounds",
    "cell_flows",
    "csv_schema_report",
    "demand_lag_features",
    "demand_projection",
    "neighborhood_pickups",
    "next_pickup_wait",
    "valid_endpoints",
    "zorder_box_search",
    "zorder_ranges",
    "zorder_search",
]


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_plan(df), re.MULTILINE)


@pytest.mark.parametrize("name", NARROW_QUERIES)
def test_plan_uses_jit_compilable_codegen_and_equi_joins(spark, small_dir, name):
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        df = QUERIES[name].run(spark, small_dir)
        method_sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", get_plan(df, "codegen"))
    assert method_sizes
    assert all(0 < int(size) <= JIT_LIMIT_BYTES for size in method_sizes)
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SinglePartition", get_plan(df)
    )


def test_demand_scans_each_table_once_without_joins(spark, small_dir):
    operators = get_plan_operators(QUERIES["demand_projection"].run(spark, small_dir))
    assert (operators.count("Scan"), operators.count("Exchange")) == (3, 2)
    assert not [name for name in operators if "Join" in name]


def test_validation_filters_are_pushed_down_to_scans(spark, small_dir):
    plan = get_plan(QUERIES["demand_projection"].run(spark, small_dir))
    assert (
        len(re.findall(r"PushedFilters: .*GreaterThan\(pickup_latitude,35.0\)", plan))
        == 3
    )


@pytest.mark.parametrize("name", ["latest_demand_preview", "top_cells_by_hour"])
def test_top_n_queries_apply_group_limit_before_shuffle(spark, small_dir, name):
    assert (
        get_plan_operators(QUERIES[name].run(spark, small_dir)).count(
            "WindowGroupLimit"
        )
        == 2
    )


def test_neighborhood_pickups_shuffle_keys_include_cell_id(spark, small_dir):
    plan = get_plan(QUERIES["neighborhood_pickups"].run(spark, small_dir))
    shuffle_keys = re.findall(r"hashpartitioning\((.*?)\)", plan)
    assert shuffle_keys and all("cell_id" in key for key in shuffle_keys)


def test_sort_by_hour_returns_sorted_rows(spark, small_dir):
    rows = QUERIES["sort_by_hour"].run(spark, small_dir).collect()
    assert len({row.file_month for row in rows}) > 1
    assert rows == sorted(
        rows, key=lambda row: (row.file_month, -row.tf, row.lat, row.lon)
    )
