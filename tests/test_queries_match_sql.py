"""Test every query that has reference SQL against DuckDB on the same tables."""

import pytest

from hailgrid.queries.catalog import all_queries
from tests.compare import assert_same_table, run_sql

QUERIES = {name: query for name, query in all_queries().items() if query.sql}

# Queries that choose between a broadcast and a salted join, or that split hot keys.
SIZE_AWARE_QUERIES = [
    "area_buffer",
    "area_compaction",
    "area_pickups",
    "baseline_forecast_metrics",
    "busy_regions",
    "csv_schema_report",
    "feature_drift",
    "flow_rank",
    "forecast_features",
    "nearest_points",
    "nearest_stand_demand",
    "stand_radius_demand",
    "travel_time_reach",
    "trip_csv_ingest",
    "zorder_block_counts",
    "zorder_cluster",
    "zorder_search",
]


def assert_matches_sql(spark, name, data_dir):
    query = QUERIES[name]
    assert_same_table(query.run(spark, data_dir), run_sql(data_dir, query.sql))


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_sample_edge_case_and_empty_tables(spark, request, name, tables):
    assert_matches_sql(spark, name, request.getfixturevalue(tables))


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("name", SIZE_AWARE_QUERIES)
def test_matches_sql_without_broadcast_joins(spark, odd_dir, name):
    assert_matches_sql(spark, name, odd_dir)
