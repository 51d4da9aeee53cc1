"""Tests for the demand backfill and the incremental cell count table."""

import pytest

from hailgrid.operators.demand import DemandSettings, demand_table
from hailgrid.operators.trips import file_months
from hailgrid.plans.backfill import backfill, open_demand_table
from hailgrid.plans.cell_counts import CellCountTable
from hailgrid.queries import demand_sql
from hailgrid.sources.files import SharedPath
from hailgrid.sources.tables import read_trips
from tests.builders import JFK, Stop, stop, trip, make_trips_df
from tests.compare import assert_same_table, get_file_mtimes, run_sql

MONTHS = ["2014-01", "2014-02", "2014-03"]
TRIPS = [trip(month=month) for month in MONTHS]


@pytest.fixture
def run(spark, tmp_path):
    return lambda trips, **kwargs: backfill(
        make_trips_df(spark, trips), str(tmp_path), **kwargs
    )


def assert_matches_full_recompute(spark, table_dir, trips):
    stored_df = open_demand_table(spark, str(table_dir)).read()
    assert_same_table(stored_df, demand_table(make_trips_df(spark, trips)))


def test_backfill_is_idempotent_regardless_of_row_order(run, tmp_path):
    assert run(TRIPS) == MONTHS
    mtimes_before = get_file_mtimes(tmp_path)
    assert run(reversed(TRIPS)) == []
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_backfill_reprocesses_uncommitted_months(spark, run, tmp_path, monkeypatch):
    assert run(TRIPS, months_per_step=1, max_steps=1) == MONTHS[:1]
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(SharedPath, "write_json", stop)
        run(TRIPS)
    assert_matches_full_recompute(spark, tmp_path, TRIPS[:1])
    assert run(TRIPS) == MONTHS[1:]
    assert_matches_full_recompute(spark, tmp_path, TRIPS)


@pytest.mark.parametrize(
    "february",
    [
        pytest.param([TRIPS[1]] * 3, id="two copies added"),
        pytest.param([trip(pickup=JFK, dropoff=JFK, month="2014-02")], id="moved"),
        pytest.param([], id="withdrawn"),
    ],
)
def test_backfill_rebuilds_only_changed_months(spark, run, tmp_path, february):
    run(TRIPS)
    updated_trips = [TRIPS[0], *february, TRIPS[2]]
    assert run(updated_trips) == ["2014-02"]
    assert_matches_full_recompute(spark, tmp_path, updated_trips)


def test_settings_change_rebuilds_only_months_in_range(run):
    run(TRIPS)
    month_range = {"first_month": "2014-02", "last_month": "2014-02"}
    assert run(TRIPS, settings=DemandSettings(horizon=0), **month_range) == ["2014-02"]


def test_overlapping_loads_count_each_month_once(spark, odd_dir, tmp_path):
    trips_df = read_trips(spark, odd_dir)
    table = CellCountTable(spark, str(tmp_path))
    months = file_months(trips_df)
    assert table.add(trips_df, months[:5]) == months[:5]
    assert table.add(trips_df, months[3:]) == months[5:]
    assert table.add(trips_df, months) == []
    assert sorted({month for _, month in table.applied_deliveries()}) == months
    assert_same_table(table.read(), run_sql(odd_dir, demand_sql.CELL_COUNTS_UPSERT))


def test_late_arriving_fleet_data_is_counted(spark, odd_dir, tmp_path):
    trips_df = read_trips(spark, odd_dir)
    table = CellCountTable(spark, str(tmp_path))
    months = file_months(trips_df)
    table.add(trips_df.where("fleet = 'yellow'"), months)
    assert table.add(trips_df, months) == file_months(trips_df.where("fleet = 'green'"))
    assert_same_table(table.read(), run_sql(odd_dir, demand_sql.CELL_COUNTS_UPSERT))
