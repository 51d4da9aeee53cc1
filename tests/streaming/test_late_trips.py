"""Test how late-arriving trips affect previously stored results."""

from hailgrid.streaming.activity import BusySpells, SuppliedPickups
from hailgrid.streaming.closed_hours import FinalizedHourlyCountsJob
from hailgrid.streaming.counts import LiveDemand, SurgeAlerts
from hailgrid.streaming.feeds import UniqueTrips
from tests.builders import LAGUARDIA, JFK, TIMES_SQUARE, at, trip, make_trips_df
from tests.compare import collect_sorted


def collect_batch_results(job, batches, *columns):
    """Apply the batches in order and return the job's sorted result after each one."""
    results = []
    for batch_id, trips in enumerate(batches):
        job.apply(make_trips_df(job.spark, trips), batch_id)
        results.append(collect_sorted(job.result(), *columns))
    return results


def test_late_pickup_merges_sessions_across_month_boundary(spark, tmp_path):
    start = "2014-01-31 23:20"
    middle = "2014-01-31 23:50"
    end = "2014-02-01 00:20"
    batches = [trip(start), trip(end), trip("2014-02-01 00:50:01")], [trip(middle)]
    results = collect_batch_results(BusySpells(spark, str(tmp_path)), batches)
    assert results == [[], [("dr5ru7", at(start), at(end), 3)]]


def test_late_dropoff_marks_pickups_in_next_15_minutes_as_supplied(spark, tmp_path):
    times = "08:10:00", "08:10:01", "08:25:00", "08:25:01"
    pickups = [trip(time, TIMES_SQUARE, "09:00", LAGUARDIA) for time in times]
    batches = pickups, [trip("07:00", JFK, "08:10", TIMES_SQUARE)]
    results = collect_batch_results(
        SuppliedPickups(spark, str(tmp_path)), batches, "pickups", "supplied"
    )
    assert results == [[(4, 0)], [(1, 0), (4, 2)]]


def test_late_pickups_retract_surge_alerts(spark, tmp_path):
    batches = [trip("2014-02-01 00:10")] * 4, [trip("2014-01-31 21:30")] * 2
    results = collect_batch_results(
        SurgeAlerts(spark, str(tmp_path)), batches, "pickups", "previous_pickups"
    )
    assert results == [[(4, 0)] * 3, []]


def test_late_dropoffs_insert_then_update_demand_row(spark, tmp_path):
    batches = (
        [trip("08:00", TIMES_SQUARE, "08:30", LAGUARDIA)],
        [trip("05:00", JFK, "06:00", TIMES_SQUARE)],
        [trip("05:00", JFK, "10:59", TIMES_SQUARE)],
    )
    results = collect_batch_results(
        LiveDemand(spark, str(tmp_path)), batches, "tf", "d_cnt"
    )
    assert results == [[], [(272, 1)], [(272, 2)]]


def test_deduplication_state_survives_batch_with_no_new_trips(spark, tmp_path):
    batches = (
        [trip(None)],
        [trip()],
        [trip(month="2015-06")],
        [trip(), trip(fleet="green")],
    )
    results = collect_batch_results(UniqueTrips(spark, str(tmp_path)), batches)
    assert list(map(len, results)) == [0, 1, 1, 2]


def test_finalizes_hours_once_and_stores_late_trips_separately(spark, tmp_path):
    def make_trip(start):
        return trip(start, TIMES_SQUARE, start, TIMES_SQUARE)

    job = FinalizedHourlyCountsJob(spark, str(tmp_path), allowance_hours=2)
    batches = (
        [make_trip("08:10"), make_trip("10:59"), make_trip("2021-01-01 00:00")],
        [make_trip("08:20"), make_trip("11:00")],
        [make_trip("08:30"), make_trip("09:00"), make_trip("12:00")],
    )
    hour_8_row = (at("08:00"), 2, 1)
    hour_9_row = (at("09:00"), 1, 2)
    results = collect_batch_results(job, batches, "hour_start", "pickups", "batch_no")
    assert results == [[], [hour_8_row], [hour_8_row, hour_9_row]]

    job.apply(make_trips_df(spark, batches[-1]), 2)
    assert job.result().count() == 2
    assert collect_sorted(job.late_trips(), "pickup_ts", "batch_no") == [
        (at("08:30"), 2)
    ]
    assert collect_sorted(job.open_hours(), "pickups") == [(1,)] * 4
