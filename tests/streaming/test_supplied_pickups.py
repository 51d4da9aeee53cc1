"""Which pickups count as supplied, and what it costs. All trips are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from hailgrid.operators.series import pickups_with_cell_id
from hailgrid.queries.streams_sql import STREAM_SUPPLIED_PICKUPS
from hailgrid.runtime.session import create_small_df
from hailgrid.runtime.skew import PREAGGREGATE_THRESHOLD_ROWS
from hailgrid.sources.monthly_table import MonthlyTable
from hailgrid.sources.tables import read_trips
from hailgrid.streaming.activity import SuppliedPickups
from tests.builders import (
    JFK,
    TIMES_SQUARE,
    at,
    trip,
    make_trips_df,
    make_trip_tables,
    write_tables,
)
from tests.compare import assert_same_table, records_shuffled, collect_sorted, run_sql

SECOND = dt.timedelta(seconds=1)
TICK = dt.timedelta(microseconds=1)


def test_batch_shuffles_each_trip_endpoint_once(spark, tmp_path):
    times = [at("00:00") + 600 * SECOND * i for i in range(1000)]
    batch_df = make_trips_df(
        spark, [trip(time, TIMES_SQUARE, time + 300 * SECOND) for time in times]
    )
    job = SuppliedPickups(spark, str(tmp_path))
    assert records_shuffled(spark, lambda: job.apply(batch_df, 0)) < 2.1 * len(times)
    assert collect_sorted(job.result().agg(F.sum("pickups"), F.sum("supplied"))) == [
        (1000, 999)
    ]


@pytest.mark.parametrize("within", [1, 900, 86400])
def test_handles_ties_day_boundaries_duplicates_and_nulls_across_batches(
    spark, tmp_path, within
):
    rng = random.Random(within)
    # The last two are DST transitions in the session time zone.
    base_times = (
        "1970-01-01 00:00",
        "2014-02-01 00:00",
        "2014-03-09 02:00",
        "2014-11-02 02:00",
    )

    def random_endpoint():
        offset = rng.randint(-8, 8) * within * SECOND / 2 + rng.randint(-1, 1) * TICK
        return at(rng.choice(base_times)) + offset, rng.choice([TIMES_SQUARE, JFK])

    trips = [trip(*random_endpoint(), *random_endpoint()) for _ in range(100)]
    trips_with_nulls = [trip(None), trip(dropoff_ts=None), trip(pickup=(None, None))]
    batches = (
        [],
        trips[:40],
        trips_with_nulls,
        trips[40:60],
        trips[:20] * 2,
        trips[60:80],
        trips[80:],
    )
    job = SuppliedPickups(spark, f"{tmp_path}/job", within)
    statement = STREAM_SUPPLIED_PICKUPS.replace(
        "to_seconds(900)", f"to_seconds({within})"
    )
    for batch_id, batch in enumerate(batches):
        job.apply(make_trips_df(spark, batch), batch_id)
        input_dir = write_tables(tmp_path / "inbox", make_trip_tables(batch))
        assert_same_table(job.result(), run_sql(input_dir, statement))


def test_preaggregates_skewed_cell_day_before_shuffle(spark, tmp_path):
    pickup_times = "22:00:00", "22:00:01", "22:16:00", "22:16:01", "23:55:00"
    hot_key_trips = [
        trip(pickup_times[i % 5], TIMES_SQUARE, at("22:00") + i * TICK)
        for i in range(PREAGGREGATE_THRESHOLD_ROWS)
    ]
    other_trips = [
        trip("21:00", JFK, "22:01"),
        trip("2014-01-02 00:05", TIMES_SQUARE, "23:50"),
    ]
    input_dir = write_tables(
        tmp_path / "inbox", make_trip_tables(hot_key_trips + other_trips)
    )
    job = SuppliedPickups(spark, f"{tmp_path}/job")
    assert (
        records_shuffled(spark, lambda: job.apply(read_trips(spark, input_dir), 0))
        < 100
    )
    assert_same_table(job.result(), run_sql(input_dir, STREAM_SUPPLIED_PICKUPS))


def test_resumes_from_slot_based_state(spark, tmp_path):
    slot_0800 = (at("08:00") - at("1970-01-01")) // (900 * SECOND)
    slot_schema = (
        "slot long, unsupplied_at timestamp_ntz, pickups long, "
        "supplied_after timestamp_ntz, supplied_until timestamp_ntz"
    )
    # Dropoffs at 08:05 and 08:10 have supplied five pickups, but not those at 08:05 and 08:28.
    slot_rows = [
        (slot_0800, at("08:05"), 1, None, None),
        (slot_0800, None, 2, at("08:05"), None),
        (slot_0800 + 1, None, 3, None, at("08:25")),
        (slot_0800 + 1, at("08:28"), 1, None, None),
    ]
    batch_df = make_trips_df(
        spark, [trip("08:25", TIMES_SQUARE, "08:27", TIMES_SQUARE)]
    )
    keys_df = pickups_with_cell_id(batch_df).selectExpr(
        "file_month AS month", "cell_id"
    )
    state_table = MonthlyTable(
        spark, f"{tmp_path}/slots", f"month string, cell_id long, {slot_schema}"
    )
    state_table.merge_batch(
        keys_df.crossJoin(create_small_df(spark, slot_rows, slot_schema)), 4
    )

    job = SuppliedPickups(spark, str(tmp_path))
    results = collect_sorted(job.result(), "pickups", "supplied")
    for batch_id in (4, 5, 5):
        job.apply(batch_df, batch_id)
        results += collect_sorted(job.result(), "pickups", "supplied")
    assert results == [(7, 5), (7, 5), (8, 7), (8, 7)]
