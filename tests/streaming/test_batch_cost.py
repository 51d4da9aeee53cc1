"""Test write amplification and state size of streaming jobs over many batches in one month."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from hailgrid.queries import streams_sql
from hailgrid.sources.monthly_table import MonthlyTable
from hailgrid.streaming.activity import BusySpells, SuppliedPickups
from hailgrid.streaming.counts import LiveCellCounts, LiveDemand, SurgeAlerts
from tests.builders import (
    TIMES_SQUARE,
    Stop,
    trip,
    make_trips_df,
    make_trip_tables,
    write_tables,
)
from tests.compare import assert_same_table, run_sql

N_BATCHES = 20


def make_day_trips(day):
    start = dt.datetime(2014, 1, 1 + day, 8)
    times = (start + dt.timedelta(minutes=7 * i) for i in range(6))
    return [
        trip(time, TIMES_SQUARE, time + dt.timedelta(minutes=5), TIMES_SQUARE)
        for time in times
    ]


def count_rows_by_file(directory):
    return {
        path: pq.read_metadata(path).num_rows for path in directory.rglob("*.parquet")
    }


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        pytest.param(
            LiveCellCounts, streams_sql.STREAM_CELL_HOUR_COUNTS, id="cell counts"
        ),
        pytest.param(LiveDemand, streams_sql.STREAM_DEMAND_TABLE, id="demand"),
        pytest.param(SurgeAlerts, streams_sql.STREAM_SURGE_ALERTS, id="surge alerts"),
        pytest.param(BusySpells, streams_sql.STREAM_BUSY_SPELLS, id="busy spells"),
        pytest.param(
            SuppliedPickups, streams_sql.STREAM_SUPPLIED_PICKUPS, id="supplied pickups"
        ),
    ],
)
def test_write_amplification_is_bounded(spark, tmp_path, job_type, statement):
    all_trips = [row for day in range(N_BATCHES) for row in make_day_trips(day)]
    job_type(spark, f"{tmp_path}/at-once").apply(make_trips_df(spark, all_trips), 0)
    baseline_row_count = sum(count_rows_by_file(tmp_path / "at-once").values())

    job = job_type(spark, f"{tmp_path}/job")
    rows_written = {}
    for day in range(N_BATCHES):
        job.apply(make_trips_df(spark, make_day_trips(day)), day)
        rows_written |= count_rows_by_file(tmp_path / "job")
    assert sum(rows_written.values()) <= 2.5 * baseline_row_count
    assert (
        sum(count_rows_by_file(tmp_path / "job").values()) <= 1.2 * baseline_row_count
    )
    input_dir = write_tables(tmp_path / "inbox", make_trip_tables(all_trips))
    assert_same_table(job.result(), run_sql(input_dir, statement))


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        pytest.param(LiveDemand, streams_sql.STREAM_DEMAND_TABLE, id="demand"),
        pytest.param(SurgeAlerts, streams_sql.STREAM_SURGE_ALERTS, id="surge alerts"),
    ],
)
def test_recovers_from_crash_between_table_merges(
    spark, tmp_path, monkeypatch, job_type, statement
):
    job = job_type(spark, f"{tmp_path}/job")
    batch_df = make_trips_df(spark, make_day_trips(0))
    job.apply(batch_df, 0)
    original_merge_batch = MonthlyTable.merge_batch

    def merge_then_fail(*args):
        original_merge_batch(*args)
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(MonthlyTable, "merge_batch", merge_then_fail)
        job.apply(batch_df, 1)
    job.apply(batch_df, 1)
    input_dir = write_tables(
        tmp_path / "inbox", make_trip_tables(make_day_trips(0) * 2)
    )
    assert_same_table(job.result(), run_sql(input_dir, statement))
