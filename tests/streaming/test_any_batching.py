"""Test that streaming results are independent of arrival order and survive restarts."""

import random
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from hailgrid.models import features
from hailgrid.models.forest import COUNT_FOREST, DemandForest
from hailgrid.queries import streams_sql
from hailgrid.sources.tables import read_table, stream_table, stream_trips
from hailgrid.streaming.activity import BusySpells, SuppliedPickups
from hailgrid.streaming.counts import LiveCellCounts, LiveDemand, SurgeAlerts
from hailgrid.streaming.feeds import DemandScoringJob, TripIngest, UniqueTrips
from tests import odd_tables
from tests.builders import Stop, make_trip_tables, write_tables
from tests.compare import assert_same_table, run_sql


def split_into_random_batches(rows, n_batches):
    shuffled = random.Random(0).sample(rows, len(rows))
    return [shuffled[i::n_batches] for i in range(n_batches)]


def crash_after_next_batch(job, stream):
    """Fail after a batch is written but before Spark commits it, forcing a replay on restart."""
    original_apply = job.apply

    def apply_then_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise Stop

    job.apply = apply_then_fail
    with pytest.raises(StreamingQueryException, match="Stop"):
        job.catch_up(stream)


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        pytest.param(UniqueTrips, streams_sql.STREAM_UNIQUE_TRIPS, id="unique trips"),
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
def test_out_of_order_trips_match_sql_after_crash_recovery(
    spark, tmp_path, job_type, statement
):
    input_dir = tmp_path / "inbox"
    job_dir = f"{tmp_path}/job"
    first, second, third = split_into_random_batches(odd_tables.trips(), 3)

    stream = stream_trips(spark, write_tables(input_dir, make_trip_tables(first)))
    assert_same_table(
        job_type(spark, job_dir).catch_up(stream).result(),
        run_sql(input_dir, statement),
    )
    write_tables(input_dir, make_trip_tables(second))
    crash_after_next_batch(job_type(spark, job_dir), stream)
    write_tables(input_dir, make_trip_tables(third))
    assert_same_table(
        job_type(spark, job_dir).catch_up(stream).result(),
        run_sql(input_dir, statement),
    )


def test_ingest_is_exactly_once_across_micro_batches_and_restart(spark, tmp_path):
    for batch in split_into_random_batches(odd_tables.trips(), 4):
        input_dir = write_tables(tmp_path / "inbox [new]", make_trip_tables(batch))
    for _ in range(2):
        job = TripIngest(spark, f"{tmp_path}/job").catch_up(
            stream_trips(spark, input_dir, 1)
        )
    assert len(list(tmp_path.glob("job/checkpoint/commits/[0-9]*"))) == 4
    reference_dir = write_tables(
        tmp_path / "plain", make_trip_tables(odd_tables.trips())
    )
    assert_same_table(
        job.result(), run_sql(reference_dir, streams_sql.STREAM_TRIP_INGEST)
    )


def test_streaming_predictions_match_batch_predictions(spark, odd_dir, tmp_path):
    archive_df = read_table(spark, odd_dir, "demand_archive")
    features_df = features.prepare_features(archive_df)
    forest = DemandForest.fit(features_df, replace(COUNT_FOREST, n_trees=5))
    input_dir = tmp_path / "inbox"
    job_dir = f"{tmp_path}/job"
    first, second = split_into_random_batches(odd_tables.demand_archive(), 2)

    stream = stream_table(
        spark, write_tables(input_dir, {"demand_archive": first}), "demand_archive"
    )
    crash_after_next_batch(DemandScoringJob(spark, job_dir, forest), stream)
    write_tables(input_dir, {"demand_archive": second})
    job = DemandScoringJob(spark, job_dir, forest).catch_up(stream)

    assert_same_table(
        job.result(),
        forest.score(features_df).select(*archive_df.columns, "prediction"),
    )
    assert job.incomplete_rows().count() == archive_df.count() - features_df.count()
