"""Streaming queries, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from hailgrid.models.features import TEST_YEAR, TRAIN_YEAR, filter_years
from hailgrid.models.forest import COUNT_FOREST, DemandForest
from hailgrid.plans.forecasting import load_or_train_forest, read_demand_year
from hailgrid.runtime.session import new_scratch_dir
from hailgrid.sources.tables import stream_table, stream_trips
from hailgrid.streaming.activity import BusySpells, SuppliedPickups
from hailgrid.streaming.base import StreamJob
from hailgrid.streaming.counts import LiveCellCounts, LiveDemand, SurgeAlerts
from hailgrid.streaming.feeds import DemandScoringJob, TripIngest, UniqueTrips


def _run_trip_stream_job(
    job_cls: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    job = job_cls(spark, new_scratch_dir(spark, job_cls.__name__))
    return job.catch_up(stream_trips(spark, data_dir)).result()


def stream_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming trips, route them to a clean or quarantine table, and return row counts."""
    return _run_trip_stream_job(TripIngest, spark, data_dir)


def stream_unique_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid trips, including those redelivered in later files."""
    return _run_trip_stream_job(UniqueTrips, spark, data_dir)


def stream_cell_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count pickups and dropoffs per cell and hour."""
    return _run_trip_stream_job(LiveCellCounts, spark, data_dir)


def stream_demand_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly demand tables, updating them as late dropoffs arrive."""
    return _run_trip_stream_job(LiveDemand, spark, data_dir)


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for three-hour windows with at least triple the previous window's pickups."""
    return _run_trip_stream_job(SurgeAlerts, spark, data_dir)


def stream_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each cell's pickups into sessions of continuous activity."""
    return _run_trip_stream_job(BusySpells, spark, data_dir)


def stream_supplied_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups that closely follow a dropoff in the same cell, per day and cell."""
    return _run_trip_stream_job(SuppliedPickups, spark, data_dir)


def stream_score_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test-year rows as they arrive, using a count forest trained and saved in advance."""
    model_path = new_scratch_dir(spark, "forest")
    load_or_train_forest(
        read_demand_year(spark, data_dir, TRAIN_YEAR), model_path, COUNT_FOREST
    )
    job = DemandScoringJob(
        spark, new_scratch_dir(spark, "scoring"), DemandForest.load(spark, model_path)
    )
    stream_df = filter_years(stream_table(spark, data_dir, "demand_archive"), TEST_YEAR)
    return job.catch_up(stream_df).result().drop("file_year")
