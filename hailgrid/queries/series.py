"""Time-series demand queries."""

from pyspark.sql import DataFrame, SparkSession

from hailgrid.operators import series
from hailgrid.queries.inputs import read_valid_trips


def demand_past_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's hourly pickups with cumulative dropoffs from strictly earlier hours."""
    return series.past_only_demand(read_valid_trips(spark, data_dir))


def demand_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-hour, 1-day and 1-week pickup lags and recent dropoffs for each active cell-hour."""
    return series.lag_features(read_valid_trips(spark, data_dir))


def dense_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily pickups per district with a seven-day moving average."""
    daily_df = series.daily_pickups(read_valid_trips(spark, data_dir))
    return series.with_moving_mean(series.fill_missing_days(daily_df))


def weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each cell's pickups and dropoffs by weekday and hour."""
    return series.weekly_profile(read_valid_trips(spark, data_dir))


def top_cells_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cells by pickup count for each fleet and hour of the week."""
    return series.top_cells_by_hour(read_valid_trips(spark, data_dir))


def year_over_year_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cell's monthly pickups in 2015 against 2014."""
    return series.year_over_year(read_valid_trips(spark, data_dir))


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's mean daily pickups on holidays and non-holidays."""
    return series.holiday_effect(read_valid_trips(spark, data_dir))


def demand_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect pickup surges by z-score against each cell's baseline for that hour of day."""
    return series.detect_surges(read_valid_trips(spark, data_dir))


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean wait from a dropoff to the next pickup in the same cell."""
    return series.next_pickup_waits(read_valid_trips(spark, data_dir))
