"""Queries for trip ingestion, validation and data quality reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hailgrid.functions import clock
from hailgrid.operators import deliveries, trips
from hailgrid.plans import ingest
from hailgrid.queries.inputs import read_deliveries, read_valid_trips
from hailgrid.runtime.session import new_scratch_dir
from hailgrid.sources.tables import GREEN, YELLOW_2014, YELLOW_2015, read_trips


def normalize_yellow_2014(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize yellow taxi trips from the 2014 layout to the canonical schema."""
    return read_trips(spark, data_dir, [YELLOW_2014])


def normalize_yellow_2015(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize yellow taxi trips from the 2015 layout to the canonical schema."""
    return read_trips(spark, data_dir, [YELLOW_2015])


def normalize_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize green taxi trips to the canonical schema."""
    return read_trips(spark, data_dir, [GREEN])


def union_fleets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid trips from all layouts, keeping duplicates."""
    return read_valid_trips(spark, data_dir)


def trip_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips where both timestamps and all four coordinates are non-null."""
    return read_trips(spark, data_dir).where(trips.trip_is_complete())


def trip_in_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with both endpoints strictly inside the service area."""
    return read_trips(spark, data_dir).where(trips.trip_is_in_area())


def split_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every trip, valid or not, into a pickup row and a dropoff row."""
    endpoints_df = trips.explode_endpoints(read_trips(spark, data_dir))
    return endpoints_df.select(
        "fleet", "file_month", trips.endpoint_type(), *trips.ENDPOINT_FIELDS
    )


def endpoint_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return endpoints with a non-null timestamp and position, checking each independently."""
    return split_endpoints(spark, data_dir).where(trips.endpoint_is_complete())


def endpoint_in_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return endpoints strictly inside the service area, checking each independently."""
    return split_endpoints(spark, data_dir).where(trips.SERVICE_AREA.holds())


def valid_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return independently validated endpoints with their hour bucket and cell."""
    endpoints_df = trips.with_hour_and_cell(
        trips.good_ends(read_trips(spark, data_dir))
    )
    return endpoints_df.select(
        "fleet",
        "file_month",
        trips.endpoint_type(),
        *trips.ENDPOINT_FIELDS,
        "tf",
        "cell",
    )


def hour_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup and dropoff timestamps with their cyclic hour buckets."""
    bucket_cols = (
        clock.hour_bucket(col(f"{endpoint}_ts")).alias(f"{endpoint}_tf")
        for endpoint in trips.ENDPOINTS
    )
    return read_trips(spark, data_dir).select(
        "fleet", "pickup_ts", "dropoff_ts", *bucket_cols
    )


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid trips from all layouts to one table and read it back. Quarantine the rest."""
    output_dir = new_scratch_dir(spark, "clean-trips")
    return ingest.store_clean_trips(read_trips(spark, data_dir), output_dir).accepted()


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejections by reason, partly valid trips and accepted anomalies per fleet and month."""
    return trips.quality_report(read_trips(spark, data_dir))


def repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates among the valid trips. The demand jobs count every occurrence."""
    return trips.find_duplicate_trips(read_valid_trips(spark, data_dir))


def trip_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw CSV as typed trips, quarantine invalid rows and return each data line's status."""
    files = read_deliveries(spark, data_dir)
    trip_store = ingest.store_csv_trips(files, new_scratch_dir(spark, "csv-trips"))
    return trip_store.all_rows().drop("line_text")


def csv_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's columns and inferred types to detect schema drift and malformed data."""
    return deliveries.schema_report(read_deliveries(spark, data_dir))
