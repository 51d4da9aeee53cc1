"""Input readers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from hailgrid.operators.trips import valid_trips
from hailgrid.sources.tables import read_table, read_trips
from hailgrid.sources.trip_csv import CsvFiles


def read_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the union of valid trips from all source layouts, keeping duplicates."""
    return valid_trips(read_trips(spark, data_dir))


def read_deliveries(spark: SparkSession, data_dir: str) -> CsvFiles:
    """Read the raw CSV files stored line by line in the ``trip_csv_lines`` table."""
    return CsvFiles.from_lines(read_table(spark, data_dir, "trip_csv_lines"))
