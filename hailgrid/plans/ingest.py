"""Jobs that ingest raw input into tables and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, when

from hailgrid.operators import deliveries, zorder
from hailgrid.operators.trips import OK, trip_status
from hailgrid.runtime.skew import find_hot_keys
from hailgrid.sources.screened import ValidatedTable
from hailgrid.sources.tables import FIELDS_SCHEMA, TRIP_SCHEMA
from hailgrid.sources.trip_csv import CsvFiles


def clean_trip_table(spark: SparkSession, table_dir: str) -> ValidatedTable:
    """Return the canonical trip table, partitioned by fleet and month for partition pruning."""
    return ValidatedTable(spark, table_dir, TRIP_SCHEMA, ["fleet", "file_month"])


def store_clean_trips(trips: DataFrame, output_dir: str) -> ValidatedTable:
    """Write valid trips and quarantine the rest, in one scan and without a shuffle."""
    table = clean_trip_table(trips.sparkSession, output_dir)
    table.write(trips.withColumn("status", trip_status()))
    return table


def store_csv_trips(files: CsvFiles, output_dir: str) -> ValidatedTable:
    """Write valid trips from CSV files as typed rows. Quarantined lines also keep their raw text."""
    parsed = deliveries.parse_lines(files)
    schema = f"file_path string, line_no long, line_text string, {FIELDS_SCHEMA}"
    table = ValidatedTable(parsed.sparkSession, output_dir, schema)
    table.write(
        parsed.withColumn("line_text", when(col("status") != OK, col("line_text")))
    )
    return table


def store_by_zorder(
    points: DataFrame,
    output_dir: str,
    id_col: str = "point_id",
    n_files: int | None = None,
    split_hot_keys: bool = False,
) -> DataFrame:
    """Write points to ``points/`` sorted by Z-order key, and read them back.

    Files cover disjoint key ranges, so Parquet statistics let a range query skip most of them.
    This forces all points with the same key into one file. With ``split_hot_keys``, a key with too
    many points for one task is instead split across dedicated files: each hot key, and each key
    range between hot keys, gets its own ``band=<n>`` partition. Points with invalid coordinates
    go to ``unusable/``.
    """
    keyed = zorder.with_keys(points)
    zkey = col("zkey")
    path = f"{output_dir}/points"
    hot_keys = find_hot_keys(keyed, zkey) if split_hot_keys else []
    clustered = zorder.cluster_by_key(keyed, id_col, n_files, hot_keys)
    if hot_keys:
        band = 2 * size(F.filter(lit(hot_keys), lambda key: key < zkey)) + zkey.isin(
            hot_keys
        ).cast("int")
        banded = clustered.withColumn("band", band).sortWithinPartitions(
            "band", "zkey", id_col
        )
        banded.write.parquet(path, partitionBy="band")
    else:
        clustered.write.parquet(path)
    zorder.invalid_points(points).write.parquet(f"{output_dir}/unusable")
    return (
        points.sparkSession.read.schema(keyed.schema)
        .parquet(path)
        .select(*keyed.columns)
    )
