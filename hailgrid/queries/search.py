"""Spatial search queries by Z-order key and by distance."""

from pyspark.sql import DataFrame, SparkSession

from hailgrid.operators import proximity, stands, zorder
from hailgrid.operators.zorder import Rectangle
from hailgrid.plans import ingest
from hailgrid.queries.inputs import read_valid_trips
from hailgrid.runtime.session import new_scratch_dir
from hailgrid.sources.tables import read_table

DOWNTOWN = Rectangle(south=42.17, north=42.20, west=-73.15, east=-73.10)


def _read(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def zorder_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the GPS points clustered by Z-order key, and read them back."""
    points_df = read_table(spark, data_dir, "gps_points")
    clustered_df = ingest.store_by_zorder(points_df, new_scratch_dir(spark, "zorder"))
    return clustered_df.select("point_id", "zkey", "lat", "lon", "remark")


def zorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record's Z-order key into coordinates."""
    return zorder.with_positions(read_table(spark, data_dir, "zkey_points")).drop(
        "zkey"
    )


def zorder_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged key ranges that cover each probe's 3x3 neighborhood."""
    return zorder.block_ranges(read_table(spark, data_dir, "search_probes"))


def zorder_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the records in each probe's 3x3 neighborhood at 50-bit precision."""
    return zorder.block_search(*_read(spark, data_dir, "search_probes", "zkey_points"))


def zorder_block_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each probe's 3x3 neighborhood at that probe's precision."""
    return zorder.block_counts(*_read(spark, data_dir, "search_probes", "zkey_points"))


def zorder_box_search(
    spark: SparkSession, data_dir: str, bbox: Rectangle = DOWNTOWN
) -> DataFrame:
    """Find the records inside a bounding box."""
    return zorder.rectangle_search(
        read_table(spark, data_dir, "zkey_points"), bbox
    ).drop("zkey")


def nearest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each probe's three nearest GPS points within ten metres."""
    return proximity.nearest_points(
        *_read(spark, data_dir, "search_probes", "gps_points")
    )


def stand_radius_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pickups and dropoffs within each taxi stand's catchment radius."""
    stands_df = read_table(spark, data_dir, "taxi_stands")
    return stands.catchment_counts(stands_df, read_valid_trips(spark, data_dir))


def nearest_stand_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups by their nearest taxi stand within walking distance."""
    stands_df = read_table(spark, data_dir, "taxi_stands")
    return stands.nearest_stand_counts(stands_df, read_valid_trips(spark, data_dir))
