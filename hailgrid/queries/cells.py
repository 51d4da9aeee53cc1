"""Queries on geohash cells and the monitored areas they define."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from hailgrid.operators import areas, cells
from hailgrid.queries.inputs import read_valid_trips
from hailgrid.sources.tables import read_table


def _read_area_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "area_cells")


def assign_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geohash each GPS point at precisions 12 and 6, with a status explaining any failure."""
    assigned = cells.assign_cells(read_table(spark, data_dir, "gps_points"))
    return assigned.select("point_id", "cell_12", "cell_6", "status")


def nonempty_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area cells whose id is neither null nor empty."""
    return cells.nonempty_cells(_read_area_cells(spark, data_dir))


def cell_error_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centre and error margins, in degrees, of each precision-6 cell with a GPS point."""
    assigned = assign_cells(spark, data_dir).select(
        col("cell_6").alias("cell"), "status"
    )
    return cells.with_centers(
        assigned.where(col("status") == "ok").select("cell").distinct()
    )


def cell_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decodable area cell with its centre, error margins and distinct area count."""
    decodable = cells.decodable_cells(_read_area_cells(spark, data_dir))
    area_counts = decodable.groupBy("cell").agg(
        count_distinct("area_id").alias("n_areas")
    )
    return cells.with_centers(area_counts).select(
        "cell", "lat", "lon", "lat_err", "lon_err", "n_areas"
    )


def cell_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area cell with its bounding box, flagging ids that can't be decoded."""
    return cells.with_bounds(_read_area_cells(spark, data_dir))


def cell_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjacency edges from each area cell to its neighbours (at most eight)."""
    return cells.adjacency(_read_area_cells(spark, data_dir))


def area_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each monitored area into the fewest cells with the same coverage."""
    return areas.compact(_read_area_cells(spark, data_dir))


def area_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer each monitored area by one ring of cells."""
    return areas.buffer(_read_area_cells(spark, data_dir))


def area_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pickups and dropoffs in each monitored area."""
    return areas.count_trip_endpoints(
        _read_area_cells(spark, data_dir), read_valid_trips(spark, data_dir)
    )
