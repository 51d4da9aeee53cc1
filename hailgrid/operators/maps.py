"""Spatial demand aggregations: neighbourhood sums, hotspots, zoom levels and map layers.

Valid trips are aggregated to counts per cell before any further processing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    left,
    lit,
    sqrt,
    stddev_pop,
    struct,
    to_json,
    try_divide,
    when,
)

from hailgrid.functions.grid import (
    DEMAND_PRECISION,
    STREET_PRECISION,
    GridCell,
    cell_from_id,
)
from hailgrid.operators.cells import join_block, cell_ids_to_geohashes, explode_to_block
from hailgrid.operators.series import (
    endpoints_with_cell_id,
    hourly_counts,
    hourly_pickups,
    format_cell_hours,
    pickups_with_cell_id,
)
from hailgrid.operators.trips import count_endpoints, sum_endpoint_counts
from hailgrid.runtime.snapshots import checkpoint, create_snapshot
from hailgrid.sources.tables import FLEETS


def cell_pickups(trips: DataFrame, precision: int) -> DataFrame:
    """Count ``pickups`` per ``cell_id``."""
    return (
        pickups_with_cell_id(trips, precision)
        .groupBy("cell_id")
        .agg(count("*").alias("pickups"))
    )


def with_block_pickups(
    counts: DataFrame, precision: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate pickups over the 3x3 block around each input cell, grouped by ``group_cols``.

    Adds ``block_pickups``, ``active_cells`` and ``busiest_neighbor``.
    """
    is_center = col("is_own")
    pickups = col("pickups")
    blocks = (
        explode_to_block(counts, precision)
        .groupBy(*group_cols, "cell_id")
        .agg(
            F.sum(when(is_center, pickups)).alias("pickups"),
            F.sum(pickups).alias("block_pickups"),
            count("*").cast("int").alias("active_cells"),
            F.max(when(is_center, 0).otherwise(pickups)).alias("busiest_neighbor"),
        )
    )
    return blocks.where(pickups.isNotNull())


def neighborhood_pickups(
    trips: DataFrame, precision: int = DEMAND_PRECISION
) -> DataFrame:
    """Count pickups and active cells in the 3x3 block around each cell-hour with pickups."""
    blocks = with_block_pickups(
        hourly_pickups(trips, precision), precision, ["epoch_hour"]
    )
    return format_cell_hours(blocks.drop("busiest_neighbor"), precision)


def nearby_dropoffs(trips: DataFrame, precision: int = DEMAND_PRECISION) -> DataFrame:
    """Join each cell-hour with pickups to every cell in its block with dropoffs in that hour."""
    counts = checkpoint(hourly_counts(trips, precision))
    pickups, dropoffs = (
        counts.where(col(name) > 0).select("epoch_hour", "cell_id", name)
        for name in ("pickups", "dropoffs")
    )
    pairs = join_block(pickups, dropoffs, precision, ["epoch_hour"])
    return format_cell_hours(
        cell_ids_to_geohashes(pairs, precision, neighbor_id="neighbor"), precision
    )


def hotspot_scores(trips: DataFrame, precision: int = STREET_PRECISION) -> DataFrame:
    """Compute the Getis-Ord statistic for each cell's 3x3 block and flag local maxima."""
    cells = create_snapshot(
        cell_pickups(trips, precision),
        mean=avg("pickups"),
        deviation=stddev_pop("pickups"),
    )
    mean, stddev = (
        lit(cells.totals[name]).cast("double") for name in ("mean", "deviation")
    )
    n = lit(float(cells.n_rows))
    k = col("active_cells")
    std_error = stddev * sqrt(try_divide(n * k - k * k, n - 1))
    scored = with_block_pickups(cells.rows, precision).select(
        "cell_id",
        "pickups",
        "block_pickups",
        try_divide(col("block_pickups") - mean * k, std_error).alias("score"),
        (col("pickups") > col("busiest_neighbor")).alias("is_peak"),
    )
    return cell_ids_to_geohashes(scored, precision)


def pyramid(
    trips: DataFrame, min_precision: int = 3, max_precision: int = 8
) -> DataFrame:
    """Count pickups and dropoffs per zoom level, with each cell's share of its parent's pickups.

    Trips are counted once at ``max_precision`` and rolled up to the coarser levels.
    """
    cells = cell_ids_to_geohashes(
        endpoints_with_cell_id(trips, max_precision)
        .groupBy("cell_id")
        .agg(*count_endpoints()),
        max_precision,
    )
    prefix_length = col("cell_length")
    levels = (
        cells.withColumn(
            "cell_length", explode(lit(list(range(min_precision, max_precision + 1))))
        )
        .groupBy(prefix_length, left("cell", prefix_length).alias("cell"))
        .agg(*sum_endpoint_counts())
    )
    parent_pickups = F.sum("pickups").over(
        Window.partitionBy(left("cell", prefix_length - 1))
    )
    return levels.withColumn("parent_share", try_divide("pickups", parent_pickups))


def _geojson_feature(cell: GridCell, property_cols: Sequence[str]) -> Column:
    """Serialise a cell and its properties as a single-line, counter-clockwise GeoJSON polygon."""
    south = cell.south
    west = cell.west
    north = cell.north
    east = cell.east
    ring = [(west, south), (east, south), (east, north), (west, north), (west, south)]
    geometry = struct(
        lit("Polygon").alias("type"),
        array(array(*(array(lon, lat) for lon, lat in ring))).alias("coordinates"),
    )
    return to_json(
        struct(
            lit("Feature").alias("type"),
            struct(*property_cols).alias("properties"),
            geometry.alias("geometry"),
        )
    )


def map_layer(trips: DataFrame, precision: int = DEMAND_PRECISION) -> DataFrame:
    """Count each cell's pickups by fleet and add a GeoJSON ``feature`` with its geometry."""
    cell = cell_from_id(precision)
    counts = (
        pickups_with_cell_id(trips, precision)
        .groupBy("cell_id")
        .agg(
            *(
                count_if(col("fleet") == fleet).alias(f"{fleet}_pickups")
                for fleet in FLEETS
            )
        )
        .withColumn("cell", cell.geohash)
    )
    property_cols = ["cell", "yellow_pickups", "green_pickups"]
    green_share = try_divide(
        "green_pickups", col("yellow_pickups") + col("green_pickups")
    )
    return counts.select(
        *property_cols,
        green_share.alias("green_share"),
        _geojson_feature(cell, property_cols).alias("feature"),
    )
