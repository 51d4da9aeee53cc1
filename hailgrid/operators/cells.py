"""Transformations for DataFrames of points and geohash cells, valid worldwide."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, substring, when

from hailgrid.functions import grid, sphere
from hailgrid.functions.grid import (
    BITS_PER_CHAR,
    NEIGHBORHOOD_OFFSETS,
    DIRECTIONS,
    GridCell,
)
from hailgrid.runtime.pinning import with_columns_no_pushdown


def cell_ids_to_geohashes(df: DataFrame, precision: int, **renames: str) -> DataFrame:
    """Replace numeric cell IDs with geohashes, preserving column order.

    By default ``cell_id`` becomes ``cell``; otherwise pass ``id_column="name"`` pairs.
    """
    renames = renames or {"cell_id": "cell"}
    geohash_cols = {
        column: grid.cell_from_id(precision, column).geohash for column in renames
    }
    return df.withColumns(geohash_cols).withColumnsRenamed(renames)


def with_square(df: DataFrame, grid_cell: GridCell) -> tuple[DataFrame, GridCell]:
    """Evaluate a grid cell once into columns ``x, y``, and return a cell that references them.

    Grid expressions repeat their inputs many times, so plain columns keep the query plan small.
    """
    with_xy = with_columns_no_pushdown(df, {"x": grid_cell.x, "y": grid_cell.y})
    return with_xy, GridCell(col("x"), col("y"), grid_cell.bits)


def step_around(
    df: DataFrame, grid_cell: GridCell, offsets: dict[str, tuple[int, int]]
) -> tuple[DataFrame, GridCell]:
    """Explode each row over its in-bounds offsets, and return the rows and the offset cell."""
    neighbor = grid_cell.step(col("east"), col("north"))
    return (
        df.select("*", grid.explode_offsets(offsets)).where(neighbor.is_on_globe),
        neighbor,
    )


def explode_to_block(df: DataFrame, precision: int) -> DataFrame:
    """Explode each row to every ``cell_id`` in its 3x3 neighborhood; ``is_own`` flags the original.

    Adjacency is symmetric, so grouping the result by cell aggregates each cell's neighborhood
    without a join.
    """
    exploded, neighbor = step_around(
        df, grid.cell_from_id(precision), NEIGHBORHOOD_OFFSETS
    )
    is_own = (col("east") == 0) & (col("north") == 0)
    rekeyed = exploded.withColumns({"cell_id": neighbor.id, "is_own": is_own})
    return rekeyed.select(*df.columns, "is_own")


def join_block(
    df: DataFrame, neighbors: DataFrame, precision: int, on: Sequence[str] = ()
) -> DataFrame:
    """Join each row to the ``neighbors`` in its 3x3 neighborhood, with ``on`` as extra join keys.

    Both sides are aggregated counts, with one row per ``cell_id`` and ``on``, so a row has at most
    nine matches. ``neighbor_id`` holds the matched row's original cell.
    """
    exploded = explode_to_block(
        neighbors.withColumn("neighbor_id", col("cell_id")), precision
    )
    return df.join(exploded.drop("is_own"), [*on, "cell_id"])


def _is_decodable(cell: Column) -> Column:
    """Check for a valid geohash or the empty string, which represents the whole world."""
    return grid.is_geohash(cell) | cell.eqNullSafe("")


def decode_cells(cells: DataFrame) -> tuple[DataFrame, GridCell]:
    """Decode ``cell`` geohashes of any precision. The grid cell is null for undecodable values."""
    cell = when(_is_decodable(col("cell")), col("cell"))
    keyed = cells.withColumn("decodable", cell).withColumns(
        {
            "first_key": grid.geohash_key(col("decodable")),
            "bits": F.length("decodable") * BITS_PER_CHAR,
        }
    )
    return with_square(keyed, GridCell.from_key(col("first_key"), col("bits")))


def nonempty_cells(cells: DataFrame) -> DataFrame:
    """Drop rows whose ``cell`` key is null or empty."""
    return cells.where(col("cell") != "")


def assign_cells(
    points: DataFrame,
    precisions: tuple[int, ...] = (grid.MAX_PRECISION, grid.DEMAND_PRECISION),
) -> DataFrame:
    """Add ``cell_<precision>`` columns and a ``status``. Invalid positions get null cells."""
    lat, lon = col("lat"), col("lon")
    valid = sphere.is_valid_position(lat, lon)
    bits = max(grid.precision_bits(precision) for precision in precisions)
    with_xy, grid_cell = with_square(
        points,
        GridCell.at(when(valid, lat), when(valid, sphere.wrap_longitude(lon)), bits),
    )
    return with_xy.withColumn("finest", grid_cell.geohash).select(
        *points.columns,
        *(
            substring("finest", 1, length).alias(f"cell_{length}")
            for length in precisions
        ),
        sphere.position_status(lat, lon).alias("status"),
    )


def decodable_cells(cells: DataFrame) -> DataFrame:
    """Keep rows whose ``cell`` is a valid geohash or the empty string."""
    return cells.where(_is_decodable(col("cell")))


def with_centers(cells: DataFrame) -> DataFrame:
    """Add each cell's center ``lat, lon`` and its half height and width ``lat_err, lon_err``."""
    decoded, grid_cell = decode_cells(cells)
    return decoded.select(
        *cells.columns,
        grid_cell.center_lat.alias("lat"),
        grid_cell.center_lon.alias("lon"),
        (grid_cell.height / 2).alias("lat_err"),
        (grid_cell.width / 2).alias("lon_err"),
    )


def with_bounds(cells: DataFrame) -> DataFrame:
    """Add ``is_valid`` and each cell's bounding box. Bounds are null for undecodable cells."""
    decoded, grid_cell = decode_cells(cells)
    return decoded.select(
        *cells.columns,
        grid_cell.x.isNotNull().alias("is_valid"),
        grid_cell.south.alias("south"),
        grid_cell.west.alias("west"),
        grid_cell.north.alias("north"),
        grid_cell.east.alias("east"),
    )


def adjacency(cells: DataFrame) -> DataFrame:
    """Build the edge list ``cell, pos, direction, neighbor`` for each distinct geohash.

    A cell has eight neighbors, or five at a pole. ``pos`` is their consecutive zero-based index.
    """
    distinct_cells = cells.where(grid.is_geohash(col("cell"))).select("cell").distinct()
    decoded, grid_cell = decode_cells(distinct_cells)
    edges, neighbor = step_around(decoded, grid_cell, DIRECTIONS)
    # Southward directions come last, so only the grid's top row needs renumbering to avoid gaps.
    top_row_directions = [name for name, (_, north) in DIRECTIONS.items() if north < 1]
    order = when(grid_cell.step(0, 1).is_on_globe, lit(list(DIRECTIONS)))
    pos = array_position(order.otherwise(lit(top_row_directions)), col("direction")) - 1
    return edges.select(
        "cell",
        pos.cast("int").alias("pos"),
        "direction",
        neighbor.geohash.alias("neighbor"),
    )
