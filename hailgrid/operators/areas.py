"""Operations on monitored areas, defined by ``area_id, cell`` rows of mixed-precision geohashes.

An area is the union of its valid cells. Processing is keyed by both area *and* cell, so it scales
to areas of any size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bool_and,
    broadcast,
    call_function,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    greatest,
    left,
    lit,
    sequence,
)

from hailgrid.functions import grid
from hailgrid.functions.grid import BITS_PER_CHAR, DIRECTIONS, MAX_PRECISION, GridCell
from hailgrid.operators.cells import decode_cells, step_around, with_square
from hailgrid.operators.trips import (
    count_endpoints,
    explode_endpoints,
    sum_endpoint_counts,
)
from hailgrid.runtime.pinning import with_columns_no_pushdown
from hailgrid.runtime.skew import can_broadcast, join_lookup
from hailgrid.runtime.snapshots import Snapshot, create_snapshot

_KEY = ["area_id", "cell"]
_N_CHILDREN = len(grid.ALPHABET)


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position)


def _distinct_valid_cells(areas: DataFrame) -> Snapshot:
    """Return distinct valid cells with their area's ``n_rows`` and bitmask of cell ``lengths``."""
    valid = areas.where(grid.is_geohash(col("cell")))
    stats = valid.groupBy("area_id").agg(
        count("*").alias("n_rows"), bit_or(_bit_mask(F.length("cell"))).alias("lengths")
    )
    return create_snapshot(
        join_lookup(valid.select(*_KEY).distinct(), create_snapshot(stats), ["area_id"])
    )


def _nested_cells(cells: DataFrame, area_cells: Snapshot) -> DataFrame:
    """Return the ``cells`` contained in a larger cell of their area. May include duplicates."""
    length = col("length")
    prefixes = (
        cells.withColumn("length", explode(sequence(lit(0), F.length("cell") - 1)))
        .where(bit_get("lengths", length) == 1)
        .select(*_KEY, left("cell", length).alias("prefix"))
    )
    ancestors = area_cells.select("area_id", col("cell").alias("prefix"))
    return join_lookup(prefixes, ancestors, ["area_id", "prefix"], "left_semi").select(
        *_KEY
    )


def _outermost_cells(areas: DataFrame) -> DataFrame:
    """Return each area's cells that are not nested in another of its cells. They are disjoint."""
    area_cells = _distinct_valid_cells(areas)
    return area_cells.rows.join(
        _nested_cells(area_cells.rows, area_cells), _KEY, "left_anti"
    )


def _cell_size(cell_col: str) -> Column:
    """Return a cell's size as the number of precision-12 cells it contains."""
    return _bit_mask((MAX_PRECISION - F.length(cell_col)) * BITS_PER_CHAR)


def compact(areas: DataFrame) -> DataFrame:
    """Compact each area into the minimal set of cells with exactly the same coverage.

    A prefix is fully covered if and only if the sizes of the disjoint cells under it sum to its
    own size. This merges all levels at once, without iterating.
    """
    # Merging a cell up one level requires 31 other cells, so small areas need few prefixes checked.
    max_levels = floor((col("n_rows") - 1) / (_N_CHILDREN - 1))
    lengths = sequence(
        greatest(F.length("cell") - max_levels, lit(1)), F.length("cell")
    )
    covered = (
        _outermost_cells(areas)
        .withColumn("length", explode(lengths))
        .groupBy("area_id", left("cell", col("length").cast("int")).alias("prefix"))
        .agg(F.sum(_cell_size("cell")).alias("ground"))
        .where(col("ground") == _cell_size("prefix"))
    )
    parent = left("prefix", F.length("prefix") - 1)
    n_covered_siblings = count("*").over(Window.partitionBy("area_id", parent))
    return (
        covered.withColumn(
            "gives_way", (n_covered_siblings == _N_CHILDREN) & (parent != "")
        )
        .where(~col("gives_way"))
        .select("area_id", col("prefix").alias("cell"))
    )


def buffer(areas: DataFrame) -> DataFrame:
    """Expand each area with the neighbors of its cells; ``is_new`` flags added coverage."""
    area_cells = _distinct_valid_cells(areas)
    exploded, neighbor = step_around(*decode_cells(area_cells.rows), DIRECTIONS)
    neighbors = with_columns_no_pushdown(exploded, {"cell": neighbor.geohash})
    existing = area_cells.rows.select(*_KEY).union(_nested_cells(neighbors, area_cells))
    return (
        neighbors.select(*_KEY, lit(True).alias("is_new"))
        .union(existing.withColumn("is_new", lit(False)))
        .groupBy(*_KEY)
        .agg(bool_and("is_new").alias("is_new"))
    )


def _count_endpoints_per_cell(trips: DataFrame, targets: Snapshot) -> DataFrame:
    """Count ``pickups`` and ``dropoffs`` per target cell of any precision, omitting empty cells."""
    finest_cell = GridCell.at(
        col("lat"), col("lon"), grid.precision_bits(MAX_PRECISION)
    )
    endpoints, grid_cell = with_square(explode_endpoints(trips), finest_cell)
    bit_lengths = lit(sorted(targets.totals["sizes"])).cast("array<int>")
    endpoints = endpoints.withColumn("bits", explode(bit_lengths))
    endpoints = endpoints.select(
        "is_pickup", grid_cell.ancestor(col("bits")).id.alias("cell_id")
    )
    target_ids = targets.rows.select("cell_id")
    if can_broadcast(targets):
        matched = endpoints.join(broadcast(target_ids), "cell_id", "left_semi")
        return matched.groupBy("cell_id").agg(*count_endpoints())
    counts = endpoints.groupBy("cell_id").agg(*count_endpoints())
    return counts.join(target_ids.hint("merge"), "cell_id", "left_semi")


def count_trip_endpoints(areas: DataFrame, trips: DataFrame) -> DataFrame:
    """Count each area's ``pickups`` and ``dropoffs`` from valid trips, and its ``n_bad_cells``.

    Endpoints are pre-aggregated per distinct cell and then summed per area, which avoids joining
    each endpoint to every overlapping area.
    """
    decoded, grid_cell = decode_cells(_outermost_cells(areas))
    cells = create_snapshot(
        decoded.select("area_id", "bits", grid_cell.id.alias("cell_id"))
    ).rows
    targets = create_snapshot(
        cells.select("bits", "cell_id").distinct(), sizes=collect_set("bits")
    )
    counts = join_lookup(
        cells, create_snapshot(_count_endpoints_per_cell(trips, targets)), ["cell_id"]
    )
    all_areas = areas.groupBy("area_id").agg(
        count_if(~grid.is_geohash(col("cell"))).alias("n_bad_cells")
    )
    totals = all_areas.join(
        counts.groupBy("area_id").agg(*sum_endpoint_counts()), "area_id", "left"
    )
    return totals.select("area_id", "pickups", "dropoffs", "n_bad_cells").fillna(0)
