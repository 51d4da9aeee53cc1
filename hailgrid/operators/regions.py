"""Find contiguous regions of busy cells.

Edges connect only adjacent cells, so connected components can be computed tile by tile: first
within small tiles, then across their boundaries within progressively larger ones. Each task
processes one small tile or the internal boundaries of a large one rather than a whole region,
and the number of passes is independent of component diameter.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from hailgrid.functions.grid import (
    DIRECTIONS,
    STREET_PRECISION,
    cell_from_id,
    precision_bits,
)
from hailgrid.operators.cells import cell_ids_to_geohashes, step_around
from hailgrid.operators.maps import cell_pickups
from hailgrid.runtime.skew import join_lookup
from hailgrid.runtime.snapshots import Snapshot, create_snapshot

# First-pass tiles are 256 x 256 cells; each later tile covers 8 x 8 tiles of the previous pass.
_FIRST_TILE_BITS = 16
_TILE_GROWTH_BITS = 6

# Using half of the directions yields each adjacent pair exactly once.
_FORWARD_DIRECTIONS = {name: DIRECTIONS[name] for name in ("E", "NW", "N", "NE")}


def _merge_within_tiles(edges: DataFrame) -> DataFrame:
    """Map each label to the smallest label in its connected component within a tile.

    Takes ``tile, a, b`` edges and returns ``label, root`` rows for the labels that change.
    """

    def find_roots(edges_pdf: pd.DataFrame) -> pd.DataFrame:
        labels, inverse = np.unique(
            edges_pdf[["a", "b"]].to_numpy(), return_inverse=True
        )
        a, b = inverse.reshape(-1, 2).T
        root = np.arange(len(labels))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        return pd.DataFrame({"label": labels, "root": labels[root]})

    label_mapping = edges.groupBy("tile").applyInPandas(
        find_roots, "label long, root long"
    )
    return label_mapping.where(col("label") != col("root"))


def _relabel(df: DataFrame, label_col: str, label_mapping: Snapshot) -> DataFrame:
    roots = label_mapping.select(col("label").alias(label_col), "root")
    joined = join_lookup(df, roots, [label_col], "left")
    return joined.withColumn(label_col, coalesce("root", label_col)).drop("root")


def with_component_labels(
    cells: DataFrame, precision: int, first_tile_bits: int = _FIRST_TILE_BITS
) -> DataFrame:
    """Add a connected component ``label`` based on adjacency. Input cells must be distinct."""
    cell_ids = cells.select("cell_id")
    exploded, neighbor = step_around(
        cell_ids, cell_from_id(precision), _FORWARD_DIRECTIONS
    )
    edges = (
        exploded.select("cell_id", neighbor.id.alias("other_id"))
        .join(
            cell_ids.withColumnRenamed("cell_id", "other_id"), "other_id", "left_semi"
        )
        .withColumns({"a": col("cell_id"), "b": col("other_id")})
    )
    labelled = cells.withColumn("label", col("cell_id"))
    tile_bits = max(precision_bits(precision) - first_tile_bits, 0)

    def get_tile_id(cell_id_col: str) -> Column:
        return cell_from_id(precision, cell_id_col).ancestor(tile_bits).id

    while True:
        is_internal = get_tile_id("cell_id") == get_tile_id("other_id")
        internal_edges = edges.where(is_internal).select(
            get_tile_id("cell_id").alias("tile"), "a", "b"
        )
        label_mapping = create_snapshot(_merge_within_tiles(internal_edges))
        labelled = _relabel(labelled, "label", label_mapping)
        if tile_bits == 0:
            return labelled
        boundary_edges = _relabel(
            _relabel(edges.where(~is_internal), "a", label_mapping), "b", label_mapping
        )
        remaining = create_snapshot(boundary_edges.dropDuplicates(["a", "b"]))
        if not remaining.n_rows:
            return labelled
        edges = remaining.rows
        # If the remaining edges would fit in a first-pass tile, finish in one more pass.
        fits_one_tile = remaining.n_rows <= len(_FORWARD_DIRECTIONS) << first_tile_bits
        tile_bits = 0 if fits_one_tile else max(tile_bits - _TILE_GROWTH_BITS, 0)


def busy_regions(trips: DataFrame, precision: int = STREET_PRECISION) -> DataFrame:
    """Group adjacent cells with at least the mean pickup count into regions.

    Takes valid trips. Each ``region`` is named after its smallest geohash.
    """
    counts = create_snapshot(cell_pickups(trips, precision), pickups=F.sum("pickups"))
    mean_ceiling = -(-(counts.totals["pickups"] or 0) // max(counts.n_rows, 1))
    busy_cells = counts.rows.where(col("pickups") >= mean_ceiling)
    members = cell_ids_to_geohashes(
        with_component_labels(busy_cells, precision), precision
    )
    regions = members.groupBy("label").agg(
        F.min("cell").alias("region"),
        count("*").alias("region_cells"),
        F.sum("pickups").alias("region_pickups"),
    )
    return join_lookup(members, create_snapshot(regions), ["label"]).select(
        "cell", "pickups", "region", "region_cells", "region_pickups"
    )
