"""Detect service districts: communities of cells that contain most of their own trips.

An assignment is scored by its modularity: the share of trips with both endpoints in a district
minus its squared share of trip endpoints, summed over all districts. The search starts from a
coarser grid and accepts only cell moves and district merges that increase modularity.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from hailgrid.functions.grid import (
    DEMAND_PRECISION,
    DISTRICT_PRECISION,
    cell_from_id,
    precision_bits,
)
from hailgrid.operators.cells import cell_ids_to_geohashes
from hailgrid.operators.flows import cell_degrees, route_counts
from hailgrid.runtime.session import create_small_df
from hailgrid.runtime.skew import join_lookup
from hailgrid.runtime.snapshots import Snapshot, create_snapshot

MIN_MERGE_GAIN = 0.001


@dataclass(frozen=True)
class _DistrictAssignment:
    """A cell-to-district mapping, with ``district_ends`` and ``inside_ends`` per district."""

    cells: Snapshot
    districts: Snapshot

    @property
    def modularity(self) -> float:
        return self.districts.totals["modularity"] or 0.0


@dataclass(frozen=True)
class _RideGraph:
    """A graph of ``origin, destination, trips`` edges with modularity optimisation steps."""

    links: DataFrame
    n_trips: int

    def _between_districts(self, cells: Snapshot) -> DataFrame:
        """Add ``origin_district`` and ``destination_district`` to the edges."""
        edges = self.links
        for endpoint in ("origin", "destination"):
            district = col("district").alias(f"{endpoint}_district")
            edges = join_lookup(
                edges,
                cells.select(col("cell_id").alias(endpoint), district),
                [endpoint],
            )
        return edges

    def _seen_from_both_ends(self, cells: Snapshot) -> DataFrame:
        """Symmetrise the edges into ``cell_id, district, other_id, other_district, trips`` rows."""
        directions = [
            struct(
                col(src).alias("cell_id"),
                col(f"{src}_district").alias("district"),
                col(dst).alias("other_id"),
                col(f"{dst}_district").alias("other_district"),
            )
            for src, dst in (("origin", "destination"), ("destination", "origin"))
        ]
        return self._between_districts(cells).select(
            inline(array(*directions)), "trips"
        )

    def score(self, cells: DataFrame) -> _DistrictAssignment:
        """Compute the modularity of an assignment of ``cell_id, trip_ends, district`` rows."""
        snapshot = create_snapshot(cells)
        is_internal = col("district") == col("other_district")
        districts = (
            self._seen_from_both_ends(snapshot)
            .groupBy("district")
            .agg(
                F.sum("trips").alias("district_ends"),
                F.sum(when(is_internal, col("trips")).otherwise(0)).alias(
                    "inside_ends"
                ),
            )
        )
        total_degree = 2.0 * self.n_trips
        contribution = col("inside_ends") / total_degree - F.pow(
            col("district_ends") / total_degree, 2
        )
        return _DistrictAssignment(
            snapshot, create_snapshot(districts, modularity=F.sum(contribution))
        )

    def _options(self, cells: Snapshot) -> DataFrame:
        """Return ``cell_id, option, trips`` for each cell's current and connected districts."""
        connected = (
            self._seen_from_both_ends(cells)
            .where(col("cell_id") != col("other_id"))
            .select("cell_id", col("other_district").alias("option"), "trips")
        )
        current = cells.rows.select("cell_id", col("district").alias("option"))
        return (
            connected.unionByName(current.withColumn("trips", lit(0)))
            .groupBy("cell_id", "option")
            .agg(F.sum("trips").alias("trips"))
        )

    def move_cells(self, assignment: _DistrictAssignment, sweep: int) -> DataFrame:
        """Reassign each cell to the candidate district with the highest modularity gain.

        Updates are synchronous, so two cells could swap districts indefinitely. To prevent this,
        a different third of the cells is held fixed in each sweep.
        """
        district = col("district")
        candidate = col("option")
        district_degrees = assignment.districts.select(
            district.alias("option"), "district_ends"
        )
        candidates = join_lookup(
            self._options(assignment.cells), assignment.cells, ["cell_id"]
        )
        candidates = join_lookup(candidates, district_degrees, ["option"])
        degree = col("trip_ends")
        is_current = candidate == district
        other_degree = col("district_ends") - when(is_current, degree).otherwise(0)
        gain = col("trips") - degree * (other_degree / (2.0 * self.n_trips))
        may_move = pmod(xxhash64("cell_id", lit(sweep)), lit(3)) > 0
        rank_window = Window.partitionBy("cell_id").orderBy(
            gain.desc(), is_current.desc(), candidate
        )
        return (
            candidates.where(is_current | may_move)
            .withColumn("choice", row_number().over(rank_window))
            .where(col("choice") == 1)
            .select("cell_id", "trip_ends", candidate.alias("district"))
        )

    def merge_districts(
        self, assignment: _DistrictAssignment, min_gain: float
    ) -> DataFrame:
        """Merge districts greedily until no merge would raise modularity by over ``min_gain``.

        Such a merge requires more than ``min_gain`` of all trips to run between the two districts.
        Fewer than ``2 / min_gain`` districts have that many trip endpoints, so the size of the
        driver-side matrix is bounded regardless of data volume.
        """
        large_districts = assignment.districts.rows.where(
            col("district_ends") > min_gain * self.n_trips
        )
        degrees = {row.district: row.district_ends for row in large_districts.collect()}
        ids = sorted(degrees)
        pair_cols = ["origin_district", "destination_district"]
        district_flows = (
            self._between_districts(assignment.cells)
            .where(col(pair_cols[0]).isin(ids) & col(pair_cols[1]).isin(ids))
            .groupBy(*pair_cols)
            .agg(F.sum("trips").alias("trips"))
            .toArrow()
        )
        trip_shares = np.zeros((len(ids), len(ids)))
        row_idx, col_idx = (
            np.searchsorted(ids, district_flows[name].to_numpy()) for name in pair_cols
        )
        trip_shares[row_idx, col_idx] = (
            district_flows["trips"].to_numpy() / self.n_trips
        )
        degree_shares = np.array([degrees[i] for i in ids]) / (2 * self.n_trips)
        labels = _greedy_merges(trip_shares + trip_shares.T, degree_shares)

        id_pairs = [
            (old_id, ids[label]) for old_id, label in zip(ids, labels, strict=True)
        ]
        id_mapping = create_small_df(
            self.links.sparkSession, id_pairs, "district long, merged long"
        )
        joined = assignment.cells.rows.join(broadcast(id_mapping), "district", "left")
        return joined.withColumn("district", coalesce("merged", "district")).drop(
            "merged"
        )


def _greedy_merges(trip_shares: np.ndarray, degree_shares: np.ndarray) -> np.ndarray:
    """Merge the best pair while modularity increases, and return each district's cluster label."""
    labels = np.arange(len(degree_shares))
    gain = trip_shares - 2 * np.outer(degree_shares, degree_shares)
    np.fill_diagonal(gain, -np.inf)
    while gain.max(initial=0) > 0:
        target, source = np.unravel_index(gain.argmax(), gain.shape)
        # The gain from merging with a combined district is the sum of the gains for its parts.
        gain[target, :] = gain[:, target] = gain[target] + gain[source]
        gain[source, :] = gain[:, source] = -np.inf
        labels[labels == source] = target
    return labels


def flow_districts(
    trips: DataFrame,
    precision: int = DEMAND_PRECISION,
    start_precision: int = DISTRICT_PRECISION,
    max_sweeps: int = 3,
    min_gain: float = MIN_MERGE_GAIN,
) -> DataFrame:
    """Assign the cells of valid trips to districts, returning ``cell, trip_ends, district``.

    Each district is named after its smallest geohash. Modularity is at least that of grouping
    cells by their first ``start_precision`` characters, and no merge of two districts would
    increase it by more than ``min_gain``.
    """
    if min_gain <= 0:
        raise ValueError(
            "min_gain must be positive, since it bounds the districts to be merged"
        )
    edges = create_snapshot(route_counts(trips, precision), trips=F.sum("trips"))
    graph = _RideGraph(edges.rows, edges.totals["trips"] or 1)
    assignment = graph.score(
        cell_degrees(edges.rows).select(
            "cell_id",
            (col("trips_out") + col("trips_in")).alias("trip_ends"),
            cell_from_id(precision)
            .ancestor(precision_bits(start_precision))
            .id.alias("district"),
        )
    )
    for sweep in range(max_sweeps):
        candidate = graph.score(graph.move_cells(assignment, sweep))
        gain = candidate.modularity - assignment.modularity
        if gain > 0:
            assignment = candidate
        if 0 <= gain <= min_gain:
            break

    members = cell_ids_to_geohashes(
        graph.merge_districts(assignment, min_gain), precision
    )
    district_names = create_snapshot(
        members.groupBy("district").agg(F.min("cell").alias("name"))
    )
    named_members = join_lookup(members, district_names, ["district"])
    return named_members.select("cell", "trip_ends", col("name").alias("district"))
