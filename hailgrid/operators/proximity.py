"""Nearest-neighbour search by great-circle distance.

Space is partitioned into cubes. Each probe checks only the few cubes within its search radius,
so every search is an equi-join on the cube id followed by an exact distance filter.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    struct,
)

from hailgrid.functions import sphere
from hailgrid.functions.sphere import AXES, EARTH_RADIUS_M
from hailgrid.operators.zorder import valid_points
from hailgrid.runtime.skew import join_lookup
from hailgrid.runtime.snapshots import Snapshot, checkpoint, create_snapshot

# Pruning tolerance, to cover floating-point error of about a nanometre.
SLACK_M = 1e-7

# Candidate limit per cube. Overflow points move to child cubes a quarter as wide.
_CUBE_CAPACITY = 32
_CUBE_SHRINK = 4

# Maximum subdivision depth, which prevents id collisions among the cubes around one probe.
_LAST_LEVEL = 10

# With at most this many pairs remaining in total, brute force is cheaper than another level.
_FEW_PAIRS = 10_000_000

_MATCH = ["probe_id", "distance", "point_id"]


def with_cartesian_position(points: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and the Cartesian position ``at`` for rows with a valid ``lat, lon``."""
    position = sphere.to_cartesian(col("lat"), col("lon"))
    return valid_points(points).select(*columns, position.alias("at"))


def explode_to_nearby_cubes(
    centers: DataFrame, radius_m: Column, side: Column | float
) -> DataFrame:
    """Explode each row to every ``cube`` that may contain a point within ``radius_m`` of ``at``.

    ``gap`` is the Euclidean distance to that cube.
    """
    position = col("at")
    chord = col("reach_chord")
    rows = centers.withColumn("reach_chord", sphere.arc_to_chord(radius_m) + SLACK_M)
    for axis in AXES:
        index_range = sequence(
            floor((position[axis] - chord) / side),
            floor((position[axis] + chord) / side),
        )
        rows = rows.withColumn(f"cube_{axis}", explode(index_range))
    indexes = [col(f"cube_{axis}") for axis in AXES]
    lower, midpoint, upper = (
        [(index + offset) * side for index in indexes] for offset in (0, 0.5, 1)
    )
    altitude = sphere.length(midpoint) - EARTH_RADIUS_M
    return (
        rows.where(F.abs(altitude) <= side * (math.sqrt(3) / 2) + SLACK_M)
        .withColumn(
            "gap",
            sphere.chord_to_box(position, sphere.vector(lower), sphere.vector(upper)),
        )
        .where(col("gap") <= chord)
        .select(*centers.columns, sphere.cube_id(indexes).alias("cube"), "gap")
    )


def _top_n_per_group(
    rows: DataFrame, n: int, group_cols: list[str], order_cols: list[str], rank_col: str
) -> DataFrame:
    """Return each group's top ``n`` rows, ranked. Spark limits groups before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return rows.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def _qualifies_for_top_k(distance: Column, point_id_col: str) -> Column:
    """Check whether a candidate outranks the probe's k-th match (``bar``), or there is none yet."""
    candidate = struct(distance.alias("distance"), col(point_id_col).alias("point_id"))
    return col("bar").isNull() | (candidate < col("bar"))


@dataclass(frozen=True)
class NeighborSearch:
    """Search for each probe's ``k`` nearest points within ``reach_m``, breaking ties by id.

    Each cube supplies only its lowest few ids as candidates; the rest overflow into child cubes.
    A probe descends only into cubes that could still improve on its ``k``-th match. The result is
    exact and avoids cross-joining a large, dense cluster with the probes around it.

    Attributes:
        measure: converts metres to the reported distance; must be monotonically non-decreasing.
    """

    k: int
    reach_m: float
    measure: Callable[[Column], Column] = lambda metres: metres

    def matches(self, probes: DataFrame, points: DataFrame) -> DataFrame:
        """Match ``probe_id, at`` probes to their nearest ``point_id, at`` points.

        Returns ``probe_id, distance, point_id, match_no`` rows.
        """
        side = 4 * (self.reach_m + SLACK_M)
        probe_cubes = explode_to_nearby_cubes(probes, lit(self.reach_m), side).drop(
            "gap"
        )
        points = points.withColumnRenamed("at", "point_at")
        points = points.withColumn("cube", sphere.cube_id_at(col("point_at"), side))
        capacity = max(self.k, _CUBE_CAPACITY)
        top_k = None
        at_capacity = col("slot") == capacity
        for _ in range(_LAST_LEVEL):
            capped_points = _top_n_per_group(
                points, capacity, ["cube"], ["point_id"], "slot"
            )
            candidates = create_snapshot(
                capped_points, full_cubes=count_if(at_capacity)
            )
            top_k = self._improve(top_k, probe_cubes, candidates)
            if not candidates.totals["full_cubes"]:
                return top_k

            top_k = checkpoint(top_k)
            side = side / _CUBE_SHRINK
            points = self._pass_down(points, candidates.where(at_capacity), side)
            frontier = create_snapshot(
                self._follow(probe_cubes, points, top_k), pairs=F.sum("n_points")
            )
            if not frontier.n_rows:
                return top_k
            probe_cubes = frontier.rows
            if frontier.totals["pairs"] <= _FEW_PAIRS:
                break
        return self._improve(top_k, probe_cubes, create_snapshot(points))

    def _improve(
        self, top_k: DataFrame | None, probe_cubes: DataFrame, candidates: Snapshot
    ) -> DataFrame:
        """Update each probe's top ``k`` matches with the candidate points in its cubes."""
        metres = sphere.chord_to_arc(sphere.chord(col("at"), col("point_at")))
        pairs = join_lookup(probe_cubes, candidates, ["cube"]).where(
            metres <= self.reach_m
        )
        pairs = pairs.withColumn("distance", self.measure(metres))
        if top_k is not None:
            qualifying = pairs.where(_qualifies_for_top_k(col("distance"), "point_id"))
            pairs = qualifying.select(*_MATCH).union(top_k.select(*_MATCH))
        return _top_n_per_group(
            pairs.select(*_MATCH), self.k, _MATCH[:1], _MATCH[1:], "match_no"
        )

    def _pass_down(
        self, points: DataFrame, last_candidates: Snapshot, side: float
    ) -> DataFrame:
        """Assign the overflow points of full cubes to child cubes, recording their ``parent``."""
        cutoffs = create_snapshot(
            last_candidates.rows.select("cube", col("point_id").alias("cut_off"))
        )
        child_cube = sphere.cube_id_at(col("point_at"), side)
        overflow = (
            join_lookup(points, cutoffs, ["cube"])
            .where(col("point_id") > col("cut_off"))
            .select(
                "point_id",
                "point_at",
                col("cube").alias("parent"),
                child_cube.alias("cube"),
            )
        )
        # Among points at the same position, only the k lowest ids can match any probe.
        capped_points = _top_n_per_group(
            overflow, self.k, ["cube", "point_at"], ["point_id"], "copy_no"
        )
        return checkpoint(capped_points.drop("copy_no"))

    def _follow(
        self, probe_cubes: DataFrame, points: DataFrame, top_k: DataFrame
    ) -> DataFrame:
        """Pair each probe with the child cubes whose points could improve its top ``k`` matches."""
        lower, upper = (
            [agg_fn(col("point_at")[axis]) for axis in AXES]
            for agg_fn in (F.min, F.max)
        )
        bounding_boxes = points.groupBy("parent", "cube").agg(
            sphere.vector(lower).alias("low"),
            sphere.vector(upper).alias("high"),
            F.min("point_id").alias("least_id"),
            count("*").alias("n_points"),
        )
        kth_matches = top_k.where(col("match_no") == self.k)
        thresholds = kth_matches.select(
            "probe_id", struct("distance", "point_id").alias("bar")
        )
        probe_cubes = probe_cubes.select("probe_id", "at", col("cube").alias("parent"))
        min_chord = sphere.chord_to_box(col("at"), col("low"), col("high"))
        min_distance = greatest(sphere.chord_to_arc(min_chord) - SLACK_M, lit(0.0))
        return (
            join_lookup(
                probe_cubes.join(thresholds, "probe_id", "left"),
                create_snapshot(bounding_boxes),
                ["parent"],
            )
            .where(
                (min_distance <= self.reach_m)
                & _qualifies_for_top_k(self.measure(min_distance), "least_id")
            )
            .select("probe_id", "at", "cube", "bar", "n_points")
        )


def nearest_points(
    probes: DataFrame, points: DataFrame, k: int = 3, max_cm: int = 1000
) -> DataFrame:
    """Match probes to their ``k`` nearest points, with distances in whole centimetres."""
    search = NeighborSearch(
        k, (max_cm + 1) / 100, lambda metres: floor(metres * 100 + 0.5).cast("int")
    )
    matches = search.matches(
        with_cartesian_position(probes, "probe_id"),
        with_cartesian_position(points, "point_id"),
    )
    return matches.where(col("distance") <= max_cm).select(
        "probe_id", "match_no", "point_id", col("distance").alias("distance_cm")
    )
