"""Demand around taxi stands, based on great-circle distance.

Each stand is indexed by the 3D grid cubes within its radius. Trip endpoints join on their cube, so
they are compared only with nearby stands. If the stands table is small, trips are not shuffled.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    log,
    when,
)

from hailgrid.functions import sphere
from hailgrid.operators.proximity import (
    SLACK_M,
    NeighborSearch,
    with_cartesian_position,
    explode_to_nearby_cubes,
)
from hailgrid.operators.trips import count_endpoints, explode_endpoints
from hailgrid.runtime.skew import can_broadcast, join_lookup
from hailgrid.runtime.snapshots import Snapshot, checkpoint, create_snapshot

WALKING_DISTANCE_M = 1000.0

# Cube sides are 256 m, 4 km, 65 km and so on. Each catchment uses the smallest that is at least a
# quarter of its radius.
_CATCHMENT_CUBE_M = 256.0
_CATCHMENT_CUBE_GROWTH = 16.0
_CUBES_PER_RADIUS = 4

# Small cubes limit the number of candidate stands per pickup. If any cube has more than
# _MAX_CANDIDATES nearby stands, fall back to the general nearest-neighbor search.
_CUBES_PER_REACH = 6
_MAX_CANDIDATES = 256


def _catchment_cube_side(radius: Column) -> Column:
    min_scale = greatest(radius / (_CUBES_PER_RADIUS * _CATCHMENT_CUBE_M), lit(1.0))
    scale = F.pow(
        lit(_CATCHMENT_CUBE_GROWTH), ceil(log(_CATCHMENT_CUBE_GROWTH, min_scale))
    )
    return (scale * _CATCHMENT_CUBE_M).cast("long")


def catchment_counts(stands: DataFrame, trips: DataFrame) -> DataFrame:
    """Count ``pickups`` and ``dropoffs`` of valid trips within each valid stand's ``radius_m``.

    A null or negative radius gives zero counts. Identical catchments are computed only once.
    Cube size scales with each radius, so a large catchment does not coarsen the grid for the rest.
    """
    stands = with_cartesian_position(stands, "stand_id", "radius_m")
    catchment_keys = ["at", "radius_m"]
    radius = col("radius_m")
    cube_side = col("side")
    catchments = create_snapshot(
        stands.where(radius >= 0)
        .groupBy(*catchment_keys)
        .agg(F.min("stand_id").alias("catchment_id"))
    )
    with_cube_side = catchments.rows.withColumn("side", _catchment_cube_side(radius))
    cube_index = create_snapshot(
        explode_to_nearby_cubes(with_cube_side, radius, cube_side),
        sides=collect_set(cube_side),
    )

    endpoints = (
        explode_endpoints(trips)
        .select(
            "is_pickup", sphere.to_cartesian(col("lat"), col("lon")).alias("end_at")
        )
        .withColumn(
            "side", explode(lit(sorted(cube_index.totals["sides"])).cast("array<long>"))
        )
        .withColumn("cube", sphere.cube_id_at(col("end_at"), cube_side))
    )
    counts = (
        join_lookup(endpoints, cube_index, ["side", "cube"])
        .where(sphere.chord_to_arc(sphere.chord(col("end_at"), col("at"))) <= radius)
        .groupBy("catchment_id")
        .agg(*count_endpoints())
    )
    catchment_totals = create_snapshot(catchments.rows.join(counts, "catchment_id"))
    stand_counts = join_lookup(stands, catchment_totals, catchment_keys, "left")
    return stand_counts.select("stand_id", "pickups", "dropoffs").fillna(0)


def _candidate_stands(
    stands: DataFrame, max_distance_m: float, cube_side: float
) -> Snapshot:
    """Return ``cube, stand_id, stand_at`` for stands that may be nearest to some point in a cube.

    ``totals["most_near"]`` is an upper bound on the number of candidates per cube.
    """
    nearby_stands = explode_to_nearby_cubes(stands, lit(max_distance_m), cube_side)
    # Upper bound on the distance from any point in a cube to its nearest stand.
    upper_bound = F.min("gap") + cube_side * math.sqrt(3) + SLACK_M
    cube_stats = nearby_stands.groupBy("cube").agg(
        upper_bound.alias("furthest"), count("*").alias("n_near")
    )
    pruned = nearby_stands.join(cube_stats, "cube").where(col("gap") <= col("furthest"))
    candidates = create_snapshot(
        pruned.select("cube", "stand_id", col("at").alias("stand_at"), "n_near"),
        most_near=coalesce(F.max("n_near"), lit(0)),
    )
    return candidates.select("cube", "stand_id", "stand_at")


def _assign_nearest_by_broadcast(
    pickups: DataFrame, candidates: DataFrame, cube_side: float
) -> DataFrame:
    """Assign each pickup to its cube's nearest candidate, broadcasting to avoid a shuffle."""
    other_candidates = candidates.toDF("rival_cube", "rival_id", "rival_at")
    chord = col("chord")
    other_chord = sphere.chord(col("at"), col("rival_at"))
    tie_breaker = (other_chord == chord) & (col("rival_id") < col("stand_id"))
    has_better_match = (col("rival_cube") == col("cube")) & (
        (other_chord < chord) | tie_breaker
    )
    return (
        pickups.withColumn("cube", sphere.cube_id_at(col("at"), cube_side))
        .join(broadcast(candidates), "cube", "left")
        .withColumn("chord", sphere.chord(col("at"), col("stand_at")))
        .join(broadcast(other_candidates), has_better_match, "left_anti")
        .select(
            "stand_id", sphere.chord_to_arc(chord).alias("distance"), lit(1).alias("n")
        )
    )


def _assign_nearest_by_search(
    pickups: DataFrame, stands: DataFrame, max_distance_m: float
) -> DataFrame:
    """Find the nearest stand once per distinct pickup position, for any number of stands."""
    positions = checkpoint(pickups.groupBy("at").agg(count("*").alias("n")))
    probes = positions.withColumn("probe_id", col("at"))
    points = stands.withColumnRenamed("stand_id", "point_id")
    matches = NeighborSearch(1, max_distance_m).matches(probes.drop("n"), points)
    assigned = probes.join(matches, "probe_id", "left")
    return assigned.select(col("point_id").alias("stand_id"), "distance", "n")


def nearest_stand_counts(
    stands: DataFrame, trips: DataFrame, max_distance_m: float = WALKING_DISTANCE_M
) -> DataFrame:
    """Count pickups of valid trips by their nearest stand within ``max_distance_m``.

    Ties are broken by lowest ``stand_id``. ``pickup_share`` is relative to all trips, including
    those with no stand in range.
    """
    stands = (
        with_cartesian_position(stands, "stand_id")
        .groupBy("at")
        .agg(F.min("stand_id").alias("stand_id"))
    )
    pickups = trips.select(
        sphere.to_cartesian(col("pickup_lat"), col("pickup_lon")).alias("at")
    )
    cube_side = max(max_distance_m / _CUBES_PER_REACH, sphere.MIN_CUBE_SIDE_M)
    candidates = _candidate_stands(stands, max_distance_m, cube_side)
    if can_broadcast(candidates) and candidates.totals["most_near"] <= _MAX_CANDIDATES:
        assigned = _assign_nearest_by_broadcast(pickups, candidates.rows, cube_side)
    else:
        assigned = _assign_nearest_by_search(pickups, stands, max_distance_m)

    n_pickups = col("n")
    distance = col("distance")
    stand_stats = create_snapshot(
        assigned.groupBy(
            when(distance <= max_distance_m, col("stand_id")).alias("stand_id")
        ).agg(
            F.sum(n_pickups).alias("pickups"),
            (F.sum(n_pickups * distance) / F.sum(n_pickups)).alias("mean_distance_m"),
        ),
        trips=F.sum("pickups"),
    )
    matched = stand_stats.rows.where(col("stand_id").isNotNull())
    return matched.withColumn(
        "pickup_share", col("pickups") / (stand_stats.totals["trips"] or 1)
    )
