"""Sketches and summaries of valid trips, bounded in size regardless of trip count."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from hailgrid.functions import clock
from hailgrid.functions.grid import (
    DEMAND_PRECISION,
    DISTRICT_PRECISION,
    STREET_PRECISION,
)
from hailgrid.operators.cells import cell_ids_to_geohashes
from hailgrid.operators.flows import (
    ROUTE,
    routes_to_geohashes,
    route_counts,
    with_routes,
)
from hailgrid.operators.series import pickups_with_cell_id
from hailgrid.operators.trips import duration_seconds, endpoint_cell_id
from hailgrid.runtime.snapshots import create_snapshot

# 2^15 HyperLogLog registers: a standard error of 0.6% in at most 32 KiB.
_SKETCH_LOG_SIZE = 15

DURATION_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_activity(trips: DataFrame) -> DataFrame:
    """Count trips and build mergeable route and pickup cell-hour sketches per ``file_month``."""
    hour = clock.epoch_hour(col("pickup_ts"))
    cell_hour_hash = xxhash64(endpoint_cell_id("pickup", DEMAND_PRECISION), hour)
    return (
        with_routes(trips, STREET_PRECISION)
        .groupBy("file_month")
        .agg(
            count("*").alias("trips"),
            hll_sketch_agg(xxhash64(*ROUTE), _SKETCH_LOG_SIZE).alias("routes"),
            hll_sketch_agg(cell_hour_hash, _SKETCH_LOG_SIZE).alias("cell_hours"),
        )
    )


def estimate_activity(summaries: DataFrame, *by: str) -> DataFrame:
    """Roll up :func:`monthly_activity` rows into trip totals and approximate distinct counts.

    A route or cell-hour that appears in several months of a group is counted once.
    """
    distinct_counts = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("routes", "cell_hours")
    )
    return (
        summaries.groupBy(*by)
        .agg(F.sum("trips").alias("trips"), *distinct_counts)
        .fillna(0, "trips")
    )


def duration_quantiles(
    trips: DataFrame,
    quantiles: Mapping[str, float] = DURATION_QUANTILES,
    rank_error: float = 0.001,
    precision: int = DISTRICT_PRECISION,
) -> DataFrame:
    """Estimate quantiles of positive trip durations per pickup district and hour of day.

    Each estimate is an observed duration with a relative rank error of at most ``rank_error``
    within its group.
    """
    estimates = percentile_approx(
        "seconds", list(quantiles.values()), int(1 / rank_error)
    )
    duration_stats = (
        pickups_with_cell_id(trips, precision)
        .withColumn("seconds", duration_seconds())
        .where(col("seconds") > 0)
        .groupBy("cell_id", F.hour("ts").alias("hour"))
        .agg(
            count("*").alias("trips"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )
    return cell_ids_to_geohashes(duration_stats, precision, cell_id="district")


def heavy_hitter_routes(
    trips: DataFrame, share_denominator: int = 1000, precision: int = DEMAND_PRECISION
) -> DataFrame:
    """Return routes that account for at least ``1 / share_denominator`` of all trips.

    ``est_trips`` is exact: there are far fewer routes than trips, so counts are pre-aggregated
    before the shuffle. This takes one pass, whereas a frequent-items sketch would need a second
    pass to get the counts.
    """
    routes = create_snapshot(route_counts(trips, precision), trips=F.sum("trips"))
    total_trips = lit(routes.totals["trips"]).cast("long")
    heavy_hitters = routes.rows.where(col("trips") * share_denominator >= total_trips)
    return routes_to_geohashes(heavy_hitters, precision).select(
        *ROUTE, col("trips").alias("est_trips"), total_trips.alias("total_trips")
    )
