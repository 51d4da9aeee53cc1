"""Trip graph analytics: origin-destination matrix, PageRank and travel times.

Valid trips are first aggregated to one edge per origin-destination pair. Iterative algorithms
then run on that graph alone and checkpoint after every iteration.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, explode, lit, struct, when

from hailgrid.functions.grid import DEMAND_PRECISION, STREET_PRECISION, cell_from_id
from hailgrid.operators.cells import cell_ids_to_geohashes
from hailgrid.operators.trips import ENDPOINTS, duration_seconds, endpoint_cell_id
from hailgrid.runtime.skew import find_hot_keys, hash_join_key, join_lookup
from hailgrid.runtime.snapshots import Snapshot, checkpoint, create_snapshot

ROUTE = ("origin", "destination")

# Longer durations are treated as outliers caused by a meter left running.
MAX_RIDE_SECONDS = 10_800


def with_routes(trips: DataFrame, precision: int) -> DataFrame:
    """Add the ``origin`` and ``destination`` cell ids."""
    origin, destination = (
        endpoint_cell_id(endpoint, precision) for endpoint in ENDPOINTS
    )
    return trips.withColumns({"origin": origin, "destination": destination})


def routes_to_geohashes(routes: DataFrame, precision: int) -> DataFrame:
    """Convert the ``origin`` and ``destination`` cell ids to geohashes."""
    return cell_ids_to_geohashes(
        routes, precision, origin="origin", destination="destination"
    )


def route_counts(trips: DataFrame, precision: int) -> DataFrame:
    """Count ``trips`` per route."""
    return with_routes(trips, precision).groupBy(*ROUTE).agg(count("*").alias("trips"))


def route_times(
    trips: DataFrame, precision: int, max_seconds: int = MAX_RIDE_SECONDS
) -> DataFrame:
    """Compute ``trips``, ``timed_trips`` and ``median_seconds`` per route.

    Timed trips last between 1 and ``max_seconds`` seconds. Their exact lower median comes from a
    histogram with at most ``max_seconds + 1`` rows per route, regardless of trip volume.
    """
    seconds, frequency = col("seconds"), col("n")
    histogram = (
        with_routes(trips, precision)
        .withColumn("seconds", duration_seconds())
        .groupBy(
            *ROUTE, when(seconds.between(1, max_seconds), seconds).alias("seconds")
        )
        .agg(count("*").alias("n"))
    )
    window = Window.partitionBy(*ROUTE)
    n_timed = F.sum(when(seconds.isNotNull(), frequency).otherwise(0))
    reaches_median = 2 * n_timed.over(window.orderBy(seconds)) >= n_timed.over(window)
    return (
        histogram.withColumn("past_half", reaches_median)
        .groupBy(*ROUTE)
        .agg(
            F.sum(frequency).alias("trips"),
            n_timed.alias("timed_trips"),
            F.min(when(col("past_half"), seconds)).alias("median_seconds"),
        )
    )


def flow_matrix(trips: DataFrame, precision: int = DEMAND_PRECISION) -> DataFrame:
    """Build the origin-destination matrix with each route's origin share and median duration."""
    origin_share = col("trips") / F.sum("trips").over(Window.partitionBy("origin"))
    matrix = route_times(trips, precision).select(
        *ROUTE,
        "trips",
        origin_share.alias("origin_share"),
        "timed_trips",
        "median_seconds",
    )
    return routes_to_geohashes(matrix, precision)


def cell_degrees(edges: DataFrame) -> DataFrame:
    """Compute ``trips_out`` and ``trips_in`` per ``cell_id`` from :func:`route_counts` edges."""
    is_outgoing = col("leaves")
    cell_id = (
        when(is_outgoing, col("origin")).otherwise(col("destination")).alias("cell_id")
    )
    return (
        edges.withColumn("leaves", explode(lit([True, False])))
        .groupBy(cell_id)
        .agg(
            F.sum(when(is_outgoing, col("trips")).otherwise(0)).alias("trips_out"),
            F.sum(when(is_outgoing, 0).otherwise(col("trips"))).alias("trips_in"),
        )
    )


def _with_inflow(cells: Snapshot, edges: DataFrame, hot_keys: list[int]) -> DataFrame:
    """Compute ``inflow`` by distributing each cell's score evenly over its outgoing trips."""
    score_per_trip = cells.where(col("trips_out") > 0).select(
        col("cell_id").alias("origin"),
        (col("score") / col("trips_out")).alias("per_trip"),
    )
    contributions = join_lookup(edges, score_per_trip, ["origin"], hot=hot_keys).select(
        col("destination").alias("cell_id"),
        (col("trips") * col("per_trip")).alias("inflow"),
    )
    # Union the cells into the aggregation to avoid joining back to them.
    return (
        cells.rows.withColumn("inflow", lit(0.0))
        .unionByName(contributions, allowMissingColumns=True)
        .groupBy("cell_id")
        .agg(
            F.max("trips_out").alias("trips_out"),
            F.max("trips_in").alias("trips_in"),
            F.sum("inflow").alias("inflow"),
        )
    )


def flow_rank(
    trips: DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
    precision: int = STREET_PRECISION,
) -> DataFrame:
    """Compute the PageRank of each cell, weighting edges by trip count.

    Scores of dangling nodes (cells with no outgoing trips) are distributed evenly over all cells.
    """
    edges = checkpoint(route_counts(trips, precision))
    hot_keys = find_hot_keys(edges, hash_join_key(edges, ["origin"]))
    dangling_mass = F.sum(when(col("trips_out") == 0, col("score")))
    # Scores are scaled by the number of cells while iterating, so they start at 1.
    cells = create_snapshot(
        cell_degrees(edges).withColumn("score", lit(1.0)), stuck=dangling_mass
    )
    n_cells = max(cells.n_rows, 1)
    for _ in range(iterations):
        base_score = 1 - damping + damping * (cells.totals["stuck"] or 0) / n_cells
        score = col("inflow") * damping + base_score
        scored = _with_inflow(cells, edges, hot_keys).withColumn("score", score)
        cells = create_snapshot(scored.drop("inflow"), stuck=dangling_mass)
    return cell_ids_to_geohashes(
        cells.rows.withColumn("score", col("score") / n_cells), precision
    )


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Find multi-source shortest paths by ``travel_seconds``, breaking ties by fewest ``legs``.

    Takes ``origin, destination, seconds`` edges with positive weights and ``cell_id`` sources.
    Each iteration relaxes only the outgoing edges of cells that just improved, until convergence.
    """
    improved = col("improved")
    initial_paths = sources.select(
        "cell_id",
        lit(0).cast("long").alias("travel_seconds"),
        lit(0).alias("legs"),
        lit(True).alias("improved"),
    )
    paths = create_snapshot(initial_paths, improved=count_if(improved))
    while paths.totals["improved"]:
        frontier = paths.where(improved).select(
            col("cell_id").alias("origin"), "travel_seconds", "legs", improved
        )
        candidates = join_lookup(edges, frontier, ["origin"]).select(
            col("destination").alias("cell_id"),
            (col("travel_seconds") + col("seconds")).alias("travel_seconds"),
            (col("legs") + 1).alias("legs"),
            improved,
        )
        # False sorts first, so a tie with the existing path does not count as an improvement.
        best_paths = (
            paths.rows.withColumn("improved", lit(False))
            .unionByName(candidates)
            .groupBy("cell_id")
            .agg(F.min(struct("travel_seconds", "legs", improved)).alias("path"))
        )
        paths = create_snapshot(
            best_paths.select("cell_id", "path.*"), improved=count_if(improved)
        )
    return paths.rows.drop("improved")


def travel_time_reach(trips: DataFrame, precision: int = DEMAND_PRECISION) -> DataFrame:
    """Compute shortest travel times from the busiest cell, weighting routes by median duration."""
    timed_routes = route_times(trips, precision).where(col("timed_trips") > 0)
    edges = checkpoint(
        timed_routes.drop("trips").withColumnRenamed("median_seconds", "seconds")
    )
    busiest_cell = (
        edges.groupBy(col("origin").alias("cell_id"))
        .agg(F.sum("timed_trips").alias("pickups"))
        .orderBy(desc("pickups"), cell_from_id(precision).geohash)
        .limit(1)
    )
    return cell_ids_to_geohashes(shortest_paths(edges, busiest_cell), precision)
