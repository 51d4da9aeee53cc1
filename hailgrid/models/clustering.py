"""K-means clustering of valid trips by pickup location, and of cells by hourly demand profile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    count_if,
    desc,
    get,
    lit,
    sqrt,
)

from hailgrid.functions.clock import HOURS_PER_DAY
from hailgrid.functions.grid import (
    DEMAND_PRECISION,
    DISTRICT_PRECISION,
    STREET_PRECISION,
    cell_from_id,
    precision_bits,
)
from hailgrid.models import kmeans
from hailgrid.operators.cells import cell_ids_to_geohashes
from hailgrid.operators.series import pickups_with_cell_id
from hailgrid.runtime.session import create_small_df
from hailgrid.runtime.snapshots import checkpoint

# Kilometres per degree of latitude and of longitude in the service area.
KM_PER_LAT = 111.0
KM_PER_LON = 82.0

_PLANE_AXES = ("north_km", "east_km")
_HOURLY_SHARE_COLUMNS = tuple(f"share_{hour}" for hour in range(HOURS_PER_DAY))


def _busiest_district_centers(street_cells_df: DataFrame, k: int) -> kmeans.Centers:
    district_id = (
        cell_from_id(STREET_PRECISION).ancestor(precision_bits(DISTRICT_PRECISION)).id
    )
    district = cell_from_id(DISTRICT_PRECISION)
    top_districts_df = (
        street_cells_df.groupBy(district_id.alias("cell_id"))
        .agg(F.sum("weight").alias("pickups"))
        .orderBy(desc("pickups"), district.geohash)
        .limit(k)
        .select(district.center_lat * KM_PER_LAT, district.center_lon * KM_PER_LON)
    )
    return [tuple(row) for row in top_districts_df.collect()]


def cluster_pickup_locations(
    trips_df: DataFrame, k: int = 20, seed: int = 42
) -> DataFrame:
    """Cluster pickups into ``k`` waiting locations: ``cluster_no, lat, lon, pickups, cost_km2``.

    Trips are scanned once and aggregated by exact position, so all costs stay exact. Two
    initializations are compared: centres fitted on street-level cells, and the centres of the
    busiest districts. The result therefore never costs more than using those district centres.
    """
    pickups_df = pickups_with_cell_id(trips_df, STREET_PRECISION).select(
        "cell_id",
        (col("pickup_lat") * KM_PER_LAT).alias("north_km"),
        (col("pickup_lon") * KM_PER_LON).alias("east_km"),
    )
    points_df = checkpoint(
        pickups_df.groupBy(*pickups_df.columns).agg(count("*").alias("weight"))
    )
    weight = col("weight")
    means = (
        (F.sum(weight * col(axis)) / F.sum(weight)).alias(axis) for axis in _PLANE_AXES
    )
    street_cells_df = checkpoint(
        points_df.groupBy("cell_id").agg(F.sum(weight).alias("weight"), *means)
    )
    initializations = _busiest_district_centers(
        street_cells_df, k
    ), kmeans.init_centers(street_cells_df, _PLANE_AXES, k, seed)
    clustering = kmeans.refine_centers(points_df, _PLANE_AXES, initializations, k)
    return create_small_df(
        trips_df.sparkSession,
        [
            (
                cluster.cluster_no,
                north / KM_PER_LAT,
                east / KM_PER_LON,
                cluster.size,
                cluster.cost,
            )
            for cluster, (north, east) in zip(
                clustering.groups, clustering.centers, strict=True
            )
        ],
        "cluster_no int, lat double, lon double, pickups long, cost_km2 double",
    )


def _hourly_profiles(trips_df: DataFrame, precision: int) -> DataFrame:
    """Compute each cell's ``pickups``, ``peak_hour`` (earliest on ties) and hourly shares."""
    hourly_counts = (count_if(col("hour") == hour) for hour in range(HOURS_PER_DAY))
    by_hour = col("by_hour")
    pickups = col("pickups")
    return (
        pickups_with_cell_id(trips_df, precision)
        .withColumn("hour", F.hour("ts"))
        .groupBy("cell_id")
        .agg(count("*").alias("pickups"), array(*hourly_counts).alias("by_hour"))
        .select(
            "cell_id",
            pickups,
            (array_position(by_hour, array_max(by_hour)) - 1)
            .cast("int")
            .alias("peak_hour"),
            *(
                (by_hour[hour] / pickups).alias(name)
                for hour, name in enumerate(_HOURLY_SHARE_COLUMNS)
            ),
        )
    )


def cluster_hourly_profiles(
    trips_df: DataFrame,
    k: int = 4,
    min_pickups: int = HOURS_PER_DAY,
    precision: int = DEMAND_PRECISION,
    seed: int = 42,
) -> DataFrame:
    """Cluster cells with at least ``min_pickups`` by their share of pickups per hour of day.

    ``distance`` is the Euclidean distance from a cell's shares to its cluster's unweighted mean.
    """
    profiles_df = checkpoint(
        _hourly_profiles(trips_df, precision).where(col("pickups") >= min_pickups)
    )
    profiles_df = profiles_df.withColumn("weight", lit(1))
    initial_centers = kmeans.init_centers(profiles_df, _HOURLY_SHARE_COLUMNS, k, seed)
    clustering = kmeans.refine_centers(
        profiles_df, _HOURLY_SHARE_COLUMNS, [initial_centers], k
    )
    squared_distances = kmeans.squared_distances(
        _HOURLY_SHARE_COLUMNS, [cluster.mean for cluster in clustering.groups]
    )
    clustered_df = kmeans.assign_clusters(
        profiles_df, _HOURLY_SHARE_COLUMNS, clustering.centers
    ).select(
        "cell_id",
        "pickups",
        "peak_hour",
        "cluster_no",
        sqrt(get(squared_distances, col("cluster_no"))).alias("distance"),
    )
    return cell_ids_to_geohashes(clustered_df, precision)
