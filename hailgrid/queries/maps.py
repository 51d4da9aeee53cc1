"""Spatial demand queries."""

from pyspark.sql import DataFrame, SparkSession

from hailgrid.models import clustering
from hailgrid.operators import maps, regions
from hailgrid.plans import exports
from hailgrid.queries.inputs import read_valid_trips
from hailgrid.runtime.session import new_scratch_dir


def neighborhood_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cell-hour with pickups to same-hour dropoff counts in its 3x3 neighborhood."""
    return maps.nearby_dropoffs(read_valid_trips(spark, data_dir))


def neighborhood_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum pickups over the 3x3 neighborhood of each active cell-hour."""
    return maps.neighborhood_pickups(read_valid_trips(spark, data_dir))


def hotspot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's Getis-Ord Gi* hotspot score and flag local maxima."""
    return maps.hotspot_scores(read_valid_trips(spark, data_dir))


def demand_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pickups and dropoffs at every zoom level for drill-down maps."""
    return maps.pyramid(read_valid_trips(spark, data_dir))


def demand_map_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a GeoJSON layer of cells with each fleet's pickups."""
    return exports.write_map_layer(
        read_valid_trips(spark, data_dir), new_scratch_dir(spark, "map")
    )


def busy_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent high-demand cells into regions (connected components)."""
    return regions.busy_regions(read_valid_trips(spark, data_dir))


def pickup_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickup locations to find 20 candidate taxi waiting positions."""
    return clustering.cluster_pickup_locations(read_valid_trips(spark, data_dir))


def cell_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cells into four clusters by hourly profile, e.g. residential, office or nightlife."""
    return clustering.cluster_hourly_profiles(read_valid_trips(spark, data_dir))
