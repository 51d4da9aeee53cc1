"""Origin-destination flow queries: exact matrices, graph metrics and sketch-based estimates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hailgrid.operators import districts, flows, rebalancing, sketches
from hailgrid.plans import exports
from hailgrid.queries.inputs import read_valid_trips
from hailgrid.runtime.session import new_scratch_dir


def cell_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix with median travel times."""
    return flows.flow_matrix(read_valid_trips(spark, data_dir))


def flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's PageRank in the trip graph."""
    return flows.flow_rank(read_valid_trips(spark, data_dir))


def travel_time_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times from the busiest cell over observed routes."""
    return flows.travel_time_reach(read_valid_trips(spark, data_dir))


def flow_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cells into service districts, aiming to maximize intra-district trips."""
    return districts.flow_districts(read_valid_trips(spark, data_dir))


def taxi_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly moves of surplus taxis to adjacent cells with a deficit."""
    return rebalancing.taxi_rebalancing(read_valid_trips(spark, data_dir))


def approx_active_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct routes and cell-hours per month and overall (``all``) from stored sketches."""
    output_dir = new_scratch_dir(spark, "activity")
    sketches_df = exports.store_monthly_activity(
        read_valid_trips(spark, data_dir), output_dir, load_no=0
    )
    overall_df = sketches.estimate_activity(sketches_df).withColumn(
        "file_month", lit("all")
    )
    return sketches.estimate_activity(sketches_df, "file_month").unionByName(overall_df)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trip duration quantiles by pickup district and hour of day."""
    return sketches.duration_quantiles(read_valid_trips(spark, data_dir))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter routes that account for at least 0.1% of all trips."""
    return sketches.heavy_hitter_routes(read_valid_trips(spark, data_dir))
