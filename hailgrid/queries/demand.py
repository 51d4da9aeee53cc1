"""Queries for the monthly demand table: intermediate stages, diagnostics and write jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hailgrid.functions.grid import DEMAND_PRECISION
from hailgrid.operators import demand
from hailgrid.operators.cells import cell_ids_to_geohashes
from hailgrid.operators.trips import file_months
from hailgrid.plans import (
    backfill,
    cell_counts,
    exports,
    file_demand,
    merged_demand,
    monthly_demand,
)
from hailgrid.queries.inputs import read_deliveries
from hailgrid.runtime.session import new_scratch_dir
from hailgrid.sources.tables import read_table, read_trips


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.bucket_counts(read_trips(spark, data_dir))


def _run_demand_job(
    spark: SparkSession, data_dir: str, job: monthly_demand.DemandJob
) -> DataFrame:
    return monthly_demand.run_demand(
        spark, job, data_dir, new_scratch_dir(spark, "demand")
    ).rows


def cell_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups and dropoffs per monthly run, hour bucket and cell."""
    return cell_ids_to_geohashes(
        _counts(spark, data_dir).drop("green_pickups"), DEMAND_PRECISION
    )


def pickup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per monthly run, hour bucket and cell, omitting hours with no pickups."""
    return cell_ids_to_geohashes(
        demand.endpoint_counts(read_trips(spark, data_dir), "pickup"), DEMAND_PRECISION
    )


def dropoff_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropoffs per monthly run, hour bucket and cell, omitting hours with no dropoffs."""
    return cell_ids_to_geohashes(
        demand.endpoint_counts(read_trips(spark, data_dir), "dropoff"), DEMAND_PRECISION
    )


def cell_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup hour with the range of its cell's dropoff hours up to two hours later."""
    return cell_ids_to_geohashes(
        demand.dropoff_matches(_counts(spark, data_dir)), DEMAND_PRECISION
    )


def demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dropoff-hour and pickup counts for each pickup hour, keyed by geohash."""
    matched = demand.matched_pickup_hours(
        demand.with_dropoff_history(_counts(spark, data_dir))
    )
    demand_df = matched.select(
        "file_month", "tf", "cell_id", "d_cnt", col("pickups").alias("p_cnt")
    )
    return cell_ids_to_geohashes(demand_df, DEMAND_PRECISION)


def demand_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand table for all months and fleets, with cell centres instead of cell ids."""
    return demand.demand_table(read_trips(spark, data_dir))


def sort_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the demand table by month, then by hour bucket descending."""
    return demand_projection(spark, data_dir).orderBy(
        "file_month", *demand.demand_sort_order()
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 demand rows by hour bucket across all months."""
    ordered = demand_projection(spark, data_dir).orderBy(
        *demand.demand_sort_order(), "file_month"
    )
    return ordered.limit(demand.PREVIEW_ROWS)


def latest_demand_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 demand rows by hour bucket for each month."""
    return demand.latest_rows(demand_projection(spark, data_dir))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly run's row count at every stage, from clean trips to demand rows."""
    months_df = read_trips(spark, data_dir).select("file_month").distinct()
    return demand.stage_counts(
        demand.with_dropoff_history(_counts(spark, data_dir)), months_df
    )


def unmatched_pickup_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickup hours dropped from the demand table because their cell has no dropoff early enough."""
    return cell_ids_to_geohashes(
        demand.unmatched_pickup_hours(_counts(spark, data_dir)), DEMAND_PRECISION
    )


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write demand for all months and layouts as partitioned CSV, and read it back."""
    return _run_demand_job(spark, data_dir, monthly_demand.ALL_TRIPS)


def demand_single_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the green fleet's monthly demand, keeping the valid endpoint of partly invalid trips."""
    return _run_demand_job(spark, data_dir, monthly_demand.GREEN_ONLY)


def demand_fleets_2014(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both fleets' demand for the months covered by the 2014 yellow layout."""
    return _run_demand_job(spark, data_dir, monthly_demand.FLEETS_2014)


def demand_fleets_2015(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both fleets' demand for the months covered by the 2015 yellow layout."""
    return _run_demand_job(spark, data_dir, monthly_demand.FLEETS_2015)


def demand_from_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly demand directly from raw CSV deliveries of any layout."""
    files = read_deliveries(spark, data_dir)
    return monthly_demand.write_demand_from_files(
        files, new_scratch_dir(spark, "csv-demand")
    ).rows


def demand_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all months in two runs: the first stops after one step and the second resumes."""
    trips = read_trips(spark, data_dir)
    output_dir = new_scratch_dir(spark, "backfill")
    backfill.backfill(trips, output_dir, max_steps=1)
    backfill.backfill(trips, output_dir)
    return backfill.open_demand_table(spark, output_dir).read()


def cell_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert hourly cell counts in three batches, replay the second, and return the table."""
    trips = read_trips(spark, data_dir)
    table = cell_counts.CellCountTable(spark, new_scratch_dir(spark, "cell-counts"))
    first, second, third = cell_counts.split_into_batches(file_months(trips), 3)
    for months in (first, second, third, second):
        table.add(trips, months)
    return table.read()


def demand_year_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive as CSV partitioned by year, and return control totals for reconciliation."""
    archive = read_table(spark, data_dir, "demand_archive")
    return exports.write_year_files(archive, new_scratch_dir(spark, "year-files"))


def demand_named_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a separate demand table for each input file, with or without a month in its name."""
    input_paths = read_table(spark, data_dir, "trip_csv_lines").select("file_path")
    files = read_deliveries(spark, data_dir)
    output_dir = new_scratch_dir(spark, "file-demand")
    return file_demand.write_file_demand(files, input_paths, output_dir).rows


def demand_runs_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archive's monthly runs into one row per year, hour bucket and cell."""
    archive = read_table(spark, data_dir, "demand_archive")
    return merged_demand.merge_runs(archive, new_scratch_dir(spark, "merged-runs")).rows
