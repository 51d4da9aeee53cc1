"""Merge monthly demand runs into yearly data with one row per hour and cell.

Late-arriving trips can put the same hour and cell in several runs. Pickups are summed, but the
runs' dropoff hours may overlap, so the maximum ``d_cnt`` is kept.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, rank, row_number, size

from hailgrid.models.features import is_complete
from hailgrid.plans.reports import DemandOutput
from hailgrid.runtime.skew import preaggregate_skewed_keys
from hailgrid.runtime.snapshots import checkpoint, create_snapshot
from hailgrid.sources.demand_csv import (
    DEMAND_COLUMNS,
    DemandPartitions,
    find_files_missing_columns,
    parse_demand,
)
from hailgrid.sources.trip_csv import CsvFiles

_CELL_HOUR = ("file_year", "tf", "lat", "lon")


class Run(NamedTuple):
    """A monthly run and the path to its demand CSV file or directory."""

    year: int
    month: int
    path: str


def _aggregate_per_run(rows: DataFrame) -> DataFrame:
    grouped = rows.distinct().groupBy(*_CELL_HOUR, "run_month")
    return grouped.agg(F.max("d_cnt").alias("d_cnt"), F.sum("p_cnt").alias("p_cnt"))


def _merge_cell_hours(rows: DataFrame) -> DataFrame:
    """Deduplicate complete rows and aggregate by hour and cell, in one shuffle and one sort.

    Uses window functions because ``groupBy`` would either shuffle at each step or hold every
    step's hash table in one task.
    """
    # Adding zero normalizes -0.0 to 0.0.
    rows = rows.withColumns(
        {name: col(name) + lit(0).cast("float") for name in ("lat", "lon")}
    )
    cell_hour_window = Window.partitionBy(*_CELL_HOUR)
    dedup_window = cell_hour_window.orderBy("run_month", "d_cnt", "p_cnt")
    # Duplicates share a rank, which equals the row number of the first occurrence.
    deduplicated = (
        preaggregate_skewed_keys(rows, _CELL_HOUR, _aggregate_per_run)
        .withColumns(
            {
                "row_no": row_number().over(dedup_window),
                "rank": rank().over(dedup_window),
            }
        )
        .where(col("row_no") == col("rank"))
    )
    totals = {
        "d_cnt": F.max("d_cnt").over(cell_hour_window),
        "p_cnt": F.sum("p_cnt").over(cell_hour_window),
        "n_runs": size(collect_set("run_month").over(cell_hour_window)).cast("long"),
    }
    return (
        deduplicated.withColumns(totals)
        .where(col("row_no") == 1)
        .select(*_CELL_HOUR, *totals)
    )


def merge_runs(rows: DataFrame, output_dir: str) -> DemandOutput:
    """Merge demand rows with ``file_year`` and ``run_month`` columns, scanning the input once.

    Rows are deduplicated, so redelivering a run is safe. The result also includes ``n_runs``. Each
    year is written as CSV with headers for forecasting, and incomplete rows go to ``_rejected/rows``.
    """
    columns = "file_year", "run_month", *DEMAND_COLUMNS
    snapshot = create_snapshot(rows.select(*columns), years=collect_set("file_year"))
    merged = checkpoint(_merge_cell_hours(snapshot.rows.where(is_complete())))
    partitions = DemandPartitions(rows.sparkSession, output_dir, "file_year", "int")
    partitions.write(merged, snapshot.totals["years"])
    rejected = (
        snapshot.rows.where(~is_complete())
        .groupBy(*columns)
        .agg(count("*").alias("copies"))
    )
    rejected.write.mode("append").parquet(f"{output_dir}/_rejected/rows")
    return DemandOutput(merged)


def merge_csv_runs(
    spark: SparkSession, runs: Sequence[Run], output_dir: str
) -> DemandOutput:
    """Merge CSV runs with any column order, reporting files with missing columns in ``unreadable_files``."""
    run_dfs, unreadable_dfs = [], []
    for year, month, path in runs:
        files = CsvFiles.from_paths(spark, [path])
        run_columns = {"file_year": lit(year), "run_month": lit(month)}
        run_dfs.append(parse_demand(files).withColumns(run_columns))
        unreadable_dfs.append(find_files_missing_columns(files))
    output = merge_runs(reduce(DataFrame.union, run_dfs), output_dir)
    return output.with_report(
        reduce(DataFrame.union, unreadable_dfs), output_dir, "unreadable_files"
    )
