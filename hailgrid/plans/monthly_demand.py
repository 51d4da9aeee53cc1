"""Build monthly demand partitions from trip tables or raw CSV deliveries.

Each month is written to ``file_month=<yyyy-MM>/`` as CSV with headers, sorted by ``tf`` descending,
and each run adds its reports under ``_reports/``. All months are processed in one job. A run fails
fast if any of its months has already been written.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from hailgrid.operators import deliveries, demand
from hailgrid.operators.demand import DemandSettings
from hailgrid.operators.trips import file_months, filter_by_file_month
from hailgrid.plans.reports import DemandOutput
from hailgrid.runtime.session import create_small_df
from hailgrid.runtime.snapshots import checkpoint
from hailgrid.sources.demand_csv import DemandPartitions
from hailgrid.sources.tables import (
    FLEETS,
    GREEN,
    LAYOUTS,
    YELLOW_2014,
    YELLOW_2015,
    TripLayout,
    read_trips,
)
from hailgrid.sources.trip_csv import (
    CsvFiles,
    extract_file_fleet,
    list_files,
    extract_file_month,
)

InputFormat = Literal["tables", "csv"]


@dataclass(frozen=True)
class DemandJob:
    """The input trip layouts and settings for a demand table.

    Attributes:
        leading: the layouts that determine which months are processed.
        joining: additional layouts whose trips are included for those months.
    """

    leading: tuple[TripLayout, ...]
    joining: tuple[TripLayout, ...] = ()
    settings: DemandSettings = demand.DEFAULTS

    @property
    def layouts(self) -> tuple[TripLayout, ...]:
        return self.leading + self.joining


GREEN_ONLY = DemandJob((GREEN,), settings=DemandSettings(validate="endpoint"))
FLEETS_2014 = DemandJob((YELLOW_2014,), (GREEN,))
FLEETS_2015 = DemandJob((YELLOW_2015,), (GREEN,))
ALL_TRIPS = DemandJob(LAYOUTS)

JOBS = {
    "green": GREEN_ONLY,
    "fleets-2014": FLEETS_2014,
    "fleets-2015": FLEETS_2015,
    "all": ALL_TRIPS,
}


def write_demand(
    trips: DataFrame,
    output_dir: str,
    months: Sequence[str],
    settings: DemandSettings = demand.DEFAULTS,
) -> DemandOutput:
    """Write demand for the given months, scanning the raw canonical trips only once."""
    spark = trips.sparkSession
    months = sorted(set(months))
    output = DemandPartitions(spark, output_dir)
    output.check_unwritten(months)
    counts = demand.bucket_counts(filter_by_file_month(trips, months), settings)
    history = checkpoint(demand.with_dropoff_history(counts, settings))
    output.write(
        demand.demand_rows(history, settings), months, demand.demand_sort_order()
    )

    months_df = create_small_df(spark, zip(months), "file_month string")
    stage_counts = demand.stage_counts(history, months_df)
    return DemandOutput(output.read(months)).with_report(
        stage_counts, output_dir, "stage_counts"
    )


def write_demand_from_files(
    files: CsvFiles,
    output_dir: str,
    months: Sequence[str] | None = None,
    settings: DemandSettings = demand.DEFAULTS,
) -> DemandOutput:
    """Write demand partitioned by the month in each CSV file name, and report unreadable files."""
    months = files.months() if months is None else months
    output = write_demand(
        deliveries.canonical_trips(files), output_dir, months, settings
    )
    unreadable = deliveries.unreadable_files(
        files.where(extract_file_month().isin(list(months)))
    )
    return output.with_report(unreadable, output_dir, "unreadable_files")


def _resolve_months(
    available: list[str], requested: Sequence[str] | None, source: str
) -> Sequence[str]:
    """Return the requested months, defaulting to all available months.

    Raises if a requested month has no input, because its empty partition would block a later run.
    """
    if missing := sorted(set(requested or ()) - set(available)):
        raise FileNotFoundError(f"{source} has no trips for {', '.join(missing)}")
    return available if requested is None else requested


def _has_excluded_layout(job: DemandJob) -> Column:
    """Return a predicate for files whose header matches a layout the job excludes for their fleet."""
    condition = lit(False)
    for layout in LAYOUTS:
        if layout not in job.layouts:
            condition |= extract_file_fleet().eqNullSafe(
                layout.fleet
            ) & deliveries.has_layout(layout)
    return condition


def _run_on_files(
    spark: SparkSession,
    job: DemandJob,
    input_dir: str,
    output_dir: str,
    months: Sequence[str] | None,
) -> DemandOutput:
    fleets = (
        None if job.leading == LAYOUTS else [layout.fleet for layout in job.layouts]
    )
    candidates = CsvFiles.from_folder(spark, input_dir, months, fleets)
    is_excluded = _has_excluded_layout(job)
    # Lines are only parsed with their file's header, so dropping the header excludes the whole file.
    files = leading_files = replace(
        candidates, headers=candidates.headers.where(~is_excluded)
    )
    if fleets is not None:
        leading_files = files.where(
            extract_file_fleet().isin([layout.fleet for layout in job.leading])
        )
    months = _resolve_months(leading_files.months(), months, input_dir)
    output = write_demand_from_files(files, output_dir, months, job.settings)

    skip_reason = when(extract_file_month().isNull(), "no_month_in_name")
    if fleets is not None:
        has_fleet = col("file_path").rlike(rf"/({'|'.join(FLEETS)})_tripdata_[^/]*\z")
        skip_reason = skip_reason.when(~has_fleet, "no_fleet_in_name")
    skipped = list_files(spark, [input_dir]).withColumn("reason", skip_reason).dropna()
    excluded_headers = candidates.headers.where(
        is_excluded & extract_file_month().isNotNull()
    )
    skipped = skipped.union(excluded_headers.select("file_path", lit("other_layout")))
    return output.with_report(skipped, output_dir, "skipped_files")


def run_demand(
    spark: SparkSession,
    job: DemandJob,
    source: str,
    output_dir: str,
    months: Sequence[str] | None = None,
    input_format: InputFormat = "tables",
) -> DemandOutput:
    """Run a demand job on ``source``, a directory of tables or CSV files, writing to ``output_dir``.

    CSV files are selected by the fleet and month in their names and by their header layout. The
    ``skipped_files`` report lists files with an excluded layout, or whose name is missing the month
    or a required fleet.
    """
    if input_format == "csv":
        return _run_on_files(spark, job, source, output_dir, months)
    leading_trips = read_trips(spark, source, job.leading)
    available = file_months(
        leading_trips if months is None else filter_by_file_month(leading_trips, months)
    )
    trips = read_trips(spark, source, job.layouts)
    return write_demand(
        trips, output_dir, _resolve_months(available, months, source), job.settings
    )
