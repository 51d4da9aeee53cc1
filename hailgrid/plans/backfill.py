"""A restartable backfill of the demand table that rebuilds only months whose input changed."""

import logging
from itertools import batched, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hailgrid.operators import demand
from hailgrid.operators.demand import DemandSettings
from hailgrid.runtime.fingerprints import fingerprint
from hailgrid.sources.demand_csv import DEMAND_SCHEMA
from hailgrid.sources.monthly_table import MonthlyTable
from hailgrid.sources.tables import TRIP_FIELDS

logger = logging.getLogger(__name__)

_NO_INPUT = "no input"


def open_demand_table(spark: SparkSession, table_path: str) -> MonthlyTable:
    """Open the demand table stored at ``table_path``."""
    return MonthlyTable(
        spark, table_path, f"file_month string, {DEMAND_SCHEMA}", "file_month"
    )


def _fingerprints(trips: DataFrame, settings: DemandSettings) -> dict[str, str]:
    """Return a fingerprint of each month's trips and the settings, independent of row order."""
    checksums = trips.groupBy("file_month").agg(fingerprint(TRIP_FIELDS)).collect()
    return {month: f"{checksum}, {settings}" for month, checksum in checksums}


def backfill(
    trips: DataFrame,
    table_path: str,
    first_month: str | None = None,
    last_month: str | None = None,
    months_per_step: int = 12,
    max_steps: int | None = None,
    settings: DemandSettings = demand.DEFAULTS,
) -> list[str]:
    """Rebuild stale months in a range from raw canonical trips and return the rebuilt months.

    Each step builds a batch of months in one job and commits them together, so an interruption
    loses at most one step. ``max_steps`` ends the run early, e.g. to fit a maintenance window; the
    next run resumes from there. A month that no longer has any source trips is emptied.
    """

    def in_range(month: str) -> bool:
        return (first_month or month) <= month <= (last_month or month)

    month_col = col("file_month")
    trips = trips.where(month_col >= first_month) if first_month else trips
    trips = trips.where(month_col <= last_month) if last_month else trips
    table = open_demand_table(trips.sparkSession, table_path)
    committed = table.manifest().stamps
    expected = dict.fromkeys(filter(in_range, committed), _NO_INPUT) | _fingerprints(
        trips, settings
    )

    stale_months = sorted(expected.items() - committed.items())
    rebuilt_months = []
    for batch in islice(batched(stale_months, months_per_step), max_steps):
        fingerprints = dict(batch)
        demand_df = demand.demand_table(
            trips.where(month_col.isin(*fingerprints)), settings
        )
        table.replace(demand_df, fingerprints)
        logger.info("rebuilt the demand of %s", ", ".join(fingerprints))
        rebuilt_months += fingerprints
    return rebuilt_months
