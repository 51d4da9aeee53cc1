"""An incrementally loaded table of hourly cell counts."""

from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, element_at, lit

from hailgrid.functions import clock
from hailgrid.operators.series import endpoints_with_cell_id, format_cell_hours
from hailgrid.operators.trips import (
    count_endpoints,
    filter_by_file_month,
    sum_endpoint_counts,
    valid_trips,
)
from hailgrid.sources.monthly_table import MonthlyTable

_SCHEMA = (
    "month string, hour_start timestamp_ntz, cell string, pickups long, dropoffs long, "
    "first_file_month string, last_file_month string"
)
_APPLIED_DELIVERIES_KEY = "deliveries"


def split_into_batches(months: Sequence[str], n_batches: int) -> list[Sequence[str]]:
    """Split months into ``n_batches`` consecutive batches of roughly equal size."""
    boundaries = (len(months) * i // n_batches for i in range(n_batches + 1))
    return [months[start:stop] for start, stop in pairwise(boundaries)]


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("month", "hour_start", "cell").agg(
        *sum_endpoint_counts(),
        F.min("first_file_month").alias("first_file_month"),
        F.max("last_file_month").alias("last_file_month"),
    )


def _is_in_deliveries(deliveries: Sequence[tuple[str, str]]) -> Column:
    """Return a predicate matching trips in any of the given (fleet, file month) pairs."""
    condition = lit(False)
    for fleet in dict(deliveries):
        months = [
            month for delivery_fleet, month in deliveries if delivery_fleet == fleet
        ]
        condition |= (col("fleet") == fleet) & col("file_month").isin(months)
    return condition


def _build_cell_counts(trips: DataFrame, months: list[str]) -> DataFrame:
    """Aggregate valid trips by hour and cell. ``months`` must list their file months in ascending order."""
    # Aggregate on the month's index, because min/max on strings would make Spark sort the trips.
    month_array = lit(months)
    month_no = col("month_no")
    hour = col("epoch_hour")
    counts = (
        endpoints_with_cell_id(
            trips.withColumn("month_no", array_position(month_array, col("file_month")))
        )
        .groupBy(clock.epoch_hour(col("ts")).alias("epoch_hour"), "cell_id")
        .agg(
            *count_endpoints(),
            element_at(month_array, F.min(month_no).cast("int")).alias(
                "first_file_month"
            ),
            element_at(month_array, F.max(month_no).cast("int")).alias(
                "last_file_month"
            ),
        )
    )
    return format_cell_hours(counts.withColumn("month", clock.month_of_hour(hour)))


class CellCountTable:
    """Pickups and dropoffs per clock hour and cell, with the range of source file months.

    Rows are partitioned by the month of their hour. Each batch rewrites only the partitions it
    affects, and trips from earlier batches are never reread.
    """

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        self._table = MonthlyTable(spark, table_dir, _SCHEMA, combine=_merge_counts)

    def add(self, trips: DataFrame, months: Iterable[str]) -> list[str]:
        """Upsert valid trip counts for the given file months and return the months with new data.

        A delivery is one fleet's trips for one file month. Deliveries already applied in any
        batch are skipped, but another fleet's delivery for the same month can be added later.
        """
        applied = self.applied_deliveries()
        incoming = (
            filter_by_file_month(trips, months)
            .select("fleet", "file_month")
            .distinct()
            .collect()
        )
        pending = sorted(set(map(tuple, incoming)) - set(applied))
        pending_months = sorted({month for _, month in pending})
        if pending:
            counts = _build_cell_counts(
                valid_trips(trips.where(_is_in_deliveries(pending))), pending_months
            )
            self._table.merge(counts, {_APPLIED_DELIVERIES_KEY: applied + pending})
        return pending_months

    def applied_deliveries(self) -> list[tuple[str, str]]:
        """Return the (fleet, file month) pair of each delivery, in the order applied."""
        return list(
            map(tuple, self._table.manifest().notes.get(_APPLIED_DELIVERIES_KEY, []))
        )

    def read(self) -> DataFrame:
        """Read the table as of the last completed merge, one row per ``hour_start`` and ``cell``."""
        return self._table.read().drop("month")
