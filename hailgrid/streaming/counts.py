"""Streaming count aggregations and derived tables: hourly cell counts, demand and surge alerts."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit, sequence, when

from hailgrid.functions import clock
from hailgrid.operators import demand
from hailgrid.operators.demand import DemandSettings
from hailgrid.operators.series import hourly_counts, hourly_pickups, format_cell_hours
from hailgrid.operators.trips import valid_trips
from hailgrid.runtime.skew import join_lookup
from hailgrid.runtime.snapshots import checkpoint, create_snapshot
from hailgrid.sources.demand_csv import DEMAND_SCHEMA
from hailgrid.sources.monthly_table import MonthlyTable
from hailgrid.streaming.base import MicroBatchJob


def _sum_counts(counts: DataFrame) -> DataFrame:
    """Sum the pickup and dropoff count columns, grouping by all other columns."""
    count_cols = [
        name for name in counts.columns if name.endswith(("pickups", "dropoffs"))
    ]
    key_cols = counts.drop(*count_cols).columns
    return counts.groupBy(*key_cols).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


class LiveCellCounts(MicroBatchJob):
    """Maintains a table of pickup and dropoff counts with one row per clock hour and cell."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "month string, hour_start timestamp_ntz, cell string, pickups long, dropoffs long"
        self._counts = MonthlyTable(
            spark, f"{folder}/counts", schema, combine=_sum_counts
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        counts = hourly_counts(valid_trips(batch))
        counts_with_month = counts.withColumn(
            "month", clock.month_of_hour(col("epoch_hour"))
        )
        self._counts.merge_batch(format_cell_hours(counts_with_month), batch_id)

    def result(self) -> DataFrame:
        return self._counts.read().drop("month")


class _DerivedTableJob(MicroBatchJob):
    """Maintains a counts table and a derived table to which each batch writes only its changes."""

    _counts: MonthlyTable
    _derived: MonthlyTable

    @abstractmethod
    def _count(self, batch: DataFrame) -> DataFrame:
        """Aggregate a micro-batch into increments for the counts table."""

    @abstractmethod
    def _changes(self, batch_counts: DataFrame) -> DataFrame:
        """Compute the derived table's changes from batch counts that have not been merged yet."""

    def _stored_counts(self, keys: DataFrame) -> DataFrame:
        """Return the stored counts matching ``keys``, whose first column must be the month."""
        if not self._counts.manifest().folders:
            return self._counts.read_parts([])
        lookup_keys = create_snapshot(
            keys.distinct(), months=collect_set(keys.columns[0])
        )
        stored = self._counts.read_parts(lookup_keys.totals["months"])
        return join_lookup(stored, lookup_keys, keys.columns, "left_semi")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self._counts.manifest().has_batch(batch_id):
            return
        batch_counts = checkpoint(self._count(batch))
        self._derived.merge_batch(self._changes(batch_counts), batch_id)
        # Commit the counts last, so a batch replayed before this point computes the same changes.
        self._counts.merge_batch(batch_counts, batch_id)

    def result(self) -> DataFrame:
        return self._derived.read().drop("month")


def _get_latest_revisions(rows: DataFrame) -> DataFrame:
    """Return each demand row's latest revision, which is the max as both counts only increase."""
    max_counts = (F.max(name).alias(name) for name in ("d_cnt", "p_cnt"))
    return rows.groupBy("file_month", "tf", "lat", "lon").agg(*max_counts)


class LiveDemand(_DerivedTableJob):
    """Incrementally updates the monthly demand tables.

    A late-arriving dropoff changes ``d_cnt`` in later hours of its cell. Demand for the affected
    cells is therefore computed from their counts before and after the batch, and the changed rows
    are stored as revisions. No trip is read twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: DemandSettings = demand.DEFAULTS,
    ) -> None:
        super().__init__(spark, folder)
        self._settings = settings
        counts_ddl = (
            "file_month string, tf long, cell_id long, pickups long, dropoffs long"
        )
        self._counts = MonthlyTable(
            spark, f"{folder}/counts", counts_ddl, "file_month", _sum_counts
        )
        demand_ddl = f"file_month string, {DEMAND_SCHEMA}"
        self._derived = MonthlyTable(
            spark, f"{folder}/demand", demand_ddl, "file_month", _get_latest_revisions
        )

    def _count(self, batch: DataFrame) -> DataFrame:
        return demand.bucket_counts(batch, self._settings).drop("green_pickups")

    def _changes(self, batch_counts: DataFrame) -> DataFrame:
        stored = self._stored_counts(batch_counts.select("file_month", "cell_id"))
        deltas = batch_counts.withColumnsRenamed(
            {"pickups": "new_pickups", "dropoffs": "new_dropoffs"}
        )
        counts = _sum_counts(
            stored.unionByName(deltas, allowMissingColumns=True).fillna(0)
        )
        before = demand.with_dropoff_history(counts, self._settings)
        totals = {
            name: col(name) + col(f"new_{name}") for name in ("pickups", "dropoffs")
        }
        updated_counts = before.withColumnRenamed("d_cnt", "old_d_cnt").withColumns(
            totals
        )
        after = demand.with_dropoff_history(updated_counts, self._settings)
        changed_rows = after.where("new_pickups > 0 OR d_cnt > old_d_cnt")
        return demand.demand_rows(changed_rows, self._settings)


def _get_active_alerts(entries: DataFrame) -> DataFrame:
    return _sum_counts(entries).where("pickups != 0 OR previous_pickups != 0")


class SurgeAlerts(_DerivedTableJob):
    """Flags sliding windows with at least ``factor`` times the pickups of the preceding period.

    A window starts at every clock hour and needs at least ``min_pickups`` to raise an alert. Only
    the windows affected by a batch are re-evaluated. Alerts are stored as deltas, so an alert
    invalidated by late-arriving trips is retracted by a negative delta and drops out of the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_hours: int = 3,
        min_pickups: int = 4,
        factor: float = 3,
    ) -> None:
        if not 1 <= window_hours <= clock.DAYS_PER_WEEK * clock.HOURS_PER_DAY:
            raise ValueError(
                f"a window lasts from an hour to a week, not {window_hours} hours"
            )
        super().__init__(spark, folder)
        self._hours = window_hours
        self._min_pickups = min_pickups
        self._factor = factor
        counts_ddl = "month string, epoch_hour long, cell_id long, pickups long"
        self._counts = MonthlyTable(
            spark, f"{folder}/counts", counts_ddl, combine=_sum_counts
        )
        alerts_ddl = (
            "month string, window_start timestamp_ntz, cell string, "
            "pickups long, previous_pickups long"
        )
        self._derived = MonthlyTable(
            spark, f"{folder}/alerts", alerts_ddl, combine=_get_active_alerts
        )

    def _count(self, batch: DataFrame) -> DataFrame:
        month = clock.month_of_hour(col("epoch_hour"))
        return hourly_pickups(valid_trips(batch)).withColumn("month", month)

    def _alerted(self, pickups: Column, previous_pickups: Column) -> list[Column]:
        """Return both pickup counts if they meet the alert thresholds, otherwise zeros."""
        is_surge = (pickups >= self._min_pickups) & (
            pickups >= self._factor * previous_pickups
        )
        return [
            when(is_surge, count).otherwise(0) for count in (pickups, previous_pickups)
        ]

    def _changes(self, batch_counts: DataFrame) -> DataFrame:
        """Compute alert deltas for windows whose current or preceding period has an updated hour."""
        hour = col("epoch_hour")
        lead = col("lead")
        max_offset = 2 * self._hours - 1
        month = clock.month_of_hour(hour).alias("month")
        nearby_hours = batch_counts.withColumn(
            "epoch_hour", explode(sequence(hour - max_offset, hour + max_offset))
        )
        stored = self._stored_counts(nearby_hours.select(month, "cell_id", hour))
        counts = stored.withColumn("old", col("pickups"))
        counts = counts.unionByName(batch_counts.withColumn("old", lit(0)))

        def sum_by_period(name: str) -> list[Column]:
            return [
                F.sum(when(in_period, col(name)).otherwise(0))
                for in_period in (lead <= 0, lead > 0)
            ]

        before = self._alerted(*sum_by_period("old"))
        after = self._alerted(*sum_by_period("pickups"))
        window_offsets = sequence(lit(1 - self._hours), lit(self._hours))
        alert_deltas = (
            counts.withColumn("lead", explode(window_offsets))
            .groupBy((hour + lead).alias("epoch_hour"), "cell_id")
            .agg(
                (after[0] - before[0]).alias("pickups"),
                (after[1] - before[1]).alias("previous_pickups"),
            )
            .where("pickups != 0 OR previous_pickups != 0")
        )
        formatted = format_cell_hours(alert_deltas.select(month, "*"))
        return formatted.withColumnRenamed("hour_start", "window_start")
