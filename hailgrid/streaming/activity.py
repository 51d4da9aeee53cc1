"""Streaming pickup sessionization and supplied-pickup counts, tolerant of out-of-order data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lead,
    lit,
    make_dt_interval,
    sequence,
    when,
)

from hailgrid.functions import clock
from hailgrid.functions.grid import DEMAND_PRECISION
from hailgrid.operators.cells import cell_ids_to_geohashes
from hailgrid.operators.series import endpoints_with_cell_id, pickups_with_cell_id
from hailgrid.operators.trips import valid_trips
from hailgrid.runtime.skew import preaggregate_skewed_keys
from hailgrid.sources.monthly_table import MonthlyTable
from hailgrid.streaming.base import MicroBatchJob

_CELL_DAY_KEY = ("day", "cell_id")


def _seconds_interval(seconds: int) -> Column:
    return make_dt_interval(secs=lit(seconds))


class BusySpells(MicroBatchJob):
    """Groups each cell's pickups into sessions with gaps of at most ``gap_seconds``.

    Pickups in the same time slot of that length always share a session, so each batch is
    pre-aggregated to one interval per slot. Intervals are merged within each month on write and
    across months on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_seconds: int = 1800,
        min_pickups: int = 3,
    ) -> None:
        super().__init__(spark, folder)
        self._gap = gap_seconds
        self._min_pickups = min_pickups
        schema = (
            "month string, cell_id long, "
            "spell_start timestamp_ntz, spell_end timestamp_ntz, pickups long"
        )
        self._spells = MonthlyTable(
            spark, f"{folder}/spells", schema, combine=self._join_in_month
        )

    def _join_spans(self, df: DataFrame, *group_cols: str) -> DataFrame:
        window = Window.partitionBy(*group_cols).orderBy("spell_start", "spell_end")
        max_end = F.max("spell_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            df.withColumn(
                "after_gap", col("spell_start") > max_end + _seconds_interval(self._gap)
            )
            .withColumn("spell_no", count_if("after_gap").over(window))
            .groupBy(*group_cols, "spell_no")
            .agg(
                F.min("spell_start").alias("spell_start"),
                F.max("spell_end").alias("spell_end"),
                F.sum("pickups").alias("pickups"),
            )
            .drop("spell_no")
        )

    def _join_in_month(self, df: DataFrame) -> DataFrame:
        return self._join_spans(df, "month", "cell_id")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        intervals_df = (
            pickups_with_cell_id(valid_trips(batch_df))
            .groupBy("cell_id", clock.epoch_slot(col("ts"), self._gap).alias("slot"))
            .agg(
                F.min("ts").alias("spell_start"),
                F.max("ts").alias("spell_end"),
                count("*").alias("pickups"),
            )
            .withColumn("month", clock.year_month(col("spell_start")))
        )
        self._spells.merge_batch(self._join_in_month(intervals_df), batch_id)

    def result(self) -> DataFrame:
        """Return the sessions with at least ``min_pickups`` pickups."""
        df = self._join_spans(self._spells.read_parts(), "cell_id")
        return cell_ids_to_geohashes(
            df.where(col("pickups") >= self._min_pickups), DEMAND_PRECISION
        )


def _timestamp_resolution() -> Column:
    """Return the smallest representable difference between two timestamps."""
    return expr("INTERVAL 1 MICROSECOND")


def _epoch_day(ts: Column) -> Column:
    return clock.epoch_slot(ts, clock.SECONDS_PER_DAY)


def _day_start() -> Column:
    return clock.timestamp_from_epoch_second(col("day") * clock.SECONDS_PER_DAY)


class SuppliedPickups(MicroBatchJob):
    """Counts supplied pickups: those at most ``within_seconds`` after a dropoff in the same cell.

    Pickups are never joined to dropoffs. Each dropoff becomes the time interval it supplies, each
    pickup becomes a zero-length interval, and overlapping intervals are merged per cell and day.
    Supplied pickups are thus stored only as a count on their interval, while unsupplied pickups
    retain their timestamps in case a dropoff arrives late.

    State still stored in the legacy ``slots`` table is migrated on the next batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, within_seconds: int = 900
    ) -> None:
        if within_seconds < 1 or clock.SECONDS_PER_DAY % within_seconds:
            raise ValueError(
                f"within_seconds must divide a day, and {within_seconds} does not"
            )
        super().__init__(spark, folder)
        self._within = within_seconds
        spans_schema = (
            "month string, day long, cell_id long, "
            "start timestamp_ntz, length interval day to second, pickups long"
        )
        self._spans = MonthlyTable(
            spark, f"{folder}/spans", spans_schema, combine=self._settle
        )
        slots_schema = (
            "month string, cell_id long, slot long, unsupplied_at timestamp_ntz, pickups long, "
            "supplied_after timestamp_ntz, supplied_until timestamp_ntz"
        )
        self._slots = MonthlyTable(spark, f"{folder}/slots", slots_schema)

    def _settle(self, intervals_df: DataFrame) -> DataFrame:
        """Merge overlapping intervals and sum their pickups, using one shuffle and one sort."""
        next_start = col("next_start")
        max_end = col("reached")
        window = Window.partitionBy(*_CELL_DAY_KEY).orderBy("start")
        window_cols = {
            "first_start": F.min("start").over(window),
            "next_start": lead("start").over(window),
            "reached": F.max(col("start") + col("length")).over(window),
            "counted": F.sum("pickups").over(window),
        }
        # Repartition first: the window's implicit shuffle would also include each interval's end.
        windowed_df = intervals_df.repartition(*_CELL_DAY_KEY).withColumns(window_cols)
        boundaries_df = windowed_df.where(next_start.isNull() | (next_start > max_end))
        # Each merged interval runs from one gap to the next.
        start = coalesce(lag(next_start).over(window), "first_start")
        return boundaries_df.select(
            clock.year_month(_day_start()).alias("month"),
            *_CELL_DAY_KEY,
            start.alias("start"),
            (max_end - start).alias("length"),
            (col("counted") - lag("counted", default=0).over(window)).alias("pickups"),
        )

    def _thin_out(self, intervals_df: DataFrame) -> DataFrame:
        """Pre-aggregate pickups by timestamp and dropoffs by slot, where they always overlap."""
        start = col("start")
        end = col("start") + col("length")
        slot = clock.epoch_slot(start, self._within)
        pickup_ts = when(col("pickups") > 0, start)
        return intervals_df.groupBy(*_CELL_DAY_KEY, slot, pickup_ts).agg(
            F.min(start).alias("start"),
            (F.max(end) - F.min(start)).alias("length"),
            F.sum("pickups").alias("pickups"),
        )

    def _spans_of(self, endpoints_df: DataFrame) -> DataFrame:
        """Build interval state from ``cell_id, ts, pickups`` rows; 0 pickups denotes a dropoff."""
        ts, is_pickup = col("ts"), col("pickups") > 0
        # Interval bounds are inclusive, and a dropoff supplies only strictly later pickups.
        supply_duration = _seconds_interval(self._within) - _timestamp_resolution()
        intervals_df = endpoints_df.select(
            _epoch_day(ts).alias("day"),
            "cell_id",
            when(is_pickup, ts).otherwise(ts + _timestamp_resolution()).alias("start"),
            when(is_pickup, _seconds_interval(0))
            .otherwise(supply_duration)
            .alias("length"),
            "pickups",
        )
        intervals_df = preaggregate_skewed_keys(
            intervals_df, _CELL_DAY_KEY, self._thin_out
        )
        # An interval that crosses midnight supplies pickups on both days.
        days = sequence("day", _epoch_day(col("start") + col("length")))
        return self._settle(intervals_df.withColumn("day", explode(days)))

    def _has_only_slots(self) -> bool:
        return (
            self._spans.manifest().version == 0 and self._slots.manifest().version > 0
        )

    def _spans_of_slots(self) -> DataFrame:
        """Slots hold their first and last dropoff, and their supplied pickups as a bare count."""
        slots_df = self._slots.read_parts()
        after = col("supplied_after")
        until = col("supplied_until")
        pickup_ts = coalesce(
            "unsupplied_at", until, after + _timestamp_resolution()
        ).alias("ts")
        dropoff_ts = explode(array(after, until - _seconds_interval(self._within)))
        pickups_df = slots_df.where(col("pickups") > 0).select(
            "cell_id", pickup_ts, "pickups"
        )
        dropoffs_df = slots_df.select("cell_id", dropoff_ts, lit(0)).dropna()
        return self._spans_of(pickups_df.union(dropoffs_df))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._has_only_slots():
            self._spans.overwrite(self._spans_of_slots(), self._slots.manifest().notes)
        pickups = col("is_pickup").cast("long")
        endpoints_df = endpoints_with_cell_id(valid_trips(batch_df)).withColumn(
            "pickups", pickups
        )
        self._spans.merge_batch(self._spans_of(endpoints_df), batch_id)

    def result(self) -> DataFrame:
        """Return the ``pickups`` and ``supplied`` counts per calendar day and cell."""
        pickups = col("pickups")
        is_supplied = col("length") > _seconds_interval(0)
        intervals_df = (
            self._spans_of_slots() if self._has_only_slots() else self._spans.read()
        )
        daily_counts_df = (
            intervals_df.where(pickups > 0)
            .groupBy(_day_start().cast("date").alias("pickup_date"), "cell_id")
            .agg(
                F.sum(pickups).alias("pickups"),
                F.sum(when(is_supplied, pickups).otherwise(0)).alias("supplied"),
            )
        )
        return cell_ids_to_geohashes(daily_counts_df, DEMAND_PRECISION)
