"""Finalized hourly counts for consumers that require append-only output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, least, lit, when

from hailgrid.functions import clock
from hailgrid.operators.series import hourly_counts, format_cell_hours
from hailgrid.operators.trips import sum_endpoint_counts, valid_trips
from hailgrid.runtime.snapshots import create_snapshot
from hailgrid.sources.batch_log import BatchLog
from hailgrid.sources.monthly_table import LAST_BATCH, MonthlyTable
from hailgrid.sources.tables import TRIP_SCHEMA
from hailgrid.streaming.base import MicroBatchJob

_FIRST_OPEN_HOUR = "first_open_hour"


def _is_finalized_hour(epoch_hour: Column, first_open_hour: int | None) -> Column:
    return lit(False) if first_open_hour is None else epoch_hour < first_open_hour


class FinalizedHourlyCountsJob(MicroBatchJob):
    """Publishes each hour's cell counts once, ``allowance_hours`` after the hour has ended.

    A custom watermark tracks the latest plausible pickup: one not dated after its source file's
    month. Unlike with Spark's built-in watermark, a meter clock running years ahead cannot finalize
    hours early. If a valid trip's pickup or dropoff falls in an hour finalized by an earlier batch,
    the whole trip goes to :meth:`late_trips`, so every valid trip is published, open, or late.
    """

    def __init__(
        self, spark: SparkSession, folder: str, allowance_hours: int = 24
    ) -> None:
        super().__init__(spark, folder)
        self._allowance = allowance_hours
        count_fields = "pickups long, dropoffs long"
        self._published = BatchLog(
            spark,
            f"{folder}/closed",
            f"hour_start timestamp_ntz, cell string, {count_fields}",
        )
        self._late = BatchLog(spark, f"{folder}/late", TRIP_SCHEMA)
        self._open = MonthlyTable(
            spark,
            f"{folder}/open",
            f"month string, epoch_hour long, cell_id long, {count_fields}",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        manifest = self._open.manifest()
        if manifest.has_batch(batch_id):
            return
        watermark = manifest.notes.get(_FIRST_OPEN_HOUR)
        hour = col("epoch_hour")
        trips_df = valid_trips(batch_df)
        is_late = _is_finalized_hour(
            clock.epoch_hour(least("pickup_ts", "dropoff_ts")), watermark
        )
        self._late.append(trips_df.where(is_late), batch_id)

        month = clock.month_of_hour(hour)
        is_plausible = (col("pickups") > 0) & (month <= col("file_month"))
        counts = create_snapshot(
            hourly_counts(trips_df.where(~is_late), by=["file_month"])
            .unionByName(self._open.read(), allowMissingColumns=True)
            .groupBy(hour, "cell_id")
            .agg(*sum_endpoint_counts(), bool_or(is_plausible).alias("believable")),
            now=F.max(when(col("believable"), hour)),
        )
        if (max_event_hour := counts.totals["now"]) is not None:
            batch_watermark = max_event_hour - self._allowance
            watermark = (
                batch_watermark
                if watermark is None
                else max(watermark, batch_watermark)
            )
        is_finalized = _is_finalized_hour(hour, watermark)
        finalized_df = counts.rows.where(is_finalized).drop("believable")
        self._published.append(format_cell_hours(finalized_df), batch_id)

        # Commit the open-hour state last, so a replay before then recomputes the same two outputs.
        metadata = {LAST_BATCH: batch_id, _FIRST_OPEN_HOUR: watermark}
        self._open.overwrite(
            counts.rows.where(~is_finalized).withColumn("month", month), metadata
        )

    def result(self) -> DataFrame:
        """Return the published counts, each with the ``batch_no`` that finalized its hour."""
        return self._published.read()

    def open_hours(self) -> DataFrame:
        """Return the provisional counts for hours that are not yet published."""
        return format_cell_hours(self._open.read().drop("month"))

    def late_trips(self) -> DataFrame:
        """Return the late-arriving trips, each with the ``batch_no`` it arrived in."""
        return self._late.read()
