"""Exactly-once streaming jobs that validate, deduplicate or score rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, unix_date, year
from pyspark.sql.streaming import DataStreamWriter

from hailgrid.models import features
from hailgrid.models.forest import DemandForest
from hailgrid.operators.trips import trip_status, valid_trips
from hailgrid.plans.ingest import clean_trip_table
from hailgrid.runtime.skew import join_lookup
from hailgrid.runtime.snapshots import create_snapshot
from hailgrid.sources.batch_log import BatchLog
from hailgrid.sources.tables import FIELDS_SCHEMA, SCHEMAS, TRIP_FIELDS
from hailgrid.streaming.base import MicroBatchJob, StreamJob

_TRIP_KEY = ["fleet", *TRIP_FIELDS]


class TripIngest(StreamJob):
    """Appends valid canonical trips to a clean table and quarantines the rest with their status."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = clean_trip_table(spark, f"{folder}/trips")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return self.table.stream_writer(stream.withColumn("status", trip_status()))

    def result(self) -> DataFrame:
        """Return the row count and pickup time range per fleet, file month and status."""
        return (
            self.table.all_rows()
            .groupBy("fleet", "file_month", "status")
            .agg(
                count("*").alias("n_rows"),
                F.min("pickup_ts").alias("first_pickup"),
                F.max("pickup_ts").alias("last_pickup"),
            )
        )


class UniqueTrips(MicroBatchJob):
    """Appends the first occurrence of each valid trip and drops all duplicates, however late.

    The output table doubles as the deduplication state. Duplicates share a pickup date, so the
    lookup reads only the batch's dates; partition pruning and row group skipping exclude the rest.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"fleet string, {FIELDS_SCHEMA}, pickup_day int, pickup_month int"
        self._trips = BatchLog(spark, f"{folder}/trips", schema, ["pickup_month"])

    def _unseen(self, trips: DataFrame) -> DataFrame:
        day = col("pickup_day")
        month = col("pickup_month")
        incoming = create_snapshot(
            trips, days=collect_set(day), months=collect_set(month)
        )
        date_filter = month.isin(incoming.totals["months"]) & day.isin(
            incoming.totals["days"]
        )
        duplicates = join_lookup(
            self._trips.read().where(date_filter), incoming, _TRIP_KEY, "left_semi"
        )
        return incoming.rows.join(duplicates, _TRIP_KEY, "left_anti")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        day = unix_date(col("pickup_ts").cast("date")).alias("pickup_day")
        month = (year("pickup_ts") * 100 + F.month("pickup_ts")).alias("pickup_month")
        new_trips = valid_trips(batch).select(*_TRIP_KEY, day, month).distinct()
        if not self._trips.is_unwritten():
            new_trips = self._unseen(new_trips)
        self._trips.append(
            new_trips.sortWithinPartitions("pickup_month", "pickup_day"), batch_id
        )

    def result(self) -> DataFrame:
        return self._trips.read().select(*_TRIP_KEY)


class DemandScoringJob(MicroBatchJob):
    """Scores incoming archive rows with a trained forest and quarantines incomplete rows."""

    def __init__(self, spark: SparkSession, folder: str, forest: DemandForest) -> None:
        super().__init__(spark, folder)
        self._forest = forest
        schema = SCHEMAS["demand_archive"]
        self._predictions = BatchLog(
            spark, f"{folder}/predictions", f"{schema}, prediction double"
        )
        self._incomplete = BatchLog(spark, f"{folder}/incomplete_rows", schema)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._incomplete.append(batch.where(~features.is_complete()), batch_id)
        scored = self._forest.score(
            features.prepare_features(batch, self._forest.settings.true_dates)
        )
        self._predictions.append(scored.select(*batch.columns, "prediction"), batch_id)

    def result(self) -> DataFrame:
        return self._predictions.read().drop("batch_no")

    def incomplete_rows(self) -> DataFrame:
        """Return the rows that could not be scored, each with its source ``batch_no``."""
        return self._incomplete.read()
