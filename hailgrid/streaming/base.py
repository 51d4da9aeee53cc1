"""Base classes for streaming jobs: output directory, checkpointing and run modes."""

from abc import ABC, abstractmethod
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class StreamJob(ABC):
    """A streaming job that stores its results and checkpoint in one directory.

    Restarting with the same directory resumes the job without losing or duplicating rows.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(self, stream_df: DataFrame, **trigger_kwargs: Any) -> StreamingQuery:
        """Start the query, passing any keyword arguments to ``DataStreamWriter.trigger``."""
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (writer.trigger(**trigger_kwargs) if trigger_kwargs else writer).start()

    def catch_up(self, stream_df: DataFrame) -> Self:
        """Process all currently available input, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self


class MicroBatchJob(StreamJob):
    """A job that processes micro-batches with ``foreachBatch`` and keeps any state in tables.

    Trips can arrive months late, and one bad timestamp could advance a watermark by years, so state
    must never expire. Spark's state store would hold all of it on the executors. With state in
    tables, a batch writes only its changes and reads at most the months it affects.
    """

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, as a restart can replay the last batch."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.apply)
