"""A table of accepted and quarantined rows, written together in a single pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

_ACCEPTED = "accepted"
_QUARANTINED = "quarantined"


class ValidatedTable:
    """A Parquet table partitioned into ``verdict=accepted`` and ``verdict=quarantined``.

    Input rows need a ``status``: ``ok`` is accepted, and any other value is a quarantine reason.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = f"{schema}, status string"
        self._columns = StructType.fromDDL(self._schema).names
        self._partition_by = ["verdict", *partition_by]

    def _with_verdict(self, df: DataFrame) -> DataFrame:
        verdict = when(col("status") == "ok", _ACCEPTED).otherwise(_QUARANTINED)
        return df.select(*self._columns, verdict.alias("verdict"))

    def write(self, df: DataFrame) -> None:
        """Write a batch DataFrame. Fails if the output directory exists."""
        self._with_verdict(df).write.partitionBy(*self._partition_by).parquet(
            self._folder
        )

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream to a file sink with exactly-once semantics."""
        writer = self._with_verdict(df).writeStream.partitionBy(*self._partition_by)
        return writer.format("parquet").option("path", self._folder)

    def _read(self, *verdicts: str) -> DataFrame:
        df = self._spark.read.schema(f"{self._schema}, verdict string").parquet(
            self._folder
        )
        # Spark reads an empty partition value back as null.
        filtered_df = df.where(col("verdict").isin(*verdicts)).fillna(
            "", self._partition_by
        )
        return filtered_df.select(*self._columns)

    def accepted(self) -> DataFrame:
        """Return the accepted rows without the ``status`` column."""
        return self._read(_ACCEPTED).drop("status")

    def quarantined(self) -> DataFrame:
        """Return the quarantined rows, with the reason in ``status``."""
        return self._read(_QUARANTINED)

    def all_rows(self) -> DataFrame:
        """Return all stored rows with their ``status``."""
        return self._read(_ACCEPTED, _QUARANTINED)
