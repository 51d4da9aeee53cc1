"""An append-only Parquet table for micro-batch output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hailgrid.sources.files import SharedPath


class BatchLog:
    """A table with one ``batch_no=<n>`` partition per batch, visible only once fully written.

    Appends are idempotent: a batch replayed after a restart is not written again.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._root = SharedPath(spark, path)
        self._schema = f"{schema}, batch_no long"
        self._partition_by = list(partition_by)

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it has already been committed."""
        batch_dir = self._root.partition("batch_no", str(batch_id))
        if not batch_dir.exists():
            with batch_dir.publishing() as staging_dir:
                batch_df.write.parquet(staging_dir.uri, partitionBy=self._partition_by)

    def is_unwritten(self) -> bool:
        """Return True if no batch has been written yet."""
        return not self._root.exists()

    def read(self) -> DataFrame:
        """Read all committed rows, including the ``batch_no`` column."""
        paths = [] if self.is_unwritten() else [self._root.uri]
        return self._root.spark.read.schema(self._schema).parquet(*paths)
