"""Checkpoint intermediate results to shared storage, collecting metrics during the write."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    count,
    lit,
    octet_length,
    size,
    struct,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from hailgrid.runtime.session import new_scratch_dir, ensure_checkpoint_dir

_WORD_BYTES = 8


@dataclass(frozen=True)
class Snapshot:
    """A checkpointed DataFrame with its row count, in-memory size and any requested aggregates."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    totals: Mapping[str, Any]

    def select(self, *columns: Column | str) -> Snapshot:
        """Select or rename columns, keeping the measured size as an upper bound."""
        return replace(self, rows=self.rows.select(*columns))

    def where(self, condition: Column) -> Snapshot:
        """Filter rows, keeping the measured row count and size as upper bounds."""
        return replace(self, rows=self.rows.where(condition))

    def fanned_out(self, rows: DataFrame, factor: int) -> Snapshot:
        """Wrap a derived DataFrame without checkpointing, scaling count and size by ``factor``.

        Each source row must produce at most ``factor`` rows, none wider than the original.
        """
        return Snapshot(rows, factor * self.n_rows, factor * self.n_bytes, {})


def _estimate_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate a value's size in bytes in Spark's binary row format."""
    if isinstance(dtype, StructType):
        payload_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in dtype
        )
    elif isinstance(dtype, ArrayType):
        payload_bytes = aggregate(
            value, lit(0), lambda acc, x: acc + _estimate_bytes(x, dtype.elementType)
        )
    elif isinstance(dtype, MapType):
        payload_bytes = octet_length(to_json(value)) + size(value) * (2 * _WORD_BYTES)
    elif isinstance(dtype, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    else:
        return lit(_WORD_BYTES)
    return coalesce(payload_bytes, lit(0)) + 2 * _WORD_BYTES


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage. The checkpoint survives executor loss."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Checkpoint a DataFrame as Parquet so that downstream reads benefit from column pruning."""
    spark = rows.sparkSession
    path = new_scratch_dir(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def create_snapshot(rows: DataFrame, /, **aggregates: Column) -> Snapshot:
    """Checkpoint a DataFrame, computing its row count, size and ``aggregates`` in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(
            observation,
            count("*").alias("n_rows"),
            F.sum(_estimate_bytes(struct(*rows.columns), rows.schema)).alias("n_bytes"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
    )
    metrics = dict(observation.get)
    return Snapshot(
        checkpointed_df, metrics.pop("n_rows"), metrics.pop("n_bytes") or 0, metrics
    )
