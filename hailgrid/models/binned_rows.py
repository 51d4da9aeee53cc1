"""Binned training data in a compact block format, scanned once per tree level."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, monotonically_increasing_id, when

from hailgrid.models.features import FEATURES, unpivot_features
from hailgrid.runtime.shipping import ship_package
from hailgrid.runtime.skew import get_shuffle_partitions, with_running_totals
from hailgrid.runtime.snapshots import create_snapshot

# Matches the default ``maxBins`` of ``RandomForestRegressor``.
N_BINS = 32

# Sized so that a block's working arrays fit in one CPU core's cache.
_BLOCK_ROWS = 16_384
_BLOCKS_PER_TASK = 64
_BLOCK_SCHEMA = "number long, bins binary, labels binary, copies binary"


class Block(NamedTuple):
    """A block of rows: its unique ID, per-feature bin indices, labels and duplicate counts."""

    number: int
    bins: np.ndarray
    labels: np.ndarray
    copies: np.ndarray


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialize the blocks in one partition of :attr:`BinnedRows.blocks`."""
    for batch in batches:
        for block_id, bins, labels, copies in zip(*batch.columns, strict=True):
            yield Block(
                block_id.as_py(),
                np.frombuffer(bins.as_py(), np.uint8).reshape(len(FEATURES), -1),
                np.frombuffer(labels.as_py(), np.float64),
                np.frombuffer(copies.as_py(), np.int64),
            )


def _split_midpoint(left: Row, right: Row) -> float:
    """Return the midpoint between two bins, strictly below the right bin even after rounding."""
    return min((left.high + right.low) / 2, math.nextafter(right.low, -math.inf))


def _split_thresholds(distinct_df: DataFrame) -> list[list[float]]:
    """Compute the candidate split thresholds for each feature.

    Low-cardinality features are split between all adjacent values, and the rest at quantiles.
    """
    values_df = unpivot_features(distinct_df, FEATURES, "copies")
    counts_df = values_df.groupBy("feature", "value").agg(
        F.sum("copies").alias("count")
    )
    cumulative_df = with_running_totals(
        counts_df.withColumn("values", lit(1)),
        "value",
        ("count", "values"),
        ["feature"],
    )
    quantile = (col("count_up_to") - col("count") / 2) / col("count_total")
    is_low_cardinality = col("values_total") <= N_BINS
    bin_index = when(is_low_cardinality, col("values_up_to")).otherwise(
        floor(quantile * N_BINS)
    )
    bounds = F.min("value").alias("low"), F.max("value").alias("high")
    bins = sorted(
        cumulative_df.groupBy("feature", bin_index).agg(*bounds).collect(),
        key=lambda row: row.low,
    )
    by_feature = ([row for row in bins if row.feature == name] for name in FEATURES)
    return [
        [_split_midpoint(left, right) for left, right in pairwise(feature_bins)]
        for feature_bins in by_feature
    ]


def _rebatch_into_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows into blocks whose boundaries do not depend on the input batch sizes."""
    buffer = None
    for batch in batches:
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        while len(buffer) >= _BLOCK_ROWS:
            yield buffer.slice(0, _BLOCK_ROWS)
            buffer = buffer.slice(_BLOCK_ROWS)
    if buffer:
        yield buffer


def _serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _rebatch_into_blocks(batches):
        row_ids, labels, copies, *bins = (column.to_numpy() for column in block.columns)
        arrays = {"bins": np.array(bins, np.uint8), "labels": labels, "copies": copies}
        serialized = {name: [array.tobytes()] for name, array in arrays.items()}
        yield pa.record_batch({"number": row_ids[:1], **serialized})


@dataclass(frozen=True)
class BinnedRows:
    """Training rows stored as an exact label and a one-byte bin index per feature.

    Rows with the same bins and label are indistinguishable to a tree, so they are deduplicated
    and stored with a count.

    Attributes:
        thresholds: ascending split thresholds per feature. Threshold ``n`` is the inclusive upper
            bound of bin ``n``.
    """

    blocks: DataFrame
    thresholds: list[list[float]]

    @classmethod
    def of(cls, distinct_df: DataFrame, n_rows: int) -> BinnedRows:
        """Bin materialized rows and serialize them into blocks.

        The input must have the features, a ``label``, and ``copies`` that sum to ``n_rows``.
        """
        spark = distinct_df.sparkSession
        thresholds = _split_thresholds(distinct_df)
        bin_cols = [f"{name}_bin" for name in FEATURES]
        sentinels = (sys.float_info.max, math.inf)
        splits = [
            [-math.inf, *np.nextafter(bounds, math.inf).tolist(), *sentinels]
            for bounds in thresholds
        ]
        bucketizer = Bucketizer(
            splitsArray=splits, inputCols=list(FEATURES), outputCols=bin_cols
        )
        binned_df = (
            bucketizer.transform(distinct_df)
            .groupBy(*bin_cols, "label")
            .agg(F.sum("copies").alias("copies"))
            .repartition(
                min(math.ceil(n_rows / _BLOCK_ROWS), get_shuffle_partitions(spark)),
                *bin_cols,
                "label",
            )
            .sortWithinPartitions("copies", *bin_cols, "label")
            .select(
                monotonically_increasing_id().alias("place"),
                "label",
                "copies",
                *bin_cols,
            )
        )
        ship_package(spark)
        blocks = create_snapshot(binned_df.mapInArrow(_serialize_blocks, _BLOCK_SCHEMA))
        # Limit the task count: each task's statistics are the same size regardless of row count.
        n_tasks = max(
            spark.sparkContext.defaultParallelism, blocks.n_rows // _BLOCKS_PER_TASK
        )
        return cls(blocks.rows.coalesce(n_tasks), thresholds)
