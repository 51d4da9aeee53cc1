"""Helpers for applying Python functions to Arrow batches of text in size-limited slices."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hailgrid.llm.columns import sanitize_text
from hailgrid.runtime.shipping import ship_package

# Intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 1 << 20

# Each batch has several copies outside the JVM heap, where Spark does not track memory usage.
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to Python workers and set the Arrow batch size limit if it is unset."""
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def batch_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Batch consecutive items, flushing each batch once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of whole texts up to ``max_bytes``. An oversized text gets its own slice."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    end_offsets = np.cumsum(sizes)
    start = 0
    while start < len(texts):
        limit = end_offsets[start] - sizes[start] + max_bytes
        stop = max(int(np.searchsorted(end_offsets, limit, side="right")), start + 1)
        yield texts[start:stop]
        start = stop


def map_slices(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of texts in an Arrow UDF. It must return one value per text."""
    prepare_workers(SparkSession.active())

    @arrow_udf(return_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_slices(texts, max_bytes)]
        )

    return apply_to_slices(sanitize_text(text))


def map_texts(
    func: Callable[[str], Any], return_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` to each text, producing a column of ``return_type``."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    return map_slices(
        lambda texts: pa.array(list(map(func, texts.to_pylist())), arrow_type),
        return_type,
        text,
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return ``(words, offsets)``.

    The words of text ``i`` are ``words[offsets[i]:offsets[i + 1]]``.
    """
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), word_lists.offsets.to_numpy().astype(np.int64)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each segment of ``values``. ``offsets`` must cover all values; empty segments give 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open integer ranges into parallel arrays of range indexes and values."""
    sizes = stops - starts
    range_indexes = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indexes,
        np.arange(len(range_indexes)) + (stops - np.cumsum(sizes))[range_indexes],
    )


def struct_array(**fields: Any) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
