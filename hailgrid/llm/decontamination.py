"""Detect benchmark passages in a corpus to keep test items out of training data.

The benchmark is compiled into Wu-Manber tables and broadcast, so the corpus is searched without a
shuffle. A benchmark larger than one block is searched block by block, so neither the driver nor a
worker ever holds more than one block in memory.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_union,
    col,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from hailgrid.llm.batches import expand_ranges, map_slices, split_words, struct_array
from hailgrid.llm.columns import sanitize_text
from hailgrid.llm.wu_manber import WuManber
from hailgrid.runtime.pinning import with_columns_no_pushdown
from hailgrid.runtime.snapshots import create_snapshot, checkpoint_to_parquet

WINDOW_WORDS = 10
BLOCK_BYTES = 16 << 20

# Lower-cases A to Z and replaces non-alphanumeric ASCII with spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()

_HITS_SCHEMA = "struct<n_words: long, hit_words: array<int>, item_ids: array<string>>"


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    normalized = [
        text.translate(_NORMALIZATION_TABLE)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return split_words(pa.array(normalized, pa.binary()).view(pa.string()))


class _WindowIndex:
    """Inverted index from the distinct windows of one length to the items that contain them."""

    def __init__(
        self, words: np.ndarray, starts: np.ndarray, item_idx: np.ndarray, length: int
    ):
        ngrams = sliding_window_view(words, length)[starts].view(
            f"V{length * words.itemsize}"
        )
        _, first_idx, window_ids = np.unique(
            ngrams.ravel(), return_index=True, return_inverse=True
        )
        self.finder = WuManber(words, starts[first_idx].astype(np.int32), length)
        postings = np.unique(window_ids << 32 | item_idx)
        self.items = postings.astype(np.int32)
        self.bounds = np.searchsorted(
            postings >> 32, np.arange(len(first_idx) + 1)
        ).astype(np.int32)


class BenchmarkIndex:
    """Search index for one block of benchmark items.

    Each window length has its own tables; otherwise a one-word item would stop Wu-Manber from
    skipping ahead.
    """

    def __init__(self, items: pa.Table, window: int):
        self.item_ids = items["item_id"].combine_chunks()
        words, bounds = _tokenize(items["text"].combine_chunks())
        self.vocabulary = words.unique()
        word_ids = self._numbers(words)
        lengths = np.minimum(np.diff(bounds), window)
        self.windows = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_idx = np.flatnonzero(lengths == length)
            range_idx, starts = expand_ranges(
                bounds[item_idx], bounds[item_idx + 1] - length + 1
            )
            self.windows.append(
                _WindowIndex(word_ids, starts, item_idx[range_idx], length)
            )

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Encode words as 1-based vocabulary ids, with 0 for out-of-vocabulary words."""
        return (
            pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy() + 1
        ).astype(np.uint32)

    def search(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count, matched word positions and matched item ids of each text."""
        words, bounds = _tokenize(texts)
        word_ids = self._numbers(words)
        hit_mask = np.zeros(len(words), bool)
        text_item_pairs = [np.empty(0, np.int64)]
        for index in self.windows:
            starts, window_ids = index.finder.search(word_ids)
            text_idx = np.searchsorted(bounds, starts, side="right") - 1
            in_bounds = starts + index.finder.length <= bounds[text_idx + 1]
            for offset in range(index.finder.length):
                hit_mask[starts[in_bounds] + offset] = True
            text_idx, window_ids = np.divmod(
                np.unique((text_idx << 32 | window_ids)[in_bounds]), 1 << 32
            )
            match_idx, posting_idx = expand_ranges(
                index.bounds[window_ids], index.bounds[window_ids + 1]
            )
            text_item_pairs.append(text_idx[match_idx] << 32 | index.items[posting_idx])

        text_idx, item_idx = np.divmod(
            np.unique(np.concatenate(text_item_pairs)), 1 << 32
        )
        item_bounds = np.searchsorted(text_idx, np.arange(len(bounds)))
        hit_positions = np.flatnonzero(hit_mask)
        hit_bounds = np.searchsorted(hit_positions, bounds)
        hit_positions -= np.repeat(bounds[:-1], np.diff(hit_bounds))
        return struct_array(
            n_words=np.diff(bounds),
            hit_words=pa.ListArray.from_arrays(
                hit_bounds, hit_positions.astype(np.int32)
            ),
            item_ids=pa.ListArray.from_arrays(
                item_bounds, self.item_ids.take(item_idx)
            ),
        )


def _broadcast_indexes(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[Broadcast]:
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    )
    items = create_snapshot(items.distinct())
    n_blocks = max(1, math.ceil(items.n_bytes / block_bytes))
    for block in range(n_blocks):
        block_items = items.rows.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        )
        index = BenchmarkIndex(block_items.toArrow(), window)
        yield benchmark.sparkSession.sparkContext.broadcast(index)


def _search_index(index: Broadcast) -> Column:
    return map_slices(lambda texts: index.value.search(texts), _HITS_SCHEMA, "row.text")


def _with_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return each input ``row`` with its ``hits`` merged across all benchmark blocks."""
    indexes = _broadcast_indexes(benchmark, window, block_bytes)
    index = next(indexes)
    df = with_columns_no_pushdown(
        docs.select(struct("*").alias("row")), {"hits": _search_index(index)}
    )
    for next_index in indexes:
        df = checkpoint_to_parquet(df, "searched")
        index.destroy()
        index = next_index
        merged_cols = (
            array_union(f"hits.{name}", f"more.{name}").alias(name)
            for name in ("hit_words", "item_ids")
        )
        df = with_columns_no_pushdown(df, {"more": _search_index(index)})
        df = df.select("row", struct("hits.n_words", *merged_cols).alias("hits"))
    return df


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Match documents against a benchmark of ``item_id, text`` items.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lower-cased. A window is
    ``window`` consecutive words of an item, or all words of a shorter one.

    Returns ``doc_id, n_words, hit_words, item_ids`` for every row. ``hit_words`` lists the 0-based
    positions of the words covered by any matching window, and ``item_ids`` the distinct ids of the
    items that contain those windows, sorted as strings.

    Null and empty texts have no words, in either input. An item with a null id contributes to
    ``hit_words`` but not ``item_ids``, and items are deduplicated. Duplicate documents and null
    document ids are kept, and other columns are ignored. An empty benchmark matches nothing, and an
    empty corpus returns no rows.
    """
    hits_df = _with_benchmark_hits(
        docs.select("doc_id", "text"), benchmark, window, block_bytes
    )
    return hits_df.select(
        "row.doc_id",
        "hits.n_words",
        sort_array("hits.hit_words").alias("hit_words"),
        sort_array(array_distinct(array_compact("hits.item_ids"))).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows that contain a window of any benchmark item. Null and empty texts are kept."""
    hits_df = _with_benchmark_hits(docs, benchmark, window, block_bytes)
    return hits_df.where(size("hits.hit_words") == 0).select("row.*")
