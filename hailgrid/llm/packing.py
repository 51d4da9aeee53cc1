"""Pack tokenized documents into as few fixed-size training sequences as possible.

Only the histogram of chunk lengths is collected to the driver. The resulting plan assigns a slot to
the k-th chunk of each length, so placing chunks only requires ranking them within each length.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from hailgrid.llm.batches import map_slices
from hailgrid.llm.packing_plan import MAX_CAPACITY, SequenceLayout, plan_sequences
from hailgrid.llm.tokens import ENCODING_BYTES, FastBpeEncoder
from hailgrid.runtime.session import create_small_df
from hailgrid.runtime.skew import get_shuffle_partitions
from hailgrid.runtime.snapshots import checkpoint_to_parquet

SEQUENCE_TOKENS = 2048

_TOKEN_ID_DTYPE = np.dtype("<u4")

# Shards are hash-partitioned across tasks, so several per task are needed to balance the load.
_SHARDS_PER_TASK = 4

_SLOT_SCHEMA = (
    "slot_length long, first_rank long, end_rank long, per_sequence long,"
    " first_sequence long, first_offset long"
)


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize rows, append ``end_id`` and split into ``doc_id, piece, start, length, ids`` chunks.

    Every chunk except a document's last has ``capacity`` tokens. ``ids`` holds little-endian
    unsigned 32-bit integers. Null or empty text produces one chunk containing only the end id, and
    duplicate rows are chunked separately. Null ids are preserved, and other columns are ignored.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(FastBpeEncoder(tokenizer_file))

    def encode_and_chunk(texts: pa.Array) -> pa.Array:
        encoded = encoder.value.encode(texts)
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
            _TOKEN_ID_DTYPE, copy=False
        )
        doc_chunks = [
            [
                ids[pos : min(pos + capacity, end)].tobytes()
                for pos in range(start, end, capacity)
            ]
            for start, end in pairwise((offsets + np.arange(len(offsets))).tolist())
        ]
        return pa.array(doc_chunks, pa.list_(pa.binary()))

    chunks = map_slices(encode_and_chunk, "array<binary>", max_bytes=ENCODING_BYTES)
    return docs.select("doc_id", posexplode(chunks).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (octet_length("ids") / _TOKEN_ID_DTYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


def _length_histogram(chunks: DataFrame, capacity: int) -> np.ndarray:
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in chunks.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram


def _slots(layouts: list[SequenceLayout]) -> Iterator[tuple[int, ...]]:
    """Yield a slot row for each run of each layout: its chunk length, rank range and placement."""
    next_rank, sequence_id = Counter(), 0
    for runs, repeats in layouts:
        offset = 0
        for length, count in runs:
            yield length, next_rank[length], next_rank[
                length
            ] + count * repeats, count, sequence_id, offset
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats


def _rank_within_length(chunks: DataFrame) -> DataFrame:
    """Return ``row, length, rank`` with zero-based ranks, sharding each length to avoid skew."""
    n_shards = _SHARDS_PER_TASK * get_shuffle_partitions(chunks.sparkSession)
    sharded = chunks.withColumn("shard", pmod(xxhash64("row_no"), lit(n_shards)))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    shards = sharded.groupBy("length", "shard").count()
    shards = shards.select(
        "length", "shard", (running_total - col("count")).alias("before")
    )
    rank_in_shard = row_number().over(
        Window.partitionBy("length", "shard").orderBy("row_no")
    )
    return sharded.join(shards, ["length", "shard"]).select(
        "row", "length", (col("before") + rank_in_shard - 1).alias("rank")
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, based on the row's ``length``.

    Sequences are numbered from 0 and filled without gaps. Chunks of equal length, including
    duplicate rows, are interchangeable and get distinct positions. Existing ``sequence_id`` and
    ``offset`` columns are replaced, and other columns pass through. Empty input produces no
    sequences, and a null or out-of-range length raises ``ValueError``.
    """
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(f"capacity must be from 1 to {MAX_CAPACITY}")
    # Checkpoint so that the generated row ids are stable across task retries.
    indexed = chunks.drop("sequence_id", "offset").select(
        struct("*").alias("row"),
        "length",
        monotonically_increasing_id().alias("row_no"),
    )
    checkpointed = checkpoint_to_parquet(indexed, "pieces")
    layouts = plan_sequences(_length_histogram(checkpointed, capacity))
    slots = create_small_df(chunks.sparkSession, _slots(layouts), _SLOT_SCHEMA)

    join_condition = expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    return (
        _rank_within_length(checkpointed)
        .join(broadcast(slots), join_condition)
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into unpadded ``sequence_id, doc_ids, offsets, ids`` sequences."""
    chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        chunks["doc_id"].alias("doc_ids"),
        chunks["offset"].alias("offsets"),
        aggregate(chunks["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )
