"""Near-duplicate detection using SimHash fingerprints and single-wildcard segment signatures.

If two fingerprints within Hamming distance d are split into d // 2 + 1 segments, some segment
differs in at most one bit. Masking that bit gives both the same signature, so an equi-join on all
such signatures finds every near-duplicate pair.

Values are deduplicated early. Identical fingerprints are searched once, and signatures are built
per distinct segment value, so a signature never has more than two rows. Candidate fingerprints for
two matching values are verified in bounded blocks, and each pair of blocks emits a spanning forest
instead of every edge.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    min_by,
    sequence,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from hailgrid.llm.batches import expand_ranges, map_texts, prepare_workers
from hailgrid.llm.components import component_roots
from hailgrid.runtime.skew import join_lookup
from hailgrid.runtime.snapshots import (
    Snapshot,
    checkpoint,
    create_snapshot,
    checkpoint_to_parquet,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BLOCK_SIZE = 256

_BITS = 64
_HASH_SEED = 42

# Signature layout, low to high bits: segment value (32 bits), segment index, wildcard position.
_SEGMENT_SHIFT = 32
_WILDCARD_SHIFT = 40

_COMPARISON_BATCH_SIZE = 1 << 20


def fingerprint_of(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash (bitwise majority of shingle hashes) as a signed 64-bit integer.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Text with too few words forms
    a single shingle, and text with no words has fingerprint 0. Tied bits are set to 0.
    """
    words = text.encode().lower().split()
    lagged = (words[lag:] for lag in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*lagged, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(
        np.packbits(votes > len(hashes) // 2).tobytes(), "little", signed=True
    )


def _fingerprint(shingle_words: int) -> Column:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    compute_fingerprint = partial(fingerprint_of, shingle_words=shingle_words)
    return map_texts(compute_fingerprint, "long").alias("fingerprint")


def _matching_segments(sizes: DataFrame, widths: list[int]) -> DataFrame:
    """Return ``a, a_blocks, b, b_blocks`` for segment values that are equal or one bit apart."""
    segment_idx = shiftright("segment", _SEGMENT_SHIFT).cast("int")
    wildcards = explode(sequence(lit(0), lit(widths)[segment_idx] - 1)).alias(
        "wildcard"
    )
    signature = f"segment & ~shiftleft(1L, wildcard) | shiftleft(bigint(wildcard), {_WILDCARD_SHIFT})"
    variants = sizes.select("*", wildcards)
    variants = variants.selectExpr(
        "*", "getbit(segment, wildcard) AS bit", f"{signature} AS key"
    )
    zeros = variants.where("bit = 0").selectExpr("key", "n_blocks AS a_blocks")
    ones = variants.where("bit = 1").selectExpr("key", "n_blocks AS b_blocks")
    bit_cleared = f"key & {(1 << _WILDCARD_SHIFT) - 1}"
    bit_set = f"{bit_cleared} | shiftleft(1L, int(shiftright(key, {_WILDCARD_SHIFT})))"
    one_bit_pairs = zeros.join(ones, "key").selectExpr(
        bit_cleared, "a_blocks", bit_set, "b_blocks"
    )
    self_pairs = sizes.select("segment", "n_blocks", "segment", "n_blocks").where(
        col("size") > 1
    )
    return one_bit_pairs.union(self_pairs).toDF("a", "a_blocks", "b", "b_blocks")


def _spanning_forest_edges(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set with the same connected components as the input edges."""
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, root = index[: len(a)], index[len(a) :], np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    is_child = nodes != nodes[root]
    return pa.record_batch({"a": nodes[is_child], "b": nodes[root][is_child]})


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each row's two blocks by Hamming distance and yield spanning forests of matches."""
    for batch in batches:
        left, right = (column.values.to_numpy() for column in batch.columns)
        left_offsets, right_offsets = (
            column.offsets.to_numpy().astype(np.int64) for column in batch.columns
        )
        chunk_ids = (
            np.cumsum(np.diff(left_offsets) * np.diff(right_offsets))
            // _COMPARISON_BATCH_SIZE
        )
        for rows in np.split(
            np.arange(len(chunk_ids)), np.flatnonzero(np.diff(chunk_ids)) + 1
        ):
            row_idx, left_idx = expand_ranges(
                left_offsets[rows], left_offsets[rows + 1]
            )
            member_idx, right_idx = expand_ranges(
                right_offsets[rows][row_idx], right_offsets[rows + 1][row_idx]
            )
            a = left[left_idx][member_idx]
            b = right[right_idx]
            is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            yield _spanning_forest_edges(a[is_match], b[is_match])


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Build ``a, b`` edges between distinct ``fingerprint`` values.

    The edges form the same connected components as all pairs within ``max_distance`` would.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be from 0 to {_BITS - 1}")
    prepare_workers(fingerprints.sparkSession)
    n_segments = max(2, max_distance // 2 + 1)
    bit_ranges = list(pairwise(_BITS * i // n_segments for i in range(n_segments + 1)))
    segments = (
        expr(
            f"shiftright(fingerprint, {lo}) & {(1 << hi - lo) - 1} | {i << _SEGMENT_SHIFT}"
        )
        for i, (lo, hi) in enumerate(bit_ranges)
    )
    members = fingerprints.select(
        "fingerprint", explode(array(*segments)).alias("segment")
    )
    sizes = members.groupBy("segment").agg(count("*").alias("size"))
    sizes = checkpoint(sizes.withColumn("n_blocks", ceil(col("size") / block_size)))

    pairs = _matching_segments(sizes, [hi - lo for lo, hi in bit_ranges])
    blocks = (
        join_lookup(
            members, create_snapshot(sizes.where("n_blocks > 1")), ["segment"], "left"
        )
        .groupBy("segment", expr("pmod(xxhash64(fingerprint), coalesce(n_blocks, 1))"))
        .agg(collect_list("fingerprint"))
    )
    for side in "ab":
        join_keys = [side, f"{side}_block"]
        pairs = pairs.withColumn(
            join_keys[1], expr(f"explode(sequence(0, {side}_blocks - 1))")
        )
        pairs = pairs.join(blocks.toDF(*join_keys, f"{side}_members"), join_keys)
    pairs = pairs.where("a != b OR a_block <= b_block").select("a_members", "b_members")
    return pairs.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), "a long, b long"
    )


def _duplicate_groups(fingerprints: DataFrame, max_distance: int) -> Snapshot:
    """Return ``fingerprint, root, component_id`` for components with more than one row."""
    distinct = checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), count("*").alias("n")
        )
    )
    roots = component_roots(build_fingerprint_edges(distinct, max_distance))
    roots = roots.select(col("node").alias("fingerprint"), "root")
    with_roots = join_lookup(distinct, roots, ["fingerprint"], "left")
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    groups = with_roots.groupBy("root").agg(
        F.min("first").alias("component_id"), F.sum("n").alias("n")
    )
    members = join_lookup(
        with_roots, create_snapshot(groups.where("n > 1").drop("n")), ["root"]
    )
    return create_snapshot(members.select("fingerprint", "root", "component_id"))


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and each connected
    component is identified by its smallest ``doc_id``. Null and blank texts have fingerprint 0,
    which is matched like any other. Rows with null ids are also matched but never supply the
    component id. Duplicate rows are preserved and share a component, other columns are ignored,
    and empty input yields empty output.
    """
    fingerprints = checkpoint(docs.select("doc_id", _fingerprint(shingle_words)))
    return join_lookup(
        fingerprints,
        _duplicate_groups(fingerprints, max_distance),
        ["fingerprint"],
        "left",
    ).select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each connected component.

    Ties, including all-null ids, are broken by a hash of the row content, so duplicate rows are
    kept once. Null and blank texts form one component. All columns pass through unchanged.
    """
    rows = docs.select(struct("*").alias("row"), "doc_id", _fingerprint(shingle_words))
    rows = checkpoint_to_parquet(rows, "fingerprinted")
    rows = join_lookup(
        rows, _duplicate_groups(rows, max_distance), ["fingerprint"], "left"
    )
    canonical_rows = rows.where("root IS NOT NULL AND doc_id <=> component_id").groupBy(
        "root"
    )
    canonical_rows = canonical_rows.agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return (
        rows.where("root IS NULL").select("row.*").union(canonical_rows.select("row.*"))
    )
