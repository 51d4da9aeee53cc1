"""Tests for sequence packing plans and the text-to-sequence round trip."""

import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from hailgrid.llm import packing, packing_plan, queries
from hailgrid.llm.tokens import tokenizer_path
from hailgrid.runtime.session import create_small_df
from tests.builders import session_settings
from tests.compare import collect_sorted


def validate_sequence_lengths(packed, capacity):
    """Assert that sequences have no gaps or overlaps and fit ``capacity``; return token counts."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in collect_sorted(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert list(token_counts) == list(range(len(token_counts)))
    assert max(token_counts.values()) <= capacity
    return list(token_counts.values())


def first_fit_decreasing(lengths, capacity):
    bin_loads = [0] * len(lengths)
    for length in sorted(lengths, reverse=True):
        bin_loads[
            next(i for i, load in enumerate(bin_loads) if load + length <= capacity)
        ] += length
    return [load for load in bin_loads if load]


def test_enumerates_all_exact_fit_patterns_of_up_to_three_observed_lengths():
    lengths = [1, 2, 4, 5, 6, 10, 12]
    groups = packing_plan.enumerate_patterns(np.bincount(lengths))
    actual = sorted(tuple(pattern[::-1]) for pattern in np.hstack(groups).T.tolist())
    assert actual == [
        p for p in combinations_with_replacement([0, *lengths], 3) if sum(p) == 12
    ]


def test_plan_finds_optimal_patterns_missed_by_best_fit():
    histogram = np.bincount([45, 30, 25] * 600 + [60, 40] * 7, minlength=101)
    plan = packing_plan.plan_sequences(histogram)
    assert sorted(plan) == [(((45, 1), (30, 1), (25, 1)), 600), (((60, 1), (40, 1)), 7)]
    assert sum(layout.repeats for layout in packing_plan.pack_residual(histogram)) > 650


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 10**12), min_size=1, max_size=40))
def test_plan_allocates_one_slot_per_chunk(counts):
    slot_counts = Counter()
    for runs, repeats in packing_plan.plan_sequences(np.array([0, *counts])):
        assert repeats > 0
        assert 0 < sum(length * n_chunks for length, n_chunks in runs) <= len(counts)
        for length, n_chunks in runs:
            slot_counts[length] += n_chunks * repeats
    assert [slot_counts[length + 1] for length in range(len(counts))] == counts


def test_identical_chunks_get_distinct_slots_and_spread_across_partitions(spark):
    chunks = spark.range(6000).select(
        lit(5).alias("length"), lit("old").alias("offset")
    )
    no_coalesce_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": 16,
    }
    with session_settings(spark, no_coalesce_conf):
        packed = packing.pack_chunks(chunks.withColumn("rank", lit("mine")), 20)
        assert validate_sequence_lengths(packed, 20) == [20] * 1500
        partition_sizes = collect_sorted(
            packed.groupBy(spark_partition_id(), "rank").count(), "count", "rank"
        )
    assert max(partition_sizes) < (1500, "mine")


@pytest.mark.parametrize("length", [None, 0, 21])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 20"):
        packing.pack_chunks(create_small_df(spark, [(length,)], "length long"), 20)
