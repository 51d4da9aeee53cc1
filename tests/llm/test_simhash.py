"""Test SimHash fingerprints, edges and connected components against brute-force references."""

import random
from itertools import pairwise

import numpy as np
import pytest
import xxhash

from hailgrid.llm import queries, simhash
from hailgrid.llm.components import component_roots
from hailgrid.runtime.session import create_small_df
from tests.compare import collect_sorted


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    """Map each node to the smallest ID in its component, given unsigned fingerprints by node ID."""
    roots = {}
    for root in sorted(fingerprints):
        frontier = [] if root in roots else [root]
        roots.setdefault(root, root)
        while frontier:
            current = fingerprints[frontier.pop()]
            for node, other in fingerprints.items():
                if node not in roots and (current ^ other).bit_count() <= max_distance:
                    roots[node] = root
                    frontier.append(node)
    return roots


@pytest.mark.parametrize("max_distance", [1, 3, 4, 7])
def test_edges_respect_inclusive_max_hamming_distance(spark, max_distance):
    rng = random.Random(max_distance)
    values = {0, 2**63, 2**64 - 1}
    for _ in range(150):
        base = rng.getrandbits(64)
        flipped_bits = rng.sample(range(64), max_distance + rng.randrange(2))
        values |= {base, base ^ sum(1 << bit for bit in flipped_bits)}
    values |= {rng.getrandbits(22) << 20 * rng.randrange(3) for _ in range(200)}
    signed = np.array(list(values), np.uint64).view(np.int64).tolist()

    df = create_small_df(spark, zip(signed), "fingerprint long")
    actual = component_roots(
        simhash.build_fingerprint_edges(df, max_distance, block_size=8)
    )
    expected = reference_components(
        {value: value % 2**64 for value in signed}, max_distance
    )
    assert {value: value for value in signed} | dict(
        collect_sorted(actual.rows)
    ) == expected


def test_dense_cluster_yields_far_fewer_edges_than_near_duplicate_pairs(spark):
    edges = simhash.build_fingerprint_edges(spark.range(1024).toDF("fingerprint"))
    assert edges.count() < 20 * 1024
    assert collect_sorted(component_roots(edges).rows) == [
        (node, 0) for node in range(1, 1024)
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_finds_components_of_shuffled_chain_and_star_centered_on_max_node(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(100, 400)), (5, 5)]
    actual = component_roots(create_small_df(spark, edges, "a long, b long"))
    star_roots = dict.fromkeys([*range(101, 400), 999], 100)
    assert (
        dict(collect_sorted(actual.rows)) == dict.fromkeys(range(1, 40), 0) | star_roots
    )
