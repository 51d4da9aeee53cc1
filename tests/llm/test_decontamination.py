"""Tests for Wu-Manber search against brute force, and decontamination against a SQL reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hailgrid.llm import queries, wu_manber
from hailgrid.llm.decontamination import drop_contaminated, find_contamination
from hailgrid.llm.wu_manber import WuManber


def assert_finds_every_occurrence(seed, pattern_len, n_words):
    rng = np.random.default_rng(seed)
    words, text = (
        rng.integers(3, size=size, dtype=np.uint32) for size in (30, n_words)
    )
    starts = np.arange(0, len(words) - pattern_len, 2)
    expected = [
        (pos, pattern_idx)
        for pos in range(n_words)
        for pattern_idx, start in enumerate(starts)
        if text[pos : pos + pattern_len].tolist()
        == words[start : start + pattern_len].tolist()
    ]
    assert (
        sorted(zip(*WuManber(words, starts, pattern_len).search(text), strict=True))
        == expected
    )


@settings(deadline=None, database=None)
@given(st.integers(0, 999), st.integers(1, 7), st.integers(0, 600))
def test_search_matches_brute_force(seed, pattern_len, n_words):
    assert_finds_every_occurrence(seed, pattern_len, n_words)


def test_search_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(wu_manber, "_MULTIPLIER", np.uint64(0))
    assert_finds_every_occurrence(0, 4, 500)


def test_search_skips_most_positions_in_unrelated_text(monkeypatch):
    matcher = WuManber(np.arange(100, dtype=np.uint32), np.arange(90), 10)
    visited = []
    block_hashes = matcher._block_hashes
    monkeypatch.setattr(
        matcher,
        "_block_hashes",
        lambda text, positions: visited.extend(positions)
        or block_hashes(text, positions),
    )
    matcher.search(np.arange(1000, 9000, dtype=np.uint32))
    assert len(visited) < 8000 / 7
