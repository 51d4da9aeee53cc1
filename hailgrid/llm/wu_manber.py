"""Wu-Manber multi-pattern search for equal-length word sequences, over arrays of word ids.

Each cursor hashes the last block of words in its window. The shift table gives how far it can
advance without skipping a match. On a zero shift, the block hash selects a bucket of patterns with
that suffix, a prefix hash narrows the candidates, and a full comparison confirms each match. Long
texts are split into chunks with one cursor each, and NumPy advances all cursors together.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hailgrid.llm.batches import expand_ranges

_BLOCK_WORDS = 3
_STRETCH_WORDS = 128
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_windows(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = (hashes ^ (hashes >> 29) ^ words[starts + offset]) * _MULTIPLIER
    return hashes


class WuManber:
    """A matcher for the patterns ``words[start:start + length]``, one per offset in ``starts``."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, length: int):
        self.words = words
        self.starts = starts
        self.length = length
        self.block = min(_BLOCK_WORDS, length)
        self.bits = (
            (8 * length * len(starts)).bit_length() if len(starts) < 1 << 17 else 24
        )
        max_shift = length - self.block + 1
        self.shifts = np.full(1 << self.bits, max_shift, np.min_scalar_type(max_shift))
        for offset in range(max_shift):
            self.shifts[self._block_hashes(words, starts + offset)] = (
                max_shift - 1 - offset
            )
        keys = self._bucket_keys(words, starts)
        self.by_key = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.by_key]

    def _block_hashes(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return _hash_windows(words, starts, self.block) >> (64 - self.bits)

    def _bucket_keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build keys with the suffix hash in the high bits and the prefix hash in the low bits."""
        prefix_length = self.length - self.block
        suffix_hashes = self._block_hashes(words, starts + prefix_length) << (
            64 - self.bits
        )
        return suffix_hashes | (
            _hash_windows(words, starts, prefix_length) >> self.bits
        )

    def _stops(self, text: np.ndarray) -> np.ndarray:
        """Return the start offsets of candidate windows, i.e. those with a zero shift."""
        n_windows = len(text) - self.length + 1
        cursors = np.arange(0, n_windows, _STRETCH_WORDS)
        limits = np.minimum(cursors + _STRETCH_WORDS, n_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                self._block_hashes(text, cursors + (self.length - self.block))
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping ones."""
        candidates = self._stops(text)
        if not len(candidates):
            return candidates, candidates
        keys = self._bucket_keys(text, candidates)
        bucket_bounds = (
            np.searchsorted(self.keys, keys, side) for side in ("left", "right")
        )
        candidate_idx, key_idx = expand_ranges(*bucket_bounds)
        offsets = candidates[candidate_idx]
        pattern_idx = self.by_key[key_idx]
        pattern_words = sliding_window_view(self.words, self.length)[
            self.starts[pattern_idx]
        ]
        is_match = (
            sliding_window_view(text, self.length)[offsets] == pattern_words
        ).all(axis=1)
        return offsets[is_match], pattern_idx[is_match]
