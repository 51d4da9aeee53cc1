"""Plan sequence packing from a histogram of chunk lengths, using non-negative least squares.

The plan depends only on the number of chunks of each length, so its cost and size are bounded by the
sequence capacity, regardless of corpus size. See Krell et al., "Efficient Sequence Packing
without Cross-contamination" (2021).
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

# There are about capacity^2 / 12 patterns, so 22 million at this capacity.
MAX_CAPACITY = 16_384

# Chunks not covered by the fit after this many sweeps are packed as the residual.
_MAX_SWEEPS = 40
_CONVERGENCE_TOLERANCE = 0.05


class SequenceLayout(NamedTuple):
    """A layout shared by ``repeats`` sequences, made of ``(length, count)`` runs of chunks."""

    runs: tuple[tuple[int, int], ...]
    repeats: int


def enumerate_patterns(histogram: np.ndarray) -> list[np.ndarray]:
    """Enumerate all ways to fill a sequence exactly with one to three lengths from the histogram.

    Returns one array per longest chunk length. Each column is a pattern: three lengths in
    descending order, where 0 means no chunk.
    """
    capacity = len(histogram) - 1
    usable = histogram > 0
    usable[0] = True
    groups = []
    for first in np.flatnonzero(histogram)[::-1]:
        remaining = capacity - first
        second = np.arange((remaining + 1) // 2, min(first, remaining) + 1)
        second = second[usable[second] & usable[remaining - second]]
        if len(second):
            groups.append(
                np.stack([np.full_like(second, first), second, remaining - second])
            )
    return groups


def fit_repeats(groups: list[np.ndarray], histogram: np.ndarray) -> list[np.ndarray]:
    """Fit non-negative repeat counts that minimize the squared token residuals across lengths.

    Uses greedy coordinate descent. Each sweep updates only the pattern in each group that reduces
    the loss most, which keeps the solution sparse and limits rounding error.
    """
    weight = np.arange(len(histogram), dtype=float) ** 2
    residual = histogram * weight
    repeats = [np.zeros(group.shape[1]) for group in groups]
    curvatures = [
        (weight[g] * (g[:, None] == g).sum(axis=1)).sum(axis=0) for g in groups
    ]
    for _ in range(_MAX_SWEEPS):
        largest_step = 0.0
        for group, counts, curvature in zip(groups, repeats, curvatures, strict=True):
            slope = residual[group].sum(axis=0)
            steps = np.maximum(slope / curvature, -counts)
            best = (steps * (2 * slope - steps * curvature)).argmax()
            counts[best] += steps[best]
            for length in group[:, best]:
                residual[length] -= steps[best] * weight[length]
            largest_step = max(largest_step, abs(steps[best]))
        if largest_step < _CONVERGENCE_TOLERANCE:
            break
    return repeats


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[SequenceLayout], np.ndarray]:
    """Round repeats, capped by the available chunks; return the layouts and residual histogram."""
    residual, layouts = histogram.copy(), []
    candidates = np.flatnonzero(repeats > 0.5)
    for index in candidates[np.argsort(-repeats[candidates], kind="stable")]:
        runs = Counter(int(length) for length in patterns[:, index] if length)
        n_repeats = min(
            round(repeats[index]),
            *(residual[length] // n for length, n in runs.items()),
        )
        if n_repeats:
            layouts.append(SequenceLayout(tuple(runs.items()), int(n_repeats)))
            for length, n in runs.items():
                residual[length] -= n_repeats * n
    return layouts, residual


def pack_residual(histogram: np.ndarray) -> list[SequenceLayout]:
    """Pack chunks using best-fit decreasing, filling sequences with the same layout in bulk."""
    capacity = len(histogram) - 1
    bins = [(capacity, SequenceLayout((), int(histogram.sum())))]
    for length in map(int, np.flatnonzero(histogram)[::-1]):
        n_remaining = int(histogram[length])
        while n_remaining:
            free_space, layout = bins.pop(bisect_left(bins, (length,)))
            per_sequence = min(free_space // length, n_remaining)
            n_filled = min(layout.repeats, n_remaining // per_sequence)
            n_remaining -= per_sequence * n_filled
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    SequenceLayout((*layout.runs, (length, per_sequence)), n_filled),
                ),
            )
            if n_filled < layout.repeats:
                insort(
                    bins,
                    (
                        free_space,
                        SequenceLayout(layout.runs, layout.repeats - n_filled),
                    ),
                )
    return [layout for _, layout in bins if layout.runs]


def plan_sequences(histogram: np.ndarray) -> list[SequenceLayout]:
    """Return layouts for exactly ``histogram[n]`` chunks of each length ``n``, 1 to capacity."""
    groups = enumerate_patterns(histogram)
    patterns = np.hstack([np.empty((3, 0), int), *groups])
    repeats = np.hstack([np.empty(0), *fit_repeats(groups, histogram)])
    layouts, residual = round_repeats(patterns, repeats, histogram)
    return layouts + pack_residual(residual)
