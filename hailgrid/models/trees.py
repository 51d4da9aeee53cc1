"""Train a random forest regressor on more rows than ``RandomForestRegressor`` can cache.

MLlib stores a bootstrap weight for every row and tree, and reads them all at each level. This
module regenerates the weights from the seed instead. The algorithm is the same: a Poisson
bootstrap of all rows, a random third of the features at each node, and the split with the largest
variance reduction.

A level of ``n`` nodes is followed by one of ``2 * n``; node ``i`` has children ``i`` and ``n + i``.
A split is packed into one integer: the high bits hold the feature index and the low bits are a
mask of the bins that go right. A leaf is encoded as split 0, which routes all of its rows left.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa

from hailgrid.models.binned_rows import N_BINS, BinnedRows, Block, read_blocks
from hailgrid.models.features import FEATURES

_BOOTSTRAP_STREAM, _FEATURE_STREAM = range(2)

# Up to this mean, Poisson samples come from a lookup table, which is many times faster than
# sampling directly.
_POISSON_TABLE_LIMIT = 64


@cache
def _poisson_table() -> np.ndarray:
    """Build the Poisson inverse CDF lookup table, indexed by mean and 16-bit random value."""
    quantiles = (np.arange(1 << 16) + 0.5) / (1 << 16)
    counts = np.arange(1, 255)
    pmfs = (
        np.cumprod([math.exp(-mean), *mean / counts])
        for mean in range(_POISSON_TABLE_LIMIT + 1)
    )
    return np.array(
        [np.searchsorted(pmf.cumsum(), quantiles).astype(np.uint8) for pmf in pmfs]
    )


def bootstrap_samples(
    row_counts: np.ndarray, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield independent bootstrap samples indefinitely, each as an array of row weights.

    ``row_counts`` holds the number of occurrences of each row. Each occurrence has a Poisson(1)
    weight, so a row that occurs ``n`` times has a total weight of Poisson(``n``).
    """
    n_rows = len(row_counts)
    offsets = np.minimum(row_counts, _POISSON_TABLE_LIMIT) << 16
    over_limit = np.flatnonzero(row_counts > _POISSON_TABLE_LIMIT)
    while True:
        random_values = rng.bit_generator.random_raw(math.ceil(n_rows / 4)).view(
            np.uint16
        )
        weights = _poisson_table().take(offsets + random_values[:n_rows]).astype(float)
        weights[over_limit] = rng.poisson(row_counts[over_limit])
        yield weights


def read_split(split: int) -> tuple[int, np.ndarray]:
    """Decode a split into its feature index and a boolean mask of the bins that go right."""
    return split >> N_BINS, (split >> np.arange(N_BINS) & 1).astype(bool)


def _feature_subset_size(n_trees: int) -> int:
    """Return the number of candidate features per node. A single-tree forest uses all features."""
    return len(FEATURES) if n_trees == 1 else math.ceil(len(FEATURES) / 3)


@dataclass(frozen=True)
class _TrainingState:
    """The levels trained so far, each stored as an array of splits indexed by tree and node."""

    n_trees: int
    seed: int
    splits: tuple[np.ndarray, ...] = ()

    @property
    def n_nodes(self) -> int:
        """The number of nodes per tree in the next level."""
        return 1 << len(self.splits)

    def _random(self, stream: int, index: int) -> np.random.Generator:
        return np.random.default_rng([self.seed % 2**64, stream, index])

    def candidates(self) -> np.ndarray:
        """Sample the next level's candidate features, indexed by tree, candidate and node."""
        shape = self.n_trees, len(FEATURES), self.n_nodes
        order = (
            self._random(_FEATURE_STREAM, len(self.splits))
            .random(shape)
            .argsort(axis=1)
        )
        return order[:, : _feature_subset_size(self.n_trees)]

    def walk(self, block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each tree, yield every row's bootstrap weight and node index in the next level.

        Row sets are stored as bitsets, and a split shared by several trees is evaluated once.
        """
        n_rows = len(block.labels)
        samples = bootstrap_samples(
            block.copies, self._random(_BOOTSTRAP_STREAM, block.number)
        )
        unique_splits = np.unique(np.concatenate([[0], *self.splits], axis=None))
        right_masks = np.packbits(
            [
                mask.take(block.bins[feature])
                for feature, mask in map(read_split, unique_splits)
            ],
            1,
        )
        levels = [np.searchsorted(unique_splits, level) for level in self.splits]
        for tree_id in range(self.n_trees):
            nodes = np.zeros(n_rows, np.uint16)
            node_masks = ~right_masks[:1]
            for level in levels:
                right = node_masks & right_masks[level[tree_id]]
                goes_right = np.unpackbits(np.bitwise_or.reduce(right), count=n_rows)
                nodes += goes_right * np.uint16(len(node_masks))
                node_masks = np.concatenate([node_masks ^ right, right])
            yield next(samples), nodes.astype(np.intp)


def _aggregate_by_tree(
    rows: BinnedRows,
    aggregate: Callable[[Iterable[Block]], np.ndarray],
    finalize: Callable[[int, np.ndarray], np.ndarray],
    dtype: type,
) -> np.ndarray:
    """Run ``aggregate`` on each partition, sum the results by tree and apply ``finalize``.

    Only the finalized results are collected to the driver.
    """

    def to_record_batch(tree_id: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"tree": [tree_id], "content": [values.tobytes()]})

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tree_id, stats in enumerate(aggregate(read_blocks(batches))):
            yield to_record_batch(tree_id, stats)

    def merge_partials(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for batch in batches:
            for tree_id, content in zip(*batch.columns, strict=True):
                sums[tree_id.as_py()] += np.frombuffer(content.as_py())
        for tree_id, total in sums.items():
            yield to_record_batch(tree_id, finalize(tree_id, total))

    schema = "tree long, content binary"
    partials = rows.blocks.mapInArrow(aggregate_partition, schema).repartition("tree")
    results = sorted(partials.mapInArrow(merge_partials, schema).collect())
    return np.array([np.frombuffer(row.content, dtype) for row in results])


def _best_splits(
    histograms: np.ndarray, candidates: np.ndarray, categorical: Collection[int]
) -> np.ndarray:
    """Select the best split for each node in one level of a tree.

    ``histograms`` holds the weight and label sum, indexed by candidate, node and bin.
    """

    def safe_mean(sums: np.ndarray, default: float) -> np.ndarray:
        weight, label_sum = sums[..., 0], sums[..., 1]
        return np.divide(
            label_sum, weight, out=np.full_like(label_sum, default), where=weight > 0
        )

    # The optimal categorical split is a prefix of the categories sorted by mean label.
    by_mean = safe_mean(histograms, np.inf).argsort(stable=True)
    order = np.where(
        np.isin(candidates, list(categorical))[..., None], by_mean, np.arange(N_BINS)
    )
    left = np.take_along_axis(histograms, order[..., None], axis=2).cumsum(axis=2)
    right = left[:, :, -1:] - left
    gains = (
        left[..., 0] * right[..., 0] * (safe_mean(left, 0) - safe_mean(right, 0)) ** 2
    )
    right_bins = (1 << N_BINS) - 1 - (1 << order).cumsum(axis=2)
    splits = np.where(gains > 0, candidates[..., None] << N_BINS | right_bins, 0)
    best = np.hstack(gains).argmax(axis=1, keepdims=True)
    return np.take_along_axis(np.hstack(splits), best, axis=1)


def _find_level_splits(
    rows: BinnedRows, state: _TrainingState, categorical: Collection[int]
) -> np.ndarray:
    """Find the next level's splits, indexed by tree and node, in one pass over the rows."""
    candidates = state.candidates()

    def build_histograms(blocks: Iterable[Block]) -> np.ndarray:
        # Store weight and label sum as real and imaginary parts, so one addition updates both.
        histograms = np.zeros((*candidates.shape, N_BINS), complex)
        for block in blocks:
            n_rows = len(block.labels)
            row_stats = 1 + 1j * block.labels
            row_indices = np.arange(n_rows)
            for tree_id, (weights, nodes) in enumerate(state.walk(block)):
                weighted_stats = weights * row_stats
                offsets = nodes * N_BINS
                for features, hist in zip(
                    candidates[tree_id], histograms[tree_id], strict=True
                ):
                    bins = block.bins.take(
                        (features * n_rows).take(nodes) + row_indices
                    )
                    np.add.at(hist.reshape(-1), offsets + bins, weighted_stats)
        return histograms

    def select_splits(tree_id: int, sums: np.ndarray) -> np.ndarray:
        histograms = sums.reshape(*candidates[tree_id].shape, N_BINS, 2)
        return _best_splits(histograms, candidates[tree_id], categorical)

    splits = _aggregate_by_tree(rows, build_histograms, select_splits, np.int64)
    return splits * np.tile(state.splits[-1] != 0, 2) if state.splits else splits


def _compute_leaf_stats(rows: BinnedRows, state: _TrainingState) -> np.ndarray:
    """Compute the weight, label sum and sum of squares at the leaf level, by tree and node."""
    shape = state.n_trees, state.n_nodes, 3

    def accumulate_stats(blocks: Iterable[Block]) -> np.ndarray:
        stats = np.zeros(shape)
        for block in blocks:
            powers = 1, block.labels, block.labels**2
            for tree_id, (weights, nodes) in enumerate(state.walk(block)):
                for i, power in enumerate(powers):
                    stats[tree_id, :, i] += np.bincount(
                        nodes, weights * power, state.n_nodes
                    )
        return stats

    return _aggregate_by_tree(
        rows, accumulate_stats, lambda _, sums: sums, float
    ).reshape(shape)


@dataclass(frozen=True)
class Trees:
    """A trained forest, stored level by level.

    Attributes:
        splits: encoded splits, indexed by tree and node, for every level except the last.
        totals: the weight, label sum and sum of squares, indexed by tree and node.
    """

    splits: tuple[np.ndarray, ...]
    totals: tuple[np.ndarray, ...]

    @staticmethod
    def can_grow(n_trees: int, max_depth: int) -> bool:
        """Return whether a full level's statistics fit within the 128 MiB limit per task."""
        return n_trees > 0 and 0 <= max_depth <= 10 and n_trees << max_depth <= 1 << 18

    @classmethod
    def grow(
        cls,
        rows: BinnedRows,
        n_trees: int,
        max_depth: int,
        seed: int,
        categorical: Collection[int],
    ) -> Trees:
        """Train a forest on all rows. The ``categorical`` features must have one bin per value."""
        state = _TrainingState(n_trees, seed)
        for _ in range(max_depth):
            level_splits = _find_level_splits(rows, state, categorical)
            state = replace(state, splits=(*state.splits, level_splits))
        totals = [_compute_leaf_stats(rows, state)]
        for _ in range(max_depth):
            totals.insert(0, np.add(*np.hsplit(totals[0], 2)))
        return cls(state.splits, tuple(totals))

    def includes(self, n_trees: int, max_depth: int) -> bool:
        """Return whether this forest contains the one of the given size (same rows and seed)."""
        n_trained = len(self.totals[0])
        same_subset_size = _feature_subset_size(n_trees) == _feature_subset_size(
            n_trained
        )
        return (
            same_subset_size
            and 0 < n_trees <= n_trained
            and 0 <= max_depth <= len(self.splits)
        )

    def cut_back(self, n_trees: int, max_depth: int) -> Trees:
        """Truncate the forest to a size accepted by :meth:`includes`.

        This matches retraining, because no random draw depends on later trees or deeper levels.
        """
        return Trees(
            tuple(level[:n_trees] for level in self.splits[:max_depth]),
            tuple(level[:n_trees] for level in self.totals[: max_depth + 1]),
        )
