"""Convert trained trees to a standard MLlib model for scoring, inspection and persistence."""

import json
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import SparkSession

from hailgrid.models.trees import Trees, read_split
from hailgrid.runtime.session import new_scratch_dir, create_small_df
from hailgrid.sources.files import SharedPath

# Feature index -> category value -> index assigned by the category indexer.
Categories = Mapping[int, Mapping[float, int]]
Thresholds = Sequence[Sequence[float]]

_TREE_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = """treeID int, nodeData struct<
    id int, prediction double, impurity double, impurityStats array<double>, rawCount long,
    gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""
_LEAF = -1.0, -1, -1, (-1, [], -1)


def _convert_split(split: int, thresholds: Thresholds, categories: Categories) -> tuple:
    """Convert a bin-encoded split to MLlib's threshold or left-categories format."""
    feature, goes_right = read_split(split)
    edges = thresholds[feature]
    indices = categories.get(feature)
    if indices is None:
        return feature, [edges[goes_right.argmax() - 1]], -1
    left = [
        i
        for value, i in indices.items()
        if not goes_right[np.searchsorted(edges, value)]
    ]
    return feature, sorted(left), len(indices) + 1


def _iter_nodes(
    trees: Trees, tree_id: int, mllib_splits: Mapping[int, tuple]
) -> Iterator[tuple]:
    """Yield one tree's MLlib node records, with IDs assigned in breadth-first order."""
    splits = [level[tree_id].tolist() for level in trees.splits]
    stats = [level[tree_id].tolist() for level in trees.totals]
    queue = [(0, 0)]
    for node_id, (depth, node) in enumerate(queue):
        weight, label_sum, sum_squares = stats[depth][node]
        mean, split_info = label_sum / max(weight, 1), _LEAF
        if depth < len(splits) and (split := splits[depth][node]):
            children = node, node + (1 << depth)
            child_stats = (stats[depth + 1][child] for child in children)
            gain = (
                sum(n * (child_sum / n - mean) ** 2 for n, child_sum, _ in child_stats)
                / weight
            )
            split_info = gain, len(queue), len(queue) + 1, mllib_splits[split]
            queue.extend((depth + 1, child) for child in children)
        variance = max(sum_squares / max(weight, 1) - mean**2, 0.0)
        yield node_id, mean, variance, [weight, label_sum, sum_squares], int(
            weight
        ), *split_info


def to_mllib_model(
    spark: SparkSession,
    trees: Trees,
    estimator: RandomForestRegressor,
    thresholds: Thresholds,
    categories: Categories,
) -> RandomForestRegressionModel:
    """Build an MLlib model from ``trees`` and the estimator's parameters.

    MLlib can only import a model from files, so it is written to a scratch directory and loaded.
    """
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    tree_ids = range(estimator.getNumTrees())
    n_features = len(thresholds)

    def build_metadata(class_name: str, uid: str, param_map: dict, **extra: int) -> str:
        base = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": uid,
            "timestamp": 0,
        }
        settings = {
            "sparkVersion": spark.version,
            "paramMap": param_map,
            "defaultParamMap": {},
        }
        return json.dumps(base | settings | extra)

    used_splits = {
        split for level in trees.splits for split in np.unique(level).tolist() if split
    }
    mllib_splits = {
        split: _convert_split(split, thresholds, categories) for split in used_splits
    }
    node_rows = (
        (i, node) for i in tree_ids for node in _iter_nodes(trees, i, mllib_splits)
    )
    tree_rows = (
        (i, build_metadata("DecisionTreeRegressionModel", f"dtr_{i}", {}), 1)
        for i in tree_ids
    )
    sizes = {"numFeatures": n_features, "numTrees": len(tree_ids)}
    forest_metadata = build_metadata(
        "RandomForestRegressionModel", estimator.uid, params, **sizes
    )

    path = SharedPath(spark, new_scratch_dir(spark, "trees"))
    tables = {
        "data": (node_rows, _NODE_SCHEMA),
        "treesMetadata": (tree_rows, _TREE_SCHEMA),
    }
    for name, rows_and_schema in tables.items():
        create_small_df(spark, *rows_and_schema).coalesce(1).write.parquet(
            (path / name).uri
        )
    (path / "metadata" / "part-00000").write_bytes(forest_metadata.encode())
    return RandomForestRegressionModel.load(path.uri)
