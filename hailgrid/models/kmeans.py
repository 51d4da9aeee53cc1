"""Weighted k-means over rows with coordinates in ``feature_cols`` and a ``weight`` column.

MLlib provides initial centres, but can't continue from a given initialization. Lloyd iterations
written as aggregations therefore refine the centres on the exact rows and reseed empty clusters.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, col, desc, expr

Centers = list[tuple[float, ...]]


@dataclass(frozen=True)
class Clustering:
    """Cluster centres, with ``cluster_no, size, cost, mean`` for each non-empty cluster."""

    centers: Centers
    groups: list[Row]

    @property
    def cost(self) -> float:
        return sum(cluster.cost for cluster in self.groups)


def squared_distances(feature_cols: Sequence[str], centers: Centers) -> Column:
    """Return an array column with the squared distance to each centre."""

    def squared_distance_to(center: Sequence[float]) -> Column:
        diffs = (
            f"{name} - {value!r}D"
            for name, value in zip(feature_cols, center, strict=True)
        )
        return expr(" + ".join(f"pow({diff}, 2)" for diff in diffs))

    return array(*map(squared_distance_to, centers)).cast("array<double>")


def assign_clusters(
    points_df: DataFrame, feature_cols: Sequence[str], centers: Centers
) -> DataFrame:
    """Add the nearest ``cluster_no`` (lowest on ties) and its squared distance as ``cost``."""
    return (
        points_df.withColumn("costs", squared_distances(feature_cols, centers))
        .withColumn("cost", array_min("costs"))
        .withColumn(
            "cluster_no", (array_position("costs", col("cost")) - 1).cast("int")
        )
        .drop("costs")
    )


def measure(
    points_df: DataFrame, feature_cols: Sequence[str], centers: Centers
) -> Clustering:
    """Assign all points in a single pass and collect one summary row per non-empty cluster."""
    assigned_df = assign_clusters(points_df, feature_cols, centers)
    weight = col("weight")
    cluster_stats_df = assigned_df.groupBy("cluster_no").agg(
        F.sum(weight).alias("size"),
        F.sum(weight * col("cost")).alias("cost"),
        array(
            *(F.sum(weight * col(name)) / F.sum(weight) for name in feature_cols)
        ).alias("mean"),
    )
    return Clustering(centers, sorted(cluster_stats_df.collect()))


def _take_distinct_points(
    points_df: DataFrame, feature_cols: Sequence[str], n: int
) -> Centers:
    """Return ``n`` arbitrary distinct points, or all of them if there are fewer."""
    return sorted(map(tuple, points_df.select(*feature_cols).distinct().take(n)))


def _farthest_points(
    points_df: DataFrame, feature_cols: Sequence[str], centers: Centers, n: int
) -> Centers:
    """Return up to ``n`` distinct points that are farthest from their nearest centre."""
    assigned_df = assign_clusters(
        points_df.select(*feature_cols).distinct(), feature_cols, centers
    )
    farthest_df = assigned_df.where(col("cost") > 0).orderBy(
        desc("cost"), *feature_cols
    )
    return [tuple(row) for row in farthest_df.limit(n).select(*feature_cols).collect()]


def refine_centers(
    points_df: DataFrame,
    feature_cols: Sequence[str],
    initializations: Sequence[Centers],
    k: int,
    tolerance: float = 0.01,
) -> Clustering:
    """Run Lloyd iterations from the lowest-cost initialization until convergence.

    Iteration stops when the relative cost improvement is at most ``tolerance``. The result has
    ``k`` non-empty clusters, or one per distinct point if there are fewer than ``k``.
    """
    current = min(
        (measure(points_df, feature_cols, centers) for centers in initializations),
        key=lambda fit: fit.cost,
    )
    if (
        len(current.groups) < k
        and len(
            distinct_points := _take_distinct_points(points_df, feature_cols, k + 1)
        )
        <= k
    ):
        return measure(points_df, feature_cols, distinct_points)
    while True:
        if len(current.groups) < k:
            active_centers = [
                current.centers[cluster.cluster_no] for cluster in current.groups
            ]
            current = measure(
                points_df,
                feature_cols,
                active_centers
                + _farthest_points(
                    points_df, feature_cols, active_centers, k - len(active_centers)
                ),
            )
            continue
        updated = measure(
            points_df, feature_cols, [tuple(cluster.mean) for cluster in current.groups]
        )
        if current.cost - updated.cost <= tolerance * updated.cost:
            return current
        current = updated


def init_centers(
    points_df: DataFrame, feature_cols: Sequence[str], k: int, seed: int
) -> Centers:
    """Return up to ``k`` initial centres for the weighted points."""
    if (
        len(distinct_points := _take_distinct_points(points_df, feature_cols, k + 1))
        <= k
    ):
        return distinct_points
    vectors_df = points_df.select(
        array_to_vector(array(*feature_cols)).alias("features"), "weight"
    )
    model = KMeans(k=k, seed=seed, weightCol="weight", maxIter=10).fit(vectors_df)
    return [tuple(center.tolist()) for center in model.clusterCenters()]
