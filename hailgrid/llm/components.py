"""Connected components by alternating large-star and small-star steps.

Each step is a per-node min aggregation and a join, so no task holds a whole component or
neighbourhood in memory, and a chain of n nodes converges in about log n steps. See Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from hailgrid.runtime.skew import join_lookup
from hailgrid.runtime.snapshots import Snapshot, checkpoint, create_snapshot


def _min_neighbours(edges: DataFrame) -> Snapshot:
    """Return ``node, least`` for each node whose minimum neighbour is smaller than itself.

    The ``unsettled`` total counts the non-leaf nodes among them, and is zero at convergence.
    """
    adjacency = edges.selectExpr("high AS node", "low AS other").union(
        edges.select("low", "high")
    )
    nodes = adjacency.groupBy("node").agg(
        F.min("other").alias("least"), count("*").alias("degree")
    )
    return create_snapshot(
        nodes.where("least < node"), unsettled=count_if(col("degree") > 1)
    )


def _large_star(edges: DataFrame, nodes: Snapshot) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined = join_lookup(
        edges, nodes.select(col("node").alias("low"), "least"), ["low"], "left"
    )
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = create_snapshot(
        edges.groupBy("high").agg(F.min("low").alias("least"))
    )
    joined = join_lookup(edges, min_neighbours, ["high"], "left")
    return joined.selectExpr("IF(low = least, high, low) AS high", "least AS low")


def component_roots(pairs: DataFrame) -> Snapshot:
    """Return ``node, root`` for every non-root node in the graph of ``a, b`` pairs.

    The root of a connected component is its minimum node.
    """
    edges = pairs.where("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    while True:
        edges = checkpoint(edges.distinct())
        nodes = _min_neighbours(edges)
        if not nodes.totals["unsettled"]:
            return nodes.select("node", col("least").alias("root"))
        edges = _small_star(checkpoint(_large_star(edges, nodes)))
