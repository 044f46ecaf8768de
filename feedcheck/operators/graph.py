"""Iterative graph jobs over DataFrames: connected components and weighted PageRank.

Each iteration is a join and an aggregation; lineage is cut with ``checkpoint()`` (the shared
checkpoint folder) so a lost executor recomputes one iteration, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def undirected_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    forward = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    return forward.unionByName(forward.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node id reachable from each node, as (node, component).

    Each pass merges every node into the neighbour that comes first in some order, and goes on with the merged graph
    until it has no edges. The last node of the order always disappears, so this ends for every graph. Passes take turns
    between the order of the ids, which folds stars around their smallest id at once, and new random orders, in which
    long chains shrink by a constant factor. An edge from a node to itself keeps the node in the result.
    """
    links, found, turn = undirected_edges(edges.where("src is not null and dst is not null")).checkpoint(), None, 0
    while found is None or not links.isEmpty():
        place = lambda node: F.struct((F.xxhash64(node, F.lit(turn)) if turn % 2 else F.lit(0)).alias("at"), F.col(node).alias("node"))
        first = F.least(F.min(place("dst")), F.min(place("src")))
        roots = links.groupBy(F.col("src").alias("node")).agg(first.getField("node").alias("root")).checkpoint()
        if found is None:
            found = roots
        else:
            onward = roots.toDF("root", "next")
            found = found.join(onward, "root", "left").select("node", F.coalesce("next", "root").alias("root")).checkpoint()
        links = (links.join(roots.toDF("src", "a"), "src").join(roots.toDF("dst", "b"), "dst")
                 .where("a <> b").select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct().checkpoint())
        turn += 1
    smallest = found.groupBy("root").agg(F.min("node").alias("component"))
    return found.join(smallest, "root").select("node", "component")


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12,
                      max_iterations: int = 300) -> DataFrame:
    """PageRank with edge weights ``w``; sinks spread their rank evenly over all nodes.

    Iterates to an L1 change below ``tolerance`` and raises if that takes over ``max_iterations``. Two scalars per iteration (mass held by sinks,
    change) come back to the driver; the ranks stay distributed.
    """
    weights = edges.groupBy("src", "dst").agg(F.sum("w").alias("w")).checkpoint()  # the edges may be costly and are needed several times
    out = weights.groupBy("src").agg(F.sum("w").alias("out"))
    nodes = weights.select(F.col("src").alias("node")).union(weights.select(F.col("dst").alias("node"))).distinct()
    n = nodes.count()
    transitions = (weights.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))).checkpoint()
    ranks = (nodes.join(out.withColumnRenamed("src", "node"), "node", "left")
             .select("node", (F.col("out").isNull()).alias("sink"), F.lit(1.0 / n).alias("rank"))).checkpoint()
    for _ in range(max_iterations):
        sink_mass = ranks.where("sink").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
        flow = (transitions.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
        base = (1.0 - damping) / n + damping * sink_mass / n
        new = (ranks.join(flow, "node", "left")
               .select("node", "sink", (F.lit(base) + damping * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
                       F.col("rank").alias("previous"))).checkpoint()
        change = new.agg(F.sum(F.abs(F.col("rank") - F.col("previous")))).first()[0]
        ranks = new.select("node", "sink", "rank")
        if change < tolerance:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still change by {change} after {max_iterations} iterations")
