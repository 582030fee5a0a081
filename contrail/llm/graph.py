"""Connected components of a large edge list, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.storage import kept


def components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph with one node of their component.

    `edges` has long columns a and b; repeated edges and loops are allowed,
    rows with a null are ignored. Returns (node, root) for every node that has
    an edge to another one. In each step a node joins the neighbour that comes
    first in some order, and the merged nodes' edges form the next, much smaller
    graph. The first order is that of the nodes, which ends stars around their
    smallest node at once; later ones are drawn anew from a hash, so chains of
    any length take few steps.
    """
    edges = kept(edges.filter("a <> b").select("a", "b").distinct())
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        rank = F.xxhash64("to", F.lit(len(steps))) if steps else F.col("to")
        order = F.struct(rank.alias("rank"), F.col("to").alias("node"))
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("to")).union(edges.select("b", "a"))
        loops = both.select("node", F.col("node").alias("to"))
        joined = kept(both.union(loops).groupBy("node").agg(F.min(order)["node"].alias("root")))
        steps.append(joined)
        left = joined.select(F.col("node").alias("a"), F.col("root").alias("a_root"))
        right = joined.select(F.col("node").alias("b"), F.col("root").alias("b_root"))
        edges = kept(
            edges.join(left, "a").join(right, "b").filter("a_root <> b_root")
            .select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct()
        )
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    labels = steps[0]
    for step in steps[1:]:
        further = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
        labels = labels.join(further, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return labels
