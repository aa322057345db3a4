"""Connected components of a graph held as an edge table, by repeated local contraction.

Each round, every node is merged into the neighbour (or itself) that comes
first in a random order, and the edges are rewritten between the merged
groups. The graph shrinks by a constant factor a round, long chains included,
so a few rounds suffice; hubs only meet partial aggregates and joins that
Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``edges``; the component is its smallest node.

    Edges with a missing end are ignored, an edge from a node to itself gives a
    component of one, and repeated edges change nothing. No edges: no rows.
    """
    current = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna()
    current = scratch.save(current.distinct(), "edges")
    rounds: list[DataFrame] = []
    while not current.isEmpty():
        ends = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")),
                                 F.struct("a", F.col("a").alias("b")), F.struct(F.col("b").alias("a"), "b")))
        order = F.struct(F.xxhash64("b", F.lit(len(rounds))), "b")
        merged = scratch.save(
            current.select(ends.alias("e")).select("e.*")
            .groupBy(F.col("a").alias("node")).agg(F.min(order).getField("b").alias("into")),
            "merged",
        )
        left = merged.select(F.col("node").alias("a"), F.col("into").alias("na"))
        right = merged.select(F.col("node").alias("b"), F.col("into").alias("nb"))
        contracted = scratch.save(
            current.join(left, "a").join(right, "b").where("na <> nb")
            .select(F.least("na", "nb").alias("a"), F.greatest("na", "nb").alias("b")).distinct(),
            "edges",
        )
        scratch.drop(current)
        current = contracted
        rounds.append(merged)
    if not rounds:
        return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = rounds.pop()
    while rounds:  # follow each node's merges from the last round back to the first
        later = roots.select(F.col("node").alias("into"), F.col("into").alias("root"))
        roots = scratch.save(
            rounds.pop().join(later, "into", "left").select("node", F.coalesce("root", "into").alias("into")), "roots"
        )
    smallest = scratch.save(roots.groupBy("into").agg(F.min("node").alias("component")), "smallest")
    return roots.join(smallest, "into").select("node", "component")
