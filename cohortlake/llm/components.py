"""Connected components of an undirected graph, by repeated contraction to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.shared import stored


def _star(links: DataFrame) -> DataFrame:
    """Every node's neighbours and the node itself, linked to the smallest of them."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return links.join(least.withColumnRenamed("a", "node"), F.col("a") == F.col("node")).select("node", "b", "least")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` (the smallest node reachable) of every node that ``links`` (``a, b``) names.

    Alternates two steps until nothing changes: each node hangs its larger
    neighbours on its smallest neighbour, then hangs its smaller neighbours and
    itself there. Both keep the components and need a number of rounds that
    grows with the logarithm of the graph's size. Each round is written to the
    shared folder, so a lost executor repeats one round only. Links to NULL
    and from a node to itself say nothing and are ignored.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = _star(both).where("b > node").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _star(large)
        edges = stored(small.select(F.explode(F.array("b", "node")).alias("a"), F.col("least").alias("b")).where("a <> b").distinct(), "components")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        state = seen
