"""Connected components of a link table, by alternating large-star and small-star steps.

R. Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Links stay in a distributed
table; every round is written to the shared folder, so a lost executor costs one round at most. A node with
very many links is reduced before each shuffle, and adaptive execution splits its share of the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of every node to its smallest neighbour."""
    ways = F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")), F.struct(F.col("b").alias("node"), F.col("a").alias("other")))
    sides = edges.select(F.inline(ways)) if large else edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    least = sides.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    met = sides.join(least, "node")
    met = met.where("other > node") if large else met
    moved = met.select(F.col("other").alias("a"), F.col("least").alias("b"))
    own = least.select(F.col("node").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(own).where("a > b").distinct()


def connect(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b); a component's id is its smallest node.

    Loops, repeated links and either direction are fine. No links give no rows.
    """
    edges = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    state = None
    while True:
        edges = cut_lineage(_star(_star(edges, large=True), large=False), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))
