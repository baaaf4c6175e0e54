"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewatch.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for the undirected edges (``a``, ``b``).

    Alternates two steps until no edge changes: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours likewise. Edges end as stars around the smallest
    node; the number of passes grows with the logarithm of the longest path. A node with very many
    neighbours is aggregated before the shuffle and is joined, never gathered. Each pass writes its
    edges, so a lost executor repeats one pass at most. Nodes of self-loops come back alone.
    """
    alone = edges.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    down = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = down.union(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        hooked = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                  .distinct())
        least = hooked.groupBy("a").agg(F.min("b").alias("low"))
        joined = hooked.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = materialize(joined.union(least.select("a", F.col("low").alias("b"))).distinct(), "components")
        now = down.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    roots = down.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    linked = down.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
    return linked.union(alone.join(linked, "node", "left_anti").distinct())
