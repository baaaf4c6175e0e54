"""DBSCAN as Spark joins, for point groups too large for one task.

Same rules and numbering as :func:`tilewatch.operators.clustering.dbscan`, but
no group is ever held in one place:

1. Points are binned into cells of side ``eps / sqrt(2)``; each point is offered
   to the 5 x 5 block of cells around its own, and an equi-join on (group, cell)
   forms only pairs that can be within ``eps``. Pairs are bounded by the density
   within ``eps`` of a point, never by the size of the group.
2. A point is core when its neighbour count (itself included) reaches
   ``min_samples``.
3. Core-to-core links (each core point has one to itself) form connected
   components; a component is named by its first point in scan order, so
   ranking the names per group numbers the clusters.
4. A non-core point takes the lowest cluster number among its core neighbours.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilewatch.operators.clustering import BORDER, CORE, EPS, MIN_SAMPLES, NOISE
from tilewatch.operators.components import connected_components


def cluster_points_distributed(points: DataFrame, keys=("seq_id",), eps: float = EPS,
                               min_samples: int = MIN_SAMPLES, scan: str = "xy") -> DataFrame:
    """``keys, x, y, cluster, role`` for long-form points (``x``, ``y`` unique within a group)."""
    keys = list(keys)
    side = eps / math.sqrt(2.0)
    reach = math.ceil(eps / side)
    pts = points.select(*keys, F.col("x").cast("int").alias("x"), F.col("y").cast("int").alias("y"),
                        F.floor(F.col("x") / side).alias("cx"), F.floor(F.col("y") / side).alias("cy"))
    steps = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"))
                      for a in range(-reach, reach + 1) for b in range(-reach, reach + 1)])
    offered = (pts.select(*keys, F.col("x").alias("nx"), F.col("y").alias("ny"), "cx", "cy",
                          F.explode(steps).alias("s"))
               .select(*keys, "nx", "ny", (F.col("cx") + F.col("s.a")).alias("cx"),
                       (F.col("cy") + F.col("s.b")).alias("cy")))
    close = (F.col("x") - F.col("nx")) ** 2 + (F.col("y") - F.col("ny")) ** 2 <= eps * eps
    pairs = pts.join(offered, [*keys, "cx", "cy"]).filter(close).select(*keys, "x", "y", "nx", "ny")
    counts = pairs.groupBy(*keys, "x", "y").agg(F.count(F.lit(1)).alias("n"))
    flagged = counts.select(*keys, "x", "y", (F.col("n") >= min_samples).alias("core"))

    def node(x, y):
        first, second = (x, y) if scan == "xy" else (y, x)
        return F.struct(*[F.col(k) for k in keys], F.col(first).alias("s1"), F.col(second).alias("s2"))

    core = flagged.filter("core")
    core_pairs = (pairs.join(core.select(*keys, "x", "y"), [*keys, "x", "y"])
                  .join(core.select(*keys, F.col("x").alias("nx"), F.col("y").alias("ny")), [*keys, "nx", "ny"]))
    labels = connected_components(core_pairs.select(node("x", "y").alias("a"), node("nx", "ny").alias("b")))
    components = labels.select(F.col("component").alias("label"), *[F.col(f"node.{k}").alias(k) for k in keys],
                               F.col("node.s1").alias("s1"), F.col("node.s2").alias("s2"))
    order = Window.partitionBy(*keys).orderBy("label")
    numbered = (components.select(*keys, "label").distinct()
                .withColumn("cluster", (F.dense_rank().over(order) - 1).cast("int")))
    core_clusters = components.join(numbered, [*keys, "label"]).select(
        *keys, F.col("s1"), F.col("s2"), "cluster")
    if scan == "xy":
        core_clusters = core_clusters.select(*keys, F.col("s1").alias("x"), F.col("s2").alias("y"), "cluster")
    else:
        core_clusters = core_clusters.select(*keys, F.col("s2").alias("x"), F.col("s1").alias("y"), "cluster")

    border = (pairs.join(flagged.filter(~F.col("core")).select(*keys, "x", "y"), [*keys, "x", "y"])
              .join(core_clusters.select(*keys, F.col("x").alias("nx"), F.col("y").alias("ny"), "cluster"),
                    [*keys, "nx", "ny"])
              .groupBy(*keys, "x", "y").agg(F.min("cluster").alias("border_cluster")))
    out = (flagged.join(core_clusters, [*keys, "x", "y"], "left").join(border, [*keys, "x", "y"], "left"))
    cluster = F.coalesce("cluster", "border_cluster")
    role = F.when(F.col("core"), F.lit(CORE)).when(F.col("border_cluster").isNotNull(), F.lit(BORDER)) \
        .otherwise(F.lit(NOISE))
    return out.select(*keys, "x", "y", cluster.alias("cluster"), role.alias("role"))
