"""Defect tracks: centroids of consecutive reports of one tile position, linked by distance.

* The previous report of each report is the largest earlier ``seq_id`` of its key,
  a chunked running max (no key is ordered in one task).
* Candidate links come from an equi-join on grid cells of side ``radius``: each
  previous centroid is offered to its 3 x 3 neighbouring cells, so only nearby
  pairs are ever formed, then the exact distance test keeps links within ``radius``.
* Tracks are the connected components of the links; a chain of n centroids takes
  O(log n) passes, however tracks split and merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewatch.operators.components import connected_components
from tilewatch.operators.scans import running_max

RADIUS = 20.0
KEYS = ("print_id", "tile_id")


def centroid_links(centroids: DataFrame, reports: DataFrame, keys=KEYS, radius: float = RADIUS) -> DataFrame:
    """Links ``(seq_id, cluster) -> (prev_seq, prev_cluster)`` between adjacent reports of a key.

    ``centroids``: ``seq_id, cluster, x, y`` plus the keys; ``reports``: ``seq_id`` plus the keys.
    """
    keys = list(keys)
    prev = running_max(reports.select(*keys, "seq_id"), keys, "seq_id", "seq_id", "prev_seq", inclusive=False)
    cells = [F.floor(F.col("x") / radius).alias("cx"), F.floor(F.col("y") / radius).alias("cy")]
    cur = (centroids.join(prev, [*keys, "seq_id"]).filter(F.col("prev_seq").isNotNull())
           .select(*keys, "seq_id", "cluster", "x", "y", "prev_seq", *cells))
    shifts = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    offered = (centroids.select(*keys, F.col("seq_id").alias("prev_seq"), F.col("cluster").alias("prev_cluster"),
                                F.col("x").alias("px"), F.col("y").alias("py"), *cells)
               .select("*", F.explode(shifts).alias("s"))
               .select(*keys, "prev_seq", "prev_cluster", "px", "py",
                       (F.col("cx") + F.col("s.a")).alias("cx"), (F.col("cy") + F.col("s.b")).alias("cy")))
    pairs = cur.join(offered, [*keys, "prev_seq", "cx", "cy"])
    close = (F.col("x") - F.col("px")) ** 2 + (F.col("y") - F.col("py")) ** 2 <= radius * radius
    return pairs.filter(close).select("seq_id", "cluster", "prev_seq", "prev_cluster")


def defect_tracks(reports: DataFrame, keys=KEYS, radius: float = RADIUS) -> DataFrame:
    """One row per track of linked centroids, named by its smallest ``(seq_id, cluster)``.

    If ``reports`` have a ``layer``, tracks have ``layers``, from their lowest layer to their highest.
    """
    keys = list(keys)
    layer = F.col("layer") if "layer" in reports.columns else F.lit(None).cast("int")
    cents = reports.select(*keys, "seq_id", layer.alias("layer"), F.posexplode("centroids").alias("cluster", "c")).select(
        *keys, "seq_id", "layer", F.col("cluster").cast("int").alias("cluster"), "c.x", "c.y", F.col("c.count").alias("n"))
    links = centroid_links(cents, reports, keys, radius)
    node = F.struct(F.col("seq_id"), F.col("cluster"))
    labels = connected_components(links.select(node.alias("a"), F.struct(F.col("prev_seq").alias("seq_id"),
                                                                         F.col("prev_cluster").alias("cluster")).alias("b")))
    members = (cents.select(*keys, "seq_id", "layer", "cluster", "n", node.alias("node")).join(labels, "node", "left")
               .withColumn("label", F.coalesce("component", "node")))
    tracks = members.groupBy("label").agg(
        F.first(keys[0]).alias(keys[0]), *[F.first(k).alias(k) for k in keys[1:]],
        F.max("seq_id").alias("last_seq"), F.countDistinct("seq_id").alias("reports"),
        F.count(F.lit(1)).alias("centroids"), F.sum("n").cast("long").alias("points"),
        (F.max("layer").cast("bigint") - F.min("layer") + 1).alias("layers")).select(
        F.col("label.seq_id").alias("first_seq"), F.col("label.cluster").alias("first_cluster"), *keys,
        "last_seq", "reports", "centroids", "points", "layers")
    return tracks if "layer" in reports.columns else tracks.drop("layers")
