"""Cut-outs of defects from the rasters of their windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewatch.session import materialize

#: Pixels around a defect: as far as the box profile looks.
MARGIN = 2


def _cut(pixels: Column, columns: Column, box: Column) -> Column:
    """The values of ``box`` in a row-major raster of so many ``columns``."""
    rows = F.transform(F.sequence(box.top, box.top + box.height - 1),
                       lambda row: F.slice(pixels, row * columns + box.left + 1, box.width))
    return F.flatten(rows)


def defect_images(clustered: DataFrame, windows: DataFrame, tiles: DataFrame, margin: int = MARGIN) -> DataFrame:
    """One row per cluster with its rectangle and ``images``, the raw values there in each tile, oldest first.

    The rectangle holds all members, border points included, and ``margin`` pixels more on every side
    within the raster. Each raster is joined once with all cut-outs that it serves, and leaves the join
    as those small pieces only.
    """
    high, wide = (F.element_at("members", -1)[side] for side in ("height", "width"))
    boxes = (clustered.select("seq_id", F.inline("points")).where("cluster is not null").groupBy("seq_id", "cluster")
             .agg(*(f(c).alias(f"{f.__name__}_{c}") for c in ("x", "y") for f in (F.min, F.max)))
             .join(windows.select("seq_id", "print_id", "tile_id", "layers", "members"), "seq_id")
             .withColumn("top", F.greatest(F.col("min_x") - margin, F.lit(0)))
             .withColumn("left", F.greatest(F.col("min_y") - margin, F.lit(0)))
             .select("seq_id", "cluster", "print_id", "tile_id", "top", "left",
                     (F.least(F.col("max_x") + margin, high - 1) - F.col("top") + 1).alias("height"),
                     (F.least(F.col("max_y") + margin, wide - 1) - F.col("left") + 1).alias("width"),
                     "layers", F.col("members.batch_id").alias("batch_ids")))
    boxes = materialize(boxes, "defect-boxes")
    wanted = (boxes.select(F.posexplode("batch_ids").alias("pos", "batch_id"), "seq_id", "cluster", "top", "left", "height", "width")
              .groupBy("batch_id")
              .agg(F.collect_list(F.struct("seq_id", "cluster", "pos", "top", "left", "height", "width")).alias("boxes")))
    pieces = F.transform("boxes", lambda box: F.struct(
        box.seq_id.alias("seq_id"), box.cluster.alias("cluster"), box.pos.alias("pos"),
        _cut(F.col("pixels"), F.col("width"), box).alias("image")))
    images = (tiles.select("batch_id", "width", "pixels").join(wanted.hint("shuffle_hash"), "batch_id")
              .select(F.inline(pieces)).groupBy("seq_id", "cluster")
              .agg(F.array_sort(F.collect_list(F.struct("pos", "image"))).alias("pieces")))
    return (boxes.drop("batch_ids").join(images, ["seq_id", "cluster"])
            .withColumn("images", F.col("pieces.image")).drop("pieces"))
