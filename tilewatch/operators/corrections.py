"""What must change in published reports so that they equal recomputed ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["seq_id", "print_id", "tile_id"]
PRECISION = 1e-9


def _far_apart(a: Column, b: Column) -> Column:
    return F.abs(a - b) > PRECISION * F.greatest(F.abs(a), F.abs(b))


def _differ(old: Column, new: Column) -> Column:
    """Whether two lists of centroids differ in length, in a count or, beyond rounding, in a position."""
    pairs = F.zip_with(old, new, lambda a, b: (a["count"] != b["count"]) | _far_apart(a.x, b.x) | _far_apart(a.y, b.y))
    return (F.size(old) != F.size(new)) | F.exists(pairs, lambda differs: differs)


def report_corrections(published: DataFrame, true: DataFrame) -> DataFrame:
    """One row for each report to be ``added``, ``removed`` or ``changed``, with its old and new centroids."""
    old = published.select(*KEY, F.col("saturated").alias("_old"), F.col("centroids").alias("old_centroids"))
    new = true.select(*KEY, F.col("saturated").alias("_new"), F.col("centroids").alias("new_centroids"))
    change = (F.when(F.col("old_centroids").isNull(), "added").when(F.col("new_centroids").isNull(), "removed")
              .when(_differ(F.col("old_centroids"), F.col("new_centroids")), "changed"))
    return (old.join(new, KEY, "full_outer").withColumn("change", change).filter("change is not null")
            .select(*KEY, "change", F.coalesce("_new", "_old").alias("saturated"), "old_centroids", "new_centroids"))
