"""Result delivery: deduplicate, resequence and hold result rows per run and channel.

The resequencer releases ``start, start + 1, ...`` and stops before the first id
that never arrived. The first gap is found without ordering a whole run in one
task: an anti join of ids against ``id - 1`` leaves the ids whose successor is
missing, and their minimum is the end of the released run. The release moment
is a running max of first arrivals (:func:`tilewatch.operators.scans.running_max`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewatch.operators.scans import running_max
from tilewatch.sources.results import Q1, START

GROUP = ["bench_id", "channel"]


def start_of(channel: Column) -> Column:
    """First expected sequence id: 0 on the saturation channel, 32 on the others."""
    expr = None
    for name, start in START.items():
        expr = F.when(channel == name, F.lit(start)) if expr is None else expr.when(channel == name, F.lit(start))
    return expr.otherwise(F.lit(0)).cast("long")


def _keeps_first(channel: Column) -> Column:
    """Q1 keeps a key's first copy; Q2 and Q3 keep the last."""
    return channel == Q1


def release_bounds(valid: DataFrame) -> DataFrame:
    """Per (bench_id, channel): ``start`` and ``first_missing``, the first id never received."""
    ids = (valid.select(*GROUP, "seq_id").distinct()
           .withColumn("start", start_of(F.col("channel"))).filter(F.col("seq_id") >= F.col("start")))
    successors = ids.select(*GROUP, (F.col("seq_id") - 1).alias("seq_id"))
    ends = ids.join(successors, [*GROUP, "seq_id"], "left_anti")
    per_group = ends.groupBy(*GROUP).agg((F.min("seq_id") + 1).alias("_end"))
    present = ids.filter(F.col("seq_id") == F.col("start")).select(*GROUP).withColumn("_has_start", F.lit(True))
    groups = valid.select(*GROUP).distinct().withColumn("start", start_of(F.col("channel")))
    return (groups.join(per_group, GROUP, "left").join(present, GROUP, "left")
            .select(*GROUP, "start",
                    F.when(F.col("_has_start"), F.col("_end")).otherwise(F.col("start")).alias("first_missing")))


def resequence(valid: DataFrame) -> DataFrame:
    """Released rows: ``bench_id, channel, seq_id, row_no, feed_id, release_feed_id, line``.

    ``valid`` holds parsed rows with ``feed_id, bench_id, channel, seq_id, line``.
    """
    bounds = release_bounds(valid)
    firsts = valid.groupBy(*GROUP, "seq_id").agg(F.min("feed_id").alias("first_feed_id"))
    released_ids = (firsts.join(bounds, GROUP)
                    .filter((F.col("seq_id") >= F.col("start")) & (F.col("seq_id") < F.col("first_missing"))))
    released_ids = running_max(released_ids, GROUP, "seq_id", "first_feed_id", "release_feed_id")
    copies = valid.select(*GROUP, "seq_id", "feed_id", "line")
    chosen = (copies.join(released_ids.select(*GROUP, "seq_id", "start", "release_feed_id"), [*GROUP, "seq_id"])
              .filter(F.col("feed_id") <= F.col("release_feed_id"))
              .groupBy(*GROUP, "seq_id", "start", "release_feed_id")
              .agg(F.min(F.struct("feed_id", "line")).alias("_first"),
                   F.max(F.struct("feed_id", "line")).alias("_last")))
    pick = F.when(_keeps_first(F.col("channel")), F.col("_first")).otherwise(F.col("_last"))
    return chosen.select(*GROUP, "seq_id", (F.col("seq_id") - F.col("start") + 1).alias("row_no"),
                         pick.feed_id.alias("feed_id"), "release_feed_id", pick.line.alias("line"))


def dedupe(valid: DataFrame, released: DataFrame | None = None) -> DataFrame:
    """One row per (bench_id, channel, seq_id) with the copy the delivery rules choose."""
    if released is None:
        released = resequence(valid)
    per_id = valid.groupBy(*GROUP, "seq_id").agg(
        F.count(F.lit(1)).alias("copies"), F.countDistinct("line").alias("distinct_texts"),
        F.min(F.struct("feed_id", "line")).alias("_first"), F.max(F.struct("feed_id", "line")).alias("_last"))
    rel = released.select(*GROUP, "seq_id", F.struct(F.col("feed_id"), F.col("line")).alias("_released"))
    pick = F.coalesce(F.col("_released"),
                      F.when(_keeps_first(F.col("channel")), F.col("_first")).otherwise(F.col("_last")))
    return (per_id.join(rel, [*GROUP, "seq_id"], "left")
            .select(*GROUP, "seq_id", pick.feed_id.alias("feed_id"), pick.line.alias("line"),
                    "copies", "distinct_texts"))


def held(deduped: DataFrame, bounds: DataFrame, released: DataFrame) -> DataFrame:
    """Deduplicated rows never released, with the first missing id that blocks them."""
    not_released = deduped.join(released.select(*GROUP, "seq_id"), [*GROUP, "seq_id"], "left_anti")
    return (not_released.join(bounds, GROUP, "left")
            .select(*GROUP, "seq_id", "line",
                    F.when(F.col("seq_id") >= F.col("start"), F.col("first_missing")).alias("first_missing")))
