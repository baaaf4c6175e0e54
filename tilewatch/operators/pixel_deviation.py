"""Deviation on long-form pixel rows, entirely in Catalyst (no Python).

For data already stored one row per pixel. Every cell of a window's layers is
sent to each target pixel whose ring contains it (a join with the profile's
offsets table, which has a fixed 46 to 79 rows and is the only broadcast side),
then near and far sums and counts are aggregated per target. The output equals
:func:`tilewatch.operators.deviation.outlier_sets` exploded; it multiplies the
input by the number of offsets, so the tile-row form is the default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilewatch.operators.deviation import THRESHOLD
from tilewatch.operators.profiles import BOX, PROFILES, Profile, neighbour_offsets


def offsets_table(spark: SparkSession, profile: Profile | str = BOX) -> DataFrame:
    """``dz, dx, dy, near`` for every ring cell of ``profile`` (a fixed, small table)."""
    if isinstance(profile, str):
        profile = PROFILES[profile]
    rows = [(dz, dx, dy, ring == "near") for dz, dx, dy, ring in neighbour_offsets(profile)]
    schema = T.StructType([T.StructField("dz", T.IntegerType()), T.StructField("dx", T.IntegerType()),
                           T.StructField("dy", T.IntegerType()), T.StructField("near", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def pixel_outliers(windows: DataFrame, pixels: DataFrame, profile: Profile | str = BOX,
                   threshold: int | None = THRESHOLD) -> DataFrame:
    """Outliers (``seq_id, x, y, deviation, num, den``) from pixel rows.

    ``windows``: layer windows (``seq_id``, ``members``, ``same_size``); ``pixels``:
    ``batch_id, x, y, value`` rows of the accepted tiles.
    """
    if isinstance(profile, str):
        profile = PROFILES[profile]
    spark = windows.sparkSession
    members = (windows.filter(F.col("same_size"))
               .select("seq_id", F.size("members").alias("n"), F.posexplode("members").alias("pos", "m"))
               .select("seq_id", (F.col("n") - 1 - F.col("pos")).alias("dz"),
                       F.col("m.batch_id").alias("batch_id"), F.col("m.height").alias("h"),
                       F.col("m.width").alias("w")))
    value = F.col("value")
    if profile.masked:
        value = F.when((value >= profile.low) & (value <= profile.high), value).otherwise(F.lit(0))
    cells = (members.join(pixels.select("batch_id", "x", "y", "value"), "batch_id")
             .select("seq_id", "dz", "h", "w", "x", "y", value.cast("long").alias("v"),
                     F.col("value").alias("raw")))
    shift = profile.reach if profile.padded_positions else 0
    offs = F.broadcast(offsets_table(spark, profile))
    spread = (cells.join(offs, "dz")
              .select("seq_id", "h", "w", "near", "v",
                      (F.col("x") - F.col("dx") + shift).alias("tx"), (F.col("y") - F.col("dy") + shift).alias("ty")))
    lim_x = F.col("h") + 2 * shift
    lim_y = F.col("w") + 2 * shift
    spread = spread.filter((F.col("tx") >= 0) & (F.col("tx") < lim_x) & (F.col("ty") >= 0) & (F.col("ty") < lim_y))
    sums = spread.groupBy("seq_id", "tx", "ty").agg(
        F.sum(F.when(F.col("near"), F.col("v")).otherwise(0)).alias("sn"),
        F.sum(F.when(~F.col("near"), F.col("v")).otherwise(0)).alias("sf"),
        F.count_if(F.col("near")).alias("cn"), F.count_if(~F.col("near")).alias("cf"))
    if profile.near_count is not None:
        cn, cf = profile.near_count, profile.far_count
        centres = cells.filter((F.col("dz") == 0) & (F.col("raw") > profile.low) & (F.col("raw") < profile.high))
        sums = sums.join(centres.select("seq_id", F.col("x").alias("tx"), F.col("y").alias("ty")),
                         ["seq_id", "tx", "ty"])
        num = F.abs(F.col("sn") * cf - F.col("sf") * cn)
        den = F.lit(cn * cf).cast("long")
    elif profile.padded_positions:
        sums = sums.filter((F.col("cn") > 0) & (F.col("cf") > 0))
        num = F.abs(F.col("sn") - F.col("sf"))
        den = F.lit(1).cast("long")
    else:
        sums = sums.filter(F.col("cf") > 0)
        num = F.abs(F.col("sn") * F.col("cf") - F.col("sf") * F.col("cn"))
        den = F.col("cn") * F.col("cf")
    scored = sums.select("seq_id", F.col("tx").cast("int").alias("x"), F.col("ty").cast("int").alias("y"),
                         num.alias("num"), den.alias("den"))
    if threshold is not None:
        scored = scored.filter(F.col("num") > F.col("den") * F.lit(threshold))
    return scored.select("seq_id", "x", "y", (F.col("num") / F.col("den")).alias("deviation"), "num", "den")
