"""Per-tile pixel operators: saturation counts, range masks and the long pixel form.

All of them are array expressions evaluated in the JVM on the tile row, so
they need no shuffle and no Python.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SATURATION = 65000  # default saturation threshold, also the mask's upper bound
LOW = 5000  # values below this are empty (masked to 0)
JAVA_SATURATION = 60000  # threshold used by the Java monitor


#: Where the ranges of values begin that the thresholds above tell apart.
BOUNDS = (0, LOW, LOW + 1, JAVA_SATURATION + 1, SATURATION, SATURATION + 1)


def count_in(low: int, end: int | None = None, bounds: tuple[int, ...] = BOUNDS) -> Column:
    """Pixels with ``low <= v < end`` from the column ``ranges``; both must be among its ``bounds``."""
    wanted = range(bounds.index(low), bounds.index(end) if end is not None else len(bounds))
    return reduce(add, [F.col("ranges")[i]["count"] for i in wanted]).cast("int")


def count_above(pixels: Column, threshold: int) -> Column:
    """Number of array values strictly greater than ``threshold``."""
    return F.size(F.filter(pixels, lambda v: v > F.lit(threshold))).cast("int")


def count_saturated(tiles: DataFrame, threshold: int = SATURATION) -> DataFrame:
    """Add ``saturated``: raw pixels strictly above ``threshold``, counted before masking."""
    return tiles.withColumn("saturated", count_above(F.col("pixels"), threshold))


def masked_pixels(pixels: Column, low: int = LOW, high: int = SATURATION) -> Column:
    """Keep ``low <= v <= high`` and set every other value to 0."""
    return F.transform(pixels, lambda v: F.when((v >= low) & (v <= high), v).otherwise(F.lit(0)))


def mask_range(tiles: DataFrame, low: int = LOW, high: int = SATURATION) -> DataFrame:
    """Mask each tile's pixels; ``masked`` counts the non-zero values that became 0."""
    return (tiles
            .withColumn("masked", F.size(F.filter("pixels", lambda v: (v != 0) & ((v < low) | (v > high))))
                        .cast("int"))
            .withColumn("pixels", masked_pixels(F.col("pixels"), low, high)))


def valid_centres(tiles: DataFrame, low: int = LOW, high: int = SATURATION) -> DataFrame:
    """Count the pixels that may be diamond outliers: ``low < v < high``, both strict."""
    valid = F.size(F.filter("pixels", lambda v: (v > low) & (v < high))).cast("int")
    return (tiles.withColumn("valid", valid)
            .withColumn("invalid", (F.col("height") * F.col("width") - F.col("valid")).cast("int")))


def saturation_by_threshold(tiles: DataFrame, low: int = JAVA_SATURATION, high: int = SATURATION) -> DataFrame:
    """Counts above both thresholds the implementations use, and the band between them."""
    return (tiles
            .withColumn("above_60000", count_above(F.col("pixels"), low))
            .withColumn("above_65000", count_above(F.col("pixels"), high))
            .withColumn("between", (F.col("above_60000") - F.col("above_65000")).cast("int")))


def tile_pixels(tiles: DataFrame) -> DataFrame:
    """One row per pixel: ``x`` is the row, ``y`` the column, ``value`` the raw value."""
    exploded = tiles.select("batch_id", "print_id", "tile_id", "layer", "width",
                            F.posexplode("pixels").alias("pos", "value"))
    return exploded.select(
        "batch_id", "print_id", "tile_id", "layer",
        (F.col("pos") / F.col("width")).cast("int").alias("x"),
        (F.col("pos") % F.col("width")).cast("int").alias("y"),
        F.col("value").cast("int").alias("value"))
