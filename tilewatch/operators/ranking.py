"""Top-k outliers per window (the Q2 ranking), computed row-wise on nested sets.

A window's outliers already sit in one row, so ranking is an ``array_sort``
plus ``slice`` in the JVM: no shuffle and no sort of the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K = 5


def _by_deviation(a: Column, b: Column) -> Column:
    """Highest deviation first; ties keep scan order (x, then y)."""
    return (F.when(a.deviation > b.deviation, -1).when(a.deviation < b.deviation, 1)
            .when(a.x < b.x, -1).when(a.x > b.x, 1)
            .when(a.y < b.y, -1).when(a.y > b.y, 1).otherwise(0))


def top_of(outliers: Column, k: int = K) -> Column:
    return F.slice(F.array_sort(outliers, _by_deviation), 1, k)


def top_outliers(sets: DataFrame, k: int = K) -> DataFrame:
    """Long form: ``rank`` 1..k per window; windows without outliers give no row."""
    ranked = sets.select("seq_id", "print_id", "tile_id", F.posexplode(top_of(F.col("outliers"), k))
                         .alias("pos", "o"))
    return ranked.select("seq_id", "print_id", "tile_id", (F.col("pos") + 1).cast("int").alias("rank"),
                         F.col("o.x").alias("x"), F.col("o.y").alias("y"), F.col("o.deviation").alias("deviation"))


def ranking_table(sets: DataFrame, k: int = K) -> DataFrame:
    """One wide row per window; a missing rank reads ``-1, -1, -1.0``."""
    top = top_of(F.col("outliers"), k)
    cols = [F.col("seq_id"), F.col("print_id"), F.col("tile_id")]
    for i in range(k):
        item = F.get(top, i)
        cols += [F.coalesce(item.x, F.lit(-1)).cast("int").alias(f"p{i + 1}_x"),
                 F.coalesce(item.y, F.lit(-1)).cast("int").alias(f"p{i + 1}_y"),
                 F.coalesce(item.deviation, F.lit(-1.0)).cast("double").alias(f"dp{i + 1}")]
    return sets.select(*cols)
