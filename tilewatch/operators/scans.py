"""Ordered scans (running max, previous row) that stay parallel inside one huge group.

A plain ``Window.partitionBy(group).orderBy(...)`` puts a whole group in one
task. Here the order column is cut into fixed-width chunks: the scan runs inside
each (group, chunk), a small per-chunk table carries what earlier chunks
contribute, and a join adds it back. The result equals the plain window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK = 1 << 14


def running_max(df: DataFrame, keys, order_col: str, value_col: str, out_col: str,
                chunk: int = CHUNK, inclusive: bool = True) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over the group's rows ordered up to this one.

    With ``inclusive=False`` only earlier rows count (null for the first row).
    """
    return _running(df, keys, order_col, value_col, out_col, chunk, F.max,
                    lambda a, b: F.greatest(a, b), inclusive)


def running_sum(df: DataFrame, keys, order_col: str, value_col: str, out_col: str,
                chunk: int = CHUNK) -> DataFrame:
    """Add ``out_col`` = sum of ``value_col`` over rows of the group up to this row (ties by row order)."""
    return _running(df, keys, order_col, value_col, out_col, chunk, F.sum,
                    lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)), True)


def last_known(df: DataFrame, keys, order_col: str, value_col: str, out_col: str, chunk: int = CHUNK) -> DataFrame:
    """Add ``out_col`` = the latest value of ``value_col`` before this row that isn't null; null if there is none."""
    def last(column):
        return F.last(column, ignorenulls=True)

    return _running(df, keys, order_col, value_col, out_col, chunk, last, lambda a, b: F.coalesce(b, a), False,
                    total=F.max_by(value_col, F.when(F.col(value_col).isNotNull(), F.col(order_col))))


def _running(df, keys, order_col, value_col, out_col, chunk, agg, combine, inclusive, total=None) -> DataFrame:
    keys = list(keys)
    with_chunk = df.withColumn("_chunk", F.floor(F.col(order_col) / F.lit(chunk)))
    upto = 0 if inclusive else -1
    inside = Window.partitionBy(*keys, "_chunk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, upto)
    scanned = with_chunk.withColumn("_local", agg(value_col).over(inside))
    per_chunk = with_chunk.groupBy(*keys, "_chunk").agg(
        (agg(value_col) if total is None else total).alias("_chunk_total"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select(*keys, "_chunk", agg("_chunk_total").over(before).alias("_carry"))
    # one row per non-empty chunk; it grows with the data, so it is shuffled, not broadcast
    joined = scanned.join(carried.hint("shuffle_hash"), [*keys, "_chunk"], "left")
    value = (F.when(F.col("_carry").isNull(), F.col("_local"))
             .when(F.col("_local").isNull(), F.col("_carry"))
             .otherwise(combine(F.col("_carry"), F.col("_local"))))
    return joined.withColumn(out_col, value).drop("_chunk", "_local", "_carry")
