"""Text lines and payloads the monitor publishes, as JVM column expressions.

Lines are joined with single commas and nothing is quoted or escaped, so a
comma inside ``print_id`` stays as it is (receivers split Q3 lines on the first
four commas only).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RANKS = 5


def saturation_line() -> Column:
    """``seq_id,print_id,tile_id,saturated``."""
    return F.concat_ws(",", F.col("seq_id").cast("string"), F.col("print_id"),
                       F.col("tile_id").cast("string"), F.col("saturated").cast("string"))


def ranking_line(ranks: int = RANKS) -> Column:
    """``seq_id,print_id,tile_id`` then ``(x;y),deviation`` per rank, from a ranking table row."""
    parts = [F.col("seq_id").cast("string"), F.col("print_id"), F.col("tile_id").cast("string")]
    for i in range(1, ranks + 1):
        parts.append(F.concat(F.lit("("), F.col(f"p{i}_x").cast("string"), F.lit(";"),
                              F.col(f"p{i}_y").cast("string"), F.lit(")")))
        parts.append(F.col(f"dp{i}").cast("string"))
    return F.concat_ws(",", *parts)


def ranking_debug_line(ranks: int = RANKS) -> Column:
    """Readable form of a ranking row for logs: ``(x,y)`` points and deviations with 2 decimals."""
    parts = [F.col("seq_id").cast("string"), F.col("print_id"), F.col("tile_id").cast("string")]
    for i in range(1, ranks + 1):
        parts.append(F.format_string("(%d,%d)", F.col(f"p{i}_x"), F.col(f"p{i}_y")))
        parts.append(F.format_string("%.2f", F.col(f"dp{i}")))
    return F.concat_ws(" ", *parts)


def centroid_json(centroids: Column) -> Column:
    """Compact JSON array of ``{"x":..,"y":..,"count":..}`` in that key order; ``[]`` when empty."""
    return F.to_json(F.transform(centroids, lambda c: F.struct(
        c.x.cast("double").alias("x"), c.y.cast("double").alias("y"), c["count"].cast("int").alias("count"))))


def report_line() -> Column:
    """``seq_id,print_id,tile_id,saturated,[{"x":..,"y":..,"count":..},...]``."""
    head = F.concat_ws(",", F.col("seq_id").cast("string"), F.col("print_id"),
                       F.col("tile_id").cast("string"), F.col("saturated").cast("string"))
    return F.concat(head, F.lit(","), centroid_json(F.col("centroids")))


def payload_struct(query: int = 0) -> Column:
    """The result record the evaluation endpoint expects for one tile report."""
    return F.struct(
        F.col("seq_id").cast("long").alias("batch_id"), F.lit(query).cast("int").alias("query"),
        F.col("print_id"), F.col("tile_id"), F.col("saturated"),
        F.transform("centroids", lambda c: F.struct(c.x.alias("x"), c.y.alias("y"), c["count"].alias("count")))
        .alias("centroids"))


def payload_json(query: int = 0) -> Column:
    return F.to_json(payload_struct(query))
