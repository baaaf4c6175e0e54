"""Parsing result lines received on the three channels, in the JVM.

All three line kinds are parsed in one projection over ``result_feed``; a row
whose text does not fit its channel's form gets ``valid = false`` and is
reported by :func:`rejected_lines`, so parsed and rejected rows cover the feed
exactly once without a join.

* ``saturated-pixels`` (Q1): ``seq_id,print_id,tile_id,saturated``
* ``saturated-rank`` (Q2): ``seq_id,print_id,tile_id`` then five ``(x;y),deviation``
* ``centroids`` (Q3): ``seq_id,print_id,tile_id,saturated,`` then a JSON array of
  ``{x, y, count}``; only the first four commas split, the JSON keeps its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Q1, Q2, Q3 = "saturated-pixels", "saturated-rank", "centroids"
CHANNELS = (Q1, Q2, Q3)
START = {Q1: 0, Q2: 32, Q3: 32}  # first sequence id each channel expects (Q2, Q3 skip warm-up)
RANKS = 5

_INT = r"^-?[0-9]+\z"
_POINT = r"^\((-?[0-9]+);(-?[0-9]+)\)\z"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

CENTROIDS = T.ArrayType(T.StructType([
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("count", T.IntegerType()),
]))


def _integer(text: Column, kind: str) -> Column:
    """The field as an integer, or null unless it is an optional minus and digits that fit ``kind``."""
    return F.when(text.rlike(_INT), text.try_cast(kind))


def _decimal(text: Column) -> Column:
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def _json_centroids(text: Column) -> Column:
    """Parsed centroid array, or null when the text is not one array of complete centroids.

    The text is parsed as the only element of an enclosing array, with a mark behind it, so that a
    second value or an early end shows.
    """
    whole = T.StructType([T.StructField("values", T.ArrayType(CENTROIDS)), T.StructField("end", T.BooleanType())])
    parsed = F.from_json(F.concat(F.lit('{"values":['), text, F.lit('],"end":true}')), whole, {
        "mode": "PERMISSIVE", "allowNumericLeadingZeros": "false", "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false"})
    found = F.get(parsed["values"], 0)
    complete = F.forall(found, lambda c: c.isNotNull() & c.x.isNotNull() & c.y.isNotNull() & c["count"].isNotNull())
    return F.when(parsed["end"] & (F.size(parsed["values"]) == 1) & found.isNotNull() & complete, found)


def parse_lines(feed: DataFrame) -> DataFrame:
    """All feed rows with their parsed fields and ``valid``; Q2 points as ``p{i}_x, p{i}_y, dp{i}``."""
    line = F.col("line")
    all_fields = F.split(line, ",")
    q3_fields = F.split(line, ",", 5)
    channel = F.col("channel")

    def field(arr, i):
        return F.get(arr, i)

    seq = F.when(channel == Q3, _integer(field(q3_fields, 0), "bigint")).otherwise(
        _integer(field(all_fields, 0), "bigint"))
    print_id = F.when(channel == Q3, field(q3_fields, 1)).otherwise(field(all_fields, 1))
    tile = F.when(channel == Q3, _integer(field(q3_fields, 2), "int")).otherwise(_integer(field(all_fields, 2), "int"))
    saturated = F.when(channel == Q3, _integer(field(q3_fields, 3), "int")).when(
        channel == Q1, _integer(field(all_fields, 3), "int"))
    centroids_text = F.when(channel == Q3, field(q3_fields, 4))
    centroids = F.when(channel == Q3, _json_centroids(field(q3_fields, 4)))

    cols = [F.col("feed_id"), F.col("bench_id"), channel.alias("channel"), F.col("received_at"), line.alias("line"),
            seq.alias("seq_id"), print_id.alias("print_id"), tile.alias("tile_id"), saturated.alias("saturated")]
    rank_ok = []
    for i in range(RANKS):
        point = field(all_fields, 3 + 2 * i)
        dev = field(all_fields, 4 + 2 * i)
        px = F.when(channel == Q2, _integer(F.regexp_extract(point, _POINT, 1), "int"))
        py = F.when(channel == Q2, _integer(F.regexp_extract(point, _POINT, 2), "int"))
        dp = F.when(channel == Q2, _decimal(dev))
        cols += [px.alias(f"p{i + 1}_x"), py.alias(f"p{i + 1}_y"), dp.alias(f"dp{i + 1}")]
        rank_ok.append(F.col(f"p{i + 1}_x").isNotNull() & F.col(f"p{i + 1}_y").isNotNull()
                       & F.col(f"dp{i + 1}").isNotNull() & point.rlike(_POINT))
    cols += [centroids.alias("centroids"), centroids_text.alias("centroids_text"),
             F.size(all_fields).alias("_n_fields"), F.size(q3_fields).alias("_n_q3")]
    parsed = feed.select(*cols)
    ids_ok = F.col("seq_id").isNotNull() & F.col("print_id").isNotNull() & F.col("tile_id").isNotNull()
    q2_ok = rank_ok[0]
    for ok in rank_ok[1:]:
        q2_ok = q2_ok & ok
    valid = (F.when(F.col("channel") == Q1, (F.col("_n_fields") == 4) & ids_ok & F.col("saturated").isNotNull())
             .when(F.col("channel") == Q2, (F.col("_n_fields") == 3 + 2 * RANKS) & ids_ok & q2_ok)
             .when(F.col("channel") == Q3, (F.col("_n_q3") == 5) & ids_ok & F.col("saturated").isNotNull()
                   & F.col("centroids").isNotNull())
             .otherwise(False))
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False))).drop("_n_fields", "_n_q3")


def saturation_rows(parsed: DataFrame) -> DataFrame:
    return (parsed.filter((F.col("channel") == Q1) & F.col("valid"))
            .select("feed_id", "bench_id", "seq_id", "print_id", "tile_id", "saturated"))


def ranking_rows(parsed: DataFrame) -> DataFrame:
    cols = ["feed_id", "bench_id", "seq_id", "print_id", "tile_id"]
    for i in range(1, RANKS + 1):
        cols += [f"p{i}_x", f"p{i}_y", f"dp{i}"]
    return parsed.filter((F.col("channel") == Q2) & F.col("valid")).select(*cols)


def report_rows(parsed: DataFrame) -> DataFrame:
    return (parsed.filter((F.col("channel") == Q3) & F.col("valid"))
            .select("feed_id", "bench_id", "seq_id", "print_id", "tile_id", "saturated", "centroids",
                    "centroids_text"))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("valid")).select("feed_id", "bench_id", "channel", "line")


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Valid rows of all channels with the columns delivery needs."""
    return (parsed.filter(F.col("valid"))
            .select("feed_id", "bench_id", "channel", "received_at", "seq_id", "line"))
