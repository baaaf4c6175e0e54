"""Batch jobs over the raw tile topic: ingest, saturation (Q1) and tile summaries.

Every job takes ``(spark, data_dir)``, reads ``tile_messages`` from that folder
with its declared schema and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilewatch.operators import pixels as px
from tilewatch.operators.ingest import TILE_COLUMNS, accept_tiles, drop_redeliveries
from tilewatch.operators.windows import layer_gaps as gaps_of
from tilewatch.session import materialize as write_and_read
from tilewatch.session import WIDE_ROWS, stable_run_dir
from tilewatch.sources.decode import (decode_messages, decode_rasters, decode_tiles, decode_value_ranges,
                                      split_errors)
from tilewatch.sources.tables import read_messages

TILES_PER_LAYER = 16


def accepted_tiles(spark: SparkSession, data_dir: str, materialize: bool = False) -> DataFrame:
    """Decoded, valid tiles, one per ``batch_id`` (the lowest ``msg_offset`` copy).

    With ``materialize=True`` the tiles are written once into the shared
    checkpoint folder and read back: jobs that read them in several branches then
    decode each message once, and a lost executor re-reads the files instead of
    decoding again.
    """
    tiles, _ = accept_tiles(read_messages(spark, data_dir))
    if materialize:
        tiles = write_and_read(tiles, "tiles", WIDE_ROWS)
    return tiles


def accepted_ranges(spark: SparkSession, data_dir: str, bounds: tuple[int, ...] = px.BOUNDS) -> DataFrame:
    """Accepted tiles with the ``ranges`` of their values, counted while decoding, in place of their pixels."""
    good, _ = split_errors(decode_value_ranges(read_messages(spark, data_dir), bounds))
    return drop_redeliveries(good)


def tile_facts(spark: SparkSession, data_dir: str, threshold: int = px.SATURATION) -> DataFrame:
    """Ids, size and saturated count of every accepted tile."""
    tiles = accepted_ranges(spark, data_dir, (0, threshold + 1))
    return tiles.select("batch_id", "msg_offset", "print_id", "tile_id", "layer", "height", "width",
                        F.col("ranges")[1]["count"].cast("int").alias("saturated"))


def decode_tile_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five message fields of every well-formed message; ``tif`` is not decoded."""
    good, _ = split_errors(decode_messages(read_messages(spark, data_dir)))
    return good.select("msg_offset", "batch_id", "print_id", "tile_id", "layer", "tif")


def decode_tile_rasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with a valid image, as height, width and row-major pixels."""
    good, _ = split_errors(decode_rasters(decode_messages(read_messages(spark, data_dir))))
    return good.select("msg_offset", "batch_id", "print_id", "tile_id", "layer", "height", "width", "pixels")


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every message that yields no tile to a quarantine table, with the ids it did carry and a reason."""
    _, rejected = split_errors(decode_tiles(read_messages(spark, data_dir)))
    return write_and_read(rejected, "quarantine")


def ingest_tiles_to(spark: SparkSession, messages: DataFrame, out_dir: str) -> tuple[str, str]:
    """Decode once, write ``tiles`` and ``quarantine`` tables under ``out_dir`` (overwrite).

    Re-running on the same input replaces both tables. The decoded rows are
    written to the shared folder first, so both outputs come from one decode and
    a lost executor does not recompute the Python stage.
    """
    decoded = write_and_read(decode_tiles(messages), "decoded")
    good, rejected = split_errors(decoded)
    tiles_path, quarantine_path = f"{out_dir}/tiles", f"{out_dir}/quarantine"
    drop_redeliveries(good).select(*TILE_COLUMNS).write.mode("overwrite").parquet(tiles_path)
    rejected.write.mode("overwrite").parquet(quarantine_path)
    return tiles_path, quarantine_path


def ingest_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch ingest into a clean tile table; returns the written table read back.

    The tables go to a folder named after the input, so running again replaces them.
    """
    out_dir = stable_run_dir(spark, "ingest", data_dir)
    tiles_path, _ = ingest_tiles_to(spark, read_messages(spark, data_dir), out_dir)
    return spark.read.parquet(tiles_path)


def tile_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted tiles in long form: one row per pixel with its row ``x`` and column ``y``."""
    return px.tile_pixels(accepted_tiles(spark, data_dir))


def count_saturated(spark: SparkSession, data_dir: str, threshold: int = px.SATURATION) -> DataFrame:
    """Q1: saturated pixels per accepted tile, zero counts included."""
    return tile_facts(spark, data_dir, threshold).select(F.col("batch_id").alias("seq_id"), "print_id", "tile_id", "layer",
                                                         "saturated")


def mask_range(spark: SparkSession, data_dir: str, low: int = px.LOW, high: int = px.SATURATION) -> DataFrame:
    """Each accepted tile with values outside ``[low, high]`` set to 0, and how many were."""
    tiles = px.mask_range(accepted_tiles(spark, data_dir), low, high)
    return tiles.select(F.col("batch_id").alias("seq_id"), "print_id", "tile_id", "layer", "height", "width",
                        "pixels", "masked")


def valid_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tile, the pixels strictly inside the valid range (possible diamond centres) and the rest."""
    valid = px.count_in(px.LOW + 1, px.SATURATION)
    return accepted_ranges(spark, data_dir).select(
        F.col("batch_id").alias("seq_id"), "print_id", "tile_id", valid.alias("valid"), (px.count_in(0) - valid).alias("invalid"))


def saturation_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tile, counts above 60000 and above 65000 and the band between them."""
    between = px.count_in(px.JAVA_SATURATION + 1, px.SATURATION + 1)
    return accepted_ranges(spark, data_dir).select(
        F.col("batch_id").alias("seq_id"), "print_id", "tile_id", px.count_in(px.JAVA_SATURATION + 1).alias("above_60000"),
        px.count_in(px.SATURATION + 1).alias("above_65000"), between.alias("between"))


def saturation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q1 lines as published: ``seq_id,print_id,tile_id,saturated``, unescaped."""
    from tilewatch.functions.lines import saturation_line
    counts = count_saturated(spark, data_dir)
    return counts.select("seq_id", saturation_line().alias("line"))


def saturation_by_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saturated pixels and tiles per print and layer, to follow overheating through the build."""
    counts = count_saturated(spark, data_dir)
    return counts.groupBy("print_id", "layer").agg(
        F.count(F.lit(1)).alias("tiles"),
        F.sum("saturated").cast("long").alias("saturated"),
        F.max("saturated").alias("max_tile_saturated"))


def hottest_tiles(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Top tile positions per print by total saturated pixels (ties: smaller tile_id)."""
    per_tile = count_saturated(spark, data_dir).groupBy("print_id", "tile_id").agg(
        F.sum("saturated").cast("long").alias("saturated"))
    order = Window.partitionBy("print_id").orderBy(F.desc("saturated"), F.asc("tile_id"))
    return (per_tile.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("print_id", F.col("rank").cast("int").alias("rank"), "tile_id", "saturated"))


def layer_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layers missing inside each tile position's layer range."""
    return gaps_of(tile_facts(spark, data_dir))


def last_of_first(rows: DataFrame, column: str, n: int) -> int:
    """The greatest ``column`` of the ``n`` rows in which it is smallest; -1 without any."""
    last = rows.select(column).orderBy(column).limit(n).agg(F.max(column)).first()[0]
    return -1 if last is None else last


def first_tiles(spark: SparkSession, data_dir: str, n: int = 500) -> DataFrame:
    """The ``n`` accepted tiles with the smallest ``batch_id`` (a run's tile limit)."""
    messages = read_messages(spark, data_dir)
    good, _ = split_errors(decode_tiles(messages))
    return drop_redeliveries(good.filter(F.col("batch_id") <= last_of_first(tile_facts(spark, data_dir), "batch_id", n))).select(
        "batch_id", "print_id", "tile_id", "layer", "height", "width", "pixels")


def print_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per print: tiles, layer range, missing tiles, saturation, rejects and redeliveries."""
    decoded = write_and_read(decode_value_ranges(read_messages(spark, data_dir), px.BOUNDS), "decoded")
    good, rejected = split_errors(decoded)
    tiles = drop_redeliveries(good).withColumn("saturated", px.count_in(px.SATURATION + 1))
    per_print = tiles.groupBy("print_id").agg(
        F.count(F.lit(1)).alias("tiles"),
        F.min("layer").alias("min_layer"),
        F.max("layer").alias("max_layer"),
        (F.lit(TILES_PER_LAYER) * F.countDistinct("layer") - F.countDistinct("layer", "tile_id"))
        .cast("long").alias("missing_tiles"),
        F.sum("saturated").cast("long").alias("saturated"))
    rejects = (rejected.filter(F.col("print_id").isNotNull())
               .groupBy("print_id").agg(F.count(F.lit(1)).alias("rejected")))
    copies = (good.groupBy("print_id", "batch_id").agg((F.count(F.lit(1)) - 1).alias("extra"))
              .groupBy("print_id").agg(F.sum("extra").alias("redelivered")))
    return (per_print.join(rejects, "print_id", "left").join(copies, "print_id", "left")
            .select("print_id", "tiles", "min_layer", "max_layer", "missing_tiles", "saturated",
                    F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
                    F.coalesce("redelivered", F.lit(0)).cast("long").alias("redelivered")))


def saturation_runs(spark: SparkSession, data_dir: str, threshold: int = px.SATURATION) -> DataFrame:
    """Runs of consecutive layers in which a tile position has saturated pixels.

    A stuck hot spot shows as a long run. Saturated tiles of a key are numbered in
    layer order with a chunked running count; ``layer - number`` is constant along
    a run of consecutive layers (gaps-and-islands), so each run is one group. One
    row per run: first and last layer, number of layers and saturated pixels. Tiles
    of the same position and layer count as one.
    """
    from tilewatch.operators.scans import running_sum
    hot = (count_saturated(spark, data_dir, threshold).filter(F.col("saturated") > 0)
           .groupBy("print_id", "tile_id", "layer").agg(F.sum("saturated").alias("saturated"))
           .withColumn("_one", F.lit(1)))
    numbered = running_sum(hot, ["print_id", "tile_id"], "layer", "_one", "_n")
    return (numbered.groupBy("print_id", "tile_id", (F.col("layer") - F.col("_n")).alias("_island"))
            .agg(F.min("layer").alias("first_layer"), F.max("layer").alias("last_layer"),
                 F.count(F.lit(1)).alias("layers"), F.sum("saturated").cast("long").alias("saturated"))
            .drop("_island"))


def layer_temperatures(spark: SparkSession, data_dir: str, low: int = px.LOW, high: int = px.SATURATION) -> DataFrame:
    """How hot each layer of a print is: pixels from ``low`` to ``high``, their mean, least and greatest value.

    Values outside the range aren't measured, so they are left out. ``drift`` is the change of the mean
    since the nearest lower layer of the print that has one. A layer without measured pixels has nulls.
    """
    from tilewatch.operators.scans import last_known
    measured = F.col("ranges")[1]
    layers = accepted_ranges(spark, data_dir, (0, low, high + 1)).groupBy("print_id", "layer").agg(
        F.sum(measured["count"]).alias("pixels"), F.sum(measured["sum"]).alias("_sum"),
        F.min(measured["least"]).alias("min"), F.max(measured["greatest"]).alias("max"))
    layers = layers.withColumn("mean", F.when(F.col("pixels") > 0, F.col("_sum") / F.col("pixels")))
    before = last_known(layers, ["print_id"], "layer", "mean", "_before")
    return before.select("print_id", "layer", "pixels", "mean", "min", "max",
                         (F.col("mean") - F.col("_before")).alias("drift"))
