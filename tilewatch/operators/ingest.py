"""From raw messages to accepted tiles: decode, quarantine and drop redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilewatch.sources.decode import decode_tiles, split_errors

TILE_COLUMNS = ["batch_id", "msg_offset", "received_at", "print_id", "tile_id", "layer", "height", "width", "pixels"]


def drop_redeliveries(tiles: DataFrame) -> DataFrame:
    """Keep one row per ``batch_id``: the copy with the lowest ``msg_offset``.

    Order is by ``batch_id``, never by arrival. The shuffle is by ``batch_id``,
    which is unique per tile, so no key is hot; the output stays hash
    partitioned on ``batch_id`` for the window joins that follow.
    """
    first = Window.partitionBy("batch_id").orderBy("msg_offset")
    return (tiles.withColumn("_copy", F.row_number().over(first))
            .filter(F.col("_copy") == 1).drop("_copy"))


def accept_tiles(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode ``messages`` once and return (accepted tiles, quarantined messages)."""
    good, rejected = split_errors(decode_tiles(messages))
    return drop_redeliveries(good).select(*TILE_COLUMNS), rejected
