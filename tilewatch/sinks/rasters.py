"""Encoding tiles back to bytes: masked TIFF export and tile messages for replay.

Both are ``mapInArrow`` jobs, so encoding runs in the executors in Arrow batches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilewatch.functions.batches import VALUES, sized_slices
from tilewatch.functions.msgpack import packb
from tilewatch.functions.tiff import write_tiff
from tilewatch.operators.pixels import LOW, SATURATION, masked_pixels
from tilewatch.session import ship_package

TIFF_ROW = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("print_id", T.StringType()),
    T.StructField("tile_id", T.IntegerType()),
    T.StructField("layer", T.IntegerType()),
    T.StructField("tif", T.BinaryType()),
])
MESSAGE_ROW = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("value", T.BinaryType()),
])


def _rasters(batch):
    pix = batch.column("pixels")
    offsets = pix.offsets.to_numpy()
    flat = pix.values.to_numpy(zero_copy_only=False)
    heights = batch.column("height").to_pylist()
    widths = batch.column("width").to_pylist()
    for i in range(batch.num_rows):
        yield heights[i], widths[i], flat[offsets[i]:offsets[i + 1]].astype(np.uint16)


def _tiff_batches(batches, deflate: bool):
    for batch in sized_slices(batches, "pixels", VALUES):
        tifs = [write_tiff(h, w, px, deflate) for h, w, px in _rasters(batch)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("batch_id"), batch.column("print_id"), batch.column("tile_id"), batch.column("layer"),
             pa.array(tifs, pa.binary())], names=TIFF_ROW.fieldNames())


def masked_tiffs(tiles: DataFrame, low: int = LOW, high: int = SATURATION, deflate: bool = True) -> DataFrame:
    """Each tile's masked raster as a 16-bit single-band TIFF (Q1's second output)."""
    ship_package(tiles.sparkSession)
    masked = tiles.select("batch_id", "print_id", "tile_id", "layer", "height", "width",
                          masked_pixels(F.col("pixels"), low, high).alias("pixels"))
    return masked.mapInArrow(lambda it: _tiff_batches(it, deflate), TIFF_ROW)


def _message_batches(batches, deflate: bool):
    for batch in sized_slices(batches, "pixels", VALUES):
        ids = batch.column("batch_id").to_pylist()
        prints = batch.column("print_id").to_pylist()
        tiles = batch.column("tile_id").to_pylist()
        layers = batch.column("layer").to_pylist()
        values = []
        for i, (h, w, px) in enumerate(_rasters(batch)):
            values.append(packb({"batch_id": ids[i], "print_id": prints[i], "tile_id": tiles[i],
                                 "layer": layers[i], "tif": write_tiff(h, w, px, deflate)}))
        yield pa.RecordBatch.from_arrays([batch.column("batch_id"), pa.array(values, pa.binary())],
                                         names=MESSAGE_ROW.fieldNames())


def pack_tile_messages(tiles: DataFrame, deflate: bool = False) -> DataFrame:
    """Tile messages (``batch_id, value``) as the input topic carries them: a MessagePack map per tile."""
    ship_package(tiles.sparkSession)
    src = tiles.select("batch_id", "print_id", "tile_id", "layer", "height", "width", "pixels")
    return src.mapInArrow(lambda it: _message_batches(it, deflate), MESSAGE_ROW)


def write_tile_messages(messages: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Write packed tile messages (``batch_id, value``) to the input topic or a folder.

    ``fmt="kafka"`` writes ``value`` records to the topic named by ``target`` (the
    Kafka connector and ``kafka.bootstrap.servers`` in ``options`` are required);
    otherwise the rows are written as files in the folder ``target``.
    """
    if fmt == "kafka":
        (messages.select(F.col("batch_id").cast("string").alias("key"), "value").write.format("kafka")
         .options(**(options or {})).option("topic", target).save())
    else:
        messages.write.mode("overwrite").format(fmt).options(**(options or {})).save(target)
