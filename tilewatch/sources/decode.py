"""Decoding tile messages and their rasters inside Spark tasks.

Each function is one ``mapInArrow`` over record batches, so decoding runs on
the executors in Arrow batches and nothing passes through the driver. A bad
record never fails the job: it keeps a non-null ``error`` text and
:func:`split_errors` routes it to the quarantine side.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilewatch.functions.batches import VALUES, sized_lists, sized_slices
from tilewatch.functions.msgpack import MsgpackError, unpack_fields
from tilewatch.functions.tiff import TiffError, read_tiff
from tilewatch.session import ship_package

_INT32 = (-(1 << 31), (1 << 31) - 1)
_INT64_MAX = (1 << 63) - 1
_KEYS = ("batch_id", "print_id", "tile_id", "layer", "tif")
MESSAGE_BYTES = 1 << 20  # of messages unpacked at a time

ID_FIELDS = [
    T.StructField("batch_id", T.LongType()),
    T.StructField("print_id", T.StringType()),
    T.StructField("tile_id", T.IntegerType()),
    T.StructField("layer", T.IntegerType()),
]
RASTER_FIELDS = [
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("pixels", T.ArrayType(T.IntegerType())),
]
RANGES = T.ArrayType(T.StructType([
    T.StructField("count", T.LongType()), T.StructField("sum", T.LongType()), T.StructField("least", T.IntegerType()),
    T.StructField("greatest", T.IntegerType())]))
ERROR_FIELD = T.StructField("error", T.StringType())


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def unpack_tile_message(value):
    """Return ``(ids, tif, error)`` for one message.

    ``ids`` holds batch_id, print_id, tile_id and layer, each None unless the map
    gave it with the right type; ``error`` is None for a usable message.
    """
    ids = {"batch_id": None, "print_id": None, "tile_id": None, "layer": None}
    if value is None:
        return ids, None, "value is null"
    try:
        msg = unpack_fields(value, set(_KEYS))
    except MsgpackError as exc:
        return ids, None, f"not MessagePack: {exc}"
    if msg is None:
        return ids, None, "message is not a map"
    problems = []
    b = msg.get("batch_id")
    if _is_int(b) and 0 <= b <= _INT64_MAX:
        ids["batch_id"] = b
    for key in ("tile_id", "layer"):
        v = msg.get(key)
        if _is_int(v) and _INT32[0] <= v <= _INT32[1]:
            ids[key] = v
    p = msg.get("print_id")
    if isinstance(p, str):
        ids["print_id"] = p
    tif = msg.get("tif")
    for key in _KEYS:
        if key not in msg:
            problems.append(f"missing key {key}")
        elif msg[key] is None:
            problems.append(f"{key} is nil")
        elif key == "tif":
            if not isinstance(tif, bytes):
                problems.append("tif is not binary")
        elif ids[key] is None:
            problems.append(f"{key} has a wrong type or range")
    if problems:
        return ids, None, "; ".join(problems)
    return ids, tif, None


def _image(tif, error):
    """``(height, width, raster, error)`` of a TIFF; no image where there is an error already."""
    if error is not None:
        return None, None, None, error
    try:
        return (*read_tiff(tif), None)
    except TiffError as exc:
        return None, None, None, f"tif is not a valid image: {exc}"


def _pixels(raster) -> int:
    return 0 if raster is None else raster.size


def _ids_arrays(rows):
    return [
        pa.array([r["batch_id"] for r in rows], pa.int64()),
        pa.array([r["print_id"] for r in rows], pa.string()),
        pa.array([r["tile_id"] for r in rows], pa.int32()),
        pa.array([r["layer"] for r in rows], pa.int32()),
    ]


def pixel_list_array(rasters) -> pa.Array:
    """Build an Arrow ``list<int32>`` from numpy rasters (None gives a null list)."""
    lengths = np.array([0 if r is None else r.size for r in rasters], dtype=np.int64)
    offsets = np.zeros(len(rasters) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    present = [r for r in rasters if r is not None]
    values = np.concatenate(present).astype(np.int32) if present else np.zeros(0, np.int32)
    mask = pa.array([r is None for r in rasters], pa.bool_())
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()), mask=mask)


def _pixel_columns(rasters) -> list[pa.Array]:
    return [pixel_list_array(rasters)]


def _packed_columns(rasters) -> list[pa.Array]:
    return [pa.array([None if r is None else r.astype("<u2").tobytes() for r in rasters], pa.binary())]


def _range_columns(bounds: tuple[int, ...]):
    """Count, sum, least and greatest of the values from each bound up to the next."""
    def columns(rasters) -> list[pa.Array]:
        rows = []
        for raster in rasters:
            if raster is None:
                rows.append(None)
                continue
            values = np.sort(raster.astype(np.uint16), axis=None)
            at = np.r_[np.searchsorted(values, bounds), len(values)]
            sums = np.r_[0, np.cumsum(values, dtype=np.int64)]
            rows.append([{"count": int(e - s), "sum": int(sums[e] - sums[s]), "least": int(values[s]) if e > s else None,
                          "greatest": int(values[e - 1]) if e > s else None} for s, e in zip(at[:-1], at[1:])])
        return [pa.array(rows, pa.list_(pa.struct([("count", pa.int64()), ("sum", pa.int64()), ("least", pa.int32()),
                                                   ("greatest", pa.int32())])))]

    return columns


def _decode_batches(batches, raster_columns, schema: T.StructType):
    """Decode messages; ``raster_columns`` makes the columns after height and width, or ``tif`` stays if it is None."""
    def decoded(value):
        ids, tif, error = unpack_tile_message(value.as_py())
        return (ids, tif, *(_image(tif, error) if raster_columns else (None, None, None, error)))

    for batch in sized_slices(batches, "value", MESSAGE_BYTES):
        start = 0
        for rows in sized_lists(map(decoded, batch.column("value")), lambda row: _pixels(row[4])):
            ids, tifs, heights, widths, rasters, errors = zip(*rows, strict=True)
            if raster_columns:
                image = [pa.array(heights, pa.int32()), pa.array(widths, pa.int32()), *raster_columns(rasters)]
            else:
                image = [pa.array(tifs, pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(name).slice(start, len(rows)) for name in ("msg_offset", "received_at")]
                + [*_ids_arrays(ids), *image, pa.array(errors, pa.string())], names=schema.fieldNames())
            start += len(rows)


def _schema(*image: T.StructField) -> T.StructType:
    return T.StructType([T.StructField("msg_offset", T.LongType()), T.StructField("received_at", T.TimestampType()),
                         *ID_FIELDS, *image, ERROR_FIELD])


def _decoded(messages: DataFrame, raster_columns, *image: T.StructField) -> DataFrame:
    ship_package(messages.sparkSession)
    schema = _schema(*image)
    return spread(messages.select("msg_offset", "received_at", "value")).mapInArrow(
        lambda batches: _decode_batches(batches, raster_columns, schema), schema)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a batch input that has fewer partitions than the cluster has cores.

    A topic read from one partition or a file with one row group would otherwise
    decode in a single task. Inputs that already have enough splits, and
    streams, are returned unchanged, so large inputs pay no extra shuffle.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Unpack every message into its five fields, keeping ``tif`` undecoded.

    Input columns: ``msg_offset, received_at, value``. Every input row gives one
    output row; bad ones carry an ``error`` reason.
    """
    return _decoded(messages, None, T.StructField("tif", T.BinaryType()))


def decode_tiles(messages: DataFrame) -> DataFrame:
    """Unpack messages and decode their TIFFs in one pass (no ``tif`` column kept)."""
    return _decoded(messages, _pixel_columns, *RASTER_FIELDS)


def decode_packed_tiles(messages: DataFrame) -> DataFrame:
    """As :func:`decode_tiles`, with the pixels as little-endian 16-bit bytes in ``raster``."""
    return _decoded(messages, _packed_columns, *RASTER_FIELDS[:2], T.StructField("raster", T.BinaryType()))


def _unpacked_batches(batches):
    for batch in sized_slices(batches, "raster", 2 * VALUES):
        rasters = [None if raster is None else np.frombuffer(raster, "<u2") for raster in batch.column("raster").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pixel_list_array(rasters)],
                                         names=[*batch.schema.names[:-1], "pixels"])


def unpack_rasters(tiles: DataFrame) -> DataFrame:
    """Turn ``raster``, as :func:`decode_packed_tiles` makes it, into ``pixels``."""
    ship_package(tiles.sparkSession)
    kept = [field for field in tiles.schema.fields if field.name != "raster"]
    return tiles.select(*(field.name for field in kept), "raster").mapInArrow(
        _unpacked_batches, T.StructType([*kept, RASTER_FIELDS[-1]]))


def decode_value_ranges(messages: DataFrame, bounds: tuple[int, ...]) -> DataFrame:
    """As :func:`decode_tiles`, with ``ranges`` in place of the pixels.

    ``ranges`` has the count, sum, least and greatest of a tile's values from each of the ascending
    ``bounds`` up to the next. It answers any question about thresholds among the bounds, so no
    pixel has to leave the task that decodes it.
    """
    return _decoded(messages, _range_columns(bounds), *RASTER_FIELDS[:2], T.StructField("ranges", RANGES))


def _raster_batches(batches):
    ids = ["msg_offset", "received_at", "batch_id", "print_id", "tile_id", "layer"]
    for batch in sized_slices(batches, "tif", MESSAGE_BYTES):
        start = 0
        images = (_image(tif.as_py(), error.as_py())
                  for tif, error in zip(batch.column("tif"), batch.column("error"), strict=True))
        for rows in sized_lists(images, lambda row: _pixels(row[2])):
            heights, widths, rasters, errors = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(name).slice(start, len(rows)) for name in ids]
                + [pa.array(heights, pa.int32()), pa.array(widths, pa.int32()), pixel_list_array(rasters),
                   pa.array(errors, pa.string())], names=[*ids, "height", "width", "pixels", "error"])
            start += len(rows)


def decode_rasters(decoded: DataFrame) -> DataFrame:
    """Decode the ``tif`` column of :func:`decode_messages` output into height, width and pixels."""
    ship_package(decoded.sparkSession)
    src = decoded.select("msg_offset", "received_at", "batch_id", "print_id", "tile_id", "layer", "tif", "error")
    return src.mapInArrow(_raster_batches, _schema(*RASTER_FIELDS))


def split_errors(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded rows into (good rows without ``error``, rejected rows with a ``reason``)."""
    good = decoded.filter(F.col("error").isNull()).drop("error")
    rejected = (decoded.filter(F.col("error").isNotNull())
                .select("msg_offset", "received_at", "batch_id", "print_id", "tile_id", "layer",
                        F.col("error").alias("reason")))
    return good, rejected
