"""Result envelopes on the results topic: ``{q, bench_id, batch_id, result}`` as MessagePack.

Packing and unpacking both run in ``mapInArrow``; an envelope that is truncated
or does not have the expected shape gives no decoded row.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tilewatch.functions.msgpack import MsgpackError, packb, unpackb
from tilewatch.session import ship_package

ENVELOPE = T.StructType([
    T.StructField("q", T.IntegerType()),
    T.StructField("bench_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("print_id", T.StringType()),
    T.StructField("tile_id", T.IntegerType()),
    T.StructField("saturated", T.IntegerType()),
    T.StructField("centroids", T.ArrayType(T.StructType([
        T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType()),
        T.StructField("count", T.IntegerType())]))),
])


def _pack_batches(batches, query: int):
    for batch in batches:
        values = []
        for r in batch.to_pylist():
            result = {"print_id": r["print_id"], "tile_id": r["tile_id"], "saturated": r["saturated"],
                      "centroids": [{"x": float(c["x"]), "y": float(c["y"]), "count": int(c["count"])}
                                    for c in (r["centroids"] or [])]}
            values.append(packb({"q": query, "bench_id": r["bench_id"], "batch_id": r["seq_id"],
                                 "result": result}))
        yield pa.RecordBatch.from_arrays([batch.column("feed_id"), pa.array(values, pa.binary())],
                                         names=["feed_id", "value"])


def pack_envelopes(reports: DataFrame, query: int = 0) -> DataFrame:
    """``feed_id, value`` envelopes for parsed Q3 rows (``bench_id, seq_id, print_id, ...``)."""
    ship_package(reports.sparkSession)
    schema = T.StructType([T.StructField("feed_id", T.LongType()), T.StructField("value", T.BinaryType())])
    src = reports.select("feed_id", "bench_id", "seq_id", "print_id", "tile_id", "saturated", "centroids")
    return src.mapInArrow(lambda it: _pack_batches(it, query), schema)


def _is_int(v, bits: int = 32) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and -(1 << bits - 1) <= v < 1 << bits - 1


def unpack_envelope(value):
    """The envelope's fields as a dict, or None when it is malformed."""
    try:
        env = unpackb(value)
    except MsgpackError:
        return None
    if not isinstance(env, dict) or not isinstance(env.get("result"), dict):
        return None
    res = env["result"]
    if not (_is_int(env.get("q")) and isinstance(env.get("bench_id"), str) and _is_int(env.get("batch_id"), 64)
            and isinstance(res.get("print_id"), str) and _is_int(res.get("tile_id"))
            and _is_int(res.get("saturated")) and isinstance(res.get("centroids"), list)):
        return None
    cents = []
    for c in res["centroids"]:
        if not isinstance(c, dict):
            return None
        x, y, n = c.get("x"), c.get("y"), c.get("count")
        if not (isinstance(x, (int, float)) and isinstance(y, (int, float)) and _is_int(n)) \
                or isinstance(x, bool) or isinstance(y, bool):
            return None
        cents.append({"x": float(x), "y": float(y), "count": n})
    return {"q": env["q"], "bench_id": env["bench_id"], "batch_id": env["batch_id"], "print_id": res["print_id"],
            "tile_id": res["tile_id"], "saturated": res["saturated"], "centroids": cents}


def _decode_batches(batches):
    arrow_schema = pa.schema([
        ("q", pa.int32()), ("bench_id", pa.string()), ("batch_id", pa.int64()), ("print_id", pa.string()),
        ("tile_id", pa.int32()), ("saturated", pa.int32()),
        ("centroids", pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64()), ("count", pa.int32())])))])
    for batch in batches:
        rows = [unpack_envelope(v) for v in batch.column("value").to_pylist()]
        yield pa.RecordBatch.from_pylist([r for r in rows if r is not None], schema=arrow_schema)


def decode_envelopes(messages: DataFrame) -> DataFrame:
    """Decode a ``value`` column of envelopes; malformed ones give no row."""
    ship_package(messages.sparkSession)
    return messages.select("value").mapInArrow(_decode_batches, ENVELOPE)
