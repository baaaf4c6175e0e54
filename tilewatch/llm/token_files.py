"""Token-id files: frequency-ranked ids in a byte-aligned variable-length code.

A written folder holds two tables. ``ranks`` has each token id by descending corpus frequency.
``blocks`` has the corpus in ascending ``doc_id`` order, about a million ids a row: the ids' ranks
as one to four data bytes each, and apart from them the control bytes, which hold the byte count of
four ids each. The most frequent 256 ids take a single data byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilewatch.functions.batches import sized_slices
from tilewatch.llm.tokens import encoder
from tilewatch.session import materialize, ship_package

BLOCK_IDS = 1 << 20
PLACE = "part bigint, start bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>"
BLOCKS = f"{PLACE}, control binary, data binary"
#: Byte counts of the four ids that a control byte describes.
BYTE_COUNTS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    counts = 1 + (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    codes = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    codes[: len(numbers)] = counts - 1
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    data = numbers.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < counts[:, None]]
    return control.astype(np.uint8).tobytes(), data.tobytes()


def unpack_numbers(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that :func:`pack_numbers` packed."""
    counts = BYTE_COUNTS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    numbers = np.zeros((n, 4), np.uint8)
    numbers[np.arange(4) < counts[:, None]] = np.frombuffer(data, np.uint8)
    return numbers.view("<u4").reshape(-1)


def _rows(batches):
    """The rows of record batches as dicts, one at a time, since a block's row is large."""
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def token_ranks(counted: DataFrame, size: int) -> np.ndarray:
    """The ids below ``size`` by descending frequency, ties by id, from rows of ``counts`` for all ids."""

    def add(batches):
        total = np.zeros(size, np.int64)
        for row in _rows(batches):
            total += np.frombuffer(row["counts"], np.int64)
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    counts = counted.select("counts").mapInArrow(add, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    found = counts.toPandas()  # at most one row for each id of the vocabulary
    totals = np.zeros(size, np.int64)
    totals[found["id"]] = found["n"]
    return np.argsort(-totals, kind="stable").astype(np.uint32)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the token ids of ``text``, each document ended by ``end_id``, in ascending ``doc_id`` order.

    A null or empty text is ``end_id`` alone. Null ids come first, rows with equal ids follow each
    other; no rows in give no blocks. A document lies whole in one block.

    Texts are tokenized once, into blocks of plain ids, and each task counts its ids on the way. The
    blocks are then written again as ranks.
    """
    spark = docs.sparkSession
    ship_package(spark)

    place = [("part", pa.int64()), ("start", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
             ("lengths", pa.list_(pa.int64()))]
    plain_schema = pa.schema([*place, ("ids", pa.binary()), ("counts", pa.binary())])
    schema = pa.schema([*place, ("control", pa.binary()), ("data", pa.binary())])
    size = max(encoder(tokenizer).size(), end_id + 1)
    width = np.uint16 if size <= 1 << 16 else np.uint32

    def encode(batches):
        part, start = TaskContext.get().partitionId(), 0
        names, ids, lengths, held = [], [], [], 0
        counts = np.zeros(size, np.int64)

        def block():
            numbers = np.concatenate(ids)
            counts[:] += np.bincount(numbers, minlength=size)
            return pa.RecordBatch.from_pylist(
                [{"part": part, "start": start, "n_ids": held, "doc_ids": pa.chunked_array(names).to_pylist(),
                  "lengths": np.concatenate(lengths).tolist(), "ids": numbers.astype(width).tobytes()}], schema=plain_schema)

        for batch in sized_slices(batches, "text", 2 << 20):
            found, bounds = encoder(tokenizer).encode(batch.column("text"))
            names.append(batch.column("doc_id"))
            ids.append(np.insert(found, bounds[1:], end_id))
            lengths.append(np.diff(bounds) + 1)
            held += len(ids[-1])
            if held >= BLOCK_IDS:
                yield block()
                names, ids, lengths, start, held = [], [], [], start + held, 0
        if held:
            yield block()
        yield pa.RecordBatch.from_pylist([{"counts": counts.tobytes()}], schema=plain_schema)

    # the text's hash and the row's number split an id that very many rows share
    keys = ["doc_id", "_text", "_row"]
    plain = materialize(
        docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("_text"),
                    F.monotonically_increasing_id().alias("_row"))
        .repartitionByRange(*keys).sortWithinPartitions(*keys).select("doc_id", "text")
        .mapInArrow(encode, f"{PLACE}, ids binary, counts binary"), "token-ids")

    ranked = token_ranks(plain.where("counts is not null"), size)
    spark.createDataFrame(pa.table({"rank": np.arange(len(ranked)), "id": ranked.astype(np.int64)})).write.parquet(
        f"{path}/ranks")
    rank_of = np.empty(len(ranked), np.uint32)
    rank_of[ranked] = np.arange(len(ranked), dtype=np.uint32)

    def rank(batches):
        for row in _rows(batches):
            row["control"], row["data"] = pack_numbers(rank_of[np.frombuffer(row.pop("ids"), width)])
            yield pa.RecordBatch.from_pylist([row], schema=schema)

    plain.where("counts is null").drop("counts").mapInArrow(rank, BLOCKS).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a written folder: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit, with the end id)."""
    ship_package(spark)
    ranks = spark.read.parquet(f"{path}/ranks").orderBy("rank").toPandas()  # one row for each id of the vocabulary
    id_of = ranks["id"].to_numpy(np.uint32)

    def decode(batches):
        for row in _rows(batches):
            ids = id_of[unpack_numbers(row["control"], row["data"], row["n_ids"])]
            lengths = np.array(row["lengths"], np.int64)
            bounds = np.r_[0, np.cumsum(lengths)]
            places = pa.py_buffer((bounds * 4).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["first"] + row["start"] + bounds[:-1]),
                 pa.array(lengths),
                 pa.Array.from_buffers(pa.binary(), len(lengths), [None, places, pa.py_buffer(ids.view(np.uint8))])],
                ["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.parquet(f"{path}/blocks")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    # one small row for each written file
    return (blocks.join(F.broadcast(firsts), "part")
            .mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"))
