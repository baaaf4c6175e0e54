"""Search for benchmark items inside long documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewatch.functions.batches import sized_slices
from tilewatch.llm.members import Members
from tilewatch.llm.text import LETTERS, Spans, mixed, word_hashes
from tilewatch.session import materialize, ship_package

#: Bins of a signature. Far more bins than shingles make nearly every shingle of an item a minimum.
BINS = 1024


def signature(shingles: np.ndarray) -> np.ndarray:
    """One-permutation MinHash: the smallest shingle hash in each bin that has any."""
    order = np.sort(shingles)
    return order[np.unique(order % np.uint64(BINS), return_index=True)[1]]


def size_class(n: int) -> int:
    """Sets of 2**c to 2**(c + 1) - 1 shingles are of class c."""
    return n.bit_length() - 1


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 5, share: float = 0.8) -> DataFrame:
    """Documents that contain a benchmark item: ``doc_id``, ``item_id``, ``containment``.

    An item is found if a stretch of the document, up to four times the item's length, has at least
    ``share`` of the item's ``size``-word shingles. Case and punctuation don't count. Items are
    partitioned by size. For each size in use, overlapping document blocks that fit such items get a
    MinHash signature; a block that shares a minimum with an item is verified on all shingles.

    Documents and items with a null id, a null text or fewer than ``size`` words match nothing. A
    pair is returned once, with its best containment, however often its rows or passages repeat.
    """
    ship_package(docs.sparkSession)

    def sets(batches):
        for batch in sized_slices(batches, "text"):
            words, bounds = word_hashes(batch.column("text"), LETTERS)
            rows = []
            for item, a, b in zip(batch.column("item_id").to_pylist(), bounds[:-1], bounds[1:], strict=True):
                if b - a >= size:
                    found = np.unique(Spans(words[a:b]).hashes(np.arange(b - a - size + 1), size))
                    kind = size_class(len(found))
                    rows.append({"item_id": item, "kind": kind, "item": found.view(np.int64).tolist(),
                                 "keys": mixed(signature(found) + np.uint64(kind)).view(np.int64).tolist()})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("item_id", pa.int64()), ("kind", pa.int32()), ("item", pa.list_(pa.int64())),
                ("keys", pa.list_(pa.int64()))]))

    items = materialize(benchmark.where("item_id is not null").selectExpr("cast(item_id as bigint) item_id", "text")
                        .mapInArrow(sets, "item_id bigint, kind int, item array<bigint>, keys array<bigint>"), "items")
    keys = items.select("item_id", F.explode("keys").alias("key"))
    wanted = Members(keys.select("key"))
    kinds = [r["kind"] for r in items.select("kind").distinct().collect()]  # at most one row for each power of two

    def blocks(batches):
        for batch in sized_slices(batches, "text"):
            words, bounds = word_hashes(batch.column("text"), LETTERS)
            found = Spans(words).hashes(np.arange(max(0, len(words) - size + 1)), size)
            rows = []
            for kind in kinds:
                step = 2 << kind
                hits = np.flatnonzero(wanted.may_have(mixed(found + np.uint64(kind))))
                docs = np.searchsorted(bounds, hits, "right") - 1
                last = bounds[docs + 1] - size  # of the document's own shingles
                hits, docs = hits[hits <= last], docs[hits <= last]
                place = (hits - bounds[docs]) // step
                for doc, at in sorted({(d, p - back) for d, p in zip(docs.tolist(), place.tolist(), strict=True)
                                       for back in (0, 1) if p >= back}):
                    begin = bounds[doc] + at * step
                    block = np.unique(found[begin: min(begin + 2 * step, bounds[doc + 1] - size + 1)])
                    shared = mixed(signature(block) + np.uint64(kind))
                    shared = shared[wanted.may_have(shared)]
                    if len(shared):
                        rows.append({"doc_id": batch.column("doc_id")[doc].as_py(), "keys": shared.view(np.int64).tolist(),
                                     "block": block.view(np.int64).tolist()})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("doc_id", pa.int64()), ("keys", pa.list_(pa.int64())), ("block", pa.list_(pa.int64()))]))

    found = (docs.where("doc_id is not null").selectExpr("cast(doc_id as bigint) doc_id", "text")
             .mapInArrow(blocks, "doc_id bigint, keys array<bigint>, block array<bigint>"))
    found = materialize(found.withColumn("block_id", F.xxhash64("doc_id", "block")), "blocks")
    pairs = (found.select("block_id", F.explode("keys").alias("key")).join(keys, "key")
             .select("block_id", "item_id").distinct())
    shared = F.size(F.array_intersect("block", "item")) / F.size("item")
    return (pairs.join(found.select("block_id", "doc_id", "block"), "block_id")
            .join(items.select("item_id", "item"), "item_id")
            .select("doc_id", "item_id", shared.alias("containment")).where(F.col("containment") >= share)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))
