"""Exact Jaccard join of documents on word shingles, by parity sketches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewatch.functions.batches import sized_slices
from tilewatch.llm.members import Members
from tilewatch.llm.text import LOWER_CASE, mixed, shingles, word_hashes
from tilewatch.operators.components import connected_components
from tilewatch.session import materialize, ship_package

SKETCH_BITS = 1024
#: Rows of one block of a large bucket, and of one task that compares buckets.
BLOCK_ROWS, TASK_ROWS = 1024, 50_000


class SizeBands:
    """Which keys sets of a size need so that no pair of at least ``percent`` similarity is missed.

    Two such sets, the smaller of n elements, differ in at most d = n * (100 - percent) / percent
    elements. Split both by hash into the same parts: at most d parts differ. So the first equal part,
    in any order that depends on the parts alone, is among the first d + 1 of both sets. Fuller parts
    come first, since few other sets have them. Bands of sizes share a number of parts; a set has keys
    in each band where a smaller partner may be. Below 80 percent, parts would hold too few elements.
    """

    def __init__(self, percent: int):
        if not 80 <= percent <= 100:
            raise ValueError("similarity must be 80 to 100 percent")
        self.percent, self.starts = percent, 1 << np.arange(41)

    def bands(self, n: int) -> range:
        low, high = np.searchsorted(self.starts, [-(-n * self.percent // 100), n], "right") - 1
        return range(low, high + 1)

    def differing(self, n: int) -> int:
        return n * (100 - self.percent) // self.percent

    def keys(self, elements: np.ndarray) -> np.ndarray:
        """The parities of the first parts in each band; none where only equal sets can be similar."""
        found = [np.empty(0, np.uint64)]
        for band in self.bands(len(elements)) if len(elements) else ():
            largest = int(self.starts[band + 1]) - 1
            first = self.differing(min(len(elements), largest)) + 1
            if first == 1:
                continue
            parts = self.differing(largest) * 4 // 3 + 1
            words, counts = _first_parts(elements, parts, first, band)
            weak = counts < 2
            found.append(words[~weak])
            if weak.any():  # too common alone: join them with each first part of another split
                others, _ = _first_parts(mixed(elements), parts, first, band)
                found.append(mixed(words[weak][:, None] + mixed(others)).ravel())
        return np.concatenate(found)


def _first_parts(elements: np.ndarray, parts: int, first: int, band: int) -> tuple[np.ndarray, np.ndarray]:
    """Names and element counts of the ``first`` fullest parts, ties by name."""
    words, counts = _parities(elements, parts)
    words = mixed(mixed(words + np.uint64(band)) + np.arange(parts, dtype=np.uint64))
    order = np.lexsort((words, -counts))[:first]
    return words[order], counts[order]


def _parities(elements: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    part = ((elements >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    words = np.zeros(parts, np.uint64)
    np.bitwise_xor.at(words, part, elements)
    return words, np.bincount(part, minlength=parts)


def parity_sketch(elements: np.ndarray) -> np.ndarray:
    """A bit for each hash value modulo SKETCH_BITS, flipped by each element that has it.

    The bits in which two sketches differ are at most the elements in which the sets differ.
    """
    return np.packbits(np.bincount((elements & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1)


def close_pairs(sketches: np.ndarray, sizes: np.ndarray, apart: np.ndarray, percent: int) -> np.ndarray:
    """The matrix of pairs whose sizes and sketches allow the similarity, where ``apart``."""
    close = np.zeros((len(sizes), len(sizes)), bool)
    words = sketches.view(np.uint64)
    for at in range(0, len(sizes), 64):
        some = slice(at, at + 64)
        differ = np.bitwise_count(words[some, None] ^ words).sum(axis=2, dtype=np.int64)
        small, large = np.minimum(sizes[some, None], sizes), np.maximum(sizes[some, None], sizes)
        close[some] = apart[some] & (differ * percent <= small * (100 - percent)) & (100 * small >= percent * large)
    return close


def spanning_links(close: np.ndarray) -> np.ndarray:
    """As few links as connect what ``close`` connects, from well-linked rows to the others."""
    links, seen = [], np.zeros(len(close), bool)
    for root in np.argsort(-close.sum(axis=1), kind="stable"):
        if seen[root]:
            continue
        seen[root], queue = True, [root]
        for row in queue:
            new = np.flatnonzero(close[row] & ~seen)
            seen[new] = True
            links += [(row, x) for x in new]
            queue += list(new)
    return np.array(links, np.int64).reshape(-1, 2)


def near_duplicate_groups(docs: DataFrame, percent: int = 90, size: int = 3) -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of at least ``percent``.

    A document is the set of its ``size``-word shingles in lower case; a shorter one is a single
    shingle. Returns for each row ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` that links reach. Texts that are null or have no words link with nothing. Rows
    without a ``doc_id`` get the component of equal texts; a text that only such rows have links no
    others. Between rows with a ``doc_id`` no pair is missed, however large its group.

    Equal sets are one class from the start. Classes that share a key are candidates. In buckets of
    more than two, sketches are compared in blocks; first only links that would span each bucket are
    verified, then all close pairs that this left in different groups. So a large group of near
    copies needs about one verified link for each member.
    """
    ship_package(docs.sparkSession)
    bands = SizeBands(percent)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")

    def sketch(batches):
        for batch in sized_slices(batches, "text"):
            words, bounds = word_hashes(batch.column("text"), LOWER_CASE)
            sets = [shingles(words[a:b], size) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            keys = [bands.keys(s) for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(map(_class_of, sets), pa.int64()),
                pa.ListArray.from_arrays(np.r_[0, np.cumsum([len(k) for k in keys])].astype(np.int32),
                                         np.concatenate(keys).view(np.int64)),
                pa.array([parity_sketch(s).tobytes() for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "class", "keys", "sketch"])

    rows = materialize(texts.mapInArrow(
        sketch, "doc_id bigint, n_shingles bigint, class bigint, keys array<bigint>, sketch binary"), "sketches")
    keyed = rows.select("class", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("class").alias("a"), F.max("class").alias("b")).where("a < b")
    members = materialize(keyed.join(shared.select("key"), "key").distinct(), "members")
    # most similar classes share many keys: buckets of equal content count once
    buckets = materialize(
        members.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("class").alias("a"), F.max("class").alias("b"),
                                   F.bit_xor(F.xxhash64("class")).alias("content"))
        .groupBy("content", "n", "a", "b").agg(F.min("key").alias("key")), "buckets")
    classes = rows.where("n_shingles > 0").groupBy("class").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    known = materialize(members.select("class").distinct().join(classes, "class"), "candidates")
    sets = _sets(texts, known, size)

    def verified(pairs: DataFrame) -> DataFrame:
        both = F.size(F.array_intersect("x", "y"))
        return materialize(
            pairs.distinct().join(sets.select(F.col("class").alias("a"), F.col("elements").alias("x")), "a")
            .join(sets.select(F.col("class").alias("b"), F.col("elements").alias("y")), "b")
            .where(100 * both >= percent * (F.size("x") + F.size("y") - both)).select("a", "b"), "links")

    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    large = (members.join(buckets.where("n > 2").select("key", blocks.alias("blocks")), "key")
             .withColumn("block", F.pmod(F.xxhash64("class"), "blocks").cast("int")).withColumn("other", other)
             .select(F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("tile"),
                     "class", "block", (F.col("block") == F.col("other")).alias("own"))
             .join(known.drop("doc_id"), "class"))
    large = materialize(large, "large-buckets")
    tasks = large.count() // TASK_ROWS + 1

    def compared(labelled: DataFrame, spanning: bool) -> DataFrame:
        def compare(table: pa.Table) -> pa.Table:
            table = table.sort_by("tile")
            columns = {c: table[c].to_numpy() for c in ("tile", "class", "block", "n_shingles", "label")}
            sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH_BITS // 8)
            cuts = np.flatnonzero(np.r_[True, columns["tile"][1:] != columns["tile"][:-1], True])
            links = [np.empty((0, 2), np.int64)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                label, block = columns["label"][a:b], columns["block"][a:b]
                apart = label[:, None] != label
                if len(np.unique(block)) > 1:  # each block has a tile of its own
                    apart &= block[:, None] != block
                if apart.any():
                    close = close_pairs(sketches[a:b], columns["n_shingles"][a:b], apart, percent)
                    links.append(columns["class"][a:b][spanning_links(close) if spanning else np.argwhere(np.triu(close))])
            found = np.sort(np.concatenate(links), axis=1)
            return pa.table({"a": found[:, 0], "b": found[:, 1]})

        return (labelled.groupBy(F.pmod(F.xxhash64("tile"), F.lit(tasks)))
                .applyInArrow(compare, "a bigint, b bigint"))

    links = verified(buckets.where("n = 2").select("a", "b")
                     .union(compared(large.withColumn("label", F.col("class")), spanning=True)))
    groups = connected_components(links)
    label = F.coalesce("component", "class").alias("label")
    labelled = large.join(groups.withColumnRenamed("node", "class"), "class", "left").select(*large.columns, label)
    groups = connected_components(links.union(verified(compared(labelled, spanning=False))))

    named = materialize(classes.select("class", "doc_id").join(groups.withColumnRenamed("node", "class"), "class", "left")
                        .select("class", "doc_id", label), "classes")
    first = named.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return (rows.select("doc_id", "n_shingles", "class").join(named.join(first, "label").select("class", "component_id"),
                                                              "class", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _class_of(elements: np.ndarray) -> int | None:
    """One hash for a whole set; none for the empty set."""
    return int(mixed(elements.sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0]) if len(elements) else None


def _sets(texts: DataFrame, known: DataFrame, size: int) -> DataFrame:
    """``class`` and its ``elements``, read from the first document of each known class."""
    wanted = Members(known.select(F.xxhash64("doc_id")))

    def read(batches):
        for batch in sized_slices(batches, "text"):
            batch = batch.filter(pa.array(wanted.may_have(batch.column("name").to_numpy().view(np.uint64))))
            if batch.num_rows:
                words, bounds = word_hashes(batch.column("text"), LOWER_CASE)
                sets = [shingles(words[a:b], size) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(map(_class_of, sets), pa.int64()),
                     pa.ListArray.from_arrays(np.r_[0, np.cumsum([len(s) for s in sets])].astype(np.int32),
                                              np.concatenate(sets).view(np.int64))], ["doc_id", "class", "elements"])

    found = texts.withColumn("name", F.xxhash64("doc_id")).mapInArrow(
        read, "doc_id bigint, class bigint, elements array<bigint>")
    return materialize(found.join(known.select("class", "doc_id").where("doc_id is not null"), ["class", "doc_id"])
                       .dropDuplicates(["class", "doc_id"]).select("class", "elements"), "sets")
