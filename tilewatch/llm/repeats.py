"""Repeated runs in a corpus, found by seeding on winnowed fingerprints and extending both ways.

A text is a sequence of units, words or lines. Of every ``length`` consecutive units, a run of
``seed`` units with the smallest hash is the anchor, so equal windows have equal anchors wherever
they stand. Anchors thin the corpus to about two rows for each ``length - seed`` units.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewatch.functions.batches import sized_slices
from tilewatch.llm.text import Spans, mixed
from tilewatch.session import materialize, ship_package

#: Reads a text column as unit hashes and the bounds of each text's units.
Reader = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_REGIONS = "seed bigint, region bigint, doc_id bigint, _text bigint, begin int, windows int"


def text_key() -> Column:
    """Tells apart the texts of rows that share a ``doc_id``."""
    return F.xxhash64("text").alias("_text")


def anchored_regions(units: np.ndarray, length: int, seed: int) -> tuple[np.ndarray, ...]:
    """Each anchor's hash, the hash of its region, and the region's first window and number of windows.

    A region is all the consecutive windows that share an anchor, extended both ways from it.
    """
    spans, n = Spans(units), len(units) - length + 1
    seeds = spans.hashes(np.arange(len(units) - seed + 1), seed)
    anchors = np.lib.stride_tricks.sliding_window_view(seeds, length - seed + 1).argmin(axis=1) + np.arange(n)
    begin = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    windows = np.diff(np.r_[begin, n])
    return seeds[anchors[begin]], spans.hashes(begin, windows + length - 1), begin, windows


def short_runs(units: np.ndarray, bounds: np.ndarray, weights: np.ndarray, length: int, enough: int) -> tuple[np.ndarray, ...]:
    """Runs of fewer than ``length`` units that weigh ``enough``: text, hash, begin in the text, and units.

    Runs whose every unit weighs enough alone are left out, as their units are runs themselves.
    """
    spans, text = Spans(units), np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    sums, heavy = np.r_[0, np.cumsum(weights)], np.r_[0, np.cumsum(weights >= enough)]
    found = [(text[:0], units[:0], text[:0], text[:0])]
    for n in range(1, min(length - 1, len(units)) + 1):
        wanted = (text[n - 1:] == text[: len(text) - n + 1]) & (sums[n:] - sums[:-n] >= enough)
        if n > 1:
            wanted &= heavy[n:] - heavy[:-n] < n
        at = np.flatnonzero(wanted)
        found.append((text[at], spans.hashes(at, n), at - bounds[text[at]], np.full(len(at), n)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def join_facts(rows: DataFrame, facts: DataFrame, key: str, how: str) -> DataFrame:
    """Written ``rows`` with the facts about their ``key``; ``times`` is how many of them share it.

    A key that more rows share than an average task reads would fill its task. There are fewer such keys
    than tasks, so their facts go to every task, and only the other rows are shuffled.
    """
    facts = materialize(facts, "facts")
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    common = [r[0] for r in facts.where(F.col("times") * tasks > rows.count()).select(key).collect()]
    if not common:
        return rows.join(facts, key, how)
    is_common = F.col(key).isin(common)
    return (rows.where(~is_common).join(facts, key, how)
            .unionByName(rows.where(is_common).join(F.broadcast(facts.where(is_common)), key, how)))


def repeated_windows(docs: DataFrame, read: Reader, length: int, seed: int, within: bool = False,
                     weigh: Callable[[pa.Array], np.ndarray] | None = None, enough: int = 0) -> DataFrame:
    """Runs of windows of ``length`` units that occur earlier: ``doc_id``, ``_text``, ``begin``, ``windows``.

    Earlier means in a text of smaller ``doc_id`` or, with ``within``, also further up in the same
    text, not overlapping. Rows without a ``doc_id`` take no part.

    With ``weigh``, which gives the weight of every unit, shorter runs count too if they weigh
    ``enough``. A run of n units has ``windows`` n + 1 - ``length`` then, which is zero or less.

    A region equal to that of an earlier text is repeated as a whole; this settles copies, however
    many. That leaves the first of each distinct region, and only where its anchor has other regions
    too are its single windows compared. All steps are joins and aggregates on hashes, which count a
    passage that very many texts share before they shuffle it.
    """
    ship_package(docs.sparkSession)
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text", text_key())

    def regions(batches):
        for batch in sized_slices(batches, "text"):
            units, bounds = read(batch.column("text"))
            found = [(i, *anchored_regions(units[a:b], length, seed))
                     for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if b - a >= length]
            if weigh:
                text, runs, at, n = short_runs(units, bounds, weigh(batch.column("text")), length, enough)
                found.append((text, mixed(runs), runs, at, n + 1 - length))
            if found:
                row = pa.array(np.concatenate([np.broadcast_to(f[0], len(f[1])) for f in found]))
                seeds, hashes, begin, windows = (np.concatenate([f[k] for f in found]) for k in range(1, 5))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seeds.view(np.int64)), pa.array(hashes.view(np.int64)),
                     batch.column("doc_id").take(row), batch.column("_text").take(row),
                     pa.array(begin.astype(np.int32)), pa.array(windows.astype(np.int32))],
                    ["seed", "region", "doc_id", "_text", "begin", "windows"])

    def windows(batches):
        for batch in sized_slices(batches, "text"):
            units, bounds = read(batch.column("text"))
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                begin = np.concatenate([np.arange(r["begin"], r["begin"] + r["windows"])
                                        for r in batch.column("regions")[i].as_py()])
                hashes = Spans(units[a:b]).hashes(begin, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.repeat(batch.column("doc_id")[i], len(begin)),
                     pa.repeat(batch.column("_text")[i], len(begin)), pa.array(begin.astype(np.int32))],
                    ["window", "doc_id", "_text", "begin"])

    place = ["doc_id", "_text", "begin"] if within else ["doc_id"]

    def is_later() -> Column:
        later = F.col("doc_id") > F.col("first.doc_id")
        if within:
            later |= ((F.col("doc_id") == F.col("first.doc_id")) & (F.col("_text") == F.col("first._text"))
                      & (F.col("begin") >= F.col("first.begin") + F.least(F.lit(length), F.col("windows") + length - 1)))
        return later

    def with_first(found: DataFrame, key: str) -> DataFrame:
        """Rows whose ``key`` occurs more than once, with the place where it comes first."""
        first = F.min(F.struct(*place)) if within else F.struct(F.min("doc_id").alias("doc_id"))
        firsts = found.groupBy(key).agg(first.alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
        return join_facts(found, firsts, key, "left").drop("times")

    found = materialize(rows.mapInArrow(regions, _REGIONS), "regions")
    seeds = found.groupBy("seed").agg(F.count(F.lit(1)).alias("times"), (F.min("region") < F.max("region")).alias("mixed"))
    shared = materialize(join_facts(found, seeds.where("times > 1"), "seed", "inner").drop("seed", "times"), "shared-regions")
    placed = with_first(shared, "region")
    later = F.coalesce(is_later(), F.lit(False))
    whole = placed.where(later).select("doc_id", "_text", "begin", "windows")
    open_regions = (placed.where(F.col("mixed") & ~later)
                    .groupBy("doc_id", "_text").agg(F.collect_set(F.struct("begin", "windows")).alias("regions")))
    single = materialize(rows.join(open_regions, ["doc_id", "_text"]).select("doc_id", "_text", "text", "regions")
                         .mapInArrow(windows, "window bigint, doc_id bigint, _text bigint, begin int"), "windows")
    partial = (with_first(single, "window").withColumn("windows", F.lit(1)).where(later)
               .select("doc_id", "_text", "begin", "windows"))
    return whole.unionByName(partial)


def with_repeats(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """``docs`` with ``begins`` and ``windows``, the places of each text's repeats or null."""
    by_text = repeats.groupBy("doc_id", "_text").agg(F.collect_set(F.struct("begin", "windows")).alias("found"))
    return docs.join(by_text.select("doc_id", "_text", F.col("found.begin").alias("begins"),
                                    F.col("found.windows").alias("windows")), ["doc_id", "_text"], "left")


def covered(begins: np.ndarray, windows: np.ndarray, n: int, length: int) -> np.ndarray:
    """Which of a text's ``n`` units lie in a repeated window."""
    steps = np.bincount(begins, minlength=n + 1) - np.bincount(begins + windows + length - 1, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0
