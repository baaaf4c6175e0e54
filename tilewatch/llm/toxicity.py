"""Toxicity scores from two Kneser-Ney models, one of toxic and one of ordinary documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewatch.functions.batches import sized_slices
from tilewatch.llm.text import LETTERS, Spans, mixed, word_hashes
from tilewatch.session import materialize, ship_package

DISCOUNT = 0.75
#: Log-ratios up to this come from other differences between the samples, such as their topics.
CHANCE = 1.0
#: Rows of up to three numbers that every task may hold; they take about 150 MB at most.
SMALL = 1 << 21
#: Stand before the first word of a text.
START = np.array([0x5851F42D4C957F2D, 0x14057B7EF767814F], np.uint64)


@dataclass
class Expressions:
    """The words of many texts and the pairs they end, as hashes, and the hash of what is before each pair.

    A word's hash has 32 bits and is the upper half of its pairs' hashes, signed as Spark shifts them.
    """

    row: np.ndarray
    word: np.ndarray
    pair: np.ndarray
    before_pair: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Expressions":
        words, bounds = word_hashes(texts, LETTERS)
        row = np.repeat(np.arange(len(texts)), np.diff(bounds))
        words = np.insert(words, np.repeat(bounds[:-1], 2), np.tile(START, len(texts)))
        at = np.arange(len(row)) + 2 * row + 2
        word, half = words[at] >> np.uint64(32), np.uint64(32)
        return cls(row, word.astype(np.uint32).view(np.int32).astype(np.int64).view(np.uint64),
                   word << half | Spans(words).hashes(at - 1, 2) >> half, words[at - 2])


@dataclass
class ToxicityModel:
    """Sorted hashes of words and of pairs, with log-likelihood ratios of toxic against ordinary texts."""

    words: tuple[np.ndarray, np.ndarray]
    pairs: tuple[np.ndarray, np.ndarray]
    slope: float = 1.0
    offset: float = 0.0

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """The difference of each text's two log-likelihoods, over the square root of its length.

        Chance adds to the difference as the root of the length, so one threshold fits all lengths.
        """
        found = Expressions.of(texts)
        pair, word = _lookup(*self.pairs, found.pair), _lookup(*self.words, found.word)
        ratios = np.nan_to_num(np.where(np.isnan(pair), word, pair))
        sums = np.bincount(found.row, weights=ratios, minlength=len(texts))
        return sums / np.sqrt(np.bincount(found.row, minlength=len(texts)) + 10)

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.evidence(texts) + self.offset, -30, 30)))


def _lookup(keys: np.ndarray, values: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """The value of each asked key in sorted ``keys``, or nan."""
    if not len(keys):
        return np.full(len(asked), np.nan)
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return np.where(keys[at] == asked, values[at], np.nan)


def _to_all_if_small(table: DataFrame) -> DataFrame:
    """Mark a written table for broadcast if it has at most :data:`SMALL` rows; a larger one is shuffled."""
    return F.broadcast(table) if table.count() <= SMALL else table


def fit_toxicity(docs: DataFrame, labels: DataFrame, learnable: Column, sample: int = 10_000) -> ToxicityModel:
    """Learn from ``text`` and the ``toxic`` label of all documents that ``learnable`` admits.

    As in every lower order of a Kneser-Ney model, an expression counts once for each distinct word
    before it, so copies of a text add nothing. What the discount takes from the counts of a pair is
    dealt to the classes as its last word is, and that of a word as all words are. An expression tells
    more than what it backs off to as far as that exceeds the standard error of its own counts,
    so a rare one needs a clearer difference, however large the table is.

    A fifth of the documents, at most ``sample`` of each class and as many of one as of the other, only
    sets the scale of the scores. Conflicting labels of a document count as toxic.
    """
    ship_package(docs.sparkSession)
    draw = F.xxhash64("doc_id", F.lit("sample"))
    marked = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & learnable)
              .groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic")))
    fifth = marked.where(F.pmod(draw, F.lit(5)) == 0)
    counts = {r["toxic"]: r["n"] for r in fifth.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    each = min(sample, counts.get(0, 0), counts.get(1, 0))
    drawn = [fifth.where(F.col("toxic") == c).orderBy(draw, "doc_id").limit(each) for c in (0, 1)]
    # at most twice ``sample`` small rows
    drawn = F.broadcast(drawn[0].union(drawn[1]))
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")

    def read(batches):
        for batch in sized_slices(batches, "text"):
            found = Expressions.of(batch.column("text"))
            toxic = batch.column("toxic").to_numpy()[found.row].astype(np.uint64)
            # the class is the lowest bit; 31 bits tell apart the words before one pair
            before = (mixed(found.before_pair) >> np.uint64(33) << np.uint64(1) | toxic).astype(np.uint32)
            first = np.unique(mixed(found.pair + mixed(before.astype(np.uint64))), return_index=True)[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.pair[first].view(np.int64)), pa.array(before[first].view(np.int32))], ["key", "before"])

    # written first, so that its size is known and the texts are moved only if they must be
    taught = materialize(marked.join(drawn.select("doc_id"), "doc_id", "left_anti"), "taught")
    seen = texts.join(_to_all_if_small(taught), "doc_id").select("text", "toxic").mapInArrow(read, "key bigint, before int")
    toxic = F.col("before").bitwiseAND(1)
    # dealt by pair, so that the distinct rows need no second shuffle to be counted
    pairs = materialize(seen.repartition("key").distinct().groupBy("key").agg(
        F.sum(toxic).alias("t"), F.sum(1 - toxic).alias("o")), "pairs").withColumn("word", F.shiftright("key", 32))
    words = materialize(pairs.groupBy("word").agg(*[F.sum((F.col(x) > 0).cast("int")).alias(x) for x in "to"]), "words")
    sums = [(order, *rows.agg(F.coalesce(F.sum("t"), F.lit(0)), F.coalesce(F.sum("o"), F.lit(0))).first())
            for order, rows in ((1, words), (2, pairs))]
    # the log-odds of a toxic context, for words and for pairs
    odds = {order: float(np.log(max(t, 1) / max(o, 1))) for order, t, o in sums}

    def ratio(order: int, backoff: Column) -> Column:
        prior = 1 / (1 + F.exp(-(backoff + odds[order])))
        dealt = DISCOUNT * ((F.col("t") > 0).cast("int") + (F.col("o") > 0).cast("int"))
        toxic, ordinary = (F.greatest(F.col(x) - DISCOUNT, F.lit(0.0)) + dealt * share for x, share in (("t", prior), ("o", 1 - prior)))
        own = F.log(toxic / ordinary) - odds[order] - backoff
        return backoff + beyond(own, F.sqrt(1 / toxic + 1 / ordinary))

    def beyond(value: Column, least: Column) -> Column:
        return F.signum(value) * F.greatest(F.abs(value) - least, F.lit(0.0))

    def evidence(ratio: str) -> Column:
        return beyond(F.col(ratio), F.lit(CHANCE))

    words = _to_all_if_small(words).select("word", ratio(1, F.lit(0.0)).alias("word_ratio"))
    pairs = pairs.join(words, "word").withColumn("ratio", ratio(2, F.col("word_ratio")))

    def table(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        found = rows.toPandas()
        keys = found["key"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        return keys[order], found["value"].to_numpy(float)[order]

    # a pair that tells what its last word tells is found by that word
    model = ToxicityModel(
        table(words.select(F.col("word").alias("key"), evidence("word_ratio").alias("value")).where("value != 0")),
        table(pairs.select("key", evidence("ratio").alias("value"), evidence("word_ratio").alias("else"))
              .where("value != else").select("key", "value")))

    def weigh(batches):
        for batch in sized_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(model.evidence(batch.column("text"))), batch.column("toxic")],
                                             ["x", "toxic"])

    tried = texts.join(drawn, "doc_id").select("text", "toxic").mapInArrow(weigh, "x double, toxic int").toPandas()
    model.slope, model.offset = _logistic(tried["x"].to_numpy(float), tried["toxic"].to_numpy(float))
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, drawn to a plain one where there are few points."""
    prior, pull = np.array([12.0, -2.0]), np.array([0.05, 0.5])
    weights, points = prior.copy(), np.stack([x, np.ones_like(x)], axis=1)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(points @ weights, -30, 30)))
        slope = points.T @ (y - p) - pull * (weights - prior)
        curve = (points * (p * (1 - p))[:, None]).T @ points + np.diag(pull)
        weights = weights + np.clip(np.linalg.solve(curve, slope), -1, 1)
    return float(weights[0]), float(weights[1])


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1, higher for texts like the toxic ones; only ``text`` is read.

    A null or empty text has the score of no evidence.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([model.score(pa.array(texts[at: at + 1000], pa.string(), from_pandas=True))
                                         for at in range(0, len(texts), 1000)]))

    return docs.withColumn("score", score("text"))
