"""Language identification: the family first, then linear machines between its languages."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewatch.functions.batches import sized_slices
from tilewatch.llm.text import BLOCK
from tilewatch.session import ship_package

UNKNOWN = "und"
FEATURES = 2048

#: Languages by family, as ISO 639-1 codes. A code that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
}

_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_SYMBOL = np.where(_LETTER, np.arange(256), 32).astype(np.uint32)


def family_of(language: str) -> str:
    return next((family for family, codes in FAMILIES.items() if language in codes), language)


def trigram_shares(texts: pa.Array) -> np.ndarray:
    """For each text, how its hashed byte trigrams of lower-case letters spread over the classes; texts must be few."""
    blank, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    padded = pc.binary_join_element_wise(none, pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")), none, blank)
    _, offsets, data = padded.buffers()
    offsets = np.frombuffer(offsets, np.int64)[: len(texts) + 1]
    data, counts = np.frombuffer(data, np.uint8)[: offsets[-1]], np.zeros(len(texts) * FEATURES, np.int64)
    for start in range(1, len(data) - 1, BLOCK):  # every text begins and ends in a blank
        s = _SYMBOL[data[start - 1: start + BLOCK + 1]]
        inner = np.flatnonzero(s[1:-1] != 32) + 1  # centred on a letter
        grams = (s[inner - 1] << 16 | s[inner] << 8 | s[inner + 1]) * np.uint32(2654435761) >> np.uint32(21)
        row = np.searchsorted(offsets, inner + (start - 1), "right") - 1
        counts += np.bincount(row * FEATURES + grams, minlength=len(counts))
    counts = counts.reshape(len(texts), FEATURES)
    return counts / np.maximum(counts.sum(axis=1), 1)[:, None]


def few_texts(batches, size: int = 1 << 20, rows: int = 256):
    """Slices of record batches with about ``size`` bytes of text and at most so many ``rows``."""
    for batch in sized_slices(batches, "text", size):
        yield from (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


@dataclass
class LanguageModel:
    """Weights per trigram: one column for each family, then one for each pair of related languages."""

    families: list[str]
    languages: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    offsets: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        margins = np.clip(trigram_shares(texts) @ self.weights + self.offsets, -15, 15)
        scale = np.exp(2 * margins[:, : len(self.families)])
        chances = scale / np.maximum(scale.sum(axis=1), 1e-300)[:, None]
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for i in np.flatnonzero(letters) if self.families else ():
            family = int(chances[i].argmax())
            votes = dict.fromkeys(self.languages[self.families[family]], 0.0)
            for (a, b), margin in zip(self.pairs, margins[i, len(self.families):], strict=True):
                if a in votes:
                    for_b = 1 / (1 + np.exp(-2 * margin))
                    votes[a], votes[b] = votes[a] + 1 - for_b, votes[b] + for_b
            names[i] = max(votes, key=votes.get)
            scores[i] = chances[i, family] * (votes[names[i]] / (len(votes) - 1) if len(votes) > 1 else 1)
        return names, np.clip(scores, 0, 1)


def linear_machine(x: np.ndarray, positive: np.ndarray, ridge: float = 1e-3, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear support vector machine with squared hinge loss, both classes of equal weight."""
    mean, spread = x.mean(axis=0), x.std(axis=0)
    x = np.c_[(x - mean) / np.where(spread > 0, spread, 1), np.ones(len(x), x.dtype)]
    side = np.where(positive, 1, -1).astype(x.dtype)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(x.dtype)
    weights = ahead = np.zeros(x.shape[1], x.dtype)
    sharpest = np.ones(x.shape[1], x.dtype)
    for _ in range(20):  # towards the largest curvature, which bounds the pace
        sharpest = x.T @ (share * (x @ (sharpest / np.linalg.norm(sharpest))))
    pace = 1 / (2.2 * np.linalg.norm(sharpest) + ridge)
    for step in range(steps):  # accelerated gradient descent
        slack = np.maximum(0, 1 - side * (x @ ahead))
        new = ahead + pace * (2 * x.T @ (share * side * slack) - ridge * ahead)
        weights, ahead = new, new + step / (step + 3) * (new - weights)
    scaled = weights[:-1] / np.where(spread > 0, spread, 1)
    return scaled, float(weights[-1] - scaled @ mean)


def fit_languages(docs: DataFrame, learnable: Column, sample: int = 500) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of the rows that ``learnable`` admits.

    About ``sample`` rows of each language are used, chosen by a hash of ``doc_id``; that many
    settle the weights of 2048 trigram classes. Rows with a null ``lang``, ``text`` or ``doc_id``
    teach nothing.
    """
    ship_package(docs.sparkSession)
    known = docs.where(learnable & F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return LanguageModel([], {}, [], np.zeros((FEATURES, 0)), np.zeros(0))
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample / n))])

    def read(batches):
        for batch in few_texts(batches):
            rows = [row.tobytes() for row in trigram_shares(batch.column("text")).astype("<f4")]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.binary())], ["lang", "shares"])

    drawn = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < shares[F.col("lang")] * (1 << 20))
    taught = drawn.select("lang", "text").mapInArrow(read, "lang string, shares binary").toPandas()
    x = np.frombuffer(b"".join(taught["shares"]), "<f4").reshape(-1, FEATURES)

    languages: dict[str, list[str]] = {}
    for lang in sorted(taught["lang"].unique()):
        languages.setdefault(family_of(lang), []).append(lang)
    families = taught["lang"].map(family_of)
    pairs = [pair for codes in languages.values() for pair in combinations(codes, 2)]
    machines = [linear_machine(x, (families == family).to_numpy()) for family in languages]
    for a, b in pairs:
        related = taught["lang"].isin((a, b)).to_numpy()
        machines.append(linear_machine(x[related], (taught["lang"][related] == b).to_numpy()))
    weights, offsets = zip(*machines, strict=True)
    return LanguageModel(list(languages), languages, pairs, np.array(weights).T, np.array(offsets))


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` from 0 to 1; only ``text`` is read.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if the model
    had no rows to learn from. Columns of these names are replaced.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], [np.zeros(0)]
        for part in few_texts([pa.RecordBatch.from_arrays([texts], ["text"])]):
            named, scored = model.predict(part.column(0))
            names += named
            scores.append(scored)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores))], ["lang_pred", "score"])

    found = docs.withColumn("_found", predict("text"))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")


def size_class() -> Column:
    """Texts of 2**c to 2**(c + 1) - 1 bytes are of class c."""
    return F.floor(F.log2(F.octet_length("text") + F.lit(0.5))).cast("int")


def least_scores(docs: DataFrame, model: LanguageModel) -> Column:
    """A map from size class to the score that all but a thousandth of the rightly named ``docs`` reach.

    Short texts score lower. A class also counts the texts of the next smaller one, as it may have few.
    """
    right = with_language(docs.select("lang", "text"), model).where("lang_pred = lang")
    found = (right.select("score", F.explode(F.array(size_class(), size_class() + 1)).alias("size"))
             .groupBy("size").agg(F.percentile_approx("score", 0.001, 10_000).alias("least")).collect())
    pairs = [F.lit(x) for r in found for x in (r["size"], r["least"])]
    return F.create_map(*pairs) if pairs else F.create_map().cast("map<int, double>")
