"""Corpus operators against brute-force versions and round trips, on made-up texts with odd rows."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tilewatch.llm.jaccard import SizeBands, near_duplicate_groups
from tilewatch.llm.languages import fit_languages, with_language
from tilewatch.llm.leaks import find_leaks
from tilewatch.llm.lines import remove_repeated_lines
from tilewatch.llm.neighbours import nearest
from tilewatch.llm.packing import balance, pack_documents
from tilewatch.llm.passages import remove_repeated_passages
from tilewatch.llm.sharding import jump_hash, shard_of, with_slots
from tilewatch.llm.token_files import pack_numbers, read_token_files, unpack_numbers, write_token_files
from tilewatch.llm.tokens import tokenizer_file
from tilewatch.llm.toxicity import fit_toxicity, with_toxicity

WORD = re.compile(r"[^ \t\n\v\f\r]+")
SCHEMA = "doc_id long, text string, begins string, row string, score string"


def made_up(seed: int, n: int, words: int = 4000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, shared passages, empty, null, blank, short, long and non-ASCII texts."""
    rng = random.Random(3)
    base, rows = made_up(1, 300).split(), [(100, None), (101, ""), (102, " \n\t "), (103, "one"), (104, "One"), (105, "é ß. ”.")]
    for i in range(20):
        near = list(base)
        for _ in range(i // 2):
            near[rng.randrange(300)] = f"x{rng.random()}"
        rows.append((i, " ".join(near)))
    shared = made_up(2, 70)
    rows += [(30 + i, f"{made_up(40 + i, 30 * i)} {shared} {made_up(60 + i, 20)}") for i in range(4)]
    rows += [(50, made_up(9, 60_000)), (51, "same " * 200), (52, "same " * 120), (None, " ".join(base))]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "a", "b", "c") for i, t in texts], SCHEMA).repartition(3)


def test_passages_match_brute_force(docs, texts):
    want, seen = {}, set()
    for i, text in sorted((x for x in texts if x[0] is not None), key=lambda x: x[0]):
        words = WORD.findall(text or "")
        windows = [tuple(words[p: p + 50]) for p in range(len(words) - 49)]
        gone = {p + k for p, w in enumerate(windows) if w in seen for k in range(50)}
        seen.update(windows)
        want[i] = (len(words), len(gone), " ".join(w for p, w in enumerate(words) if p not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(docs).collect()}
    assert got.pop(None)[1] == 0
    assert got == want


@pytest.mark.parametrize(("percent", "size"), [(90, 3), (80, 5)])
def test_near_duplicates_match_brute_force(docs, texts, percent, size):
    sets = {}
    for i, text in texts:
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[p: p + size]) for p in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets if i is not None}
    for _ in group:
        for a in group:
            for b in group:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, percent, size).collect()}
    got.pop(None)
    assert got == {i: (len(sets[i]), group[i]) for i in group}


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_key(percent):
    rng, bands = np.random.default_rng(4), SizeBands(percent)
    for n in [4, 9, 10, 16, 31, 64, 100, 300, 1000] * 20:
        x = np.unique(rng.integers(0, 2**64, n, dtype=np.uint64))
        common = rng.integers(-(-n * percent // 100), n + 1)
        new = rng.integers(0, 2**64, 100 * common // percent - n, dtype=np.uint64)
        y = np.unique(np.r_[rng.permutation(x)[:common], new])
        assert np.array_equal(x, y) or len(np.intersect1d(bands.keys(x), bands.keys(y)))


def test_lines_keep_the_first_run(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\nb\nc\n\nd\ny"), (3, "b\nc"), (4, "q\n" * 9), (5, None), (6, ""), (None, "a\nb\nc")]
    found = remove_repeated_lines(spark.createDataFrame([(*r, "z", "z", "z") for r in rows], SCHEMA))
    assert found.columns == ["doc_id", "text", "begins", "row", "score", "lines_removed"]
    got = {r.doc_id: (r.text, r.lines_removed) for r in found.collect()}
    assert got == {1: (rows[0][1], 0), 2: ("x\ny", 3), 3: ("b\nc", 0), 4: ("q\nq\nq", 6), 5: (None, 0), 6: ("", 0),
                   None: ("a\nb\nc", 0)}


def test_short_runs_of_lines_go_if_they_have_enough_words(spark):
    notice, half, rest = "all rights reserved by the owners", "one two three", "four five six"
    rows = [(1, f"a\n{notice}\nYes.\n{half}\n{rest}\nb"), (2, f"Yes.\n{notice}\nc"), (3, f"{half}\n\n{rest}\nd"),
            (4, f"{rest}\n{half}\nYes."), (5, notice), (6, f"w {notice}\nx\nw {notice}"), (None, notice)]
    found = remove_repeated_lines(spark.createDataFrame([(*r, "z", "z", "z") for r in rows], SCHEMA))
    got = {r.doc_id: (r.text, r.lines_removed) for r in found.collect()}
    assert got == {1: (rows[0][1], 0), 2: ("Yes.\nc", 1), 3: ("d", 2), 4: (rows[3][1], 0), 5: ("", 1),
                   6: (f"w {notice}\nx", 1), None: (notice, 0)}


def test_leaks_find_items_in_long_texts(spark):
    items = [(1, made_up(5, 12)), (2, made_up(6, 60)), (3, None), (4, "too short"), (None, made_up(7, 30))]
    texts = [(1, f"{made_up(20, 9000)}, {items[0][1].upper()}. {made_up(21, 50)}"), (2, items[1][1]), (2, items[1][1]),
             (3, " ".join(items[1][1].split()[:30])), (4, None), (5, "too short"), (None, items[0][1])]
    got = find_leaks(spark.createDataFrame([(*t, "", "", "") for t in texts], SCHEMA),
                     spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 1), (2, 2)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_packed_and_filed_ids_are_the_tokenizers(docs, texts, name, scratch_dir):
    from tokenizers import Tokenizer

    path = tokenizer_file(name)
    plain = Tokenizer.from_file(path)
    ids = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts}
    write_token_files(docs, f"{scratch_dir}/tokens", path, 2)
    start = 0
    for r in sorted(read_token_files(docs.sparkSession, f"{scratch_dir}/tokens").collect(), key=lambda r: r.start):
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids[r.doc_id])
        start += r.n_tokens
    assert start == sum(map(len, ids.values()))
    pieces = sorted(pack_documents(docs, path, end_id=2).collect(), key=lambda r: r.start)
    packed = {i: [] for i in ids}
    for r in pieces:
        packed[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert packed == ids
    ends: dict[int, int] = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024


def test_balance_fills_sequences():
    lengths = np.random.default_rng(1).integers(1, 3000, 500)
    pieces = balance(lengths, 1024, 1.0, 1 / 1024)
    used = np.bincount([p[3] for p in pieces], weights=[p[2] for p in pieces])
    assert used.max() <= 1024 and len(used) == -(-(lengths // 1024 * 1024).sum() // 1024) + -(-(lengths % 1024).sum() // 1024)


def test_numbers_survive_packing():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1], np.uint32)
    assert unpack_numbers(*pack_numbers(numbers), len(numbers)).tolist() == numbers.tolist()


def test_shards_move_only_into_a_new_one(spark):
    keys = np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64)
    old, new = jump_hash(keys.copy(), 16), jump_hash(keys.copy(), 17)
    assert ((old == new) | (new == 16)).all() and 0.045 < (new == 16).mean() < 0.075
    rows = spark.createDataFrame([(i if i % 7 else None,) for i in range(500)], "id long").repartition(5)
    got = with_slots(rows.select("id", shard_of(F.col("id"), 4).alias("shard"))).toPandas()
    assert len(got) == 500
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])


def test_neighbours_match_brute_force(spark):
    x = np.random.default_rng(2).normal(size=(3000, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16),
                                                        (9060, [None] * 16), (9080, []), (None, x[0].tolist()),
                                                        (9100, x[20].tolist()), (9100, x[20].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20).toPandas()
    hits = []
    x = np.r_[x, x[20:21]]
    ids = np.r_[np.arange(3000), 9100]
    for q, found in got.groupby("query_id"):
        vector = x[ids == q][0]
        scores = np.where(ids == q, -np.inf, (x * vector).sum(axis=1))
        hits.append(len(set(found["vec_id"]) & set(ids[np.lexsort((ids, -scores))[:20]])) / 20)
        assert sorted(found["rank"]) == list(range(1, 21))
    assert len(hits) == 151 and np.mean(hits) >= 0.9


def test_language_and_toxicity_on_held_out_texts(spark, sf_mid):
    docs, labels = (spark.read.parquet(f"{sf_mid}/{t}.parquet") for t in ("documents", "labels"))
    odd = spark.createDataFrame([(None, None), (1, ""), (2, "12 %")], "doc_id long, text string")
    model = fit_languages(docs, F.col("doc_id") % 4 != 2)
    held = with_language(docs.where("doc_id % 4 = 2"), model)
    assert held.where("lang_pred = lang").count() >= 0.97 * held.count()
    assert {(r.lang_pred, r.score) for r in with_language(odd, model).collect()} == {("und", 0.0)}
    scores = with_toxicity(odd, fit_toxicity(docs, labels, F.lit(True))).select("score").distinct().collect()
    assert len(scores) == 1 and 0 < scores[0].score < 0.7


def test_rare_toxic_words_tell_in_large_tables(spark):
    """A made-up insult in 1 of 100 toxic texts counts, and so does what it says beside a new word."""
    texts = [(i, f"{made_up(i, 40, 300)} {'blarg ' if i % 200 == 1 else ''}{'zonk ' if i % 2 else ''}{made_up(-i, 9, 300)}", i % 2)
             for i in range(1, 3001)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs.select("doc_id", "toxic"), F.lit(True))
    plain, rare = model.evidence(pa.array([made_up(7, 9, 300), made_up(7, 9, 300) + " unseen blarg"]))
    assert rare > plain + 0.1


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(none).count() == near_duplicate_groups(none).count() == 0
    assert remove_repeated_lines(none).count() == pack_documents(none, tokenizer_file("byte_bpe_50k.json")).count() == 0
    assert find_leaks(none, none.selectExpr("doc_id item_id", "text")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert nearest(vectors, vectors).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert with_toxicity(none, fit_toxicity(none, labels, F.lit(True))).count() == 0
    languages = none.withColumn("lang", F.lit("en"))
    assert with_language(none, fit_languages(languages, F.lit(True))).count() == 0
