"""The stages of the corpus pipeline on small made-up tables."""

from __future__ import annotations

import random

import corpus_pipeline as pipeline
from tilewatch.session import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows):
    return spark.createDataFrame([(i, text, lang, "made up", len(text or "")) for i, text, lang in rows], SCHEMA)


def test_texts_stay_if_no_row_names_a_language(spark):
    docs = table(spark, [(1, "some words", None), (2, None, None), (3, "12 %", None), (4, "Été", None), (5, "слово", None)])
    assert {r.doc_id for r in pipeline.identify_language(spark, docs, "").collect()} == {1, 4, 5}


def test_rows_are_judged_one_by_one(spark, scratch_dir):
    """Rows may share a ``doc_id`` or have none: copies and leaks go, other rows of their id stay."""
    rng = random.Random(5)
    copied, leaked, *other = (" ".join(f"w{rng.randrange(4000)}" for _ in range(60)) for _ in range(5))
    near = copied.replace(copied.split()[30], "changed", 1)
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(1, copied), (1, copied), (1, near), (None, copied), (None, near), (2, other[0]), (2, leaked + " end"),
            (None, "so " + leaked), (None, other[1]), (3, other[2]), (3, near)]
    docs = table(spark, [(*r, None) for r in rows]).coalesce(1)
    for name, stage in pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, scratch_dir), name.replace(" ", "-"))
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == sorted(
        [(1, copied), (2, other[0]), (0, other[1]), (3, other[2])])


def test_texts_in_an_unknown_language_go(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars")
    finnish = ("Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja "
               "omatunto, ja heidän on toimittava toisiaan kohtaan veljeyden hengessä. ") * 20
    kept = pipeline.identify_language(spark, docs.union(table(spark, [(-1, finnish, None)])), "")
    assert kept.where("doc_id = -1").count() == 0
    assert kept.count() >= 0.999 * docs.where("text rlike '[a-zA-Z]'").count()
