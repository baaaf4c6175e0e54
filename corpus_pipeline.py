"""From raw documents to packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes the documents that the one before it kept and returns them in the same columns; the
last returns the pieces of the packed sequences. The first numbers the rows in ``_row``, and the others
decide by that number, since a ``doc_id`` may be null or stand in many rows. The names ``_row`` and
``_given_id`` are taken; input columns of these names are replaced. :func:`run` writes each stage's result before the
next reads it, so that a lost executor repeats no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewatch.llm.jaccard import near_duplicate_groups
from tilewatch.llm.languages import UNKNOWN, fit_languages, least_scores, size_class, with_language
from tilewatch.llm.leaks import find_leaks
from tilewatch.llm.lines import remove_repeated_lines
from tilewatch.llm.packing import pack_documents
from tilewatch.llm.tokens import tokenizer_file
from tilewatch.session import materialize


def by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with the row number as ``doc_id`` and the given one as ``_given_id``."""
    return docs.withColumnsRenamed({"doc_id": "_given_id"}).withColumnsRenamed({"_row": "doc_id"})


def without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` without the rows whose numbers are the ``doc_id`` of ``found``."""
    return docs.join(found.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(*docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Number the rows, and drop documents that are in no language or in none that the table teaches.

    Null texts and texts without a letter are in no language. A text whose ``lang`` the classifier
    confirms stays. Any other must score as high as labelled texts of its size that taught nothing.
    A table without any ``lang`` teaches no languages; then every text with a letter stays.
    """
    docs = docs.drop("_given_id").withColumn("_row", F.monotonically_increasing_id())
    taught = F.pmod(F.xxhash64("doc_id", F.lit("taught")), F.lit(5)) != 0
    model = fit_languages(by_row(docs), taught)
    if not model.families:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    least = F.element_at(least_scores(by_row(docs).where(~taught), model), size_class())
    found = with_language(docs.select(F.struct(*docs.columns).alias("row"), "text"), model)
    known = F.coalesce(F.col("lang_pred") == F.col("row.lang"), F.lit(False)) | (F.col("score") >= F.coalesce(least, F.lit(0.0)))
    return found.where((F.col("lang_pred") != UNKNOWN) & known).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of lines that stand earlier, and drop documents of which nothing is left."""
    kept = remove_repeated_lines(by_row(docs)).where("lines_removed = 0 or text rlike '[^\\\\s]'")
    kept = kept.withColumnsRenamed({"doc_id": "_row"}).withColumnsRenamed({"_given_id": "doc_id"})
    return kept.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each group that shares 80 percent of its five-word shingles."""
    groups = near_duplicate_groups(by_row(docs), percent=80, size=5)
    return without(docs, groups.where("doc_id != component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without(docs, find_leaks(by_row(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", identify_language),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the pieces of the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
