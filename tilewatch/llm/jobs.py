"""The corpus jobs: ``(spark, data_dir) -> DataFrame``, each over the whole of its tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewatch.llm.jaccard import near_duplicate_groups
from tilewatch.llm.languages import fit_languages, with_language
from tilewatch.llm.leaks import find_leaks
from tilewatch.llm.lines import remove_repeated_lines
from tilewatch.llm.neighbours import nearest
from tilewatch.llm.packing import pack_documents
from tilewatch.llm.passages import remove_repeated_passages
from tilewatch.llm.personal import CERTAIN, find_personal_data
from tilewatch.llm.sharding import shard_of, with_slots
from tilewatch.llm.token_files import read_token_files, write_token_files
from tilewatch.llm.tokens import tokenizer_file
from tilewatch.llm.toxicity import fit_toxicity, with_toxicity
from tilewatch.session import new_run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(folds: int) -> Column:
    """The fold of a document, by the checksum of its id as text; null without an id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the three folds of ``documents`` that aren't held out."""
    docs = _table(spark, data_dir, "documents")
    found = with_language(docs.select("doc_id", "text"), fit_languages(docs, fold(4) != 2))
    return found.select("doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the ``labels`` of the two folds that aren't held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_toxicity(docs, fit_toxicity(docs, _table(spark, data_dir, "labels"), fold(3) != 1))
    return found.select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "score",
                        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` that contain an item of ``benchmark``, with the share of the item's shingles found."""
    return find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of each whose ``vec_id`` is divisible by 20."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What ``documents`` keep when passages of 50 words that an earlier one has are cut: counts and a digest."""
    kept = remove_repeated_passages(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of each of ``documents``, at a Jaccard similarity of 0.9 on 3-word shingles."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), percent=90, size=3)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` without the runs of three lines or six words, or more, that stand earlier in the table."""
    return remove_repeated_lines(_table(spark, data_dir, "documents"))


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``documents`` as token-id files and return what the files hold of each document."""
    path = f"{new_run_dir(spark, 'token-files')}/corpus"
    write_token_files(_table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place ``documents`` in 16 shards by ``doc_id``, and say where each goes if a 17th is added."""
    rows = _table(spark, data_dir, "documents").select(
        F.col("doc_id").cast("bigint"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), 16).alias("shard"), shard_of(F.col("doc_id"), 17).alias("grown_shard"))
    return with_slots(rows).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack ``documents`` into training sequences of 1024 tokens; one row for each piece, with its ids' checksum."""
    pieces = pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in ``documents``: how many spans of each certain kind, their digest, and all spans as text."""
    found = find_personal_data(_table(spark, data_dir, "documents"))

    def written(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s.kind.isin(*kinds))

    counts = [F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in CERTAIN]
    return found.select("doc_id", *counts, F.sha2(written(of(*CERTAIN)).cast("binary"), 256).alias("base_sha256"),
                        written("spans").alias("spans"))
