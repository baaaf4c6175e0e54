"""Declared schemas of the monitor's tables and a reader that never infers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TILE_MESSAGES = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

RESULT_FEED = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("bench_id", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

SEND_LOG = T.StructType([
    T.StructField("send_id", T.LongType()),
    T.StructField("bench_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("print_id", T.StringType()),
    T.StructField("tile_id", T.IntegerType()),
    T.StructField("layer", T.IntegerType()),
    T.StructField("sent_at", T.TimestampType()),
])

POST_LOG = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("bench_id", T.StringType()),
    T.StructField("query", T.IntegerType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
])

BENCH_RUNS = T.StructType([
    T.StructField("bench_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("test", T.BooleanType()),
    T.StructField("queries", T.ArrayType(T.IntegerType())),
    T.StructField("max_batches", T.IntegerType()),
    T.StructField("burst", T.IntegerType()),
    T.StructField("interval_s", T.DoubleType()),
    T.StructField("engine", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
])

SCHEMAS = {
    "tile_messages": TILE_MESSAGES,
    "result_feed": RESULT_FEED,
    "send_log": SEND_LOG,
    "post_log": POST_LOG,
    "bench_runs": BENCH_RUNS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw tile topic as stored: ``msg_offset, received_at, value``."""
    return read_table(spark, data_dir, "tile_messages")
