"""Streaming sources: the raw tile topic and the result feed as unbounded streams.

File sources read with a declared schema from the earliest file; the Kafka
source reads value-only records from the earliest offset (it needs the Kafka
connector on the classpath, which this library does not ship).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewatch.sources.tables import RESULT_FEED, TILE_MESSAGES


def table_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A parquet table, one file or a folder of them, as a stream from its first record, oldest file first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # a stream reads folders and patterns; as a pattern, a path may also name a single file
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The tile messages stored at ``path``: ``msg_offset, received_at, value``."""
    return table_stream(spark, path, TILE_MESSAGES, max_files_per_trigger)


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str, topic: str = "raw-batch",
                         min_partitions: int | None = None) -> DataFrame:
    """The tile topic from its earliest offset; offset and timestamp become msg_offset and received_at."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    return reader.load().select(F.col("offset").alias("msg_offset"), F.col("timestamp").alias("received_at"),
                                "value")


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The result lines stored at ``path``."""
    return table_stream(spark, path, RESULT_FEED, max_files_per_trigger)
