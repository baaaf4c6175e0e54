"""Export jobs: masked rasters, replayable tile messages, result payloads and line files."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilewatch.functions.lines import saturation_line
from tilewatch.functions.msgpack import packb
from tilewatch.operators.scans import running_sum
from tilewatch.plans import monitor, tiles
from tilewatch.session import materialize, new_run_dir, ship_package
from tilewatch.sinks.clients import RecordingClient, post_results
from tilewatch.sinks.clients import publish_lines as publish
from tilewatch.sinks.files import read_lines, write_lines as write_line_files
from tilewatch.sinks.rasters import masked_tiffs, pack_tile_messages
from tilewatch.sources.results import Q1, Q2, Q3


def export_masked_rasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each accepted tile's masked raster as a TIFF into a table and read it back."""
    out = new_run_dir(spark, "masked")
    masked_tiffs(tiles.accepted_tiles(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def replay_tiles_to_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted tiles back as tile messages, numbered 0, 1, 2, ... in ``batch_id`` order.

    The position is a running count over ``batch_id`` in chunks, so numbering
    never funnels the table through one task.
    """
    out = new_run_dir(spark, "replay")
    packed = pack_tile_messages(tiles.accepted_tiles(spark, data_dir))
    numbered = running_sum(packed.withColumn("_one", F.lit(1)), [], "batch_id", "_one", "_n")
    (numbered.select((F.col("_n") - 1).cast("long").alias("position"), "batch_id", "value")
     .write.mode("overwrite").parquet(out))
    return spark.read.parquet(out)


_CENTROID_FIELDS = ("x", "y", "count")


def _msgpack_batches(batches, query: int):
    for batch in batches:
        rows = batch.to_pylist()
        payloads = [packb({"batch_id": r["seq_id"], "query": query, "print_id": r["print_id"],
                           "tile_id": r["tile_id"], "saturated": r["saturated"],
                           "centroids": [{"x": float(c["x"]), "y": float(c["y"]), "count": int(c["count"])}
                                         for c in (r["centroids"] or [])]}) for r in rows]
        yield pa.RecordBatch.from_arrays([batch.column("seq_id"), pa.array(payloads, pa.binary())],
                                         names=["seq_id", "payload"])


def msgpack_payloads(reports: DataFrame, query: int = 0) -> DataFrame:
    """The endpoint's result record per report, packed as a MessagePack map."""
    ship_package(reports.sparkSession)
    schema = T.StructType([T.StructField("seq_id", T.LongType()), T.StructField("payload", T.BinaryType())])
    src = reports.select("seq_id", "print_id", "tile_id", "saturated", "centroids")
    return src.mapInArrow(lambda it: _msgpack_batches(it, query), schema)


def result_payloads_msgpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """The endpoint's result record for each Q3 report, packed as MessagePack."""
    return msgpack_payloads(monitor.tile_reports(spark, data_dir))


def all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``q, line`` for the three published line kinds (1 saturation, 2 ranking, 3 report)."""
    q1 = tiles.count_saturated(spark, data_dir).select(F.lit(1).alias("q"), saturation_line().alias("line"))
    q2 = monitor.ranking_lines(spark, data_dir).select(F.lit(2).alias("q"), "line")
    q3 = monitor.report_lines(spark, data_dir).select(F.lit(3).alias("q"), "line")
    return q1.unionByName(q2).unionByName(q3)


def write_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each query's lines as rolling text files, one folder per query, and read them back."""
    out = new_run_dir(spark, "lines")
    write_line_files(all_lines(spark, data_dir), out)
    return read_lines(spark, out)


CHANNEL_OF = {1: Q1, 2: Q2, 3: Q3}


def publish_lines(spark: SparkSession, data_dir: str, client_factory=RecordingClient) -> DataFrame:
    """Publish every line to its channel through an injected client; returns what was published.

    Without a factory, nothing is sent and the log shows what would have been.
    """
    channel = F.when(F.col("q") == 1, Q1).when(F.col("q") == 2, Q2).otherwise(Q3)
    lines = all_lines(spark, data_dir).select(channel.alias("channel"), "line")
    return materialize(publish(lines, client_factory), "published").distinct()


def demo_client_run(spark: SparkSession, data_dir: str, limit: int | None = None,
                    client_factory=RecordingClient) -> DataFrame:
    """The demo client's run as a job: diamond reports for every tile (warm-up included),
    one payload per tile up to ``limit``, each delivered through a client.
    """
    reports = monitor.tile_reports_diamond(spark, data_dir, limit=limit)
    payload = F.to_json(F.struct(F.col("seq_id").alias("batch_id"), F.lit(0).alias("query"), "print_id",
                                 "tile_id", "saturated", "centroids"))
    requests = reports.select(F.col("seq_id").alias("feed_id"),
                              F.format_string("/api/result/0/demo/%d", F.col("seq_id")).alias("path"),
                              payload.alias("body"))
    delivered = materialize(post_results(requests, client_factory), "demo-log")
    schema = "batch_id bigint, query int, print_id string, tile_id int, saturated int, " \
             "centroids array<struct<x:double,y:double,count:int>>"
    return delivered.select(F.from_json("body", schema).alias("p")).select("p.*")
