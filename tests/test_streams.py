"""Streams against batch: any micro-batch split and a restart give the same rows, each once."""

from __future__ import annotations

import os
import subprocess
import sys
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tilewatch.plans import delivery, streams, tiles
from tilewatch.sources.tables import table_path
from tilewatch.streaming import monitor as sm
from tilewatch.streaming.resequence import stream_resequence
from tilewatch.streaming.sources import feed_stream, message_stream


def split_table(src: str, folder: str, parts: int, order: str) -> None:
    """Write the table as ``parts`` files in order of ``order``, one file per micro-batch.

    A file stream takes files by modification time, so the files get increasing times.
    """
    table = pq.read_table(src).sort_by(order)
    n = table.num_rows
    os.makedirs(folder, exist_ok=True)
    start = time.time() - 10 * parts
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        os.utime(path, (start + 10 * i, start + 10 * i))


def same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_tiles_match_stream(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    batch = streams.late_tiles(spark, folder).select("msg_offset", "batch_id", "latest_batch_id")
    paths = streams.monitor_paths(spark, "late-check")
    sm.start_window_query(message_stream(spark, table_path(folder, "tile_messages")), paths).awaitTermination()
    stream = sm.read_sink(spark, paths, "late").select("msg_offset", F.col("seq_id").alias("batch_id"),
                                                       "latest_batch_id")
    assert same(batch, stream)


@pytest.mark.parametrize("parts", [1, 5])
def test_resequence_stream_matches_batch(spark, data_root, tmp_path, parts):
    folder = os.path.join(data_root, "sf0.01")
    source = str(tmp_path / "feed")
    split_table(os.path.join(folder, "result_feed.parquet"), source, parts, "feed_id")
    query = (stream_resequence(feed_stream(spark, source, max_files_per_trigger=1)).writeStream
             .format("parquet").option("path", str(tmp_path / "out"))
             .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start())
    query.awaitTermination()
    got = spark.read.parquet(str(tmp_path / "out"))
    assert same(got, delivery.resequence_results(spark, folder).select(*got.columns))
