"""Streaming jobs, each run to the end of the available input and read back from its sinks.

Every job reads its table as a file stream from the first record, runs with
``availableNow`` (process what is there, then stop) and keeps its output and
checkpoints in ``run_dir``, or in a new folder under the shared checkpoint root.
Started again with the same ``run_dir``, a job goes on where it stopped and emits
nothing twice. Long-running deployments call the functions of
:mod:`tilewatch.streaming.monitor` with a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewatch.functions.lines import report_line
from tilewatch.operators.scans import running_max
from tilewatch.session import new_run_dir
from tilewatch.sources.decode import decode_packed_tiles, decode_value_ranges, split_errors
from tilewatch.sources.tables import TILE_MESSAGES, read_messages, table_path
from tilewatch.streaming import monitor as sm
from tilewatch.streaming.layers import complete_layers
from tilewatch.streaming.limits import run_limited_monitor
from tilewatch.streaming.resequence import stream_resequence as resequence_stream
from tilewatch.streaming.sources import feed_stream, message_stream
from tilewatch.streaming.windows import stateful_windows

def monitor_paths(spark: SparkSession, name: str, run_dir: str | None = None) -> sm.MonitorPaths:
    """Sink and checkpoint folders of a run: in ``run_dir``, or in a new folder under the shared checkpoint root."""
    run = run_dir or new_run_dir(spark, name)
    return sm.MonitorPaths(f"{run}/out", f"{run}/checkpoints")


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return message_stream(spark, table_path(data_dir, "tile_messages"))


def read_tile_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The raw topic streamed unchanged into an exactly-once file sink, read back."""
    paths = monitor_paths(spark, "raw-stream", run_dir)
    query = (_messages(spark, data_dir).writeStream.format("parquet")
             .option("path", paths.sink("raw")).option("checkpointLocation", paths.checkpoint("raw"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(TILE_MESSAGES).parquet(paths.sink("raw"))


def stream_saturation_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Q1 on the stream: one count per first-seen ``batch_id``; undecodable messages go to quarantine."""
    paths = monitor_paths(spark, "saturation-stream", run_dir)
    messages = _messages(spark, data_dir)
    with sm.state_partitions(spark):
        for query in (sm.start_saturation_query(messages, paths), sm.start_quarantine_query(messages, paths)):
            query.awaitTermination()
    return sm.read_sink(spark, paths, "saturation").select("seq_id", "print_id", "tile_id", "layer", "saturated")


def late_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded tiles that arrive after a tile of their key with an equal or higher ``batch_id``.

    A late tile's ``batch_id`` is never above the running max, so the key's
    latest accepted id is the running max of all earlier arrivals; it is
    computed in ``msg_offset`` chunks, so a hot key is not one task.
    """
    good, _ = split_errors(decode_value_ranges(read_messages(spark, data_dir), (0,)))
    ids = good.select("msg_offset", "batch_id", "print_id", "tile_id", "layer")
    scanned = running_max(ids, ["print_id", "tile_id"], "msg_offset", "batch_id", "latest_batch_id",
                          inclusive=False)
    return (scanned.filter(F.col("batch_id") <= F.col("latest_batch_id"))
            .select("msg_offset", "batch_id", "print_id", "tile_id", "layer", "latest_batch_id"))


def _monitored(spark: SparkSession, data_dir: str, name: str, run_dir: str | None, output: str, **options) -> DataFrame:
    """Run the monitor over what its run hasn't seen yet, and read everything that ``output`` received."""
    paths = monitor_paths(spark, name, run_dir)
    outputs = options.pop("outputs", (output, "quarantine"))
    with sm.state_partitions(spark):
        sm.run_monitor(_messages(spark, data_dir), paths, outputs=outputs, **options)
    return sm.read_sink(spark, paths, output).drop("epoch")


def stream_layer_windows(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Full windows as the stream's per-key state emits them (late tiles rejected)."""
    return _monitored(spark, data_dir, "window-stream", run_dir, "windows")


def stream_outlier_rankings(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Q2 ranking rows as the stream produces them, one per comparable window."""
    return _monitored(spark, data_dir, "ranking-stream", run_dir, "rankings")


def stream_monitor_box(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The whole monitor on the stream (box profile); returns the Q3 reports it delivered."""
    return _monitored(spark, data_dir, "monitor-box", run_dir, "reports", outputs=sm.OUTPUTS)


def stream_monitor_boxsum(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The convolution variant: masked images and Q1 lines per tile, boxsum Q3 reports per window."""
    return _monitored(spark, data_dir, "monitor-boxsum", run_dir, "reports", profile="boxsum",
                      outputs=("saturation", "windows", "reports", "late", "quarantine", "masked"))


def stream_tile_reports_diamond(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Q3 as the demo client computes it, on the stream: every tile is answered, a key's first two without defects."""
    return _monitored(spark, data_dir, "monitor-diamond", run_dir, "reports", profile="diamond", warmup="emit")


def stream_defect_alerts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Defects seen in three consecutive reports of a tile position, alerted once, with the third report."""
    return _monitored(spark, data_dir, "defect-alerts", run_dir, "alerts")


def stream_limited_run(spark: SparkSession, data_dir: str, n: int = 500, run_dir: str | None = None) -> DataFrame:
    """Reports of a run that monitors the first ``n`` tiles to arrive and then stops by itself."""
    paths = monitor_paths(spark, "limited-run", run_dir)
    with sm.state_partitions(spark):
        run_limited_monitor(_messages(spark, data_dir), paths, n, outputs=("reports", "late"))
    return sm.read_sink(spark, paths, "reports").drop("epoch")


def stream_complete_layers(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Saturation and defects of each layer, reported when its sixteenth tile position arrives.

    The monitor writes what each tile adds to its layer; a second stream adds it up.
    """
    paths = monitor_paths(spark, "complete-layers", run_dir)
    parts = _monitored(spark, data_dir, "complete-layers", paths.out_dir.removesuffix("/out"), "layer_parts")
    with sm.state_partitions(spark):
        found = complete_layers(spark.readStream.schema(parts.schema).parquet(f"{paths.sink('layer_parts')}/epoch=*"))
        (found.writeStream.format("parquet").option("path", paths.sink("layers"))
         .option("checkpointLocation", paths.checkpoint("layers")).trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(found.schema).parquet(paths.sink("layers"))


def stream_resequence(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Result lines resequenced on the stream, into an exactly-once file sink."""
    paths = monitor_paths(spark, "resequence-stream", run_dir)
    with sm.state_partitions(spark):
        query = (resequence_stream(feed_stream(spark, table_path(data_dir, "result_feed"))).writeStream.format("parquet")
                 .option("path", paths.sink("released")).option("checkpointLocation", paths.checkpoint("released"))
                 .outputMode("append").trigger(availableNow=True).start())
        query.awaitTermination()
    return spark.read.parquet(paths.sink("released"))


def write_console(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Print Q3 report lines as the monitor produces them; returns those lines.

    The tasks print, each on the console of its executor, so no batch has to fit on the driver.
    """
    paths = monitor_paths(spark, "console", run_dir)

    def write(batch: DataFrame, epoch_id: int) -> None:
        lines = sm.reports_of(batch).select("seq_id", report_line().alias("line"))
        sm.write_epoch(lines, paths.sink("printed"), epoch_id)
        written = spark.read.parquet(f"{paths.sink('printed')}/epoch={epoch_id}")
        written.foreach(lambda row: print(row.line, flush=True))

    with sm.state_partitions(spark):
        query = (stateful_windows(decode_packed_tiles(_messages(spark, data_dir))).writeStream.foreachBatch(write)
                 .option("checkpointLocation", paths.checkpoint("console")).trigger(availableNow=True).start())
        query.awaitTermination()
    return sm.read_sink(spark, paths, "printed").drop("epoch")
