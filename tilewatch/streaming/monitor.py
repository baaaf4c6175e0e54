"""The streaming monitor: tile messages in; saturation, rankings, defect reports and alerts out.

One streaming query decodes every message once and keeps per-key window state
(:func:`tilewatch.streaming.windows.stateful_windows`). Each micro-batch is then written to as many
outputs as are asked for. An output is one folder per micro-batch id, written in overwrite mode, so
a replayed micro-batch replaces its own output and every row is delivered exactly once.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewatch.functions.lines import ranking_line, report_line, saturation_line
from tilewatch.operators.deviation import THRESHOLD
from tilewatch.operators.pixels import SATURATION, count_in
from tilewatch.operators.profiles import BOX, PROFILES, Profile
from tilewatch.operators.ranking import ranking_table
from tilewatch.sinks.clients import publish_lines
from tilewatch.sinks.rasters import masked_tiffs
from tilewatch.sources.decode import decode_packed_tiles, decode_value_ranges, split_errors, unpack_rasters
from tilewatch.streaming.windows import KEYS, LATE, QUARANTINE, TILE, Judgement, stateful_windows

REPORT_COLUMNS = ["seq_id", "print_id", "tile_id", "saturated", "centroids"]
ALERT_AGE = 3
#: What the monitor writes by default. It can also write ``alerts``, ``layer_parts`` and ``masked`` images.
OUTPUTS = ("saturation", "windows", "rankings", "reports", "late", "quarantine")
#: Text lines written beside an output, and the channel on which they are published.
LINES = {"saturation": ("saturation_lines", saturation_line, "saturated-pixels"),
         "rankings": ("ranking_lines", ranking_line, "saturated-rank"),
         "reports": ("report_lines", report_line, "centroids")}


@dataclass(frozen=True)
class MonitorPaths:
    out_dir: str
    checkpoint_dir: str

    def sink(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoint_dir}/{name}"


def write_epoch(df: DataFrame, path: str, epoch_id: int, fmt: str = "parquet") -> None:
    df.write.mode("overwrite").format(fmt).save(f"{path}/epoch={epoch_id}")


def _saturation(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("kind") == TILE).select("seq_id", "print_id", "tile_id", "layer", "saturated")


def _windows(rows: DataFrame) -> DataFrame:
    return rows.filter("full").select("seq_id", "print_id", "tile_id", "layers", "batch_ids", "saturated", "same_size")


def _rankings(rows: DataFrame) -> DataFrame:
    return ranking_table(rows.filter("full and same_size"))


def reports_of(rows: DataFrame, warmup: str = "drop") -> DataFrame:
    """Defect reports of comparable full windows; with ``warmup="emit"``, of each key's first tiles too."""
    return rows.filter("same_size and full" if warmup == "drop" else "same_size or not full").select(*REPORT_COLUMNS)


def _alerts(rows: DataFrame) -> DataFrame:
    """Defects that have lasted for exactly :data:`ALERT_AGE` reports."""
    found = rows.select("seq_id", "print_id", "tile_id", "ages", F.posexplode("centroids").alias("cluster", "c"))
    return found.filter(F.get("ages", F.col("cluster")) == ALERT_AGE).select(
        "seq_id", "print_id", "tile_id", F.col("cluster").cast("int"), "c.x", "c.y", "c.count")


def _layer_parts(rows: DataFrame) -> DataFrame:
    """What each accepted tile adds to its layer: saturated pixels, clusters and clustered points."""
    points = F.aggregate("centroids", F.lit(0).cast("bigint"), lambda n, c: n + c["count"])
    return rows.filter(F.col("kind") == TILE).select(
        "print_id", "layer", "tile_id", "msg_offset", F.col("saturated").cast("bigint").alias("saturated"),
        F.size("centroids").cast("bigint").alias("clusters"), points.alias("points"))


def _late(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("kind") == LATE).select("msg_offset", "seq_id", "print_id", "tile_id", "layer", "latest_batch_id")


def _quarantine(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("kind") == QUARANTINE).select(
        "msg_offset", "received_at", "seq_id", "print_id", "tile_id", "layer", "reason")


def _masked(rows: DataFrame) -> DataFrame:
    return masked_tiffs(unpack_rasters(rows.filter(F.col("kind") == TILE).select(
        F.col("seq_id").alias("batch_id"), "print_id", "tile_id", "layer", "height", "width", "raster")))


_TABLES = {"saturation": _saturation, "windows": _windows, "rankings": _rankings, "alerts": _alerts, "late": _late,
           "layer_parts": _layer_parts, "quarantine": _quarantine, "masked": _masked}


def _batch_writer(paths: MonitorPaths, outputs, warmup: str, publisher):
    """Body of ``foreachBatch``; ``publisher`` is an optional client factory."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            for name in outputs:
                table = reports_of(batch, warmup) if name == "reports" else _TABLES[name](batch)
                write_epoch(table, paths.sink(name), epoch_id)
                if name in LINES:
                    folder, line, channel = LINES[name]
                    lines = table.select(line().alias("value"))
                    write_epoch(lines, paths.sink(folder), epoch_id, "text")
                    if publisher is not None:
                        channels = lines.select(F.lit(channel).alias("channel"), F.col("value").alias("line"))
                        write_epoch(publish_lines(channels, publisher), paths.sink(f"published_{folder}"), epoch_id)
        finally:
            batch.unpersist()

    return write


def _trigger(writer, trigger: str | None):
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_window_query(messages: DataFrame, paths: MonitorPaths, profile: Profile | str = BOX,
                       threshold: int = THRESHOLD, keys=KEYS, trigger: str | None = None,
                       query_name: str | None = None, publisher=None, idle_timeout: float | None = None,
                       outputs=OUTPUTS, warmup: str = "drop"):
    """Start the monitor; returns the StreamingQuery.

    ``messages`` are raw ones, or tiles already decoded by ``decode_packed_tiles``. ``outputs`` names
    what is written. With a ``publisher`` (client factory), lines are also published per micro-batch
    (at least once; receivers keep one line per ``seq_id``) and logged in ``published_`` outputs.
    """
    if isinstance(profile, str):
        profile = PROFILES[profile]
    if idle_timeout is not None and trigger is None:
        # every processing-time timeout asks for another batch, so a run-to-end trigger would never stop
        raise ValueError("idle_timeout needs a processing-time trigger")
    decoded = decode_packed_tiles(messages) if "value" in messages.columns else messages
    rows = stateful_windows(decoded, keys, judgement=Judgement(profile, threshold), keep_rasters="masked" in outputs,
                            idle_timeout=idle_timeout)
    writer = (rows.writeStream.foreachBatch(_batch_writer(paths, outputs, warmup, publisher))
              .option("checkpointLocation", paths.checkpoint("windows")))
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, trigger).start()


def first_counts(decoded: DataFrame) -> DataFrame:
    """Saturated counts of each ``batch_id``'s first arrival, in the micro-batch that brings it.

    ``decoded`` has ``saturated``. The state keeps a few numbers for each id. A redelivery changes
    nothing and gives no row. Needs the ``update`` output mode.
    """
    now = F.current_timestamp()  # in a stream: when the micro-batch began, the same if it is repeated
    return (decoded.filter(F.col("error").isNull())
            .select("batch_id", F.struct("msg_offset", "print_id", "tile_id", "layer", "saturated").alias("tile"),
                    now.alias("arrived"))
            .groupBy("batch_id").agg(F.min("tile").alias("tile"), F.min("arrived").alias("arrived"))
            .filter(F.col("arrived") == now)
            .select(F.col("batch_id").alias("seq_id"), "tile.print_id", "tile.tile_id", "tile.layer", "tile.saturated"))


def start_quarantine_query(messages: DataFrame, paths: MonitorPaths, trigger: str | None = None):
    """Start a query that writes undecodable messages, with a reason, to the quarantine sink."""
    _, rejected = split_errors(decode_value_ranges(messages, (0,)))
    writer = (rejected.writeStream.format("parquet").option("path", paths.sink("quarantine"))
              .option("checkpointLocation", paths.checkpoint("quarantine")))
    return _trigger(writer, trigger).start()


def start_saturation_query(messages: DataFrame, paths: MonitorPaths, threshold: int = SATURATION,
                           trigger: str | None = None):
    """Start a query that only counts saturated pixels: one row per first-seen ``batch_id``, late or not."""
    bounds = (0, threshold + 1)
    decoded = decode_value_ranges(messages, bounds).withColumn("saturated", count_in(threshold + 1, bounds=bounds))

    def write(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, paths.sink("saturation"), epoch_id)

    writer = (first_counts(decoded).writeStream.foreachBatch(write).outputMode("update")
              .option("checkpointLocation", paths.checkpoint("saturation")))
    return _trigger(writer, trigger).start()


def run_monitor(messages: DataFrame, paths: MonitorPaths, profile: Profile | str = BOX, masked: bool = False,
                trigger: str | None = None, publisher=None, outputs=OUTPUTS, warmup: str = "drop") -> None:
    """Run the monitor; with ``trigger=None`` it processes what is available and stops."""
    outputs = (*outputs, "masked") if masked else outputs
    start_window_query(messages, paths, profile, trigger=trigger, publisher=publisher, outputs=outputs,
                       warmup=warmup).awaitTermination()


def read_sink(spark: SparkSession, paths: MonitorPaths, name: str) -> DataFrame:
    """Everything a sink received, over all micro-batches, with the ``epoch`` it came in."""
    return spark.read.option("basePath", paths.sink(name)).parquet(f"{paths.sink(name)}/epoch=*")


def delivered_reports(spark: SparkSession, paths: MonitorPaths) -> DataFrame:
    """Q3 reports as the sink holds them, with how many times each reached it."""
    reports = read_sink(spark, paths, "reports")
    return (reports.groupBy("seq_id").agg(
        F.first("print_id").alias("print_id"), F.first("tile_id").alias("tile_id"),
        F.first("saturated").alias("saturated"), F.first("centroids").alias("centroids"),
        F.count(F.lit(1)).cast("int").alias("deliveries")))


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None):
    """Run a block with ``spark.sql.shuffle.partitions`` set for new streaming state.

    A stream fixes its number of state partitions when its checkpoint is created;
    the session default (often 200) is far more than a short run needs. The
    previous value is restored when the block ends.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions or spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, previous)
