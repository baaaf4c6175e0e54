"""A run that ends by itself: only the first tiles to arrive, over all keys, are monitored."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewatch.sources.decode import decode_packed_tiles, split_errors
from tilewatch.streaming.monitor import MonitorPaths, read_sink, start_window_query, write_epoch


def admitted_before(spark, paths: MonitorPaths, epoch_id: int | None = None) -> DataFrame | None:
    """Ids of the tiles that earlier micro-batches admitted; None if there were no such micro-batches."""
    try:
        found = read_sink(spark, paths, "admitted")
    except AnalysisException:  # nothing is written yet
        return None
    return (found if epoch_id is None else found.filter(F.col("epoch") < epoch_id)).select("batch_id")


def admit_first(paths: MonitorPaths, n: int):
    """Body of ``foreachBatch`` that admits the first ``n`` tiles by ``msg_offset``, counted over all micro-batches.

    A repeated ``batch_id`` and an undecodable message don't count. Only ids are sorted, and only those
    of a micro-batch that fills the run. The count is read from what earlier micro-batches admitted, so
    a restart goes on with it, and a repeated micro-batch counts once.
    """
    def admit(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            new = batch.filter(F.col("error").isNull()).groupBy("batch_id").agg(F.min("msg_offset").alias("msg_offset"))
            before, left = admitted_before(batch.sparkSession, paths, epoch_id), n
            if before is not None:
                left, new = n - before.count(), new.join(before, "batch_id", "left_anti")
            taken = batch
            if new.count() >= left:
                last = new.orderBy("msg_offset").limit(max(left, 0)).agg(F.max("msg_offset")).first()[0]
                taken = batch.filter(F.col("msg_offset") <= (-1 if last is None else last))
            _, rejected = split_errors(taken)
            write_epoch(rejected, paths.sink("quarantine"), epoch_id)
            write_epoch(taken.join(new, ["batch_id", "msg_offset"], "left_semi").select(*batch.columns), paths.sink("admitted"), epoch_id)
        finally:
            batch.unpersist()

    return admit


def run_limited_monitor(messages: DataFrame, paths: MonitorPaths, n: int, trigger: str | None = None, **options) -> None:
    """Monitor the first ``n`` tiles to arrive, then stop.

    One query admits tiles until the run is full, another monitors what was admitted. With a
    ``trigger`` both work at the same time and wait for tiles to come; without one, they take what is
    there. Started again on the same ``paths``, the run goes on where it stopped. ``options`` are
    those of :func:`tilewatch.streaming.monitor.start_window_query`; undecodable messages up to the
    last tile are in the ``quarantine`` sink.
    """
    spark, schema = messages.sparkSession, decode_packed_tiles(messages).schema

    def monitor():
        admitted = spark.readStream.schema(schema).parquet(f"{paths.sink('admitted')}/epoch=*")
        return start_window_query(admitted, paths, trigger=trigger, **options)

    def is_full() -> bool:
        found = admitted_before(spark, paths)
        return found is not None and found.count() >= n

    watching = None
    if not is_full():
        writer = (decode_packed_tiles(messages).writeStream.foreachBatch(admit_first(paths, n))
                  .option("checkpointLocation", paths.checkpoint("admitted")))
        gate = (writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)).start()
        while not gate.awaitTermination(1):
            if is_full():
                gate.stop()
            elif trigger and watching is None and admitted_before(spark, paths) is not None:
                watching = monitor()
    if admitted_before(spark, paths) is None:
        return
    watching = watching or monitor()
    if trigger:
        watching.processAllAvailable()
        watching.stop()
    watching.awaitTermination()
