"""Repair of what the streaming monitor published before its late tiles were known."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewatch.operators.corrections import KEY, report_corrections
from tilewatch.plans.monitor import tile_reports
from tilewatch.plans.streams import stream_monitor_box
from tilewatch.session import materialize, new_run_dir
from tilewatch.sinks.tables import read_current, replace_rows, write_table


def repair_reports(spark: SparkSession, data_dir: str, table_dir: str) -> DataFrame:
    """Recompute all reports, correct the report table at ``table_dir`` and return the corrections.

    The table gets a new version without the removed and changed reports and with the new ones.
    Without corrections it stays as it is.
    """
    found = materialize(report_corrections(read_current(spark, table_dir), tile_reports(spark, data_dir)), "corrections")
    if not found.isEmpty():
        new = found.filter("change != 'removed'").select(*KEY, "saturated", F.col("new_centroids").alias("centroids"))
        replace_rows(spark, table_dir, found.select(*KEY), new)
    return found


def correct_late_reports(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Publish the streaming monitor's reports in a table, then repair it from the full history."""
    table_dir = table_dir or f"{new_run_dir(spark, 'published-reports')}/reports"
    write_table(spark, table_dir, stream_monitor_box(spark, data_dir))
    return repair_reports(spark, data_dir, table_dir)
