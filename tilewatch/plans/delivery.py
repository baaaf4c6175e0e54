"""Batch jobs of the delivery side: parse, dedupe, resequence, hold, write and post results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewatch.operators import delivery as dl
from tilewatch.session import materialize, new_run_dir
from tilewatch.sinks.clients import RecordingClient, post_results, requests_for_reports
from tilewatch.sinks.files import read_ordered_csv, write_ordered_csv
from tilewatch.sinks.tables import read_current, write_table
from tilewatch.sources import results as rs
from tilewatch.sources.tables import read_table

LEDGER = "feed_id bigint, http_status int, error string, bench_id string, batch_id bigint"


def parsed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every result_feed row with its channel's fields parsed and a ``valid`` flag."""
    return rs.parse_lines(read_table(spark, data_dir, "result_feed"))


def parse_saturation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q1 lines (``seq_id,print_id,tile_id,saturated``) as typed rows; malformed lines dropped."""
    return rs.saturation_rows(parsed_feed(spark, data_dir))


def parse_ranking_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q2 lines as typed rows: three ids, then five ``(x;y)`` points and deviations."""
    return rs.ranking_rows(parsed_feed(spark, data_dir))


def parse_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q3 lines as typed rows; the JSON centroid array after the fourth comma is parsed."""
    return rs.report_rows(parsed_feed(spark, data_dir))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row that its channel's parser rejects, including other channels and blank lines."""
    return rs.rejected_lines(parsed_feed(spark, data_dir))


def resequence_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each run and channel releases in sequence order from its start id, up to the first gap."""
    return dl.resequence(rs.valid_rows(parsed_feed(spark, data_dir)))


def dedupe_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run, channel and sequence id, with the copy the delivery rules keep."""
    return dl.dedupe(rs.valid_rows(parsed_feed(spark, data_dir)))


def held_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows never released: ids below the start and ids behind the first missing id."""
    valid = rs.valid_rows(parsed_feed(spark, data_dir))
    released = dl.resequence(valid)
    return dl.held(dl.dedupe(valid, released), dl.release_bounds(valid), released)


def ordered_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write released rows as ordered CSV per run and channel, and read them back."""
    out_dir = new_run_dir(spark, "ordered-csv")
    write_ordered_csv(resequence_results(spark, data_dir), out_dir)
    back = read_ordered_csv(spark, out_dir)
    return back.select("bench_id", "channel",
                       (F.col("seq_id") - dl.start_of(F.col("channel")) + 1).alias("row_no"),
                       "seq_id", "fields")


def post_payloads(spark: SparkSession, data_dir: str, client_factory=RecordingClient) -> DataFrame:
    """Post every parsed Q3 row (duplicates included) and return the requests.

    Without a factory, nothing is sent and the log shows what would have been; pass an
    :class:`~tilewatch.sinks.clients.HttpClientFactory` to post for real. The log is written at once,
    so that using the result posts nothing again.
    """
    requests = requests_for_reports(parse_report_lines(spark, data_dir))
    return materialize(post_results(requests, client_factory), "post-log").select("feed_id", "path", "body")


def accepted_posts(post_log: DataFrame) -> DataFrame:
    """``bench_id`` and ``batch_id`` of the results that the endpoint accepted."""
    return post_log.filter(F.col("http_status").between(200, 299)).select("bench_id", "batch_id").distinct()


def repost_undelivered(spark: SparkSession, data_dir: str, client_factory=RecordingClient,
                       ledger_dir: str | None = None) -> DataFrame:
    """Post each received Q3 result that the endpoint never accepted, the copy that delivery keeps; returns them.

    Results that wait for an earlier one are posted too, as posts need no order. Negative ids stand for
    errors and aren't posted. The status of every request goes into a ledger. Given the same
    ``ledger_dir`` again, a run leaves out what earlier runs delivered, whether or not ``post_log``
    shows it yet. A failed request stops no other.
    """
    tile = ["bench_id", "batch_id"]
    parsed = materialize(parsed_feed(spark, data_dir), "parsed")
    kept = dl.dedupe(rs.valid_rows(parsed).filter(F.col("channel") == rs.Q3)).filter(F.col("seq_id") >= 0)
    posts = read_table(spark, data_dir, "post_log")
    attempts = posts.groupBy(*tile).agg(F.count(F.lit(1)).alias("attempts"))
    ledger = f"{ledger_dir or new_run_dir(spark, 'reposts')}/posts"
    delivered = accepted_posts(posts)
    past = read_current(spark, ledger)
    if past is not None:
        delivered = delivered.union(accepted_posts(past)).distinct()
    found = rs.report_rows(parsed).join(kept.select("feed_id"), "feed_id", "left_semi").withColumn("batch_id", F.col("seq_id"))
    missing = materialize(found.join(delivered, tile, "left_anti").join(attempts, tile, "left"), "undelivered")
    log = post_results(requests_for_reports(missing), client_factory).select("feed_id", "http_status", "error")
    write_table(spark, ledger, materialize(log, "reposted").join(missing.select("feed_id", *tile), "feed_id")
                .unionByName(past if past is not None else spark.createDataFrame([], LEDGER)))
    return missing.select(*tile, "feed_id", "print_id", "tile_id", "saturated", "centroids",
                          F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"))


def cross_check_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tiles of a run for which the lines kept on the three channels contradict each other.

    ``ids_differ``: print or tile position differ. ``saturated_differs``: the counts differ.
    ``ranking_short``: there is a defect, but not the five outliers that every defect has.
    """
    parsed = materialize(parsed_feed(spark, data_dir), "parsed")
    kept = dl.dedupe(rs.valid_rows(parsed)).filter(F.col("seq_id") >= 0).select("feed_id")
    padded = F.exists(F.array(*[(F.col(f"p{i}_x") == -1) & (F.col(f"p{i}_y") == -1) for i in range(1, rs.RANKS + 1)]), lambda p: p)
    lines = parsed.join(kept, "feed_id", "left_semi").select(
        "bench_id", "seq_id", "channel", "saturated", F.struct("print_id", "tile_id").alias("ids"),
        F.when(F.col("channel") == rs.Q2, padded).alias("padded"), (F.size("centroids") > 0).alias("defects"))
    found = lines.groupBy("bench_id", "seq_id").agg(
        (F.min("ids") != F.max("ids")).alias("ids_differ"), (F.min("saturated") != F.max("saturated")).alias("saturated_differs"),
        (F.coalesce(F.max("padded"), F.lit(False)) & F.coalesce(F.max(F.when(F.col("channel") == rs.Q3, F.col("defects"))), F.lit(False)))
        .alias("ranking_short"))
    found = found.withColumn("saturated_differs", F.coalesce("saturated_differs", F.lit(False)))
    return found.filter("ids_differ or saturated_differs or ranking_short")


def result_delivery_job(spark: SparkSession, data_dir: str, client_factory=RecordingClient) -> DataFrame:
    """The whole delivery side, accounted per run and channel.

    Parses the three channels once (written to the shared folder), writes rejected lines to a
    quarantine table, ordered CSVs of released rows and held rows, posts each Q3
    row, and returns received / rejected / valid / distinct / written / held counts.
    """
    out_dir = new_run_dir(spark, "delivery")
    parsed = materialize(parsed_feed(spark, data_dir), "parsed")
    valid = rs.valid_rows(parsed)
    rejected = rs.rejected_lines(parsed)
    rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected")
    released = materialize(dl.resequence(valid), "released")
    deduped = dl.dedupe(valid, released)
    held = dl.held(deduped, dl.release_bounds(valid), released)
    held.write.mode("overwrite").parquet(f"{out_dir}/held")
    write_ordered_csv(released, f"{out_dir}/csv")
    post_results(requests_for_reports(rs.report_rows(parsed)), client_factory).write.mode("overwrite").parquet(
        f"{out_dir}/post-log")

    group = ["bench_id", "channel"]
    received = parsed.groupBy(*group).agg(F.count(F.lit(1)).alias("received"),
                                          F.count_if(~F.col("valid")).alias("rejected"))
    distinct_ids = deduped.groupBy(*group).agg(F.count(F.lit(1)).alias("distinct_ids"))
    written = released.groupBy(*group).agg(F.count(F.lit(1)).alias("written"),
                                           F.max("seq_id").alias("last_written"))
    held_n = spark.read.parquet(f"{out_dir}/held").groupBy(*group).agg(F.count(F.lit(1)).alias("held"))
    out = (received.join(distinct_ids, group, "left").join(written, group, "left").join(held_n, group, "left"))
    return out.select(
        *group, "received", "rejected", (F.col("received") - F.col("rejected")).alias("valid"),
        F.coalesce("distinct_ids", F.lit(0)).cast("long").alias("distinct_ids"),
        F.coalesce("written", F.lit(0)).cast("long").alias("written"),
        F.coalesce("held", F.lit(0)).cast("long").alias("held"), "last_written")


# Reference SQL (DuckDB dialect) over result_feed, used to test the jobs above.

PARSE_SATURATION_LINES_SQL = """
WITH f AS (
  SELECT feed_id, bench_id, string_split(line, ',') AS p FROM result_feed WHERE channel = 'saturated-pixels'
)
SELECT feed_id, bench_id, CAST(p[1] AS BIGINT) AS seq_id, p[2] AS print_id, CAST(p[3] AS INTEGER) AS tile_id,
       CAST(p[4] AS INTEGER) AS saturated
FROM f
WHERE len(p) = 4
  AND regexp_full_match(p[1], '-?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(p[3], '-?[0-9]+') AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
  AND regexp_full_match(p[4], '-?[0-9]+') AND TRY_CAST(p[4] AS INTEGER) IS NOT NULL
"""
