"""Benchmark run reporting over the send and post logs.

A tile of a run is ``(bench_id, batch_id)`` in ``send_log``; its send time is
its earliest ``sent_at``. It is delivered when ``post_log`` has a 2xx post for it;
its delivery time is the earliest such ``posted_at``. Latency is delivery minus
send time in seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewatch.operators.scans import running_sum
from tilewatch.plans.delivery import parsed_feed
from tilewatch.sources import results as rs
from tilewatch.sources.tables import read_table

TILE = ["bench_id", "batch_id"]


def is_success(status: Column) -> Column:
    """A 2xx HTTP status."""
    return (status >= 200) & (status <= 299)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later`` at microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def sent_tiles(send_log: DataFrame) -> DataFrame:
    """One row per sent tile with its first send time and ids."""
    return send_log.groupBy(*TILE).agg(
        F.min("sent_at").alias("sent_at"), F.min_by("print_id", "sent_at").alias("print_id"),
        F.min_by("tile_id", "sent_at").alias("tile_id"), F.min_by("layer", "sent_at").alias("layer"))


def delivered_tiles(post_log: DataFrame) -> DataFrame:
    """First successful post time per tile."""
    return (post_log.filter(is_success(F.col("http_status")))
            .groupBy(*TILE).agg(F.min("posted_at").alias("delivered_at")))


def tile_latencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sent tiles with their delivery time and latency (null when not delivered)."""
    sent = sent_tiles(read_table(spark, data_dir, "send_log"))
    delivered = delivered_tiles(read_table(spark, data_dir, "post_log"))
    return (sent.join(delivered, TILE, "left")
            .withColumn("latency", seconds_between(F.col("delivered_at"), F.col("sent_at"))))


def exact_p99(latencies: DataFrame, q: float = 0.99) -> DataFrame:
    """Smallest latency L per run with at least ``q`` of the run's latencies <= L.

    Exact and parallel: latencies are counted per distinct value (in microseconds),
    a chunked running sum orders the values, and the answer is the first value
    whose cumulative count reaches ``ceil(q * n)``. No run is gathered in one task.
    """
    lat = latencies.filter(F.col("latency").isNotNull()).select(
        "bench_id", (F.unix_micros("delivered_at") - F.unix_micros("sent_at")).alias("micros"))
    counts = lat.groupBy("bench_id", "micros").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("bench_id").agg(F.sum("n").alias("total"))
    cum = running_sum(counts, ["bench_id"], "micros", "n", "cum")
    target = F.ceil(F.col("total") * F.lit(q))
    return (cum.join(totals, "bench_id").filter(F.col("cum") >= target)
            .groupBy("bench_id").agg((F.min("micros") / F.lit(1_000_000.0)).alias("latency_p99")))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: tiles sent, delivered, missing, throughput and latency mean/min/max/p99."""
    runs = read_table(spark, data_dir, "bench_runs").select("bench_id")
    tiles = tile_latencies(spark, data_dir)
    stats = tiles.groupBy("bench_id").agg(
        F.count(F.lit(1)).alias("count"), F.count("delivered_at").alias("delivered"),
        F.min("sent_at").alias("first_sent"), F.max("delivered_at").alias("last_delivered"),
        F.avg("latency").alias("latency_mean"), F.min("latency").alias("latency_min"),
        F.max("latency").alias("latency_max"))
    p99 = exact_p99(tiles)
    span = seconds_between(F.col("last_delivered"), F.col("first_sent"))
    return (runs.join(stats, "bench_id", "left").join(p99, "bench_id", "left")
            .select("bench_id", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                    F.coalesce("delivered", F.lit(0)).cast("long").alias("delivered"),
                    (F.coalesce("count", F.lit(0)) - F.coalesce("delivered", F.lit(0))).cast("long").alias("missing"),
                    F.when((F.col("delivered") > 0) & (span > 0), F.col("delivered") / span).alias("throughput"),
                    "latency_mean", "latency_min", "latency_max", "latency_p99"))


def run_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tiles sent and delivered in each minute of a run, and how many wait at its end.

    Minutes count from the run's first send, up to the last with a send or a delivery; empty ones are
    there too. A backlog that grows while tiles are delivered at a steady pace is queueing. Only the
    minutes with events are counted from the logs; the empty ones are filled in afterwards.
    """
    tiles = tile_latencies(spark, data_dir)
    begins = tiles.groupBy("bench_id").agg(F.min("sent_at").alias("begin"))

    def minute(moment: str) -> Column:
        passed = F.floor((F.unix_micros(moment) - F.unix_micros("begin")) / F.lit(60_000_000))
        return F.when(F.col(moment).isNotNull(), F.greatest(passed, F.lit(0))).cast("bigint")

    events = tiles.join(begins, "bench_id").select("bench_id", F.explode(F.array(
        F.struct(minute("sent_at").alias("minute"), F.lit(1).alias("sent"), F.lit(0).alias("delivered")),
        F.struct(minute("delivered_at").alias("minute"), F.lit(0).alias("sent"), F.lit(1).alias("delivered")))).alias("e"))
    counts = (events.select("bench_id", "e.*").filter("minute is not null").groupBy("bench_id", "minute")
              .agg(F.sum("sent").alias("sent"), F.sum("delivered").alias("delivered")))
    grid = counts.groupBy("bench_id").agg(F.max("minute").alias("last")).select(
        "bench_id", F.explode(F.sequence(F.lit(0).cast("bigint"), "last")).alias("minute"))
    dense = grid.join(counts, ["bench_id", "minute"], "left").fillna(0, ["sent", "delivered"])
    return running_sum(dense.withColumn("_change", F.col("sent") - F.col("delivered")), ["bench_id"], "minute", "_change",
                       "backlog").select("bench_id", "minute", "sent", "delivered", "backlog")


def missing_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sent tiles that never got a successful post, with their post attempts."""
    sent = sent_tiles(read_table(spark, data_dir, "send_log"))
    posts = read_table(spark, data_dir, "post_log").groupBy(*TILE).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(is_success(F.col("http_status"))).alias("ok"))
    joined = sent.join(posts, TILE, "left").filter(F.coalesce(F.col("ok"), F.lit(0)) == 0)
    return joined.select("bench_id", "batch_id", "print_id", "tile_id", "layer",
                         F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
                         (F.col("layer") < 2).alias("warmup"))


def duplicate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tiles of a run posted more than once, with their success count and time span."""
    posts = read_table(spark, data_dir, "post_log")
    return (posts.groupBy(*TILE).agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(is_success(F.col("http_status"))).alias("successes"),
        F.min("posted_at").alias("first_at"), F.max("posted_at").alias("last_at"))
        .filter(F.col("posts") >= 2))


def post_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed posts per run and HTTP status (no response forms its own group)."""
    posts = read_table(spark, data_dir, "post_log")
    failed = posts.filter(F.col("http_status").isNull() | ~is_success(F.col("http_status")))
    return failed.groupBy("bench_id", "http_status").agg(
        F.count(F.lit(1)).alias("failures"), F.countDistinct("batch_id").alias("tiles"),
        F.min("posted_at").alias("first_at"), F.max("posted_at").alias("last_at"))


def latency_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate latency percentiles per run (rank error about 1/accuracy of n), exact n."""
    tiles = tile_latencies(spark, data_dir).filter(F.col("latency").isNotNull())
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], accuracy)
    return tiles.groupBy("bench_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "bench_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def distinct_delivered_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct tiles delivered per run and UTC day (HyperLogLog++, relative sd ``rsd``)."""
    posts = read_table(spark, data_dir, "post_log").filter(is_success(F.col("http_status")))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("posted_at") / 86400).cast("int"))
    return posts.groupBy("bench_id", day.alias("day")).agg(
        F.approx_count_distinct("batch_id", rsd).cast("long").alias("tiles"))


def throughput_by_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs grouped by engine and sending pace: tiles, missing results, mean throughput and latency."""
    runs = read_table(spark, data_dir, "bench_runs").select("bench_id", "engine", "burst", "interval_s")
    summary = run_summary(spark, data_dir)
    return (runs.join(summary, "bench_id", "left").groupBy("engine", "burst", "interval_s").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("count").cast("long").alias("tiles"),
        F.sum("missing").cast("long").alias("missing"), F.avg("throughput").alias("mean_throughput"),
        F.avg("latency_mean").alias("mean_latency")))


def channel_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and channel: seconds from a tile's first send to its first valid result line."""
    valid = rs.valid_rows(parsed_feed(spark, data_dir))
    first_line = valid.groupBy("bench_id", "channel", F.col("seq_id").alias("batch_id")).agg(
        F.min("received_at").alias("received_at"))
    sent = read_table(spark, data_dir, "send_log").groupBy(*TILE).agg(F.min("sent_at").alias("sent_at"))
    lag = first_line.join(sent, TILE).withColumn("lag", seconds_between(F.col("received_at"), F.col("sent_at")))
    return lag.groupBy("bench_id", "channel").agg(
        F.count(F.lit(1)).alias("tiles"), F.avg("lag").alias("mean_lag"), F.max("lag").alias("max_lag"),
        F.count_if(F.col("lag") < 0).alias("negative"))


# Reference SQL (DuckDB dialect) over the raw tables, used to test the jobs above.

RUN_SUMMARY_SQL = """
WITH sent AS (
  SELECT bench_id, batch_id, min(sent_at) AS sent_at FROM send_log GROUP BY bench_id, batch_id
), ok AS (
  SELECT bench_id, batch_id, min(posted_at) AS delivered_at FROM post_log
  WHERE http_status BETWEEN 200 AND 299 GROUP BY bench_id, batch_id
), t AS (
  SELECT s.bench_id, s.sent_at, o.delivered_at,
         (epoch_us(o.delivered_at) - epoch_us(s.sent_at)) / 1e6 AS latency
  FROM sent s LEFT JOIN ok o ON s.bench_id = o.bench_id AND s.batch_id = o.batch_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY bench_id ORDER BY latency) AS rn,
         count(latency) OVER (PARTITION BY bench_id) AS n
  FROM t WHERE latency IS NOT NULL
), p99 AS (
  SELECT bench_id, min(latency) AS latency_p99 FROM ranked WHERE rn >= ceil(0.99 * n) GROUP BY bench_id
), agg AS (
  SELECT bench_id, count(*) AS cnt, count(delivered_at) AS delivered, min(sent_at) AS first_sent,
         max(delivered_at) AS last_delivered, avg(latency) AS latency_mean, min(latency) AS latency_min,
         max(latency) AS latency_max
  FROM t GROUP BY bench_id
)
SELECT r.bench_id, CAST(coalesce(a.cnt, 0) AS BIGINT) AS count, CAST(coalesce(a.delivered, 0) AS BIGINT) AS delivered,
       CAST(coalesce(a.cnt, 0) - coalesce(a.delivered, 0) AS BIGINT) AS missing,
       CASE WHEN a.delivered > 0
            THEN a.delivered / ((epoch_us(a.last_delivered) - epoch_us(a.first_sent)) / 1e6) END AS throughput,
       a.latency_mean, a.latency_min, a.latency_max, p.latency_p99
FROM bench_runs r LEFT JOIN agg a ON r.bench_id = a.bench_id LEFT JOIN p99 p ON r.bench_id = p.bench_id
"""

MISSING_RESULTS_SQL = """
WITH sent AS (
  SELECT bench_id, batch_id, arg_min(print_id, sent_at) AS print_id, arg_min(tile_id, sent_at) AS tile_id,
         arg_min(layer, sent_at) AS layer
  FROM send_log GROUP BY bench_id, batch_id
), posts AS (
  SELECT bench_id, batch_id, count(*) AS attempts,
         count(*) FILTER (WHERE http_status BETWEEN 200 AND 299) AS ok
  FROM post_log GROUP BY bench_id, batch_id
)
SELECT s.bench_id, s.batch_id, s.print_id, s.tile_id, s.layer, CAST(coalesce(p.attempts, 0) AS BIGINT) AS attempts,
       s.layer < 2 AS warmup
FROM sent s LEFT JOIN posts p ON s.bench_id = p.bench_id AND s.batch_id = p.batch_id
WHERE coalesce(p.ok, 0) = 0
"""

DUPLICATE_POSTS_SQL = """
SELECT bench_id, batch_id, count(*) AS posts,
       count(*) FILTER (WHERE http_status BETWEEN 200 AND 299) AS successes,
       min(posted_at) AS first_at, max(posted_at) AS last_at
FROM post_log GROUP BY bench_id, batch_id HAVING count(*) >= 2
"""

POST_FAILURES_SQL = """
SELECT bench_id, http_status, count(*) AS failures, count(DISTINCT batch_id) AS tiles,
       min(posted_at) AS first_at, max(posted_at) AS last_at
FROM post_log WHERE http_status IS NULL OR http_status NOT BETWEEN 200 AND 299
GROUP BY bench_id, http_status
"""

THROUGHPUT_BY_PACING_SQL = """
WITH summary AS (""" + RUN_SUMMARY_SQL + """)
SELECT r.engine, r.burst, r.interval_s, count(*) AS runs, CAST(sum(s.count) AS BIGINT) AS tiles,
       CAST(sum(s.missing) AS BIGINT) AS missing, avg(s.throughput) AS mean_throughput,
       avg(s.latency_mean) AS mean_latency
FROM bench_runs r LEFT JOIN summary s ON r.bench_id = s.bench_id
GROUP BY r.engine, r.burst, r.interval_s
"""

RUN_BACKLOG_SQL = """
WITH sent AS (
  SELECT bench_id, batch_id, min(sent_at) AS sent_at FROM send_log GROUP BY bench_id, batch_id
), ok AS (
  SELECT bench_id, batch_id, min(posted_at) AS delivered_at FROM post_log
  WHERE http_status BETWEEN 200 AND 299 GROUP BY bench_id, batch_id
), t AS (
  SELECT s.bench_id, s.sent_at, o.delivered_at, min(s.sent_at) OVER (PARTITION BY s.bench_id) AS start
  FROM sent s LEFT JOIN ok o ON s.bench_id = o.bench_id AND s.batch_id = o.batch_id
), e AS (
  SELECT bench_id, (epoch_us(sent_at) - epoch_us(start)) // 60000000 AS minute, 1 AS sent, 0 AS delivered FROM t
  UNION ALL
  SELECT bench_id, greatest(epoch_us(delivered_at) - epoch_us(start), 0) // 60000000, 0, 1 FROM t WHERE delivered_at IS NOT NULL
), grid AS (
  SELECT bench_id, unnest(range(0, max(minute) + 1)) AS minute FROM e GROUP BY bench_id
), c AS (
  SELECT g.bench_id, g.minute, coalesce(sum(e.sent), 0) AS sent, coalesce(sum(e.delivered), 0) AS delivered
  FROM grid g LEFT JOIN e ON g.bench_id = e.bench_id AND g.minute = e.minute GROUP BY g.bench_id, g.minute
)
SELECT bench_id, CAST(minute AS BIGINT) AS minute, CAST(sent AS BIGINT) AS sent, CAST(delivered AS BIGINT) AS delivered,
       CAST(sum(sent - delivered) OVER (PARTITION BY bench_id ORDER BY minute) AS BIGINT) AS backlog
FROM c
"""
