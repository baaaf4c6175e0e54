"""Approximate queries stay within their stated error against exact values."""

from __future__ import annotations

import bisect
import math
import os

import pytest
from pyspark.sql import functions as F

from tilewatch.plans import monitor, runs


def rank_ok(sorted_values, value, q, slack):
    n = len(sorted_values)
    target = math.ceil(q * n)
    lo = bisect.bisect_left(sorted_values, value) + 1
    hi = bisect.bisect_right(sorted_values, value)
    return lo <= hi and lo <= target + slack and hi >= target - slack


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_deviation_quantiles(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    devs = {}
    for r in monitor.box_deviation(spark, folder).select("print_id", "deviation").collect():
        devs.setdefault(r.print_id, []).append(r.deviation)
    out = monitor.deviation_quantiles_approx(spark, folder).collect()
    assert {r.print_id for r in out} == set(devs)
    exact_above = {r.print_id: r["count"] for r in monitor.box_outliers(spark, folder).groupBy("print_id").count()
                   .collect()}
    for r in out:
        values = sorted(devs[r.print_id])
        assert r.n == len(values)
        slack = 0.001 * len(values) + 1
        for q, v in ((0.5, r.p50), (0.99, r.p99), (0.999, r.p999)):
            assert rank_ok(values, v, q, slack)
        assert r.above_6000 == exact_above.get(r.print_id, 0)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_latency_quantiles(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    lat = {}
    for r in runs.tile_latencies(spark, folder).filter("latency IS NOT NULL").collect():
        lat.setdefault(r.bench_id, []).append(r.latency)
    for r in runs.latency_quantiles_approx(spark, folder).collect():
        values = sorted(lat[r.bench_id])
        assert r.n == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_ok(values, v, q, 0.01 * len(values) + 1)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_distinct_delivered(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    posts = spark.read.parquet(os.path.join(folder, "post_log.parquet")).filter("http_status BETWEEN 200 AND 299")
    exact = {(r.bench_id, r.day): r.n for r in posts.groupBy("bench_id", F.to_date("posted_at").alias("day"))
             .agg(F.countDistinct("batch_id").alias("n")).collect()}
    got = {(r.bench_id, r.day): r.tiles for r in runs.distinct_delivered_approx(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n
