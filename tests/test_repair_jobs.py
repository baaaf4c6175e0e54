"""Jobs that audit and repair runs, against rows worked out by hand. All logs and lines here are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from builders import BASE_TIME, write_feed
from oracle import assert_same_rows

from tilewatch.operators.corrections import report_corrections
from tilewatch.plans import delivery, runs, tiles
from tilewatch.sinks.tables import read_current
from tilewatch.sources.results import Q1, Q2, Q3
from tilewatch.sources.tables import SCHEMAS


def write_log(spark, folder: str, name: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def at(seconds: float) -> dt.datetime:
    return BASE_TIME + dt.timedelta(seconds=seconds)


def test_backlog_counts_each_tile_once_and_fills_minutes(spark, tmp_path):
    sent = [(0, 0), (1, 30), (2, 59.999999), (3, 60), (0, 70)]
    write_log(spark, str(tmp_path), "send_log", [(i, "r", b, "P", 0, 0, at(s)) for i, (b, s) in enumerate(sent)])
    posts = [(0, 200, 10), (0, 200, 200), (1, 500, 20), (1, 201, 185), (9, 200, 5), (2, None, 61), (3, 200, -5)]
    write_log(spark, str(tmp_path), "post_log", [(i, "r", 0, b, at(s), status, None) for i, (b, status, s) in enumerate(posts)])
    got = sorted(tuple(r) for r in runs.run_backlog(spark, str(tmp_path)).collect())
    assert got == [("r", 0, 3, 2, 1), ("r", 1, 1, 0, 2), ("r", 2, 0, 0, 2), ("r", 3, 0, 1, 1)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backlog_agrees_with_the_summary(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(runs.run_backlog(spark, folder), folder, runs.RUN_BACKLOG_SQL)
    last, sent = {}, {}
    for r in sorted(runs.run_backlog(spark, folder).collect()):
        last[r.bench_id], sent[r.bench_id] = r.backlog, sent.get(r.bench_id, 0) + r.sent
    for r in runs.run_summary(spark, folder).collect():
        assert (r["count"], r.missing) == (sent.get(r.bench_id, 0), last.get(r.bench_id, 0))


def test_reposting_leaves_only_what_failed(spark, tmp_path):
    class OddClient:
        """Refuses results with an odd number."""

        def post(self, path, body, request_id=None):
            if json.loads(body)["batch_id"] % 2:
                raise ConnectionError("refused")
            return 204, None

        def close(self):
            pass

    folder, ledger = str(tmp_path), str(tmp_path / "ledger")
    found = '[{"x":6.0,"y":8.0,"count":5}]'
    lines = [(1, 32, "[]"), (2, 33, "[]"), (3, 34, "[]"), (4, 34, found), (5, 36, "[]"), (6, -1, "[]"), (7, 41, found)]
    write_feed(folder, [(i, "r", Q3, f"{b},P,0,1,{c}") for i, b, c in lines] + [(8, "r", Q1, "50,P,0,1"), (9, "r", Q3, "51,P,0,1,[")])
    posts = [(32, 200), (33, 500), (33, None), (36, 404), (41, 199)]
    write_log(spark, folder, "post_log", [(i, "r", 0, b, at(i), status, None) for i, (b, status) in enumerate(posts)])

    def repost():
        return sorted((r.batch_id, r.feed_id, len(r.centroids), r.attempts)
                      for r in delivery.repost_undelivered(spark, folder, OddClient, ledger).collect())

    assert repost() == [(33, 2, 0, 2), (34, 3, 0, 0), (36, 5, 0, 1), (41, 7, 1, 1)]  # 34 was released with its first copy
    assert repost() == [(33, 2, 0, 2), (41, 7, 1, 1)]
    statuses = [(r.batch_id, r.http_status) for r in read_current(spark, f"{ledger}/posts").collect()]
    assert sorted(statuses, key=str) == [(33, None), (33, None), (34, 204), (36, 204), (41, None), (41, None)]


def test_contradicting_channels_are_found(spark, tmp_path):
    full, short = ",(1;2),9.0" * 5, ",(1;2),9.0" * 4 + ",(-1;-1),-1.0"
    defect = '[{"x":6.0,"y":8.0,"count":5}]'
    lines = [(Q1, "40,P,0,1"), (Q2, f"40,P,0{full}"), (Q3, f"40,P,0,1,{defect}"),  # agree
             (Q1, "41,P,0,1"), (Q3, "41,p,0,1,[]"),  # another print
             (Q1, "42,P,0,1"), (Q3, "42,P,0,2,[]"), (Q2, f"42,P,0{short}"),  # another count; no defect, so few outliers are fine
             (Q2, f"43,P,0{short}"), (Q3, f"43,P,0,0,{defect}"),  # a defect with four outliers
             (Q2, f"44,P,0{short}"), (Q1, "-1,P,0,0"), (Q3, "-1,Q,0,0,[]"), (Q1, "45,P,0,1"), (Q3, "45,P,1,x,[]")]
    write_feed(str(tmp_path), [(i, "r", channel, line) for i, (channel, line) in enumerate(lines)])
    got = sorted(tuple(r)[1:] for r in delivery.cross_check_channels(spark, str(tmp_path)).collect())
    assert got == [(41, True, False, False), (42, False, True, False), (43, False, False, True)]


def test_corrections_name_each_difference(spark):
    schema = "seq_id long, print_id string, tile_id int, saturated int, centroids array<struct<x:double,y:double,count:int>>"
    one, moved, close = [(1.0, 2.0, 5)], [(1.0, 2.1, 5)], [(1.0, 2.0 + 1e-12, 5)]
    old = spark.createDataFrame([(1, "P", 0, 1, one), (2, "P", 0, 1, []), (3, "P", 0, 1, one), (4, "P", 0, 1, one), (5, "P", 0, 1, [])], schema)
    new = spark.createDataFrame([(1, "P", 0, 1, close), (3, "P", 0, 1, moved), (4, "P", 0, 1, []), (5, "P", 0, 1, []), (6, "P", 0, 3, [])], schema)
    got = {r.seq_id: (r.change, r.saturated, r.old_centroids, r.new_centroids) for r in report_corrections(old, new).collect()}
    assert {i: (c, s, None if a is None else len(a), None if b is None else len(b)) for i, (c, s, a, b) in got.items()} == {
        2: ("removed", 1, 0, None), 3: ("changed", 1, 1, 1), 4: ("changed", 1, 1, 0), 6: ("added", 3, None, 0)}
