"""Delivery rules on hand-built result lines (made up for the tests)."""

from __future__ import annotations

import json

import pytest
from builders import write_feed

from tilewatch.plans import delivery

B = "b" * 32
Q1, Q2, Q3 = "saturated-pixels", "saturated-rank", "centroids"


def q3(seq, text="[]"):
    return f"{seq},P0,0,1,{text}"


def test_resequence_from_32(spark, tmp_path):
    ids = [33, 32, 32, 35, 34, 37]
    write_feed(str(tmp_path), [(i, B, Q3, q3(s, "[]" if i != 2 else '[{"x":1.0,"y":2.0,"count":5}]'))
                               for i, s in enumerate(ids)])
    released = {r.seq_id: r for r in delivery.resequence_results(spark, str(tmp_path)).collect()}
    assert sorted(released) == [32, 33, 34, 35]
    # 32 arrives at feed 1 and releases 32, 33; its re-sent copy at feed 2 comes too late
    assert (released[32].feed_id, released[32].release_feed_id) == (1, 1)
    assert released[33].release_feed_id == 1 and released[33].row_no == 2
    assert released[35].release_feed_id == 4
    held = {r.seq_id: r.first_missing for r in delivery.held_results(spark, str(tmp_path)).collect()}
    assert held == {37: 36}
    deduped = {r.seq_id: (r.feed_id, r.copies, r.distinct_texts)
               for r in delivery.dedupe_results(spark, str(tmp_path)).collect()}
    assert deduped[32] == (1, 2, 2)


def test_first_copy_on_saturation_channel(spark, tmp_path):
    write_feed(str(tmp_path), [(0, B, Q1, "1,P0,1,3"), (1, B, Q1, "1,P0,1,4"), (2, B, Q1, "0,P0,0,0"),
                               (3, B, Q1, "5,P0,5,0"), (4, B, Q1, "5,P0,5,9"), (5, B, Q1, "-1,P0,0,0")])
    released = {r.seq_id: r.line for r in delivery.resequence_results(spark, str(tmp_path)).collect()}
    assert released == {0: "0,P0,0,0", 1: "1,P0,1,3"}
    deduped = {r.seq_id: r.line for r in delivery.dedupe_results(spark, str(tmp_path)).collect()}
    assert deduped[5] == "5,P0,5,0" and deduped[-1] == "-1,P0,0,0"
    held = {r.seq_id: r.first_missing for r in delivery.held_results(spark, str(tmp_path)).collect()}
    assert held == {5: 2, -1: None}


@pytest.mark.parametrize("channel,line,ok", [
    (Q1, "1,P0,2", False), (Q1, "x,P0,2,3", False), (Q1, "", False), (Q1, " ", False), (Q1, "1,,2,3", True),
    (Q1, "1,P0,2,3", True), (Q1, "99999999999,P0,2,3", True), (Q1, "1,P0,99999999999,3", False),
    (Q2, "1,P0,2" + ",(3;4),10.5" * 5, True), (Q2, "1,P0,2" + ",(-1;-1),-1.0" * 5, True),
    (Q2, "1,P0,2" + ",(3;4),10.5" * 4, False), (Q2, "1,P0,2" + ",(3,4),10.5" * 5, False),
    (Q2, "1,P0,2" + ",(3;4),NaN" * 5, False),
    (Q3, '32,P0,0,1,[{"x":6.0,"y":8.0,"count":5}]', True), (Q3, '32,P0,0,1,[{"count": 5, "y": 8, "x": 6}]', True),
    (Q3, "32,P0,0,1,[]", True), (Q3, '32,P0,0,1,[{"x":6.0,"y":8.0,"count":5}', False),
    (Q3, '32,P0,0,1,[{"x":6.0,"y":8.0}]', False), (Q3, "32,P0,0,1", False),
    (Q3, '32,P0,0,1,[{"x":6.0,"y":8.0,"count":5,"extra":1}]', True), ("other", "1,P0,2,3", False),
    (Q3, '32,P0,0,1,[{"x":6.0,"y":8.0,"count":5}][]', False), (Q3, '32,P0,0,1,[{"x":6.0,"y":8.0,"count":5}] x', False),
    (Q3, '32,P0,0,1,[{"x":6.0,"y":8.0,"count":5.5}]', False), (Q3, '32,P0,0,1,[{"x":"6","y":8.0,"count":5}]', False),
])
def test_line_shapes(spark, tmp_path, channel, line, ok):
    write_feed(str(tmp_path), [(7, B, channel, line)])
    rejected = delivery.rejected_lines(spark, str(tmp_path)).count()
    assert rejected == (0 if ok else 1)


def test_report_line_keeps_commas_in_json(spark, tmp_path):
    write_feed(str(tmp_path), [(1, B, Q3, '32,P0,0,1,[{"x":6.0,"y":8.0,"count":5},{"x":1.5,"y":2.0,"count":7}]')])
    row = delivery.parse_report_lines(spark, str(tmp_path)).first()
    assert [c.asDict() for c in row.centroids] == [{"x": 6.0, "y": 8.0, "count": 5}, {"x": 1.5, "y": 2.0, "count": 7}]


def test_ordered_csv_round_trip(spark, tmp_path):
    rows = [(i, B, Q3, q3(32 + i, '[{"x":1.0,"y":2.0,"count":5}]')) for i in range(5)]
    rows += [(10 + i, B, Q1, f"{i},P0,{i},0") for i in range(3)]
    write_feed(str(tmp_path), rows)
    back = delivery.ordered_csv(spark, str(tmp_path)).collect()
    q3_rows = sorted((r.row_no, r.fields) for r in back if r.channel == Q3)
    assert q3_rows[0] == (1, ["32", "P0", "0", "1", '[{"x":1.0,"y":2.0,"count":5}]'])
    assert len(q3_rows) == 5 and len([r for r in back if r.channel == Q1]) == 3


def test_delivery_job_accounts_for_every_line(spark, data_root):
    folder = f"{data_root}/odd"
    out = delivery.result_delivery_job(spark, folder).collect()
    for r in out:
        assert r.written + r.held == r.distinct_ids
        assert r.valid == r.received - r.rejected


def test_post_payloads_one_request_per_row(spark, tmp_path):
    line = '32,P0,0,1,[{"x":6.0,"y":8.0,"count":5}]'
    write_feed(str(tmp_path), [(1, B, Q3, line), (2, B, Q3, line), (3, B, Q3, "33,P0,1,0,[]")])
    got = {r.feed_id: r for r in delivery.post_payloads(spark, str(tmp_path)).collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1].path == f"/api/result/0/{B}/32"
    body = json.loads(got[1].body)
    assert body == {"batch_id": 32, "query": 0, "print_id": "P0", "tile_id": 0, "saturated": 1,
                    "centroids": [{"x": 6.0, "y": 8.0, "count": 5}]}


def test_failed_posts_are_logged_not_fatal(spark, tmp_path):
    from tilewatch.sinks.clients import HttpClientFactory, post_results, requests_for_reports
    write_feed(str(tmp_path), [(i, B, Q3, q3(32 + i)) for i in range(4)])
    requests = requests_for_reports(delivery.parse_report_lines(spark, str(tmp_path)))
    # nothing listens on this port, so every request fails with a connection error
    log = post_results(requests, HttpClientFactory("http://127.0.0.1:9")).collect()
    assert len(log) == 4
    assert all(r.http_status is None and r.error for r in log)
