"""Defect tracks against a plain union-find over the same reports."""

from __future__ import annotations

import os

from tilewatch.operators.tracks import defect_tracks
from tilewatch.plans import monitor


def brute_tracks(reports):
    by_key = {}
    for r in reports:
        by_key.setdefault((r.print_id, r.tile_id), []).append(r)
    parent = {}

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a

    members = {}
    for key, rows in by_key.items():
        rows.sort(key=lambda r: r.seq_id)
        for r in rows:
            for i, c in enumerate(r.centroids):
                parent[(r.seq_id, i)] = (r.seq_id, i)
                members[(r.seq_id, i)] = (key, c["count"])
        for prev, cur in zip(rows, rows[1:]):
            for i, c in enumerate(cur.centroids):
                for j, p in enumerate(prev.centroids):
                    if (c["x"] - p["x"]) ** 2 + (c["y"] - p["y"]) ** 2 <= 400:
                        a, b = find((cur.seq_id, i)), find((prev.seq_id, j))
                        if a != b:
                            parent[max(a, b)] = min(a, b)
    tracks = {}
    for node in parent:
        tracks.setdefault(find(node), []).append(node)
    out = {}
    for root, nodes in tracks.items():
        first = min(nodes)
        out[first] = (max(n[0] for n in nodes), len({n[0] for n in nodes}), len(nodes),
                      sum(members[n][1] for n in nodes))
    return out


def test_tracks_match_union_find(spark, data_root):
    reports = monitor.tile_reports(spark, os.path.join(data_root, "sf0.01"))
    got = {(r.first_seq, r.first_cluster): (r.last_seq, r.reports, r.centroids, r.points)
           for r in defect_tracks(reports).collect()}
    assert got == brute_tracks(reports.collect())


def test_chain_across_many_reports(spark):
    # a made-up defect drifting one pixel per layer over 40 reports of one tile position
    rows = [("P", 0, s, [{"x": 10.0 + s, "y": 5.0, "count": 5}]) for s in range(40)]
    rows.append(("P", 0, 40, []))
    rows.append(("P", 0, 41, [{"x": 50.0, "y": 5.0, "count": 6}]))
    df = spark.createDataFrame(rows, "print_id string, tile_id int, seq_id long, "
                                     "centroids array<struct<x:double,y:double,count:int>>")
    got = sorted((r.first_seq, r.reports, r.points) for r in defect_tracks(df).collect())
    assert got == [(0, 40, 200), (41, 1, 6)]


def test_parallel_tracks_that_merge_are_one(spark):
    # two made-up defects side by side for 225 reports, then one between them
    rows = [("P", 0, s, [{"x": 10.0, "y": 5.0, "count": 5}, {"x": 10.0, "y": 35.0, "count": 5}]) for s in range(225)]
    rows.append(("P", 0, 225, [{"x": 10.0, "y": 20.0, "count": 7}]))
    df = spark.createDataFrame(rows, "print_id string, tile_id int, seq_id long, "
                                     "centroids array<struct<x:double,y:double,count:int>>")
    got = [(r.first_seq, r.first_cluster, r.reports, r.centroids) for r in defect_tracks(df).collect()]
    assert got == [(0, 0, 226, 451)]
