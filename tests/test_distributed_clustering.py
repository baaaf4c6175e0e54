"""DBSCAN as joins equals the per-window grid DBSCAN."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tilewatch.operators.clustering import cluster_points
from tilewatch.operators.distributed_clustering import cluster_points_distributed
from tilewatch.plans import monitor


def same(a, b):
    cols = ["seq_id", "x", "y", "cluster", "role"]
    a, b = a.select(*cols), b.select(*cols)
    return a.count() == b.count() and a.exceptAll(b).count() == 0


def test_box_outliers(spark, data_root):
    pts = monitor.box_outliers(spark, os.path.join(data_root, "sf0.01")).select("seq_id", "x", "y")
    assert same(cluster_points_distributed(pts), cluster_points(pts))


@pytest.mark.parametrize("scan", ["xy", "yx"])
def test_dense_and_shared_border(spark, scan):
    rng = np.random.default_rng(5)
    rows = []
    # made-up point sets: two dense blobs, a sparse scatter and a border point between two clusters
    for seq, (h, w, fill) in enumerate([(30, 40, 0.9), (60, 20, 0.2), (12, 90, 0.5)]):
        for x in range(h):
            for y in range(w):
                if rng.random() < fill:
                    rows.append((seq, x, y))
    rows += [(7, 0, y) for y in (0, 1, 2, 3, 10, 30, 50, 57, 58, 59, 60)]
    pts = spark.createDataFrame(rows, "seq_id long, x int, y int")
    assert same(cluster_points_distributed(pts, scan=scan), cluster_points(pts, scan=scan))
