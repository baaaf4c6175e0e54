"""Defects on the whole plate and their images, against rows worked out by hand and the laws they obey."""

from __future__ import annotations

import numpy as np

from tilewatch.operators.deviation import window_deviation
from tilewatch.operators.plates import plate_defects
from tilewatch.operators.profiles import BOX
from tilewatch.plans import monitor

SETS = "print_id string, tile_id int, layers array<int>, outliers array<struct<x:int,y:int>>"


def test_defect_across_tile_borders_is_one(spark):
    """Tiles are 10 by 17 pixels at most, so tile 1 begins in column 17 and tile 4 in row 10."""
    sets = spark.createDataFrame([
        ("P", 0, [0, 1, 2], [(9, 15), (9, 16)]), ("P", 0, [1, 2, 2], [(9, 16)]), ("P", 1, [0, 1, 2], [(9, 0)]),
        ("P", 4, [0, 1, 2], [(0, 15), (0, 16)]), ("P", 2**31 - 1, [0, 1, 2], [(0, y) for y in range(6)]),
        ("P", 3, [1, 2, 3], [(0, 0)]), ("Q", 0, [0, 1, 2], []), ("Q", -1, [0, 1, 2], [(1, y) for y in range(5)])], SETS)
    tiles = spark.createDataFrame([("P", 10, 5), ("P", 4, 17), ("Q", 3, 8)], "print_id string, height int, width int")
    got = sorted(tuple(r) for r in plate_defects(sets, tiles).collect())
    last = 10.0 * ((2**31 - 1) // 4)
    assert got == [("P", 2, 0, 9.4, 15.8, 5, 3), ("P", 2, 1, last, 3 * 17 + 2.5, 6, 1), ("Q", 2, 0, -2.0, 26.0, 5, 1)]


def test_plate_keeps_every_clustered_point(spark, sf_small):
    plate = monitor.plate_defects(spark, sf_small).collect()
    alone = monitor.cluster_centroids(spark, sf_small).agg({"count": "sum"}).first()[0]
    assert sum(r["count"] for r in plate) >= alone > 0
    assert any(r.tiles > 1 for r in plate)


def test_images_alone_give_the_deviations(spark, sf_small):
    outliers = {(r.seq_id, r.x, r.y): r.deviation for r in monitor.box_outliers(spark, sf_small).collect()}
    images = {(r.seq_id, r.cluster): r for r in monitor.defect_images(spark, sf_small).collect()}
    members = monitor.cluster_points(spark, sf_small).where("cluster is not null").collect()
    assert {(r.seq_id, r.cluster) for r in members} == set(images)
    found = {}
    for key, r in images.items():
        x, y, num, den = window_deviation([np.array(i).reshape(r.height, r.width) for i in r.images], BOX, None)
        found[key] = dict(zip(zip((x + r.top).tolist(), (y + r.left).tolist()), (num / den).tolist()))
    assert all(found[r.seq_id, r.cluster][r.x, r.y] == outliers[r.seq_id, r.x, r.y] for r in members)
