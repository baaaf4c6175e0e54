"""The one-shuffle sliding walk gives exactly the outlier sets of the gather-per-window path."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tilewatch.operators.deviation import outlier_sets
from tilewatch.operators.sliding import sliding_outlier_sets
from tilewatch.operators.windows import layer_windows
from tilewatch.plans.tiles import accepted_tiles


def canon(sets):
    return sets.select("seq_id", "print_id", "tile_id", "layers", "saturated", F.to_json("outliers").alias("o"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("chunk", [1, 5, 1 << 16])
@pytest.mark.parametrize("keys", [("print_id", "tile_id"), ("tile_id",)])
def test_walk_matches_gather(spark, data_root, scale, chunk, keys):
    tiles = accepted_tiles(spark, os.path.join(data_root, scale), materialize=True)
    windows = layer_windows(tiles, keys=keys, chunk=chunk)
    want = canon(outlier_sets(windows, tiles, "box", 6000))
    got = canon(sliding_outlier_sets(tiles, "box", 6000, keys=keys, chunk=chunk))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


@pytest.mark.parametrize("profile,threshold", [("diamond", 6000), ("boxsum", 6000), ("box", None)])
def test_walk_matches_gather_profiles(spark, data_root, profile, threshold):
    tiles = accepted_tiles(spark, os.path.join(data_root, "sf0.001"), materialize=True)
    want = canon(outlier_sets(layer_windows(tiles, chunk=7), tiles, profile, threshold))
    got = canon(sliding_outlier_sets(tiles, profile, threshold, chunk=7))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
