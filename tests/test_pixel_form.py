"""Pixel-row deviation (pure Catalyst) equals the tile-row numpy form."""

from __future__ import annotations

import os

import pytest

from tilewatch.operators.deviation import explode_outliers, outlier_sets
from tilewatch.operators.pixel_deviation import offsets_table, pixel_outliers
from tilewatch.operators.pixels import tile_pixels
from tilewatch.operators.windows import layer_windows
from tilewatch.plans.tiles import accepted_tiles


@pytest.mark.parametrize("profile,scale,threshold", [
    ("box", "sf0.01", 6000), ("diamond", "sf0.01", 6000), ("boxsum", "sf0.001", 6000), ("box", "sf0.001", None)])
def test_pixel_rows_match_tile_rows(spark, data_root, profile, scale, threshold):
    tiles = accepted_tiles(spark, os.path.join(data_root, scale))
    windows = layer_windows(tiles)
    want = explode_outliers(outlier_sets(windows, tiles, profile, threshold)).select("seq_id", "x", "y", "num", "den")
    got = pixel_outliers(windows, tile_pixels(tiles), profile, threshold).select("seq_id", "x", "y", "num", "den")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_offsets_sizes(spark):
    assert [offsets_table(spark, p).count() for p in ("box", "diamond", "boxsum")] == [59, 79, 46]
