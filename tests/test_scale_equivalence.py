"""Chunked windows and scans give exactly what a plain per-key window gives, for any chunk size."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tilewatch.operators.scans import running_max, running_sum
from tilewatch.operators.windows import layer_windows
from tilewatch.plans.tiles import accepted_tiles


def plain_windows(tiles, keys):
    w = Window.partitionBy(*keys).orderBy("batch_id")
    ids = tiles.select("batch_id", "print_id", "tile_id", "layer")
    frame = F.collect_list(F.struct("batch_id", "layer")).over(w.rowsBetween(-2, 0))
    return (ids.withColumn("m", frame).filter(F.size("m") == 3)
            .select(F.col("batch_id").alias("seq_id"), F.transform("m", lambda s: s.layer).alias("layers"),
                    F.transform("m", lambda s: s.batch_id).alias("batch_ids")))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("keys", [("print_id", "tile_id"), ("tile_id",)])
@pytest.mark.parametrize("chunk", [1, 7, 1 << 16])
def test_windows_match_plain(spark, data_root, scale, keys, chunk):
    tiles = accepted_tiles(spark, os.path.join(data_root, scale))
    got = layer_windows(tiles, keys=keys, chunk=chunk).select("seq_id", "layers", "batch_ids")
    want = plain_windows(tiles, list(keys))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_running_scans_match_plain(spark):
    rows = [(g, o, (o * 37 + len(g) * 11 + ord(g[0])) % 23) for g in ("a", "bb", "c")
            for o in range(0, 300, 3 if g == "a" else 7)]
    df = spark.createDataFrame(rows, "g string, o long, v long")
    w = Window.partitionBy("g").orderBy("o")
    want = (df.withColumn("mx", F.max("v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("prev", F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("total", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    for chunk in (1, 5, 40, 1000):
        got = running_max(df, ["g"], "o", "v", "mx", chunk)
        got = running_max(got, ["g"], "o", "v", "prev", chunk, inclusive=False)
        got = running_sum(got, ["g"], "o", "v", "total", chunk)
        assert got.select(*want.columns).exceptAll(want).count() == 0
        assert got.count() == want.count()
