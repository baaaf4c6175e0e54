"""Defects on the whole build plate, so that one lying across tile borders is found once, at its full size.

The tiles of a layer are parts of one image of the plate. Their outliers are put in their places on it
and clustered by the rules of :mod:`tilewatch.operators.clustering`. A group is one layer of one print,
so its points are at most the pixels of one plate image, however long the print runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewatch.operators.clustering import EPS, MIN_SAMPLES, centroids, dbscan
from tilewatch.session import ship_package

TILES_PER_ROW = 4
_DEFECTS = "array<struct<x:double,y:double,count:int,tiles:int>>"


def plate_defects(sets: DataFrame, tiles: DataFrame, per_row: int = TILES_PER_ROW, eps: float = EPS,
                  min_samples: int = MIN_SAMPLES) -> DataFrame:
    """Clusters per print and layer: ``cluster`` (from 0), mean ``x`` and ``y`` on the plate, ``count``, ``tiles``.

    ``sets`` holds each window's ``outliers``, which belong to the layer of its top tile. Tiles lie in rows
    of ``per_row``, each as large as the print's largest tile. Points found by two windows of the same
    layer and position count once; ``tiles`` is how many tile positions a defect touches.
    """
    ship_package(sets.sparkSession)

    @F.arrow_udf(_DEFECTS)
    def cluster(points: pa.Array, height: pa.Array, width: pa.Array) -> pa.Array:
        found = []
        for some, rows, columns in zip(points, height.to_pylist(), width.to_pylist(), strict=True):
            tile, x, y = (some.values.field(c).to_numpy().astype(np.int64) for c in ("tile_id", "x", "y"))
            row, column = np.divmod(tile, per_row)
            places, first = np.unique(np.c_[rows * row + x, columns * column + y], axis=0, return_index=True)
            label, _ = dbscan(*places.T, eps, min_samples)
            touched = np.unique(np.c_[label, tile[first]][label >= 0], axis=0)
            touched = np.bincount(touched[:, 0]).tolist()
            found.append([{"x": a, "y": b, "count": n, "tiles": t}
                          for (a, b, n), t in zip(centroids(*places.T, label), touched, strict=True)])
        return pa.array(found, pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64()),
                                                   ("count", pa.int32()), ("tiles", pa.int32())])))

    sizes = tiles.groupBy("print_id").agg(F.max("height").alias("height"), F.max("width").alias("width"))
    points = F.transform("outliers", lambda o: F.struct("tile_id", o.x.alias("x"), o.y.alias("y")))
    layers = (sets.where(F.size("outliers") > 0)
              .select("print_id", F.element_at("layers", -1).alias("layer"), points.alias("points"))
              .groupBy("print_id", "layer").agg(F.flatten(F.collect_list("points")).alias("points")))
    return (layers.join(sizes, "print_id")
            .select("print_id", "layer", F.posexplode(cluster("points", "height", "width")).alias("cluster", "defect"))
            .select("print_id", "layer", "cluster", "defect.*"))
