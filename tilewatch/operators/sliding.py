"""Outlier sets by sliding the layer window through sorted tiles, one raster shuffle.

Tiles are hash-partitioned by (key, ``batch_id`` chunk) and sorted by
``batch_id`` inside each partition; one ``mapInArrow`` walks each chunk's tiles
in order, keeps the last ``depth - 1`` rasters and scores every window whose
tiles all lie in the chunk. Each raster crosses the network once.

A window that reaches back into an earlier chunk (at most ``depth - 1`` per
chunk) is a boundary window. The walk also emits each chunk's first and last
``depth - 1`` tiles as edge rows; boundary windows are gathered from those edge
rows only, by the same join-and-group path as
:func:`tilewatch.operators.deviation.outlier_sets`, so that path now moves a few
rasters per chunk instead of every raster three times.

The walk's output is written once to the shared folder, so the window and edge
rows come from a single pass and a lost executor re-reads files.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilewatch.functions.batches import VALUES, sized_slices
from tilewatch.operators.deviation import (SET_SCHEMA, THRESHOLD, _outlier_list, _window_batches,
                                           let_go, window_deviation)
from tilewatch.operators.profiles import BOX, PROFILES, Profile
from tilewatch.operators.windows import CHUNK, DEPTH, KEYS, layer_windows
from tilewatch.session import WIDE_ROWS, materialize, ship_package
from tilewatch.sources.decode import pixel_list_array

WALK = T.StructType(SET_SCHEMA.fields + [
    T.StructField("edge", T.BooleanType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("pixels", T.ArrayType(T.IntegerType())),
])


def _walk_batches(batches, keys, profile: Profile, threshold, depth: int, saturation: int):
    history: list[dict] = []
    group = None
    position = 0
    windows: list[dict] = []
    edges: list[dict] = []

    def close_group():
        for tile in history[-(depth - 1):]:
            if not tile["edge_emitted"]:
                edges.append(tile)
                tile["edge_emitted"] = True

    def emit():
        rows = [(r, False) for r in windows] + [(r, True) for r in edges]
        if not rows:
            return None
        empty = (np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64))
        batch = pa.RecordBatch.from_arrays([
            pa.array([r["batch_id"] for r, _ in rows], pa.int64()),
            pa.array([r["print_id"] for r, _ in rows], pa.string()),
            pa.array([r["tile_id"] for r, _ in rows], pa.int32()),
            pa.array([None if e else r["layers"] for r, e in rows], pa.list_(pa.int32())),
            pa.array([r["saturated"] for r, _ in rows], pa.int32()),
            _outlier_list([empty if e else r["result"] for r, e in rows]),
            pa.array([e for _, e in rows], pa.bool_()),
            pa.array([r["batch_id"] for r, _ in rows], pa.int64()),
            pa.array([r["height"] for r, _ in rows], pa.int32()),
            pa.array([r["width"] for r, _ in rows], pa.int32()),
            pixel_list_array([r["raster"].ravel() if e else None for r, e in rows]),
        ], names=WALK.fieldNames())
        windows.clear()
        edges.clear()
        return batch

    for batch in sized_slices(batches, "pixels", VALUES):
        cols = {name: batch.column(name).to_pylist() for name in batch.schema.names if name != "pixels"}
        pix = batch.column("pixels")
        offsets = pix.offsets.to_numpy()
        flat = pix.values.to_numpy(zero_copy_only=False)
        for i in range(batch.num_rows):
            key = tuple(cols[k][i] for k in keys) + (cols["_chunk"][i],)
            if key != group:
                close_group()
                history, group, position = [], key, 0
            h, w = cols["height"][i], cols["width"][i]
            raster = flat[offsets[i]:offsets[i + 1]].reshape(h, w)
            tile = {"batch_id": cols["batch_id"][i], "print_id": cols["print_id"][i],
                    "tile_id": cols["tile_id"][i], "layer": cols["layer"][i], "height": h, "width": w,
                    "raster": raster, "saturated": int((raster > saturation).sum()), "edge_emitted": False}
            if position < depth - 1:
                edges.append(tile)
                tile["edge_emitted"] = True
            if len(history) == depth - 1:
                stack = history + [tile]
                if len({(t["height"], t["width"]) for t in stack}) == 1:
                    windows.append({**tile, "layers": [t["layer"] for t in stack],
                                    "result": window_deviation([t["raster"] for t in stack], profile, threshold)})
            history = (history + [tile])[-(depth - 1):]
            position += 1
        out = emit()
        if out is not None:
            yield out
        let_go(history)
    close_group()
    out = emit()
    if out is not None:
        yield out


def sliding_outlier_sets(tiles: DataFrame, profile: Profile | str = BOX, threshold: int | None = THRESHOLD,
                         keys=KEYS, depth: int = DEPTH, chunk: int = CHUNK, saturation: int = 65000,
                         windows: DataFrame | None = None, measured: bool = True) -> DataFrame:
    """Outlier sets of every full, comparable window (same rows as ``outlier_sets``).

    ``tiles`` are accepted tiles; ``windows`` may pass precomputed
    :func:`tilewatch.operators.windows.layer_windows` rows for the same keys and chunk.
    With ``measured=False`` outliers have their place, ``x`` and ``y``, but no deviation.
    """
    def kept(sets: DataFrame) -> DataFrame:
        return sets if measured else sets.withColumn("outliers", F.arrays_zip("outliers.x", "outliers.y"))

    ship_package(tiles.sparkSession)
    if isinstance(profile, str):
        profile = PROFILES[profile]
    keys = list(keys)
    chunked = (tiles.select("batch_id", "print_id", "tile_id", "layer", "height", "width", "pixels")
               .withColumn("_chunk", F.floor(F.col("batch_id") / F.lit(chunk))))
    walked = (chunked.repartition(*keys, "_chunk").sortWithinPartitions(*keys, "_chunk", "batch_id")
              .mapInArrow(lambda it: _walk_batches(it, keys, profile, threshold, depth, saturation), WALK))
    walked = materialize(kept(walked), "walk", WIDE_ROWS)
    inside = walked.filter(~F.col("edge")).select(*SET_SCHEMA.fieldNames())

    if windows is None:
        windows = layer_windows(tiles, keys=keys, depth=depth, chunk=chunk, threshold=saturation)
    first_chunk = F.floor(F.col("members")[0]["batch_id"] / F.lit(chunk))
    boundary = (windows.filter(F.col("same_size") & (first_chunk != F.floor(F.col("seq_id") / F.lit(chunk))))
                .select("seq_id", "print_id", "tile_id", "layers", "saturated",
                        F.posexplode(F.transform("members", lambda m: m.batch_id)).alias("pos", "batch_id")))
    edge_rasters = walked.filter(F.col("edge")).select("batch_id", "height", "width", "pixels")
    # edge rasters grow with the number of chunks: shuffle-hash, building on the boundary ids
    gathered = (boundary.hint("shuffle_hash").join(edge_rasters, "batch_id").repartition("seq_id").sortWithinPartitions("seq_id", "pos")
                .select("seq_id", "pos", "print_id", "tile_id", "layers", "saturated", "height", "width", "pixels"))
    across = gathered.mapInArrow(lambda it: _window_batches(it, profile, threshold, depth), SET_SCHEMA)
    return inside.unionByName(kept(across))
