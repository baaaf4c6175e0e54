"""Local temperature deviation per window (the neighbourhood query) and its outliers.

Rasters are gathered to their windows by one join on ``batch_id`` and one
shuffle by ``seq_id`` (each tile is copied to the at most 3 windows it belongs
to, so every group holds exactly 3 rows and no key can be hot). The rows of a
window then arrive consecutively, sorted by position, and a ``mapInArrow``
computes the ring sums from running sums along the rows, one window at a time.

Arithmetic is exact: ring sums and counts are 64-bit integers and a pixel is an
outlier when ``num > threshold * den``, where ``deviation = num / den``.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilewatch.functions.batches import VALUES, sized_slices
from tilewatch.operators.profiles import BOX, PROFILES, Profile, ring_rows
from tilewatch.session import ship_package

THRESHOLD = 6000

OUTLIER = T.StructType([
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("deviation", T.DoubleType()),
    T.StructField("num", T.LongType()),
    T.StructField("den", T.LongType()),
])

SET_SCHEMA = T.StructType([
    T.StructField("seq_id", T.LongType()),
    T.StructField("print_id", T.StringType()),
    T.StructField("tile_id", T.IntegerType()),
    T.StructField("layers", T.ArrayType(T.IntegerType())),
    T.StructField("saturated", T.IntegerType()),
    T.StructField("outliers", T.ArrayType(OUTLIER)),
])


def _mask(values: np.ndarray, profile: Profile) -> np.ndarray:
    if not profile.masked:
        return values
    return np.where((values >= profile.low) & (values <= profile.high), values, 0)


def _ring_sums(top_first: list[np.ndarray], profile: Profile) -> tuple[np.ndarray, np.ndarray]:
    """Sums over the near and the far ring of every position; cells outside the rasters are 0.

    A row of a ring is a difference of two running sums, however wide it is, and serves every position.
    """
    (h, w), r = top_first[0].shape, profile.reach
    pad = 2 * r if profile.padded_positions else r
    out_h, out_w = h + 2 * (pad - r), w + 2 * (pad - r)
    near, both = np.zeros((2, out_h, out_w), np.int64)
    for values, rows in zip(top_first, ring_rows(profile), strict=True):
        sums = np.zeros((h + 2 * pad, w + 2 * pad + 1), np.int64)
        sums[pad: pad + h, pad + 1: pad + 1 + w] = values
        np.cumsum(sums, axis=1, out=sums)
        spans = {}
        for dx, *reaches in rows:
            for total, m in zip((near, both), reaches, strict=True):
                if m >= 0:
                    if m not in spans:
                        spans[m] = sums[:, r + m + 1: r + m + 1 + out_w] - sums[:, r - m: r - m + out_w]
                    total += spans[m][r + dx: r + dx + out_h]
    return near, both - near


@lru_cache(maxsize=4)
def _ring_counts(h: int, w: int, profile: Profile) -> tuple[np.ndarray, np.ndarray]:
    """How many cells of each ring lie inside; the same for all rasters of a size."""
    return _ring_sums([np.ones((h, w), np.int64)] * profile.depth_used, profile)


def window_deviation(stack_oldest_first: list[np.ndarray], profile: Profile = BOX,
                     threshold: int | None = THRESHOLD):
    """Deviation of one window: returns ``(x, y, num, den)`` arrays in row-major order.

    ``stack_oldest_first`` holds the window's rasters as 2-D integer arrays. With
    ``threshold=None`` every scored position is returned, else only outliers.
    """
    top_first = [np.asarray(a) for a in stack_oldest_first[::-1]]
    h, w = top_first[0].shape
    sn, sf = _ring_sums([_mask(a, profile) for a in top_first[:profile.depth_used]], profile)
    if profile.near_count is not None:
        cn, cf = profile.near_count, profile.far_count
        centre = top_first[0]
        scored = (centre > profile.low) & (centre < profile.high)
        num = np.abs(sn * cf - sf * cn)
        den = np.full(num.shape, cn * cf, np.int64)
    elif profile.padded_positions:
        cn, cf = _ring_counts(h, w, profile)
        scored = (cn > 0) & (cf > 0)
        num = np.abs(sn - sf)
        den = np.ones(num.shape, np.int64)
    else:
        cn, cf = _ring_counts(h, w, profile)
        scored = cf > 0
        num = np.abs(sn * cf - sf * cn)
        den = cn * cf
    keep = scored if threshold is None else scored & (num > threshold * den)
    xs, ys = np.nonzero(keep)
    return xs.astype(np.int32), ys.astype(np.int32), num[xs, ys], den[xs, ys]


def _outlier_list(per_window) -> pa.Array:
    """``list<struct<x, y, deviation, num, den>>`` from per-window tuples of arrays."""
    lengths = np.array([len(t[0]) for t in per_window], dtype=np.int64)
    offsets = np.zeros(len(per_window) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])

    def cat(i, dtype):
        parts = [t[i] for t in per_window]
        return np.concatenate(parts).astype(dtype) if parts else np.zeros(0, dtype)

    x, y, num, den = cat(0, np.int32), cat(1, np.int32), cat(2, np.int64), cat(3, np.int64)
    dev = num / np.where(den == 0, 1, den)
    items = pa.StructArray.from_arrays(
        [pa.array(x), pa.array(y), pa.array(dev, pa.float64()), pa.array(num), pa.array(den)],
        names=["x", "y", "deviation", "num", "den"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def let_go(tiles: list[dict]) -> None:
    """Copy the rasters of tiles that are kept, as each would hold its whole record batch in memory."""
    for tile in tiles:
        tile["raster"] = tile["raster"].copy()


def _window_batches(batches, profile: Profile, threshold, depth: int):
    """Consume rows sorted by (seq_id, pos); emit one row per complete window."""
    pending: list[dict] = []
    out_rows: list[dict] = []

    def finish(rows):
        if len(rows) != depth:
            return
        stack = [r["raster"] for r in sorted(rows, key=lambda r: r["pos"])]
        top = rows[-1]
        top["result"] = window_deviation(stack, profile, threshold)
        out_rows.append(top)

    def flush():
        if not out_rows:
            return None
        batch = pa.RecordBatch.from_arrays([
            pa.array([r["seq_id"] for r in out_rows], pa.int64()),
            pa.array([r["print_id"] for r in out_rows], pa.string()),
            pa.array([r["tile_id"] for r in out_rows], pa.int32()),
            pa.array([r["layers"] for r in out_rows], pa.list_(pa.int32())),
            pa.array([r["saturated"] for r in out_rows], pa.int32()),
            _outlier_list([r["result"] for r in out_rows]),
        ], names=["seq_id", "print_id", "tile_id", "layers", "saturated", "outliers"])
        out_rows.clear()
        return batch

    for batch in sized_slices(batches, "pixels", VALUES):
        cols = {name: batch.column(name) for name in batch.schema.names}
        seq = cols["seq_id"].to_pylist()
        pos = cols["pos"].to_pylist()
        prints = cols["print_id"].to_pylist()
        tiles = cols["tile_id"].to_pylist()
        layers = cols["layers"].to_pylist()
        sat = cols["saturated"].to_pylist()
        heights = cols["height"].to_pylist()
        widths = cols["width"].to_pylist()
        pix = cols["pixels"]
        offsets = pix.offsets.to_numpy()
        flat = pix.values.to_numpy(zero_copy_only=False)
        for i in range(batch.num_rows):
            if pending and pending[0]["seq_id"] != seq[i]:
                finish(pending)
                pending = []
            raster = flat[offsets[i]:offsets[i + 1]].reshape(heights[i], widths[i])
            pending.append({"seq_id": seq[i], "pos": pos[i], "print_id": prints[i], "tile_id": tiles[i],
                            "layers": layers[i], "saturated": sat[i], "raster": raster})
        out = flush()
        if out is not None:
            yield out
        let_go(pending)
    if pending:
        finish(pending)
    out = flush()
    if out is not None:
        yield out


def gather_rasters(windows: DataFrame, tiles: DataFrame) -> DataFrame:
    """Copy each comparable window's rasters next to it, rows sorted by (seq_id, pos).

    ``windows`` are :func:`layer_windows` rows; only full, same-size ones are used.
    """
    members = (windows.filter(F.col("same_size"))
               .select("seq_id", "print_id", "tile_id", "layers", "saturated",
                       F.posexplode(F.transform("members", lambda m: m.batch_id)).alias("pos", "batch_id")))
    # both sides grow with the data: shuffle-hash join, building on the small id rows
    joined = members.hint("shuffle_hash").join(tiles.select("batch_id", "height", "width", "pixels"), "batch_id")
    return (joined.repartition("seq_id").sortWithinPartitions("seq_id", "pos")
            .select("seq_id", "pos", "print_id", "tile_id", "layers", "saturated", "height", "width", "pixels"))


def outlier_sets(windows: DataFrame, tiles: DataFrame, profile: Profile | str = BOX,
                 threshold: int | None = THRESHOLD, depth: int = 3) -> DataFrame:
    """One row per comparable window with its scored positions nested in ``outliers``.

    ``outliers`` is sorted by x then y and is empty (never null) when nothing passes.
    With ``threshold=None`` it holds every scored position (the raw deviation field).
    """
    ship_package(windows.sparkSession)
    if isinstance(profile, str):
        profile = PROFILES[profile]
    gathered = gather_rasters(windows, tiles)
    return gathered.mapInArrow(lambda it: _window_batches(it, profile, threshold, depth), SET_SCHEMA)


def explode_outliers(sets: DataFrame) -> DataFrame:
    """Long form: one row per outlier with ``seq_id, print_id, tile_id, x, y, deviation``."""
    return sets.select("seq_id", "print_id", "tile_id", F.inline("outliers")).select(
        "seq_id", "print_id", "tile_id", "x", "y", "deviation", "num", "den")


def count_over(outliers, threshold: int):
    """Exact count of entries of an ``outliers`` array that pass ``threshold``."""
    return F.size(F.filter(outliers, lambda o: o.num > o.den * F.lit(threshold))).cast("long")
