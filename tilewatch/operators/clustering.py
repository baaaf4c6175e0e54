"""Density-based clustering (DBSCAN) of each window's outliers, and centroids.

Rules (Ester et al., KDD 1996, restated without a visiting loop):

1. Two points are neighbours if ``dx^2 + dy^2 <= eps^2``; a point is its own neighbour.
2. A core point has at least ``min_samples`` neighbours.
3. Clusters are connected components of core points, numbered from 0 by their
   first core point in scan order (``"xy"``: x then y; ``"yx"``: y then x).
4. A non-core point next to a core point is a border point of the lowest-numbered
   such cluster; all other points are noise.

Each window's points come from one raster, so a window is clustered inside one
task. Neighbour search never builds an all-pairs matrix: points are binned into
square cells of side ``eps / sqrt(2)`` (points of one cell are mutual neighbours)
and only cells within two steps are compared, block by block. Connected
components are found on the cell graph with a union-find.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tilewatch.functions.batches import VALUES, sized_slices
from tilewatch.session import ship_package

EPS = 20.0
MIN_SAMPLES = 5

CORE, BORDER, NOISE = "core", "border", "noise"

CENTROID = T.StructType([
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("count", T.IntegerType()),
])
LABELLED = T.StructType([
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("cluster", T.IntegerType()),
    T.StructField("role", T.StringType()),
])


def _cells(xs: np.ndarray, ys: np.ndarray, side: float) -> dict[tuple[int, int], np.ndarray]:
    cx = np.floor(xs / side).astype(np.int64)
    cy = np.floor(ys / side).astype(np.int64)
    order = np.lexsort((cy, cx))
    cx, cy = cx[order], cy[order]
    starts = np.flatnonzero(np.r_[True, (np.diff(cx) != 0) | (np.diff(cy) != 0)])
    ends = np.r_[starts[1:], len(order)]
    return {(int(cx[s]), int(cy[s])): order[s:e] for s, e in zip(starts, ends)}


def _lattice_counts(xs: np.ndarray, ys: np.ndarray, eps: float) -> np.ndarray | None:
    """Neighbour counts of points on the integer lattice, by FFT convolution with the eps-disk.

    Exact for integer coordinates (counts are rounded from a float64 FFT). Returns
    None when the points are not integers or their bounding box is too sparse
    for a grid to pay off.
    """
    xi, yi = xs.astype(np.int64), ys.astype(np.int64)
    if not (np.array_equal(xi, xs) and np.array_equal(yi, ys)):
        return None
    x0, y0 = xi.min(), yi.min()
    h, w = int(xi.max() - x0 + 1), int(yi.max() - y0 + 1)
    if h * w > 64 * len(xs):
        return None
    r = int(math.floor(eps))
    grid = np.zeros((h, w))
    np.add.at(grid, (xi - x0, yi - y0), 1.0)
    dx, dy = np.meshgrid(np.arange(-r, r + 1), np.arange(-r, r + 1), indexing="ij")
    disk = (dx * dx + dy * dy <= eps * eps).astype(np.float64)
    shape = (h + 2 * r, w + 2 * r)
    conv = np.fft.irfft2(np.fft.rfft2(grid, shape) * np.fft.rfft2(disk, shape), shape)
    return np.rint(conv[xi - x0 + r, yi - y0 + r]).astype(np.int64)


def dbscan(xs, ys, eps: float = EPS, min_samples: int = MIN_SAMPLES, scan: str = "xy"):
    """Label points: returns ``(cluster, is_core)``; cluster is -1 for noise."""
    xs = np.asarray(xs, dtype=np.float64)
    ys = np.asarray(ys, dtype=np.float64)
    n = len(xs)
    cluster = np.full(n, -1, dtype=np.int64)
    if n == 0:
        return cluster, np.zeros(0, dtype=bool)
    eps2 = eps * eps
    side = eps / math.sqrt(2.0)
    reach = math.ceil(eps / side)
    steps = [(a, b) for a in range(-reach, reach + 1) for b in range(-reach, reach + 1)]
    cells = _cells(xs, ys, side)

    def close(ia, ib):
        dx = xs[ia][:, None] - xs[ib][None, :]
        dy = ys[ia][:, None] - ys[ib][None, :]
        return dx * dx + dy * dy <= eps2

    def neighbour_cells(key):
        for a, b in steps:
            other = cells.get((key[0] + a, key[1] + b))
            if other is not None:
                yield (key[0] + a, key[1] + b), other

    counts = _lattice_counts(xs, ys, eps) if n >= 256 else None
    if counts is None:
        counts = np.zeros(n, dtype=np.int64)
        for key, ia in cells.items():
            for _, ib in neighbour_cells(key):
                counts[ia] += close(ia, ib).sum(axis=1)
    core = counts >= min_samples
    if not core.any():
        return cluster, core

    # connected components of core points, on the graph of cells holding cores
    core_cells = {key: ia[core[ia]] for key, ia in cells.items() if core[ia].any()}
    parent = {key: key for key in core_cells}
    boxes = {key: (xs[ia].min(), xs[ia].max(), ys[ia].min(), ys[ia].max()) for key, ia in core_cells.items()}

    def surely_close(a, b):
        """Every core of cell a lies within eps of every core of cell b."""
        ax0, ax1, ay0, ay1 = boxes[a]
        bx0, bx1, by0, by1 = boxes[b]
        far_x = max(ax1 - bx0, bx1 - ax0)
        far_y = max(ay1 - by0, by1 - ay0)
        return far_x * far_x + far_y * far_y <= eps2

    def find(key):
        while parent[key] != key:
            parent[key] = parent[parent[key]]
            key = parent[key]
        return key

    for key, ia in core_cells.items():
        for a, b in steps:
            other = (key[0] + a, key[1] + b)
            ib = core_cells.get(other)
            if ib is None or find(key) == find(other):
                continue
            # in dense cells a few of the cores already show it
            if surely_close(key, other) or close(ia[::8], ib[::8]).any() or close(ia, ib).any():
                parent[find(other)] = find(key)

    rank = np.empty(n, dtype=np.int64)
    order = np.lexsort((ys, xs)) if scan == "xy" else np.lexsort((xs, ys))
    rank[order] = np.arange(n)
    first_rank: dict = {}
    for key, ia in core_cells.items():
        root = find(key)
        first_rank[root] = min(first_rank.get(root, n), int(rank[ia].min()))
    number = {root: i for i, root in enumerate(sorted(first_rank, key=first_rank.get))}
    for key, ia in core_cells.items():
        cluster[ia] = number[find(key)]

    # border points take the lowest cluster number among their core neighbours
    for key, ia in cells.items():
        loose = ia[~core[ia]]
        if len(loose) == 0:
            continue
        best = np.full(len(loose), np.iinfo(np.int64).max)
        for other, _ in neighbour_cells(key):
            ib = core_cells.get(other)
            if ib is None:
                continue
            hit = close(loose, ib)
            labels = np.where(hit, cluster[ib][None, :], np.iinfo(np.int64).max)
            best = np.minimum(best, labels.min(axis=1))
        found = best != np.iinfo(np.int64).max
        cluster[loose[found]] = best[found]
    return cluster, core


def centroids(xs, ys, cluster) -> list[tuple[float, float, int]]:
    """Mean position and size of each cluster, in cluster order (noise dropped)."""
    cluster = np.asarray(cluster)
    keep = cluster >= 0
    if not keep.any():
        return []
    k = int(cluster[keep].max()) + 1
    size = np.bincount(cluster[keep], minlength=k)
    sx = np.bincount(cluster[keep], weights=np.asarray(xs, np.float64)[keep], minlength=k)
    sy = np.bincount(cluster[keep], weights=np.asarray(ys, np.float64)[keep], minlength=k)
    return [(float(sx[i] / size[i]), float(sy[i] / size[i]), int(size[i])) for i in range(k)]


def _labelled_points(points, clusters, cores) -> pa.Array:
    """``list<struct<x, y, cluster, role>>`` from each row's points, cluster numbers and core flags."""
    offsets = np.zeros(len(points) + 1, dtype=np.int32)
    np.cumsum([len(c) for c in clusters], out=offsets[1:])
    xs, ys = (np.concatenate(side).astype(np.int32) for side in zip(*points))
    cluster, core = np.concatenate(clusters), np.concatenate(cores)
    roles = np.where(core, CORE, np.where(cluster >= 0, BORDER, NOISE))
    items = pa.StructArray.from_arrays(
        [pa.array(xs), pa.array(ys), pa.array(cluster.astype(np.int32), mask=cluster < 0),
         pa.array(roles.astype(object), pa.string())],
        names=["x", "y", "cluster", "role"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def _cluster_batches(batches, points_col: str, eps: float, min_samples: int, scan: str, keep: list[str],
                     labelled: bool = True):
    for batch in sized_slices(batches, points_col, VALUES):
        pts = batch.column(points_col)
        offsets = pts.offsets.to_numpy()
        flat = pts.values
        allx = flat.field("x").to_numpy(zero_copy_only=False)
        ally = flat.field("y").to_numpy(zero_copy_only=False)
        points, clusters, cores, cents = [], [], [], []
        for i in range(batch.num_rows):
            xs = allx[offsets[i]:offsets[i + 1]]
            ys = ally[offsets[i]:offsets[i + 1]]
            cl, core = dbscan(xs, ys, eps, min_samples, scan)
            points.append((xs, ys))
            clusters.append(cl)
            cores.append(core)
            cents.append(centroids(xs, ys, cl))
        cent = pa.array([[{"x": x, "y": y, "count": c} for x, y, c in row] for row in cents],
                        pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64()), ("count", pa.int32())])))
        made = {"points": _labelled_points(points, clusters, cores)} if labelled else {}
        made["centroids"] = cent
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *made.values()], names=[*keep, *made])


def cluster_sets(sets: DataFrame, points_col: str = "outliers", eps: float = EPS,
                 min_samples: int = MIN_SAMPLES, scan: str = "xy", labelled: bool = True) -> DataFrame:
    """Cluster a nested point set per row (row-wise, no shuffle).

    Adds ``points`` (each point with ``cluster`` and ``role``) and ``centroids``
    (``x, y, count`` in cluster order, empty when there is no cluster); the
    ``points_col`` column is consumed. With ``labelled=False`` there are no ``points``,
    which saves most of the memory where sets are dense.
    """
    ship_package(sets.sparkSession)
    keep = [c for c in sets.columns if c != points_col]
    fields = [f for f in sets.schema.fields if f.name != points_col]
    points = [T.StructField("points", T.ArrayType(LABELLED))] if labelled else []
    schema = T.StructType([*fields, *points, T.StructField("centroids", T.ArrayType(CENTROID))])
    src = sets.select(*keep, points_col)
    return src.mapInArrow(lambda it: _cluster_batches(it, points_col, eps, min_samples, scan, keep, labelled), schema)


def cluster_points(points: DataFrame, keys=("seq_id",), eps: float = EPS, min_samples: int = MIN_SAMPLES,
                   scan: str = "xy") -> DataFrame:
    """Cluster long-form points (``x``, ``y`` per row) separately per group of ``keys``.

    Points are nested per group first (one shuffle by the keys; a group is one
    window's points), then clustered row-wise. Returns one row per point with
    ``cluster`` (null for noise) and ``role``.
    """
    keys = list(keys)
    nested = points.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col("x").cast("int").alias("x"),
                                             F.col("y").cast("int").alias("y")))).alias("_pts"))
    clustered = cluster_sets(nested, "_pts", eps, min_samples, scan)
    return clustered.select(*keys, F.inline("points"))
