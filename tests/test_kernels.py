"""The numpy kernels against slow, obviously correct versions written for the tests."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tilewatch.operators.clustering import centroids, dbscan
from tilewatch.operators.deviation import window_deviation
from tilewatch.operators.profiles import BOX, BOXSUM, DIAMOND, neighbour_offsets


def slow_dbscan(xs, ys, eps=20.0, min_samples=5, scan="xy"):
    n = len(xs)
    near = [[j for j in range(n) if (xs[i] - xs[j]) ** 2 + (ys[i] - ys[j]) ** 2 <= eps * eps] for i in range(n)]
    core = [len(near[i]) >= min_samples for i in range(n)]
    order = sorted(range(n), key=lambda i: (xs[i], ys[i]) if scan == "xy" else (ys[i], xs[i]))
    label = [-1] * n
    c = 0
    for i in order:
        if not core[i] or label[i] >= 0:
            continue
        stack, label[i] = [i], c
        while stack:
            j = stack.pop()
            for k in near[j]:
                if core[k] and label[k] < 0:
                    label[k] = c
                    stack.append(k)
        c += 1
    for i in range(n):
        if not core[i]:
            labels = [label[k] for k in near[i] if core[k]]
            label[i] = min(labels) if labels else -1
    return label, core


points = st.lists(st.tuples(st.integers(0, 90), st.integers(0, 90)), max_size=120, unique=True)


@settings(max_examples=150, deadline=None)
@given(points, st.sampled_from(["xy", "yx"]), st.integers(2, 7))
def test_dbscan_matches_slow(pts, scan, min_samples):
    xs = np.array([p[0] for p in pts], dtype=float)
    ys = np.array([p[1] for p in pts], dtype=float)
    got, core = dbscan(xs, ys, 20.0, min_samples, scan)
    want, want_core = slow_dbscan(list(xs), list(ys), 20.0, min_samples, scan)
    assert got.tolist() == want
    assert core.tolist() == want_core
    sizes = sum(c[2] for c in centroids(xs, ys, got))
    assert sizes + int((got < 0).sum()) == len(pts)


def slow_box(stack, profile):
    top_first = [np.asarray(a, dtype=np.int64) for a in stack[::-1]]
    h, w = top_first[0].shape
    lo, hi = profile.low, profile.high
    vals = [np.where((a >= lo) & (a <= hi), a, 0) if profile.masked else a for a in top_first]
    out = {}
    for x in range(h):
        for y in range(w):
            s = {"near": 0, "far": 0}
            c = {"near": 0, "far": 0}
            for dz, dx, dy, ring in neighbour_offsets(profile):
                if 0 <= x + dx < h and 0 <= y + dy < w:
                    s[ring] += int(vals[dz][x + dx, y + dy])
                    c[ring] += 1
            if profile is DIAMOND:
                v = int(top_first[0][x, y])
                if lo < v < hi:
                    out[(x, y)] = abs(s["near"] * 60 - s["far"] * 19) / 1140
            elif c["far"] > 0:
                out[(x, y)] = abs(s["near"] * c["far"] - s["far"] * c["near"]) / (c["near"] * c["far"])
    return out


def test_deviation_matches_slow_loops():
    rng = np.random.default_rng(7)
    for trial in range(6):
        h, w = rng.integers(1, 9), rng.integers(1, 9)
        stack = [rng.choice([0, 4000, 5000, 9000, 30000, 65000, 65535], size=(h, w)) for _ in range(3)]
        for profile in (BOX, DIAMOND):
            xs, ys, num, den = window_deviation(stack, profile, None)
            got = {(int(x), int(y)): n / d for x, y, n, d in zip(xs, ys, num, den)}
            want = slow_box(stack, profile)
            assert got.keys() == want.keys()
            for k in got:
                assert abs(got[k] - want[k]) <= 1e-9 * max(1.0, want[k])


def test_boxsum_positions_and_skip_rule():
    stack = [np.full((3, 4), 10000)] * 3
    xs, ys, num, den = window_deviation(stack, BOXSUM, None)
    assert set(zip(xs.tolist(), ys.tolist())) <= {(x, y) for x in range(7) for y in range(8)}
    assert (0, 0) not in set(zip(xs.tolist(), ys.tolist()))
    assert den.tolist() == [1] * len(den)


def test_boxsum_matches_slow_loops():
    """Each position's sums, cell by cell; raster sizes go down to a single pixel."""
    rng = np.random.default_rng(3)
    for h, w in ((1, 1), (1, 6), (5, 3), (7, 9)):
        stack = [rng.integers(0, 65536, (h, w)) for _ in range(3)]
        masked = [np.where((a >= BOXSUM.low) & (a <= BOXSUM.high), a, 0) for a in stack[::-1]]
        want = {}
        for x in range(h + 4):
            for y in range(w + 4):
                cells = [(ring, masked[dz][x + dx - 2, y + dy - 2]) for dz, dx, dy, ring in neighbour_offsets(BOXSUM)
                         if 0 <= x + dx - 2 < h and 0 <= y + dy - 2 < w]
                if {ring for ring, _ in cells} == {"near", "far"}:
                    want[x, y] = abs(sum(int(v) if ring == "near" else -int(v) for ring, v in cells))
        xs, ys, num, _ = window_deviation(stack, BOXSUM, None)
        assert dict(zip(zip(xs.tolist(), ys.tolist(), strict=True), num.tolist(), strict=True)) == want


@settings(max_examples=12, deadline=None)
@given(st.integers(0, 2**31 - 1), st.floats(0.3, 0.95), st.integers(3, 8), st.sampled_from(["xy", "yx"]))
def test_dense_lattice_matches_slow(seed, fill, min_samples, scan):
    rng = np.random.default_rng(seed)
    h, w = int(rng.integers(18, 30)), int(rng.integers(18, 30))
    gx, gy = np.meshgrid(np.arange(h), np.arange(w), indexing="ij")
    keep = rng.random((h, w)) < fill
    xs, ys = gx[keep].astype(float) - 2, gy[keep].astype(float) - 2
    if len(xs) < 256:
        return
    got, core = dbscan(xs, ys, 20.0, min_samples + 30, scan)
    want, want_core = slow_dbscan(list(xs), list(ys), 20.0, min_samples + 30, scan)
    assert core.tolist() == want_core
    assert got.tolist() == want
