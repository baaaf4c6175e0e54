"""Layer windows on a stream: per-key state of the last tiles, late tiles rejected, windows judged at once.

Spark has no count window, so :func:`stateful_windows` keeps, per key, the latest accepted ``batch_id``
and the last ``depth - 1`` rasters (as 16-bit bytes) in the state store. Rows of a micro-batch are
handled in arrival (``msg_offset``) order. A tile whose ``batch_id`` is not above the key's latest is
late (redeliveries included) and is rejected; every other tile tops a window with the tiles before it.

Outliers and clusters of a window are found where its rasters are, so none leave the state step
unless they are asked for. The state also remembers for how many reports each defect of the latest
report has lasted. Undecodable messages pass through as quarantine rows, each in a group of its own
that keeps no state. The output does not depend on micro-batch boundaries, and the state survives
restarts through the checkpoint.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import batched, chain
from tempfile import SpooledTemporaryFile

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from tilewatch.operators.clustering import CENTROID, EPS, MIN_SAMPLES, centroids, dbscan
from tilewatch.operators.deviation import OUTLIER, THRESHOLD, window_deviation
from tilewatch.operators.profiles import BOX, Profile
from tilewatch.operators.ranking import K
from tilewatch.operators.tracks import RADIUS
from tilewatch.session import ship_package

DEPTH = 3
KEYS = ("print_id", "tile_id")
TILE, LATE, QUARANTINE = "tile", "late", "quarantine"
HELD_BYTES = 8 << 20  # of a group's rasters that wait in memory for their turn

OUTPUT = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
    T.StructField("seq_id", T.LongType()),
    T.StructField("print_id", T.StringType()),
    T.StructField("tile_id", T.IntegerType()),
    T.StructField("layer", T.IntegerType()),
    T.StructField("latest_batch_id", T.LongType()),
    T.StructField("layers", T.ArrayType(T.IntegerType())),
    T.StructField("batch_ids", T.ArrayType(T.LongType())),
    T.StructField("saturated", T.IntegerType()),
    T.StructField("full", T.BooleanType()),
    T.StructField("same_size", T.BooleanType()),
    T.StructField("outliers", T.ArrayType(OUTLIER)),
    T.StructField("centroids", T.ArrayType(CENTROID)),
    T.StructField("ages", T.ArrayType(T.IntegerType())),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("raster", T.BinaryType()),
])

_SLOT = ["batch_id", "layer", "height", "width", "raster"]
_SLOT_TYPES = [T.LongType(), T.IntegerType(), T.IntegerType(), T.IntegerType(), T.BinaryType()]


@dataclass(frozen=True)
class Judgement:
    """How the outliers and defects of a window are found."""

    profile: Profile = BOX
    threshold: int = THRESHOLD
    min_samples: int = MIN_SAMPLES

    def of(self, tiles: list[dict]) -> tuple[list[dict], list[dict]]:
        """The window's highest outliers, as many as are ranked, and its defect centroids."""
        stack = [np.frombuffer(t["raster"], "<u2").reshape(t["height"], t["width"]) for t in tiles]
        xs, ys, num, den = window_deviation(stack, self.profile, self.threshold)
        deviation = num / np.where(den == 0, 1, den)
        top = np.lexsort((ys, xs, -deviation))[:K]
        outliers = [{"x": int(xs[i]), "y": int(ys[i]), "deviation": float(deviation[i]), "num": int(num[i]), "den": int(den[i])}
                    for i in top]
        cluster, _ = dbscan(xs, ys, EPS, self.min_samples, self.profile.scan)
        return outliers, [dict(zip(("x", "y", "count"), c, strict=True)) for c in centroids(xs, ys, cluster)]


def ages_of(found: list[dict], before: list[tuple[float, float, int]]) -> list[int]:
    """For how many reports in a row each centroid has lasted, given those of the report before and their ages."""
    return [1 + max((age for x, y, age in before if (c["x"] - x) ** 2 + (c["y"] - y) ** 2 <= RADIUS**2), default=0)
            for c in found]


def _state_schema(depth: int) -> T.StructType:
    fields = [T.StructField("latest", T.LongType()), T.StructField("held", T.IntegerType()),
              T.StructField("defects", T.StringType())]  # JSON: [x, y, age] of each centroid of the latest report
    for i in range(depth - 1):
        fields += [T.StructField(f"{name}_{i}", kind) for name, kind in zip(_SLOT, _SLOT_TYPES)]
    return T.StructType(fields)


def _by_arrival(pdfs):
    """All rows in order of ``msg_offset``.

    The whole group has to be sorted, but only its ids stay in memory. Rasters wait in a temporary file
    once they exceed :data:`HELD_BYTES`, as a tile position can have any number of tiles.
    """
    rows = []
    with SpooledTemporaryFile(HELD_BYTES) as rasters:
        for row in chain.from_iterable(pdf.itertuples(index=False) for pdf in pdfs):
            start = rasters.tell()
            size = None if row.raster is None else rasters.write(row.raster)
            rows.append((row._replace(raster=None), start, size))
        rows.sort(key=lambda r: -r[0].msg_offset)
        while rows:
            row, start, size = rows.pop()
            if size is not None:
                rasters.seek(start)
                row = row._replace(raster=rasters.read(size))
            yield row


def _window_fn(depth: int, saturation: int, judgement: Judgement, keep_rasters: bool, idle_timeout: float | None):
    def handle(rows, kept: dict):
        """Output rows; ``kept`` is what the state holds and changes with each accepted tile."""
        for r in rows:
            common = {"msg_offset": r.msg_offset, "received_at": r.received_at, "seq_id": r.batch_id,
                      "print_id": r.print_id, "tile_id": r.tile_id, "layer": r.layer}
            if r.error is not None:
                yield {**common, "kind": QUARANTINE, "reason": r.error}
                continue
            if kept["latest"] is not None and r.batch_id <= kept["latest"]:
                yield {**common, "kind": LATE, "latest_batch_id": kept["latest"]}
                continue
            kept["latest"] = r.batch_id
            tiles = [*kept["tiles"], {name: getattr(r, name) for name in _SLOT}]
            full, same_size = len(tiles) == depth, len({(t["height"], t["width"]) for t in tiles}) == 1
            outliers, found, ages = [], [], []
            if full and same_size and depth > 1:
                outliers, found = judgement.of(tiles)
                ages = ages_of(found, kept["defects"])
                kept["defects"] = [(c["x"], c["y"], age) for c, age in zip(found, ages, strict=True)]
            kept["tiles"] = tiles[-(depth - 1):] if depth > 1 else []
            yield {**common, "kind": TILE, "full": full, "same_size": same_size, "outliers": outliers, "centroids": found,
                   "ages": ages, "saturated": int((np.frombuffer(r.raster, "<u2") > saturation).sum()),
                   "layers": [t["layer"] for t in tiles], "batch_ids": [t["batch_id"] for t in tiles],
                   "height": r.height, "width": r.width, "raster": r.raster if keep_rasters else None}

    def fn(key, pdfs, state):
        if state.hasTimedOut:
            # the key saw no tile for ``idle_timeout`` seconds: its print is taken as finished
            state.remove()
            return
        kept = {"latest": None, "tiles": [], "defects": []}
        if state.exists:
            latest, held, defects, *slots = state.get
            tiles = [dict(zip(_SLOT, slot, strict=True)) for slot in batched(slots, len(_SLOT))]
            kept = {"latest": latest, "tiles": tiles[:held], "defects": json.loads(defects)}
        names = OUTPUT.fieldNames()
        for some in batched(handle(_by_arrival(pdfs), kept), 256):
            yield pd.DataFrame([[row.get(n) for n in names] for row in some], columns=names, dtype=object)
        if kept["latest"] is None:
            return
        slots = [tile[name] for tile in kept["tiles"] for name in _SLOT]
        slots += [None] * (len(_SLOT) * (depth - 1) - len(slots))
        state.update((kept["latest"], len(kept["tiles"]), json.dumps(kept["defects"]), *slots))
        if idle_timeout is not None:
            state.setTimeoutDuration(int(idle_timeout * 1000))

    return fn


def stateful_windows(decoded: DataFrame, keys=KEYS, depth: int = DEPTH, judgement: Judgement = Judgement(),
                     keep_rasters: bool = False, idle_timeout: float | None = None) -> DataFrame:
    """One row for each decoded message, of kind ``tile``, ``late`` or ``quarantine``.

    ``decoded`` is :func:`tilewatch.sources.decode.decode_packed_tiles` output (error rows included).
    A ``tile`` row describes the window that it tops, which is ``full`` from the key's third tile on.
    ``centroids`` are the defects found in it and ``ages`` say for how many reports each has lasted;
    both are empty where the window is not full or its rasters differ in size. State never expires by
    default; with ``idle_timeout`` (seconds of processing time) a key whose print stopped sending
    drops its rasters after that long without a tile.
    """
    ship_package(decoded.sparkSession)
    # missing ids would turn the ids of good tiles in the same group into floats
    prepared = decoded.withColumn("rejected", F.when(F.col("error").isNotNull(), F.col("msg_offset")))
    timeout = GroupStateTimeout.NoTimeout if idle_timeout is None else GroupStateTimeout.ProcessingTimeTimeout
    return prepared.groupBy(*keys, "rejected").applyInPandasWithState(
        _window_fn(depth, judgement.profile.high, judgement, keep_rasters, idle_timeout), OUTPUT, _state_schema(depth),
        "append", timeout)
