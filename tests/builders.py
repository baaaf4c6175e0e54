"""Small input tables built by the tests: tile messages and result-feed lines.

All values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

BASE_TIME = dt.datetime(2026, 5, 4, 12, 0, 0)


def write_messages(folder: str, values: list, name: str = "tile_messages.parquet", first_offset: int = 100) -> str:
    """Write ``values`` (bytes or None) as a tile_messages table, offsets ascending with position."""
    os.makedirs(folder, exist_ok=True)
    n = len(values)
    table = pa.table({
        "msg_offset": pa.array([first_offset + 3 * i for i in range(n)], pa.int64()),
        "received_at": pa.array([BASE_TIME + dt.timedelta(milliseconds=10 * i) for i in range(n)],
                                pa.timestamp("us")),
        "value": pa.array(values, pa.binary()),
    })
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    return path


def flat(h=13, w=17, v=10000):
    return np.full((h, w), v, dtype=np.int64)


def plus(h=13, w=17, v=60000, base=10000, centre=(6, 8)):
    a = flat(h, w, base)
    cx, cy = centre
    for dx, dy in ((0, 0), (1, 0), (-1, 0), (0, 1), (0, -1)):
        a[cx + dx, cy + dy] = v
    return a


def write_feed(folder: str, rows: list[tuple], name: str = "result_feed.parquet") -> str:
    """rows: (feed_id, bench_id, channel, line)."""
    os.makedirs(folder, exist_ok=True)
    table = pa.table({
        "feed_id": pa.array([r[0] for r in rows], pa.int64()),
        "bench_id": pa.array([r[1] for r in rows], pa.string()),
        "channel": pa.array([r[2] for r in rows], pa.string()),
        "received_at": pa.array([BASE_TIME + dt.timedelta(seconds=r[0]) for r in rows], pa.timestamp("us")),
        "line": pa.array([r[3] for r in rows], pa.string()),
    })
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    return path
