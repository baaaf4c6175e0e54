"""However many rows a task gets at once, it makes its results of them in small record batches."""

from __future__ import annotations

import datetime as dt
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tilewatch.functions.batches import VALUES, sized_lists, sized_slices
from tilewatch.operators.clustering import _cluster_batches, cluster_sets
from tilewatch.operators.deviation import _outlier_list, _window_batches, window_deviation
from tilewatch.operators.profiles import BOX, BOXSUM
from tilewatch.operators.sliding import _walk_batches, sliding_outlier_sets
from tilewatch.session import materialize
from tilewatch.sinks.rasters import _message_batches, _tiff_batches
from tilewatch.sources import decode
from tilewatch.streaming.windows import HELD_BYTES, _by_arrival

SIDE = 128
TILES = 3 * VALUES // SIDE**2
RASTERS = np.random.default_rng(3).integers(0, 65536, (TILES, SIDE * SIDE)).astype(np.uint16)


@pytest.fixture(scope="module")
def tiles() -> pa.RecordBatch:
    n = len(RASTERS)
    return pa.RecordBatch.from_pydict({
        "batch_id": pa.array(range(n), pa.int64()), "print_id": ["A"] * n, "tile_id": pa.array([0] * n, pa.int32()),
        "layer": pa.array(range(n), pa.int32()), "height": pa.array([SIDE] * n, pa.int32()),
        "width": pa.array([SIDE] * n, pa.int32()), "pixels": decode.pixel_list_array(list(RASTERS)), "_chunk": [0] * n})


def values_in(column) -> int:
    return len(column.flatten())


@pytest.mark.parametrize("profile", [BOX, BOXSUM])
def test_walk_makes_small_batches_of_all_windows(tiles, profile):
    made = list(_walk_batches([tiles], ["print_id", "tile_id"], profile, None, 3, 65000))
    assert max(values_in(b.column("outliers")) for b in made) <= 1.2 * VALUES
    rows = [r for b in made for r in b.select(["seq_id", "edge"]).to_pylist()]
    assert sorted(r["seq_id"] for r in rows if not r["edge"]) == list(range(2, TILES))
    assert sorted(r["seq_id"] for r in rows if r["edge"]) == [0, 1, TILES - 2, TILES - 1]
    last = next(b for b in reversed(made) if not b.column("edge")[0].as_py())
    last = last.filter(pa.compute.invert(last.column("edge"))).column("outliers")[-1].values
    expected = window_deviation([r.reshape(SIDE, SIDE) for r in RASTERS[-3:]], profile, None)
    assert np.array_equal(last.field("num").to_numpy()[-len(expected[2]):], expected[2])


def test_gathered_windows_come_in_small_batches(tiles):
    rows = tiles.select(["print_id", "tile_id", "height", "width", "pixels"])
    n = TILES // 3 * 3
    ids = {"seq_id": pa.array([i // 3 for i in range(n)], pa.int64()), "pos": pa.array([i % 3 for i in range(n)], pa.int32()),
           "layers": pa.array([[0, 1, 2]] * n, pa.list_(pa.int32())), "saturated": pa.array([0] * n, pa.int32())}
    batch = pa.RecordBatch.from_pydict(ids | dict(zip(rows.schema.names, rows.slice(0, n).columns, strict=True)))
    made = list(_window_batches([batch], BOX, None, 3))
    assert len(made) > 1
    assert [i for b in made for i in b.column("seq_id").to_pylist()] == list(range(n // 3))


def test_clustering_makes_small_batches():
    x, y = (a.astype(np.int32) for a in np.divmod(np.arange(4096), 64))
    n = 3 * VALUES // 4096
    one = np.ones(4096, np.int64)
    sets = pa.RecordBatch.from_pydict({"seq_id": pa.array(range(n), pa.int64()), "outliers": _outlier_list([(x, y, one, one)] * n)})
    made = list(_cluster_batches([sets], "outliers", 20.0, 5, "xy", ["seq_id"]))
    assert max(values_in(b.column("points")) for b in made) <= VALUES
    table = pa.Table.from_batches(made)
    assert table["seq_id"].to_pylist() == list(range(n))
    assert table["centroids"].to_pylist() == [[{"x": 31.5, "y": 31.5, "count": 4096}]] * n


def test_reports_carry_no_more_of_dense_outliers_than_their_places(spark):
    rows = [(i, "A", i % 2, i // 2, 16, 16, raster[:256].tolist()) for i, raster in enumerate(RASTERS[:10])]
    tiles = spark.createDataFrame(rows, "batch_id long, print_id string, tile_id int, layer int, height int, width int, pixels array<int>")
    full, places = (sliding_outlier_sets(tiles, BOXSUM, measured=m) for m in (True, False))
    assert [f.name for f in places.schema["outliers"].dataType.elementType] == ["x", "y"]
    reports = cluster_sets(places, labelled=False)
    assert "points" not in reports.columns
    expected = cluster_sets(full).select(*reports.columns).orderBy("seq_id").collect()
    assert any(row.centroids for row in expected)
    assert reports.orderBy("seq_id").collect() == expected


@pytest.mark.parametrize("encode, column", [(_tiff_batches, "tif"), (_message_batches, "value")])
def test_encoding_makes_small_batches(tiles, encode, column):
    made = list(encode([tiles], False))
    assert len(made) >= 3
    assert sum(b.num_rows for b in made) == TILES
    assert max(sum(map(len, b.column(column).to_pylist())) for b in made) < 2.2 * VALUES


def test_packed_rasters_come_back_in_small_batches():
    packed = pa.RecordBatch.from_pydict({"batch_id": pa.array(range(TILES), pa.int64()),
                                         "raster": pa.array([r.tobytes() for r in RASTERS], pa.binary())})
    made = list(decode._unpacked_batches([packed]))
    assert max(values_in(b.column("pixels")) for b in made) <= VALUES
    assert np.array_equal(np.concatenate([b.column("pixels").flatten().to_numpy() for b in made]), RASTERS.ravel())


def test_wide_rows_are_written_in_small_groups(spark):
    written = materialize(spark.range(0, 1000, 1, 1), "groups", 100)
    data = pq.ParquetFile(written.inputFiles()[0].removeprefix("file://")).metadata
    assert max(data.row_group(i).num_rows for i in range(data.num_row_groups)) <= 100


def test_slices_and_lists_keep_every_row():
    batch = pa.RecordBatch.from_pydict({"a": pa.array([[1] * 5, None, [], [1] * 2, [1] * 9])})
    assert [b.num_rows for b in sized_slices([batch], "a", 5)] == [3, 1, 1]
    assert list(sized_lists([5, 0, 2, 2, 9, 1], int, 4)) == [[5], [0, 2, 2], [9], [1]]


def test_rasters_that_wait_for_their_turn_are_not_held_in_memory():
    n, size = 40, HELD_BYTES // 4
    pdfs = (pd.DataFrame({"msg_offset": [i], "raster": [bytes([i]) * size if i else None]}) for i in reversed(range(n)))
    tracemalloc.start()
    try:
        rows = [(r.msg_offset, r.raster == (bytes([r.msg_offset]) * size if r.msg_offset else None)) for r in _by_arrival(pdfs)]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == [(i, True) for i in range(n)]
    assert peak < 4 * HELD_BYTES
