"""Arrow record batches cut to sizes that a task can hold, along with what it makes of them."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Pixels or points that a task works on at a time. What it makes of them can take ten times their room.
VALUES = 1 << 18


def release_memory() -> None:
    """Give back what Arrow and, where it can, the C library keep of freed memory."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def sized_slices(batches: Iterable[pa.RecordBatch], column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``size`` bytes, or items of lists, in each, or one row.

    After each batch, memory that is held unused goes back, as workers stay alive between tasks.
    """
    for batch in batches:
        values = batch.column(column)
        lengths = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
        ends = np.cumsum(pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop
        release_memory()


def sized_lists[R](rows: Iterable[R], weight: Callable[[R], int], size: int = VALUES) -> Iterator[list[R]]:
    """Collect rows in lists, each closed by the row that brings its weight to ``size``."""
    some, held = [], 0
    for row in rows:
        some.append(row)
        held += weight(row)
        if held >= size:
            yield some
            some, held = [], 0
    if some:
        yield some
