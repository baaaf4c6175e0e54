"""Token sequences of even attention cost, packed from whole documents in one pass."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tilewatch.functions.batches import sized_slices
from tilewatch.llm.tokens import encoder
from tilewatch.session import ship_package

PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, "
          "offset bigint")


def balance(lengths: np.ndarray, capacity: int, linear: float, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Pack documents into the fewest sequences: pieces (document, start, length, sequence, offset).

    A document fills whole sequences while it can. The remainders go in descending length to the
    sequence of lowest cost so far that has room, a piece of n tokens costing linear * n +
    quadratic * n**2; what doesn't fit there goes on as a piece of its own.
    """
    pieces, sequences = [], 0
    for doc, full in enumerate((lengths // capacity).tolist()):
        for part in range(full):
            pieces.append((doc, part * capacity, capacity, sequences, 0))
            sequences += 1
    rests = lengths % capacity
    waiting = [(-int(rests[doc]), doc, int(lengths[doc] - rests[doc])) for doc in np.flatnonzero(rests)]
    heapq.heapify(waiting)
    room = [(0.0, sequences + i, 0) for i in range(-(-int(rests.sum()) // capacity))]
    while waiting:
        left, doc, start = heapq.heappop(waiting)
        cost, sequence, offset = heapq.heappop(room)
        length = min(-left, capacity - offset)
        pieces.append((doc, start, length, sequence, offset))
        if length < -left:
            heapq.heappush(waiting, (left + length, doc, start + length))
        if offset + length < capacity:
            heapq.heappush(room, (cost + linear * length + quadratic * length**2, sequence, offset + length))
    return sorted(pieces)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 1024, linear: float = 1.0,
                   quadratic: float = 1 / 1024, window: int = 1 << 20) -> DataFrame:
    """Tokenize ``doc_id`` and ``text`` and pack the ids into sequences of ``capacity`` tokens.

    Every document ends in ``end_id``; a null or empty text is that id alone. Returns the pieces:
    ``doc_id``, ``start`` (in its document), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (in its sequence). Each id lies in one piece.

    Tasks pack the documents they read, about ``window`` tokens at a time, so nothing is shuffled
    and memory is bounded; only the last sequences of a window have padding, less than one
    ``capacity`` in all. Repeated rows are packed as often as they occur, and no row in gives none out.
    """
    ship_package(docs.sparkSession)

    def pack(batches):
        task, sequences = TaskContext.get().partitionId() << 32, 0
        encode, names, ids, ends, held = encoder(tokenizer).encode, [], [], [], 0

        def packed():
            nonlocal sequences
            lengths = np.concatenate(ends)
            flat, doc_ids = np.concatenate(ids), pa.chunked_array(names).combine_chunks()
            doc, start, length, sequence, offset = np.array(balance(lengths, capacity, linear, quadratic), np.int64).T
            stops = np.r_[0, np.cumsum(length)]
            for at in range(0, len(doc), 16384):
                some = slice(at, at + 16384)
                bounds = stops[at: at + len(doc[some]) + 1]
                data = np.ascontiguousarray(flat[bounds[0]: bounds[-1]]).view(np.uint8)
                binary = pa.Array.from_buffers(pa.binary(), len(doc[some]), [
                    None, pa.py_buffer(((bounds - bounds[0]) * 4).astype(np.int32)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(doc[some])), pa.array(start[some]), pa.array(length[some]), binary,
                     pa.array(lengths[doc[some]]), pa.array(task + sequences + sequence[some]), pa.array(offset[some])],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            sequences += int(sequence.max()) + 1

        for batch in sized_slices(batches, "text", 2 << 20):
            found, bounds = encode(batch.column("text"))
            names.append(batch.column("doc_id"))
            ids.append(np.insert(found, bounds[1:], end_id).astype("<u4"))
            ends.append(np.diff(bounds) + 1)
            held += len(ids[-1])
            if held >= window:
                yield from packed()
                names, ids, ends, held = [], [], [], 0
        if held:
            yield from packed()

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(pack, PIECES)
