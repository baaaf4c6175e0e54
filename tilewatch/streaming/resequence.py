"""Resequencing result lines on a stream, per run and channel, across restarts.

State per (bench_id, channel): the next expected id, the last released
``feed_id`` moment, and the rows buffered while a gap is open. Rows of a
micro-batch are handled in ``feed_id`` order. The saturation channel keeps a
buffered id's first copy, the others its latest; when the expected id arrives,
it and every consecutive buffered id are released at that moment. A released id
is never released again. The output equals the batch resequencer for any
micro-batch split.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from tilewatch.session import ship_package
from tilewatch.sources.results import Q1, START, parse_lines, valid_rows

OUTPUT = T.StructType([
    T.StructField("bench_id", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("seq_id", T.LongType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("release_feed_id", T.LongType()),
    T.StructField("line", T.StringType()),
])
STATE = T.StructType([
    T.StructField("next_id", T.LongType()),
    T.StructField("moment", T.LongType()),
    T.StructField("buffer", T.StringType()),  # JSON: seq_id -> [first_feed_id, feed_id, line]
])


def _resequence_fn(key, pdfs, state):
    bench_id, channel = key
    start = START.get(channel, 0)
    keep_first = channel == Q1
    if state.exists:
        next_id, moment, raw = state.get
        buffer = {int(k): v for k, v in json.loads(raw).items()}
    else:
        next_id, moment, buffer = start, None, {}
    frames = [p for p in pdfs if len(p)]
    if not frames:
        return
    rows = pd.concat(frames).sort_values("feed_id")
    out = []
    for r in rows.itertuples(index=False):
        seq = int(r.seq_id)
        if seq < next_id:
            continue
        held = buffer.get(seq)
        if held is None:
            buffer[seq] = [int(r.feed_id), int(r.feed_id), r.line]
        elif not keep_first:
            held[1], held[2] = int(r.feed_id), r.line
        if seq == next_id:
            moment = int(r.feed_id) if moment is None else max(moment, int(r.feed_id))
            while next_id in buffer:
                first, feed, line = buffer.pop(next_id)
                moment = max(moment, first)
                out.append({"bench_id": bench_id, "channel": channel, "seq_id": next_id,
                            "row_no": next_id - start + 1, "feed_id": feed, "release_feed_id": moment,
                            "line": line})
                next_id += 1
    state.update((next_id, moment, json.dumps({str(k): v for k, v in buffer.items()})))
    if out:
        names = OUTPUT.fieldNames()
        yield pd.DataFrame([[row[n] for n in names] for row in out], columns=names, dtype=object)


def stream_resequence(feed: DataFrame) -> DataFrame:
    """Released rows of a result-feed stream, each emitted once."""
    ship_package(feed.sparkSession)
    valid = valid_rows(parse_lines(feed)).select("bench_id", "channel", "seq_id", "feed_id", "line")
    return valid.groupBy("bench_id", "channel").applyInPandasWithState(
        _resequence_fn, OUTPUT, STATE, "append", GroupStateTimeout.NoTimeout)

