"""Layers reported as soon as all their tile positions have arrived."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout

from tilewatch.session import ship_package

POSITIONS = 16
_SUMS = ["saturated", "clusters", "points"]
OUTPUT = "print_id string, layer int, complete_offset bigint, saturated bigint, clusters bigint, points bigint"
STATE = "seen bigint, saturated bigint, clusters bigint, points bigint"


def complete_layers(parts: DataFrame, positions: int = POSITIONS) -> DataFrame:
    """One row for each ``print_id`` and ``layer`` once every ``tile_id`` from 0 to ``positions`` - 1 has come.

    ``parts`` is a stream of the monitor's ``layer_parts``. The first tile of each position counts. The
    state of a layer is a bit for each position and three sums, so a layer that never completes costs little.
    """
    ship_package(parts.sparkSession)
    whole = (1 << positions) - 1

    def add(key, pdfs, state):
        seen, *sums = state.get if state.exists else (0, 0, 0, 0)
        rows = sorted((row for pdf in pdfs for row in pdf.itertuples(index=False)), key=lambda r: r.msg_offset)
        for row in rows:
            if seen == whole or not 0 <= row.tile_id < positions or seen >> row.tile_id & 1:
                continue
            seen |= 1 << int(row.tile_id)
            sums = [int(total + getattr(row, name)) for total, name in zip(sums, _SUMS, strict=True)]
            if seen == whole:
                yield pd.DataFrame([[*key, row.msg_offset, *sums]], columns=["print_id", "layer", "complete_offset", *_SUMS])
        state.update((seen, *sums))

    return parts.groupBy("print_id", "layer").applyInPandasWithState(add, OUTPUT, STATE, "append", GroupStateTimeout.NoTimeout)
