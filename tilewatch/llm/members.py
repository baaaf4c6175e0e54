"""Fixed-size summaries of hash sets, small enough to send to every task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Members:
    """Tells which 64-bit hashes may be in a set: it never misses one and admits few others.

    The summary has ``2 ** bits`` bits whatever the set's size. A set too large for it only lets more
    hashes through, so use it ahead of an exact join.
    """

    def __init__(self, hashes: DataFrame, bits: int = 24):
        """``hashes`` has one bigint column."""
        one = F.col(hashes.columns[0])
        self._mask = (1 << bits) - 1
        places = hashes.select(F.explode(F.array(
            one.bitwiseAND(F.lit(self._mask)), F.shiftrightunsigned(one, 32).bitwiseAND(F.lit(self._mask)))).alias("at"))
        words = (places.groupBy(F.shiftright("at", 6).alias("word"))
                 .agg(F.expr("bit_or(shiftleft(1L, cast(at & 63 as int)))").alias("bits")).toPandas())
        self._words = np.zeros((1 << bits) // 64, np.uint64)
        self._words[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)

    def may_have(self, hashes: np.ndarray) -> np.ndarray:
        mask = np.uint64(self._mask)
        return self._has(hashes & mask) & self._has((hashes >> np.uint64(32)) & mask)

    def _has(self, at: np.ndarray) -> np.ndarray:
        return (self._words[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
