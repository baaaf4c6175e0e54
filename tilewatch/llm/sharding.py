"""Stable shards by jump consistent hashing, and gapless places within them."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilewatch.session import materialize, ship_package


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key. With one more shard, a key stays or moves into the new one."""
    keys = keys.astype(np.uint64)
    shard, ahead = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    live = np.arange(len(keys))
    while len(live):
        shard[live] = ahead[live]
        keys[live] = keys[live] * np.uint64(2862933555777941757) + np.uint64(1)
        step = float(1 << 31) / ((keys[live] >> np.uint64(33)).astype(np.float64) + 1)
        ahead[live] = ((shard[live] + 1) * step).astype(np.int64)
        live = live[ahead[live] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard, from 0, of a row with this key. Equal keys, nulls included, share a shard."""

    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(), shards))

    return jump(F.xxhash64(key))


def with_slots(rows: DataFrame, shard: str = "shard") -> DataFrame:
    """Add ``slot``, which counts the rows of each shard from 0 without gaps, in input order.

    Each task numbers its own rows while it streams them; the tasks' counts per shard then give
    every task its first slot, so no shard is ever gathered or sorted. Rows pass once through a
    written table, which also keeps the numbers fixed if executors are lost.
    """
    ship_package(rows.sparkSession)
    names, place = [*rows.columns, "_task", "_seat"], rows.columns.index(shard)

    def number(batches):
        counts: dict[int, int] = {}
        task = TaskContext.get().partitionId()
        for batch in batches:
            shards = batch.column(place).to_numpy(zero_copy_only=False)
            seats = np.empty(len(shards), np.int64)
            for one in np.unique(shards):
                mine = np.flatnonzero(shards == one)
                seats[mine] = counts.get(one, 0) + np.arange(len(mine))
                counts[one] = counts.get(one, 0) + len(mine)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(shards), task)), pa.array(seats)],
                                             names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    seated = materialize(rows.mapInArrow(number, f"{schema}, _task bigint, _seat bigint"), "slots")
    earlier = Window.partitionBy(shard).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (seated.groupBy("_task", shard).agg(F.count(F.lit(1)).alias("n"))
              .select("_task", shard, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_first")))
    return (seated.join(firsts, ["_task", shard])
            .select(*rows.columns, (F.col("_first") + F.col("_seat")).alias("slot")))
