"""Nearest vectors by inner product, found by collision counting over sorted projections."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilewatch.session import materialize, ship_package

#: Index and query rows that one task compares; ranks within a block must fit 16 bits.
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 1_024
GROWTH = 1.1


def random_directions(dimension: int, count: int, seed: int = 7) -> np.ndarray:
    """Unit directions as columns, at right angles to each other in groups of ``dimension``."""
    rng = np.random.default_rng(seed)
    turns = [np.linalg.qr(rng.normal(size=(dimension, dimension)))[0] for _ in range(-(-count // dimension))]
    return np.concatenate(turns, axis=1)[:, :count]


class CollisionIndex:
    """Sorted arrays of single projections over one block of vectors."""

    def __init__(self, lifted: np.ndarray, directions: np.ndarray):
        places = lifted @ directions
        order = np.argsort(places, axis=0)
        self._sorted = np.take_along_axis(places, order, axis=0)
        self._ranks = np.empty(places.T.shape, np.uint16)
        np.put_along_axis(self._ranks, order.T, np.arange(len(places), dtype=np.uint16)[None, :], axis=1)
        self._directions = directions
        self._reach = float(places.std()) or 1.0

    def candidates(self, lifted: np.ndarray, share: float, wanted: int) -> np.ndarray:
        """For each query, the vectors that lie in its windows in at least ``share`` of the projections.

        All windows are centred on the query and widen together until ``wanted`` vectors qualify.
        The next queries start from the width at which these ended, less one step.
        """
        places, m = lifted @ self._directions, self._directions.shape[1]
        found = np.zeros((len(lifted), self._ranks.shape[1]), bool)
        waiting, reach, ended = np.arange(len(lifted)), self._reach, None
        while len(waiting):
            hits = np.zeros((len(waiting), found.shape[1]), np.uint16)
            for j in range(m):
                low = np.searchsorted(self._sorted[:, j], places[waiting, j] - reach, "left")
                high = np.searchsorted(self._sorted[:, j], places[waiting, j] + reach, "right")
                # ranks below the window wrap around to large numbers
                hits += (self._ranks[j] - low.astype(np.uint16)[:, None]) < (high - low).astype(np.uint16)[:, None]
            enough = hits >= share * m
            done = enough.sum(axis=1) >= min(wanted, found.shape[1])
            found[waiting[done]] = enough[done]
            ended = ended or (reach if done.any() else None)
            waiting, reach = waiting[~done], reach * GROWTH
        self._reach = ended / GROWTH
        return found


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, projections: int = 64, collisions: float = 0.75,
            verified: float = 0.12) -> DataFrame:
    """The ``k`` vectors of largest inner product with each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``; a query isn't its own neighbour. Equal scores go
    to the smaller ``vec_id``. Null, empty and zero vectors, those with a null or non-finite
    component, those of another than the most common length and those without an id take no part;
    of rows that share an id, the smallest vector counts.

    One more coordinate gives all vectors the same norm, so the nearest are those of largest inner
    product. Every vector is indexed, in blocks; the queries visit each block, where windows on
    ``projections`` sorted arrays widen until ``verified`` of the block's vectors, and ten times ``k``
    more, collide with the query in ``collisions`` of them. Only these are scored, in double precision.
    """
    ship_package(vectors.sparkSession)

    def usable(rows: DataFrame) -> DataFrame:
        sound = (F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                 & F.exists("embedding", lambda x: x != 0))
        return (rows.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
                .where(F.col("vec_id").isNotNull() & sound).groupBy("vec_id").agg(F.min("embedding").alias("embedding")))

    vectors = materialize(usable(vectors), "vectors")
    sizes = vectors.groupBy(F.size("embedding").alias("size")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)).alias("norm"))
    common = sizes.orderBy(F.desc("n"), "size").first()
    size, rows, norm = common or (1, 0, 1.0)
    vectors = vectors.where(F.size("embedding") == size)
    queries = materialize(usable(queries).where(F.size("embedding") == size), "queries")
    blocks, visits = rows // BLOCK_VECTORS + 1, queries.count() // BLOCK_QUERIES + 1
    directions = random_directions(size + 1, projections)

    def dealt(rows: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)).cast("array<bigint>"))))

    def search(index: pa.Table, asked: pa.Table) -> pa.Table:
        index = index.sort_by("vec_id")
        ids, names = index["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        x, q = (np.array(t["embedding"].combine_chunks().flatten()).reshape(-1, size) for t in (index, asked))
        found = [(names[:0], ids[:0], np.empty(0))]
        if len(ids) and len(names):
            lift = np.sqrt(np.maximum(0, norm - (x * x).sum(axis=1)))
            blocked = CollisionIndex(np.c_[x, lift], directions)
            wanted = 10 * k + int(verified * len(ids))
            for at in range(0, len(names), 64):
                some = q[at: at + 64]
                # a query's length doesn't change its order of neighbours
                scaled = some * np.sqrt(norm / (some * some).sum(axis=1))[:, None]
                near = blocked.candidates(np.c_[scaled, np.zeros(len(some))], collisions, wanted)
                for name, vector, mine in zip(names[at: at + 64], some, near, strict=True):
                    mine = np.flatnonzero(mine & (ids != name))
                    scores = (x[mine] * vector).sum(axis=1)
                    best = np.argsort(-scores, kind="stable")[:k]  # ids ascend
                    found.append((np.full(len(best), name), ids[mine[best]], scores[best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)),
                                 strict=True)))

    best = (dealt(vectors, "block", blocks, "visit", visits).groupBy("block", "visit")
            .cogroup(dealt(queries, "visit", visits, "block", blocks).groupBy("block", "visit"))
            .applyInArrow(search, "query_id bigint, vec_id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
