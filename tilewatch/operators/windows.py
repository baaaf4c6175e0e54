"""Sliding count windows over each key's tiles, ordered by ``batch_id``.

A window is a tile plus the ``depth - 1`` tiles of its key that immediately
precede it. The windows are formed on tile ids only (no rasters), and the key
is split into ``batch_id`` chunks so that one hot key never becomes one task:

1. ``lag`` inside each (key, chunk) gives the predecessors that lie in the chunk.
2. The last ``depth - 1`` tiles of each chunk form its tail (a filter, no aggregate).
3. A window over the small per-chunk table hands each chunk the tails of the
   chunks before it (its halo); ``depth - 1`` earlier non-empty chunks suffice.
4. Each tile takes the last ``depth - 1`` entries of halo + in-chunk predecessors.

The per-chunk table has one row per non-empty chunk, so even a key holding a
third of all tiles gives a small step 3. The result is identical to a plain
``Window.partitionBy(key).orderBy("batch_id")`` for any chunk size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilewatch.operators.pixels import count_saturated
from tilewatch.operators.scans import running_max

DEPTH = 3
KEYS = ("print_id", "tile_id")
# batch ids per chunk; a key gets about one tile in 16 ids, so ~4k tiles per chunk
CHUNK = 1 << 16

_REF_FIELDS = ("batch_id", "layer", "height", "width", "print_id")


def _ref() -> Column:
    return F.struct(*[F.col(c) for c in _REF_FIELDS])


def _last(arr: Column, k: int) -> Column:
    """The last ``k`` elements of an array (all of it when shorter)."""
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(k - 1), F.lit(1)), k)


def window_members(tiles: DataFrame, keys=KEYS, depth: int = DEPTH, chunk: int = CHUNK) -> DataFrame:
    """Add ``members``: the tile and up to ``depth - 1`` predecessors of its key, oldest first.

    ``tiles`` needs ``batch_id, layer, height, width, print_id`` and the key columns;
    other columns pass through. Each member is ``struct(batch_id, layer, height, width, print_id)``.
    """
    k = depth - 1
    keys = list(keys)
    df = tiles.withColumn("_chunk", F.floor(F.col("batch_id") / F.lit(chunk))).withColumn("_ref", _ref())
    local = Window.partitionBy(*keys, "_chunk").orderBy("batch_id")
    whole = Window.partitionBy(*keys, "_chunk")
    lags = [F.lag("_ref", i).over(local) for i in range(k, 0, -1)]
    df = (df.withColumn("_local", F.filter(F.array(*lags), lambda m: m.isNotNull()))
          .withColumn("_rn", F.row_number().over(local))
          .withColumn("_cnt", F.count(F.lit(1)).over(whole)))

    tails = (df.filter(F.col("_rn") == F.col("_cnt"))
             .select(*keys, "_chunk", _last(F.concat("_local", F.array("_ref")), k).alias("_tail")))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(-k, -1)
    halos = tails.select(*keys, "_chunk",
                         _last(F.flatten(F.collect_list("_tail").over(before)), k).alias("_halo"))

    # one halo row per non-empty chunk: grows with the data, so shuffle-hash, never broadcast
    joined = df.join(halos.hint("shuffle_hash"), on=[*keys, "_chunk"], how="left")
    prev = _last(F.concat(F.coalesce("_halo", F.array().cast(joined.schema["_local"].dataType)), "_local"), k)
    return (joined.withColumn("members", F.concat(prev, F.array("_ref")))
            .drop("_chunk", "_ref", "_local", "_rn", "_cnt", "_halo"))


def _same_size(members: Column) -> Column:
    return F.size(F.array_distinct(F.transform(members, lambda m: F.struct(m.height, m.width)))) == 1


def _window_columns(members: Column) -> list[Column]:
    return [
        F.transform(members, lambda m: m.layer).alias("layers"),
        F.transform(members, lambda m: m.batch_id).alias("batch_ids"),
    ]


def tile_ids(tiles: DataFrame, threshold: int = 65000) -> DataFrame:
    """The raster-free columns windows need, with the tile's saturated count unless it is there already."""
    counted = tiles if "saturated" in tiles.columns else count_saturated(tiles, threshold)
    return (counted
            .select("batch_id", "print_id", "tile_id", "layer", "height", "width", "saturated"))


def layer_windows(tiles: DataFrame, keys=KEYS, depth: int = DEPTH, warmup: str = "drop",
                  chunk: int = CHUNK, threshold: int = 65000) -> DataFrame:
    """Windows per key: ``seq_id`` (top tile's batch_id), ``layers``, ``batch_ids``, ``saturated``, ``same_size``.

    ``warmup="drop"`` keeps full windows only; ``"emit"`` gives every tile a row with a
    shorter window for a key's first tiles and adds ``full``. ``members`` is kept for the
    raster gather.
    """
    ids = tile_ids(tiles, threshold)
    windows = window_members(ids, keys, depth, chunk)
    out = windows.select(
        F.col("batch_id").alias("seq_id"), "print_id", "tile_id", *_window_columns(F.col("members")),
        "saturated", (F.size("members") == depth).alias("full"), _same_size(F.col("members")).alias("same_size"),
        "members")
    if warmup == "drop":
        out = out.filter(F.col("full")).drop("full")
    elif warmup != "emit":
        raise ValueError("warmup must be 'drop' or 'emit'")
    return out


def prints_of(members: Column) -> Column:
    """Distinct print ids of a window, in order of first appearance, oldest first."""
    return F.array_distinct(F.transform(members, lambda m: m.print_id))


def window_sizes(windows: DataFrame) -> DataFrame:
    """Heights and widths of each window's rasters, oldest first."""
    return windows.select(
        "seq_id", "print_id", "tile_id", "layers",
        F.transform("members", lambda m: m.height).alias("heights"),
        F.transform("members", lambda m: m.width).alias("widths"))


def layer_gaps(tiles: DataFrame, keys=KEYS) -> DataFrame:
    """Layers missing inside each key's layer range, one row per missing layer.

    Each distinct layer of a key is paired with the key's previous layer (a
    chunked running max over earlier layers, so a long key is not one task); a
    jump of more than one expands with ``sequence`` into the missing layers.
    """
    keys = list(keys)
    layers = tiles.select(*keys, "layer").distinct()
    paired = running_max(layers, keys, "layer", "layer", "_prev", inclusive=False)
    gaps = paired.filter(F.col("layer") > F.col("_prev") + 1)
    return gaps.select(*keys, F.explode(F.sequence(F.col("_prev") + 1, F.col("layer") - 1)).alias("layer"))
