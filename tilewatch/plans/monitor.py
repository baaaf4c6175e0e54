"""Batch jobs of the defect monitor: layer windows, deviation (Q2), rankings and reports (Q3).

The flagship is :func:`tile_reports`: accepted tiles -> one sorted walk per
(tile position, ``batch_id`` chunk) that scores each 3-layer window -> box
outliers -> DBSCAN -> centroids. Each raster is shuffled once; only windows that
straddle a chunk boundary gather a few edge rasters. Rankings and clusters are
then computed row-wise on the nested outlier sets.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilewatch.functions.lines import payload_json, ranking_line, report_line
from tilewatch.operators import clustering as cl
from tilewatch.operators import cutouts, plates
from tilewatch.operators import ranking as rk
from tilewatch.operators.deviation import THRESHOLD, count_over, explode_outliers
from tilewatch.operators.pixels import JAVA_SATURATION
from tilewatch.operators.profiles import BOX, BOXSUM, DIAMOND, Profile
from tilewatch.operators.sliding import sliding_outlier_sets
from tilewatch.operators.tracks import defect_tracks as tracks_of
from tilewatch.operators.windows import layer_windows, prints_of, window_sizes
from tilewatch.plans.tiles import accepted_tiles, last_of_first, tile_facts
from tilewatch.session import materialize

WINDOW_COLUMNS = ["seq_id", "print_id", "tile_id", "layers", "batch_ids", "saturated", "same_size"]
REPORT_COLUMNS = ["seq_id", "print_id", "tile_id", "saturated", "centroids"]


def _tiles_and_windows(spark, data_dir, keys=("print_id", "tile_id"), warmup="drop", threshold=65000,
                       limit: int | None = None):
    tiles = accepted_tiles(spark, data_dir, materialize=True)
    if limit is not None:
        tiles = tiles.filter(F.col("batch_id") <= last_of_first(tiles, "batch_id", limit))
    return tiles, layer_windows(tiles, keys=keys, warmup=warmup, threshold=threshold)


def _windows(spark, data_dir, **options):
    """Windows alone, formed without moving any raster."""
    return layer_windows(tile_facts(spark, data_dir), **options)


def _sets(spark, data_dir, profile: Profile = BOX, threshold=THRESHOLD, keys=("print_id", "tile_id"),
          saturation=65000, limit: int | None = None, measured: bool = True):
    tiles, windows = _tiles_and_windows(spark, data_dir, keys=keys, threshold=saturation, limit=limit)
    return sliding_outlier_sets(tiles, profile, threshold, keys=keys, saturation=saturation, windows=windows,
                                measured=measured)


# ---- windows -------------------------------------------------------------------------------

def windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full 3-tile windows per print and tile position."""
    return _windows(spark, data_dir).select(*WINDOW_COLUMNS)


def windows_emit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tile gets a window; a key's first two tiles get shorter ones."""
    w = _windows(spark, data_dir, warmup="emit")
    return w.select("seq_id", "print_id", "tile_id", "layers", "batch_ids", "saturated", "full", "same_size")


def windows_tile_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows keyed by tile position alone, so one window may mix prints."""
    w = _windows(spark, data_dir, keys=("tile_id",))
    return w.select("seq_id", "print_id", "tile_id", "layers", "batch_ids",
                    prints_of(F.col("members")).alias("prints"),
                    (F.size(prints_of(F.col("members"))) > 1).alias("mixed"))


def window_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full windows whose three rasters differ in size."""
    w = _windows(spark, data_dir).filter(~F.col("same_size"))
    return window_sizes(w)


# ---- deviation and outliers ---------------------------------------------------------------

def _long(sets: DataFrame) -> DataFrame:
    return explode_outliers(sets).select("seq_id", "print_id", "tile_id", "x", "y", "deviation")


def box_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deviation of every top-layer pixel of every comparable window, before thresholding."""
    return _long(_sets(spark, data_dir, BOX, threshold=None))


def box_outliers(spark: SparkSession, data_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """Q2 outliers, box profile: near and far ring means differ by more than ``threshold``."""
    return _long(_sets(spark, data_dir, BOX, threshold))


def diamond_outliers(spark: SparkSession, data_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """Q2 outliers as the demo client finds them: full Manhattan ball on raw values, valid centres only."""
    return _long(_sets(spark, data_dir, DIAMOND, threshold))


def boxsum_outliers(spark: SparkSession, data_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """Q2 outliers of the convolution profile: ring sums over the top two layers on a padded grid."""
    return _long(_sets(spark, data_dir, BOXSUM, threshold))


def box_outlier_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested row per comparable window, empty outlier list included."""
    sets = _sets(spark, data_dir, BOX)
    return sets.select("seq_id", "print_id", "tile_id", "layers", "saturated",
                       F.transform("outliers", lambda o: F.struct(o.x.alias("x"), o.y.alias("y"),
                                                                  o.deviation.alias("deviation")))
                       .alias("outliers"),
                       F.size("outliers").cast("int").alias("n_outliers"))


def threshold_sweep(spark: SparkSession, data_dir: str, thresholds=(4000, 6000, 8000, 10000)) -> DataFrame:
    """Box outliers per window at several thresholds (exact rule), zero counts included."""
    sets = _sets(spark, data_dir, BOX, threshold=min(thresholds))
    sweep = F.array(*[F.struct(F.lit(t).alias("threshold"), count_over(F.col("outliers"), t).alias("outliers"))
                      for t in thresholds])
    return sets.select("seq_id", "print_id", "tile_id", F.inline(sweep)).select(
        "seq_id", F.col("threshold").cast("int"), "print_id", "tile_id", "outliers")


def outlier_heatmap(spark: SparkSession, data_dir: str, cell: int = 8) -> DataFrame:
    """Box outliers per 8 x 8 pixel cell, over all layers of a print."""
    out = box_outliers(spark, data_dir)
    return (out.groupBy("print_id", "tile_id",
                        F.floor(F.col("x") / cell).cast("int").alias("cell_x"),
                        F.floor(F.col("y") / cell).cast("int").alias("cell_y"))
            .agg(F.count(F.lit(1)).alias("outliers"), F.countDistinct("seq_id").alias("windows"),
                 F.max("deviation").alias("max_deviation")))


def deviation_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate deviation quantiles per print (rank error about 1/accuracy), with exact counts.

    ``percentile_approx`` keeps a mergeable sketch per print, so partial
    aggregation happens map-side and no print's values gather in one place.
    """
    dev = explode_outliers(_sets(spark, data_dir, BOX, threshold=None))
    q = F.percentile_approx("deviation", [0.5, 0.99, 0.999], accuracy)
    agg = dev.groupBy("print_id").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"),
        F.count_if(F.col("num") > F.col("den") * F.lit(THRESHOLD)).alias("above_6000"))
    return agg.select("print_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"),
                      F.col("q")[2].alias("p999"), "above_6000")


def profile_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box against diamond outliers, window by window, with their Jaccard index."""
    box = _sets(spark, data_dir, BOX).select(
        "seq_id", "print_id", "tile_id", F.transform("outliers", lambda o: F.struct(o.x, o.y)).alias("b"))
    dia = _sets(spark, data_dir, DIAMOND).select(
        "seq_id", F.transform("outliers", lambda o: F.struct(o.x, o.y)).alias("d"))
    both = box.join(dia, "seq_id")
    n_both = F.size(F.array_intersect("b", "d")).cast("long")
    union = F.size("b") + F.size("d") - n_both
    return both.select("seq_id", "print_id", "tile_id", F.size("b").cast("long").alias("box"),
                       F.size("d").cast("long").alias("diamond"), n_both.alias("both"),
                       F.when(union > 0, n_both / union).alias("jaccard"))


# ---- rankings ------------------------------------------------------------------------------

def top_outliers(spark: SparkSession, data_dir: str, k: int = rk.K) -> DataFrame:
    """The ``k`` highest box deviations of each window, ties in scan order."""
    return rk.top_outliers(_sets(spark, data_dir, BOX), k)


def ranking_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide Q2 row per comparable window, padded with ``-1`` when it has fewer than five outliers."""
    return rk.ranking_table(_sets(spark, data_dir, BOX))


def ranking_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q2 rows as published text lines."""
    return ranking_table(spark, data_dir).select("seq_id", ranking_line().alias("line"))


# ---- clustering and reports ----------------------------------------------------------------

def _clustered(spark, data_dir, profile: Profile = BOX, min_samples: int = cl.MIN_SAMPLES, labelled: bool = True, **kw):
    sets = _sets(spark, data_dir, profile, measured=False, **kw)
    return cl.cluster_sets(sets, "outliers", cl.EPS, min_samples, profile.scan, labelled)


def _points(clustered: DataFrame) -> DataFrame:
    return clustered.select("seq_id", F.inline("points")).select("seq_id", "x", "y", "cluster", "role")


def cluster_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box outliers labelled with a cluster (null for noise) and a role."""
    return _points(_clustered(spark, data_dir, BOX))


def cluster_points_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same labelling on the very dense boxsum outlier sets; every point counts."""
    return _points(_clustered(spark, data_dir, BOXSUM))


def cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean position and size of each box cluster per window, border points included."""
    clustered = _clustered(spark, data_dir, BOX)
    return clustered.select("seq_id", F.posexplode("centroids").alias("cluster", "c")).select(
        "seq_id", F.col("cluster").cast("int"), "c.x", "c.y", "c.count")


def cluster_roles_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core, border and noise points and clusters per window with outliers."""
    clustered = _clustered(spark, data_dir, BOX).filter(F.size("points") > 0)

    def role(name):
        return F.size(F.filter("points", lambda p: p.role == name)).cast("long")

    return clustered.select("seq_id", F.size("points").cast("long").alias("points"),
                            role(cl.CORE).alias("core"), role(cl.BORDER).alias("border"),
                            role(cl.NOISE).alias("noise"), F.size("centroids").cast("long").alias("clusters"))


def tile_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q3, box profile: saturated count and defect centroids per comparable window."""
    return _clustered(spark, data_dir, BOX, labelled=False).select(*REPORT_COLUMNS)


def tile_reports_boxsum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q3 on the dense boxsum outlier sets, every point clustered."""
    return _clustered(spark, data_dir, BOXSUM, labelled=False).select(*REPORT_COLUMNS)


def tile_reports_java_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q3 with the Java monitor's settings: saturation 60000, tile-position keys, 6 points per core."""
    profile = dataclasses.replace(BOX, high=JAVA_SATURATION)
    clustered = _clustered(spark, data_dir, profile, min_samples=6, labelled=False, keys=("tile_id",),
                           saturation=JAVA_SATURATION)
    return clustered.select(*REPORT_COLUMNS)


def tile_reports_diamond(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    """Q3 as the demo client computes it: diamond profile, warm-up tiles with empty centroids.

    ``limit`` restricts the run to its first tiles by ``batch_id``, as a benchmark's tile limit does.
    """
    tiles, emitted = _tiles_and_windows(spark, data_dir, warmup="emit", limit=limit)
    full = emitted.filter(F.col("full"))
    sets = sliding_outlier_sets(tiles, DIAMOND, THRESHOLD, windows=full, measured=False)
    clustered = cl.cluster_sets(sets, "outliers", cl.EPS, cl.MIN_SAMPLES, DIAMOND.scan, labelled=False).select(*REPORT_COLUMNS)
    warm = emitted.filter(~F.col("full")).select(
        "seq_id", "print_id", "tile_id", "saturated",
        F.array().cast(clustered.schema["centroids"].dataType).alias("centroids"))
    return clustered.unionByName(warm)


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Q3 reports as published text lines with a compact JSON centroid array."""
    return tile_reports(spark, data_dir).select("seq_id", report_line().alias("line"))


def result_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The endpoint's result record for each Q3 report, as JSON."""
    return tile_reports(spark, data_dir).select("seq_id", payload_json(0).alias("payload"))


def largest_clusters(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The largest defect clusters over all reports (a top-k report)."""
    cents = tile_reports(spark, data_dir).select(
        "seq_id", "print_id", "tile_id", F.posexplode("centroids").alias("cluster", "c"))
    ordered = cents.orderBy(F.desc("c.count"), F.asc("seq_id"), F.asc("cluster")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("c.count"), F.asc("seq_id"), F.asc("cluster")))
    return ordered.select(rank.cast("int").alias("rank"), "seq_id", F.col("cluster").cast("int"), "print_id",
                          "tile_id", "c.x", "c.y", "c.count")


def defect_layer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per print and layer: windows, outliers and clusters, to see where defects appear."""
    clustered = _clustered(spark, data_dir, BOX)
    per_window = clustered.select(
        "print_id", F.element_at("layers", -1).alias("layer"), F.size("points").alias("n_outliers"),
        F.size("centroids").alias("n_clusters"),
        F.aggregate("centroids", F.lit(0).cast("long"), lambda acc, c: acc + c["count"]).alias("clustered"))
    return per_window.groupBy("print_id", "layer").agg(
        F.count(F.lit(1)).alias("windows"), F.sum("n_outliers").cast("long").alias("outliers"),
        F.count_if(F.col("n_clusters") > 0).alias("windows_with_clusters"),
        F.sum("n_clusters").cast("long").alias("clusters"), F.sum("clustered").cast("long").alias("clustered_points"))


def defect_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks of defect centroids that persist through consecutive reports of one tile position."""
    reports = materialize(tile_reports(spark, data_dir), "reports")
    return tracks_of(reports)


def defect_track_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many layers the defect tracks of a print span: lasting defects against noise of a single layer."""
    reports = _clustered(spark, data_dir, BOX, labelled=False).select(*REPORT_COLUMNS, F.element_at("layers", -1).alias("layer"))
    lengths = tracks_of(materialize(reports, "reports")).groupBy("print_id", "layers").agg(
        F.count(F.lit(1)).alias("tracks"), F.sum("points").alias("points"))
    totals = lengths.groupBy("print_id").agg(F.sum("tracks").alias("_all"))
    return lengths.join(totals, "print_id").select("print_id", "layers", "tracks", "points",
                                                   (F.col("tracks") / F.col("_all")).alias("share"))


def plate_defects(spark: SparkSession, data_dir: str, per_row: int = plates.TILES_PER_ROW) -> DataFrame:
    """Each layer's defects on the whole build plate; one that lies across tile borders is a single row."""
    return plates.plate_defects(_sets(spark, data_dir, BOX), tile_facts(spark, data_dir), per_row)


def defect_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every defect's pixels in the three layers of its window, to inspect it without loading whole tiles."""
    tiles, windows = _tiles_and_windows(spark, data_dir)
    sets = sliding_outlier_sets(tiles, BOX, THRESHOLD, windows=windows, measured=False)
    return cutouts.defect_images(cl.cluster_sets(sets), windows, tiles)
