"""Session settings and shared-folder helpers.

Rasters make rows wide, so Arrow batches are kept small; AQE is on so that
shuffle partitions coalesce and skewed joins split at run time.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# settings every tilewatch job expects; callers may override any of them
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # never broadcast on a static estimate; AQE broadcasts a side only after measuring it at run time
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # one raster row can be megabytes on real tiles; keep Python batches small
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "tilewatch",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Create (or get) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (to a folder every executor can reach). In
    local mode, when it is unset, a fresh folder is made and registered.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tilewatch jobs")
    path = tempfile.mkdtemp(prefix="tilewatch-")
    sc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return sc.getCheckpointDir().rstrip("/") if sc.getCheckpointDir() else path


def stable_run_dir(spark: SparkSession, name: str, key: str) -> str:
    """The folder under the checkpoint root for job ``name`` on input ``key``; the same on every run."""
    root = checkpoint_root(spark)
    path = f"{root}/{name}-{hashlib.sha1(key.encode('utf-8')).hexdigest()[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tilewatch`` importable in Python workers (once per SparkContext).

    Operators that run Python in tasks (Arrow maps, grouped state) call this, so
    a job launched from any directory works on executors that do not have the
    package installed.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    zip_dir = tempfile.mkdtemp(prefix="tilewatch-pkg-")
    archive = os.path.join(zip_dir, "tilewatch.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


#: Rows with arrays of pixels or points that are read together.
WIDE_ROWS = 256


def materialize(df, name: str, group_rows: int | None = None):
    """Write ``df`` once as parquet in a new folder under the checkpoint root and read it back.

    This cuts the lineage like ``checkpoint()``, but computes the plan a single
    time (a reliable RDD checkpoint recomputes it for the write) and keeps column
    pruning and filter pushdown on the result. A lost executor re-reads the files.

    A reader takes thousands of rows at once, but never more than a row group holds. Where rows are
    wide, ``group_rows`` limits these groups and so the reader's memory.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    limits = {} if group_rows is None else {"parquet.block.row.count.limit": group_rows}
    df.write.mode("overwrite").options(**limits).parquet(path)
    return spark.read.parquet(path)
