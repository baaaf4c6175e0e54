"""A keyed table with merge (upsert) semantics, kept as immutable versions.

Each merge reads the newest version, full-outer-joins it with the updates on the
key and writes the result as the next version; nothing is ever overwritten in
place, so a failed merge leaves the previous version intact, and re-running a
merge with the same updates yields the same rows. Rows whose key is absent from
the updates are kept. :func:`replace_rows` can also remove rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def versions(spark: SparkSession, table_dir: str) -> list[int]:
    fs, hpath = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    found = versions(spark, table_dir)
    if not found:
        return None
    return spark.read.parquet(f"{table_dir}/v={found[-1]}")


def write_table(spark: SparkSession, table_dir: str, rows: DataFrame) -> str:
    """Write ``rows`` as the next version of the table."""
    found = versions(spark, table_dir)
    path = f"{table_dir}/v={(found[-1] + 1) if found else 0}"
    rows.write.mode("overwrite").parquet(path)
    return path


def merge_by_key(spark: SparkSession, table_dir: str, updates: DataFrame, key: str) -> str:
    """Upsert ``updates`` into the table by ``key``: changed rows update, new keys insert."""
    current = read_current(spark, table_dir)
    if current is None:
        return write_table(spark, table_dir, updates)
    cols = [c for c in updates.columns if c != key]
    old = current.select(key, F.struct(*cols).alias("_old"))
    new = updates.select(key, F.struct(*cols).alias("_new"))
    merged = old.join(new, key, "full_outer").select(key, F.coalesce("_new", "_old").alias("_row"))
    return write_table(spark, table_dir, merged.select(key, "_row.*"))


def replace_rows(spark: SparkSession, table_dir: str, keys: DataFrame, rows: DataFrame) -> str:
    """Write the next version: without the rows that have a key of ``keys``, and with ``rows``."""
    kept = read_current(spark, table_dir).join(keys, keys.columns, "left_anti")
    return write_table(spark, table_dir, kept.unionByName(rows))
