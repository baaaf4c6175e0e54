"""Compare a Spark job with reference SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("tile_messages", "result_feed", "send_log", "post_log", "bench_runs")


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def assert_same_rows(spark_df, data_dir: str, sql: str, rel: float = 1e-9):
    cols, expected = duckdb_rows(data_dir, sql)
    got = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    def key(row):
        return tuple((x is None, str(x)) for x in row)

    expected = sorted(expected, key=key)
    got = sorted(got, key=key)
    assert len(got) == len(expected), f"{len(got)} rows against {len(expected)}"
    for g, e in zip(got, expected):
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                assert (a is None and b is None) or math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (g, e)
            else:
                assert a == b, (g, e)
