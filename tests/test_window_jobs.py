"""Jobs on the windows of two small prints: P shows a plus-shaped defect in its third layer, Q shows nothing."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from builders import BASE_TIME, plus, write_feed
from tilewatch.plans import  runs, tiles
from tilewatch.sources.results import Q1, Q3
from tilewatch.sources.tables import SCHEMAS


def found(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_lag_counts_from_first_send_to_first_valid_line(spark, tmp_path):
    write_feed(str(tmp_path), [(1, "r", Q1, "5,P,0"), (3, "r", Q1, "5,P,0,1"), (4, "r", Q1, "6,P,0,1"), (7, "r", Q1, "5,P,0,1"),
                               (8, "r", Q3, "5,P,0,1,[]"), (9, "r", Q3, "99,P,0,1,[]")])
    sent = [(i, "r", b, "P", 0, 0, BASE_TIME + dt.timedelta(seconds=s)) for i, (b, s) in enumerate([(5, 2), (5, 1), (6, 10)])]
    spark.createDataFrame(sent, SCHEMAS["send_log"]).write.parquet(f"{tmp_path}/send_log.parquet")
    assert found(runs.channel_lag(spark, str(tmp_path)), "channel", "tiles", "mean_lag", "max_lag", "negative") == sorted([
        (Q1, 2, -2.0, 2.0, 1), (Q3, 1, 7.0, 7.0, 0)])
