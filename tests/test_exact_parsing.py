"""Parsers and files keep valid data unchanged and drop everything else; all lines are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tilewatch.sinks.files import read_ordered_csv, write_ordered_csv
from tilewatch.sources.results import Q1, Q3, parse_lines

ONE = '{"x":1,"y":2.5,"count":3}'


@pytest.mark.parametrize(("channel", "line", "valid"), [
    (Q1, "1,P0,2,3", True), (Q1, "1,P0,2,3\n", False),
    (Q3, f"1,P0,2,3,[{ONE}]", True), (Q3, "1,P0,2,3, [ ] ", True), (Q3, f"1,P0,2,3,[{ONE}][]", False),
    (Q3, "1,P0,2,3,[],[]", False), (Q3, "1,P0,2,3,[] x", False), (Q3, "1,P0,2,3,[]]} []", False),
    (Q3, "1,P0,2,3,[{'x':1,'y':2,'count':3}]", False), (Q3, '1,P0,2,3,[{"x":NaN,"y":2,"count":3}]', False),
    (Q3, '1,P0,2,3,[{"x":"NaN","y":2,"count":3}]', False), (Q3, f"1,P0,2,3,[{ONE}", False)])
def test_lines(spark, channel, line, valid):
    feed = spark.createDataFrame([(1, "r", channel, None, line)],
                                 "feed_id long, bench_id string, channel string, received_at timestamp_ntz, line string")
    assert bool(parse_lines(feed).first()["valid"]) is valid


def test_csv_keeps_blanks_and_empty_fields(spark, scratch_dir):
    lines = [(Q1, "0, P0 ,2,3"), (Q1, "1,,2,3"), (Q3, '0,P"0,2,3, [ ]')]
    rows = spark.createDataFrame([("r", c, i, x) for i, (c, x) in enumerate(lines)],
                                 "bench_id string, channel string, row_no long, line string")
    write_ordered_csv(rows, f"{scratch_dir}/csv")
    got = {",".join(r.fields) for r in read_ordered_csv(spark, f"{scratch_dir}/csv").select(F.col("fields")).collect()}
    assert got == {x for _, x in lines}
