"""Run reports and line parsing against reference SQL, on every scale and on the odd tables."""

from __future__ import annotations

import os

import pytest
from oracle import assert_same_rows

from tilewatch.plans import delivery, runs

CASES = [
    (runs.run_summary, runs.RUN_SUMMARY_SQL),
    (runs.missing_results, runs.MISSING_RESULTS_SQL),
    (runs.duplicate_posts, runs.DUPLICATE_POSTS_SQL),
    (runs.post_failures, runs.POST_FAILURES_SQL),
    (runs.throughput_by_pacing, runs.THROUGHPUT_BY_PACING_SQL),
    (delivery.parse_saturation_lines, delivery.PARSE_SATURATION_LINES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, data_root, scale, job, sql):
    folder = os.path.join(data_root, scale)
    assert_same_rows(job(spark, folder), folder, sql)
