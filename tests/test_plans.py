"""Physical plans stay scalable: no cartesian or nested-loop joins, no Python UDFs,
and top-k rankings limited per partition before their shuffle."""

from __future__ import annotations

import os

import pytest

from ledgerlens.plans import evaluation_queries as eq
from ledgerlens.plans import review_queries as rq

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]

QUERIES = [
    rq.review_run_findings,
    rq.issue_report,
    rq.exact_duplicates,
    rq.iqr_contextual,
    rq.near_duplicates_query,
    eq.detection_quality,
    eq.assertion_eval,
    eq.realism_summary,
    eq.public_spend_review,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_unbounded_operators(spark, data_root, query):
    plan = _plan(query(spark, os.path.join(data_root, "sf0.001")))
    for word in FORBIDDEN:
        assert word not in plan, word


@pytest.mark.parametrize("query", [rq.anomaly_cap])
def test_top_k_is_limited_before_the_shuffle(spark, data_root, query):
    df = query(spark, os.path.join(data_root, "sf0.001"))
    df.collect()
    assert "WindowGroupLimit" in _plan(df)
