"""Steps of a review shuffle only the rows that may meet another, and still find every one."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import injection, quantiles, review
from ledgerlens.operators.joins import without
from ledgerlens.plans.review_run import ReviewRun
from ledgerlens.session import checkpoint_root

CELLS = {"date": "2025-01-02", "description": "Paper", "net_amount": "10.00", "vat_amount": "2.00"}


@pytest.fixture
def no_broadcasts(spark):
    """Joins without a hint shuffle both sides, as they do over large tables."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_left_out_are_those_of_an_anti_join(spark, no_broadcasts):
    keys = [("a", 1), ("a", 1), ("a", 2), ("b", 1), (None, 1), ("a", None), (None, None)]
    rows = spark.createDataFrame([(*key, f"text {i}") for i, key in enumerate(keys * 2)], "g string, i bigint, text string")
    others = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 1), ("a", None)], "g string, i bigint")
    found = without(rows, others, ["g", "i"])
    assert sorted(found.collect(), key=str) == sorted(rows.join(others, ["g", "i"], "left_anti").collect(), key=str)


def test_clean_lines_are_found_without_shuffling_their_cells(spark, ledger, no_broadcasts):
    whole = CELLS | {"gross_amount": "12.00", "counterparty_ref": "CP"}
    lines = [whole | {"description": f"Paper {i}"} for i in range(20)] + [whole | {"date": "soon"}]
    run = ReviewRun(spark, ledger.add("a", list(whole), lines).write())
    clean = injection.clean_lines(run.parsed, run.findings)
    assert "hashpartitioning" not in plan(clean)
    assert {r.row_index for r in clean.collect()} == set(range(20))


def test_only_lines_that_may_have_an_equal_are_fingerprinted(spark, ledger):
    lines = [CELLS | {"description": f"Paper {i}"} for i in range(30)]
    run = ReviewRun(spark, ledger.add("a", list(CELLS), [*lines, lines[7], lines[7] | {"date": " "}]).write())
    before = set(glob.glob(f"{checkpoint_root(spark)}/fingerprints-*"))
    assert {r.row_index for r in run.exact_duplicates.collect()} == {7, 30}
    (written,) = set(glob.glob(f"{checkpoint_root(spark)}/fingerprints-*")) - before
    assert spark.read.parquet(written).count() == 2


def test_findings_without_a_decision_are_not_shuffled(spark, ledger, no_broadcasts):
    lines = [CELLS | {"date": "soon"}] * 20
    folder = ledger.add("a", list(CELLS), lines).decide(1, "a", "ISSUE-VR002-ROW-3-DATE", "corrected", "typed anew", "invoice").write()
    run = ReviewRun(spark, folder)
    queue = review.review_queue(run.findings, run.latest_decisions)
    assert queue.count() == run.findings.count()
    assert [r.issue_id for r in queue.where("decision != 'pending'").collect()] == ["ISSUE-VR002-ROW-3-DATE"]
    assert "Union" in plan(queue)


@pytest.mark.parametrize("limit", [0, 50, 1000])
def test_quantiles_are_the_same_sorted_or_counted(spark, monkeypatch, limit):
    monkeypatch.setattr(quantiles, "WHOLE_GROUP", limit)
    values = spark.range(300).selectExpr("if(id < 200, 'big', if(id < 299, 'mid', 'one')) g", "id % 3 k", "if(id % 7 = 0, -0.0D, (id * 37 % 101) / 8D - 3) v")
    found = quantiles.exact_quantiles(values, ["g", "k"], "v", {"q1": 0.25, "q3": 0.75})
    expected = values.groupBy("g", "k").agg(F.count("v").alias("n"), F.percentile("v", 0.25).alias("q1"), F.percentile("v", 0.75).alias("q3"))
    assert limit < 1000 or plan(found).count("hashpartitioning") == 1
    assert sorted(found.collect()) == sorted(expected.collect())
