"""Frames that many reports share are computed once, and only repeated lines are compared."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.cells import strip_ws
from ledgerlens.operators import ingest
from ledgerlens.operators.rules import parse_lines
from ledgerlens.plans.jobs import write_column_profile
from ledgerlens.plans.review_run import ReviewRun


def test_shared_frames_are_read_from_files_by_column(spark, ledger):
    cells = {"date": "2025-01-02", "description": "Paper", "net_amount": "10.00", "vat_amount": "2.00"}
    ledger.add("a", list(cells), [cells, cells, cells | {"date": "soon"}])
    run = ReviewRun(spark, ledger.decide(1, "a", "ISSUE-VR002-ROW-2-DATE", "corrected", "typed anew", "invoice").write())
    assert run.queue.where("decision = 'corrected'").count() == 1
    for frame in (run.lines, run.parsed, run.findings, run.queue):
        assert frame.inputFiles()
        plan = frame.select("row_index")._jdf.queryExecution().executedPlan().toString()
        assert "ReadSchema: struct<row_index:bigint" in plan


@pytest.mark.parametrize("limit", [0, 1000])
def test_only_equal_rows_are_copies(spark, monkeypatch, limit):
    monkeypatch.setattr(ingest, "REPEATED_ID_LIMIT", limit)
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, None), (2, None), (3, "c"), (None, "d"), (None, "d"), (None, "e")]
    found = ingest.distinct_lines(spark.createDataFrame(rows, "line_id bigint, cell string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(set(rows), key=str)


def test_lines_are_fingerprinted_once_and_rules_are_compiled(spark, ledger):
    cells = {"date": "2025-01-02", "description": "Paper", "net_amount": "10.00", "vat_amount": "2.00"}
    run = ReviewRun(spark, ledger.add("a", list(cells), [cells, cells]).write())
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (run.exact_duplicates, run.line_findings())]
    assert "sha2" not in plans[0] and "lambda" not in plans[1]
    assert {r.row_index for r in run.exact_duplicates.collect()} == {0, 1}


def test_rules_are_short_enough_to_be_compiled(spark, ledger, capsys):
    """The JVM interprets methods of more than 8,000 bytes, which takes several times as long."""
    cells = {"date": "2025-01-02", "description": "Paper", "net_amount": "10.00", "vat_amount": "2.00"}
    run = ReviewRun(spark, ledger.add("a", list(cells), [cells]).write())
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        run.line_findings().explain("codegen")
        parse_lines(run.lines).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:\s*(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


def test_cells_lose_exactly_unicode_white_space(spark):
    texts = [(f"{chr(c)}a{chr(c)}b{chr(c)}",) for c in range(1, 0x10000) if not 0xD800 <= c < 0xE000]
    df = spark.createDataFrame(texts, "c string")
    assert df.where(strip_ws("c") != F.regexp_replace("c", r"(?U)^\s+|\s+$", "")).count() == 0


def test_vat_at_the_edge_of_a_known_rate_is_judged_exactly(spark, ledger):
    vats = ["21.00", "21.000001", "19.00", "18.999999", "6.00", "6.000001"]
    lines = [{"date": "2025-01-02", "description": "Paper", "net_amount": "100", "vat_amount": vat} for vat in vats]
    run = ReviewRun(spark, ledger.add("a", list(lines[0]), lines).write())
    found = {r.row_index: r.issue_type for r in run.line_findings(["VR021"]).collect()}
    assert found == {1: "math_inconsistent", 3: "math_inconsistent", 4: "vat_rate_review_prompt", 5: "math_inconsistent"}


def test_uploads_are_read_once_for_both_column_reports(spark, ledger, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def count(cell):
        seen.add(1)
        return cell

    files = ReviewRun(spark, ledger.add("a", ["date", "Colour"], [{"date": "2025-01-02"}]).write()).files
    rows = spark.createDataFrame([("a", 0, "2025-01-02", "red"), ("a", 1, "", " "), ("a", 2, "soon", None)], "dataset_name string, row_index bigint, date string, colour string")
    uploads = rows.select("dataset_name", "row_index", F.array(F.udf(count, "string")("date"), "colour").alias("cells"))
    profile = spark.read.parquet(write_column_profile(files, uploads, str(tmp_path / "out")))
    assert {(r.position, r.line_count, r.missing_count, r.date_count) for r in profile.collect()} == {(0, 3, 1, 1), (1, 3, 2, 0)}
    extra = spark.read.parquet(str(tmp_path / "out" / "missing_extra_values")).collect()
    assert {(r.row_index, r.position, r.column_name) for r in extra} == {(1, 1, "Colour"), (2, 1, "Colour")}
    assert seen.value == 3
