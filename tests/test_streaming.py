"""Streaming jobs give the batch answer and stay exactly-once across restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerlens.plans import review_queries as rq
from ledgerlens.plans.review_run import ReviewRun
from ledgerlens.sources import tables
from ledgerlens.streaming import ledger_stream


def _source(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parque[t]")


def test_stream_findings_equal_batch_and_restart_adds_nothing(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    schema = tables.read_table(spark, base, tables.LEDGER_ROWS).schema
    profile = ReviewRun(spark, base, persist=False).profile
    out, ck = str(tmp_path / "findings"), str(tmp_path / "ck")
    for _ in range(2):
        q = ledger_stream.start_row_findings(
            spark, _source(base, tables.LEDGER_ROWS), schema, lambda: profile, out, ck
        )
        q.awaitTermination()
        assert q.exception() is None
    got = spark.read.parquet(out)
    batch = rq.review_run_findings(spark, base).filter(
        F.col("rule_id").isin("VR001", "VR004", "VR006", "VR013", "VR002", "VR005", "VR007", "VR021", "VR016", "VR018")
    )
    assert got.count() == got.select("dataset_name", "issue_id").distinct().count()
    assert got.select("dataset_name", "issue_id").exceptAll(batch.select("dataset_name", "issue_id")).count() == 0
    assert batch.select("dataset_name", "issue_id").exceptAll(got.select("dataset_name", "issue_id")).count() == 0


def test_stream_dedup_passes_each_line_once(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    schema = tables.read_table(spark, base, tables.LEDGER_ROWS).schema
    out, ck = str(tmp_path / "lines"), str(tmp_path / "ck")
    for _ in range(2):
        q = ledger_stream.start_line_dedup(spark, _source(base, tables.LEDGER_ROWS), schema, out, ck)
        q.awaitTermination()
    lines = spark.read.parquet(out)
    distinct = tables.read_table(spark, base, tables.LEDGER_ROWS).select("line_id").distinct().count()
    assert lines.count() == distinct == lines.select("line_id").distinct().count()


def test_decision_upsert_keeps_largest_sequence(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    schema = tables.read_table(spark, base, tables.REVIEW_DECISIONS).schema
    table, ck = str(tmp_path / "decisions"), str(tmp_path / "ck")
    for _ in range(2):
        q = ledger_stream.start_decision_upsert(spark, _source(base, tables.REVIEW_DECISIONS), schema, table, ck)
        q.awaitTermination()
    got = ledger_stream.current_decisions(spark, table)
    raw = tables.read_table(spark, base, tables.REVIEW_DECISIONS).withColumn(
        "issue_id", F.coalesce("issue_id", "finding_id")
    ).filter(F.col("issue_id").isNotNull())
    want = raw.groupBy("dataset_name", "issue_id").agg(F.max("decision_seq").alias("decision_seq"))
    assert got.count() == want.count()
    assert got.select("dataset_name", "issue_id", "decision_seq").exceptAll(want).count() == 0


def test_late_and_repeated_lines_arrive_once(spark, tmp_path):
    """Three made-up deliveries: June, then January, then June again."""
    schema = "line_id bigint, received_at timestamp_ntz"
    landing, out, ck = (str(tmp_path / x) for x in ("landing", "lines", "ck"))
    for ids, month in (((1, 2), 6), ((3, 4), 1), ((1, 2), 6)):
        rows = spark.createDataFrame([(i, dt.datetime(2025, month, 1)) for i in ids], schema)
        rows.coalesce(1).write.mode("append").parquet(landing)
        ledger_stream.start_line_dedup(spark, landing, rows.schema, out, ck).awaitTermination()
    assert sorted(r.line_id for r in spark.read.parquet(out).collect()) == [1, 2, 3, 4]
