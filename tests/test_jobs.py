"""Batch jobs write their outputs and can be run again without repeating rows."""

from __future__ import annotations

import os

from ledgerlens.plans import jobs


def test_ingest_and_decisions_are_restartable(spark, data_root, tmp_path):
    tables_dir = os.path.join(data_root, "odd")
    out = str(tmp_path / "out")
    jobs.ingest_ledger(spark, tables_dir, out)
    jobs.ingest_ledger(spark, tables_dir, out)
    lines = spark.read.parquet(os.path.join(out, "canonical_lines"))
    distinct = spark.read.parquet(os.path.join(tables_dir, "ledger_rows.parquet")).select("line_id").distinct().count()
    assert lines.count() == distinct == lines.select("line_id").distinct().count()

    first = jobs.persist_decisions(spark, tables_dir, out)
    second = jobs.persist_decisions(spark, tables_dir, out)
    assert first != second
    history = spark.read.parquet(os.path.join(out, "review_history"))
    assert history.count() == history.select("decision_seq").distinct().count() > 0
    log = spark.read.parquet(second)
    assert log.count() == log.select("dataset_name", "issue_id").distinct().count()
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert quarantine.filter("accepted").count() == 0
    assert quarantine.count() == quarantine.select("decision_seq").distinct().count() > 0


def test_a_second_review_keeps_saved_decisions(spark, data_root, tmp_path):
    tables_dir, out = os.path.join(data_root, "sf0.001"), str(tmp_path / "run")
    jobs.write_review_run(spark, tables_dir, out)
    jobs.persist_decisions(spark, tables_dir, out)
    saved = spark.read.parquet(os.path.join(out, "review_history")).count()
    jobs.write_review_run(spark, tables_dir, out)
    assert spark.read.parquet(os.path.join(out, "review_history")).count() == saved > 0
