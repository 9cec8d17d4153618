"""Streaming reports: each runs its stream over everything delivered so far
(an available-now trigger) into tables under the session's shared checkpoint
folder, then reads the resulting table.

The input tables are read as streams through a glob naming the table file,
the way a landing folder of arriving files would be read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import mapping
from ledgerlens.session import work_dir
from ledgerlens.sources import tables
from ledgerlens.streaming import ledger_stream


def _source(base_dir: str, name: str) -> str:
    # A glob matching exactly the table's file: stream sources read folders or globs.
    return os.path.join(base_dir, f"{name}.parque[t]")


def _profile_source(spark: SparkSession, base_dir: str):
    """Reads the file table afresh and maps it, once per micro-batch."""
    return lambda: mapping.file_profile(tables.read_table(spark, base_dir, tables.LEDGER_FILES))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_dedup_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered lines passed on exactly once, read as a stream."""
    schema = tables.read_table(spark, base_dir, tables.LEDGER_ROWS).schema
    root = work_dir(spark, "stream-lines")
    out = os.path.join(root, "lines")
    _run(ledger_stream.start_line_dedup(spark, _source(base_dir, tables.LEDGER_ROWS), schema, out, os.path.join(root, "checkpoint")))
    return spark.read.parquet(out).select(
        "line_id", "dataset_name", "row_index", "date", "net_amount", "vat_amount", "received_at"
    )


def stream_row_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line-local findings raised continuously as lines arrive."""
    schema = tables.read_table(spark, base_dir, tables.LEDGER_ROWS).schema
    profile = _profile_source(spark, base_dir)
    root = work_dir(spark, "stream-findings")
    out = os.path.join(root, "findings")
    _run(
        ledger_stream.start_row_findings(
            spark, _source(base_dir, tables.LEDGER_ROWS), schema, profile, out, os.path.join(root, "checkpoint")
        )
    )
    return spark.read.parquet(out).select("dataset_name", "issue_id", "rule_id", "issue_type", "row_index")


def stream_dataset_finding_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running counts of line-local findings per data set and rule."""
    schema = tables.read_table(spark, base_dir, tables.LEDGER_ROWS).schema
    profile = _profile_source(spark, base_dir)
    root = work_dir(spark, "stream-counts")
    out = os.path.join(root, "partials")
    _run(
        ledger_stream.start_finding_counts(
            spark, _source(base_dir, tables.LEDGER_ROWS), schema, profile, out, os.path.join(root, "checkpoint")
        )
    )
    return ledger_stream.current_counts(spark, out)


def stream_latest_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest saved decision per issue, upserted from a stream of saves."""
    schema = tables.read_table(spark, base_dir, tables.REVIEW_DECISIONS).schema
    root = work_dir(spark, "stream-decisions")
    table = os.path.join(root, "decisions")
    _run(
        ledger_stream.start_decision_upsert(
            spark, _source(base_dir, tables.REVIEW_DECISIONS), schema, table, os.path.join(root, "checkpoint")
        )
    )
    return ledger_stream.current_decisions(spark, table)
