"""Shared fixtures: a local Spark session and the test-data folders."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import SparkSession

from ledgerlens.schema import CANONICAL_COLUMNS

ROW_SCHEMA = (
    "line_id bigint, dataset_name string, row_index bigint, "
    + ", ".join(f"{c} string" for c in CANONICAL_COLUMNS)
    + ", received_at timestamp_ntz"
)
FILE_SCHEMA = (
    "file_id bigint, dataset_name string, source_kind string, file_name string, encoding string, "
    "headings array<string>, period_start date, period_end date, uploaded_at timestamp_ntz"
)
DECISION_SCHEMA = (
    "decision_seq bigint, decision_id string, dataset_name string, issue_id string, finding_id string, "
    "record_id string, row_index bigint, issue_type string, decision string, note string, "
    "evidence_checked string, saved_at timestamp_ntz"
)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("ledgerlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


class Ledger:
    """Builds a small set of input tables in a folder, one data set at a time."""

    def __init__(self, spark, folder, catalogue_dir):
        self.spark = spark
        self.folder = str(folder)
        self.catalogue_dir = catalogue_dir
        self.files = []
        self.rows = []
        self.decisions = []

    def add(self, name, headings, lines, kind="sales", period=(None, None)):
        """Add a data set: ``lines`` are dicts of canonical cells in file order."""
        fid = len(self.files) + 1
        self.files.append(
            (fid, name, kind, f"{name}.csv", "utf-8", headings, period[0], period[1], dt.datetime(2025, 1, 1))
        )
        base = len(self.rows) + 1000 * fid
        for i, cells in enumerate(lines):
            self.rows.append(
                (base + i, name, i, *[cells.get(c) for c in CANONICAL_COLUMNS], dt.datetime(2025, 1, 2, 0, 0, i % 60))
            )
        return self

    def decide(self, seq, name, issue_id, decision, note=None, evidence=None, finding_id=None):
        self.decisions.append(
            (seq, f"DEC-{seq:012X}", name, issue_id, finding_id, None, None, None, decision, note, evidence,
             dt.datetime(2025, 2, 1, 0, 0, seq % 60))
        )
        return self

    def write(self) -> str:
        s = self.spark
        s.createDataFrame(self.rows, ROW_SCHEMA).write.parquet(os.path.join(self.folder, "ledger_rows.parquet"))
        s.createDataFrame(self.files, FILE_SCHEMA).write.parquet(os.path.join(self.folder, "ledger_files.parquet"))
        s.createDataFrame(self.decisions, DECISION_SCHEMA).write.parquet(
            os.path.join(self.folder, "review_decisions.parquet")
        )
        s.read.parquet(os.path.join(self.catalogue_dir, "rule_catalogue.parquet")).write.parquet(
            os.path.join(self.folder, "rule_catalogue.parquet")
        )
        return self.folder


@pytest.fixture
def ledger(spark, tmp_path, data_root):
    return Ledger(spark, tmp_path, os.path.join(data_root, "sf0.001"))
