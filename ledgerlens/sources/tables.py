"""Readers for the review's input tables and for raw uploaded files.

The review works on Parquet tables laid out by table name under one base
folder (``<base>/<table>.parquet``). Raw spreadsheets and fault logs can also be
read directly: every cell is read as text, so that the review, not the
reader, decides what counts as a number, a date or a missing value.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

# Input tables of the review, by name.
LEDGER_ROWS = "ledger_rows"
LEDGER_FILES = "ledger_files"
REVIEW_DECISIONS = "review_decisions"
FAULT_LOG = "fault_log"
EXPECTED_FINDINGS = "expected_findings"
RETAIL_LINES = "retail_lines"
PUBLIC_SPEND = "public_spend"
MONTH_CALIBRATION = "month_calibration"
RULE_CATALOGUE = "rule_catalogue"
#: Optional: line_id and the canonical columns of lines as they should be.
LEDGER_CORRECTIONS = "ledger_corrections"

SPREADSHEET_SUFFIXES = (".csv", ".txt")
#: Every cell as text; quotes are doubled inside quoted cells, which may hold line breaks.
CSV_OPTIONS = {"header": True, "inferSchema": False, "escape": '"', "multiLine": True}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table by name from a base folder."""
    return spark.read.parquet(table_path(base_dir, name))


def normalise_heading(name: str) -> str:
    """Heading as the review compares it: trimmed, lower case, spaces as underscores."""
    return name.strip().lower().replace(" ", "_")


def read_spreadsheet(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read delimited text files with a header line, every column as text.

    Headings are normalised; blank lines are skipped by the reader. Files whose
    suffix is not a delimited-text one are refused, as a workbook needs
    converting first.
    """
    if not path.lower().endswith(SPREADSHEET_SUFFIXES) and not os.path.isdir(path) and "*" not in path:
        raise ValueError(f"unsupported spreadsheet type: {path}")
    raw = spark.read.options(**CSV_OPTIONS, encoding=encoding, mode="PERMISSIVE").csv(path)
    return raw.toDF(*[normalise_heading(c) for c in raw.columns])


FAULT_LOG_SCHEMA = StructType(
    [
        StructField("record_id", StringType()),
        StructField("row_index", LongType()),
        StructField("poison_type", StringType()),
        StructField("field_changed", StringType()),
        StructField("original_value", StringType()),
        StructField("new_value", StringType()),
        StructField("source_type", StringType()),
    ]
)
