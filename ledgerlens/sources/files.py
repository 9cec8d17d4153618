"""Readers for raw uploaded files: delimited ledgers, fault logs, issue reports
and golden assertions.

Every cell of a delimited file is read as text; the review decides what is a
number, a date or a missing value. Line positions follow file order (blank
lines are skipped by the reader and take no position), computed without a
window over all rows (``with_file_row_index``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlens.functions.cells import strip_ws
from ledgerlens.operators.joins import join_small
from ledgerlens.operators.mapping import heading_matches
from ledgerlens.schema import CANONICAL_COLUMNS
from ledgerlens.sources.tables import CSV_OPTIONS, FAULT_LOG_SCHEMA, normalise_heading, read_spreadsheet

# Encodings tried in turn for an uploaded file, and the character a failed
# UTF-8 decode leaves behind.
UTF8 = "UTF-8"
SINGLE_BYTE = "ISO-8859-1"
#: Characters that Windows-1252 has where ISO-8859-1 has control characters.
WINDOWS_CHARACTERS = {b: c for b in range(0x80, 0xA0) if (c := bytes([b]).decode("cp1252", "ignore"))}
REPLACEMENT_CHAR = "�"

ISSUE_REPORT_REQUIRED = ["row_index", "rule_id", "issue_type"]


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_with_encoding_fallback(spark: SparkSession, path: str) -> tuple[DataFrame, str]:
    """Read a delimited file as UTF-8, or as a single-byte encoding when UTF-8 fails.

    A UTF-8 decode of a non-UTF-8 file leaves replacement characters; the
    check reads only the first such cell. Returns the frame and the encoding used.
    """
    df = read_spreadsheet(spark, path, UTF8)
    if not df.columns:
        return df, UTF8
    bad = F.lit(False)
    for c in df.columns:
        bad = bad | F.coalesce(F.col(c).contains(REPLACEMENT_CHAR), F.lit(False))
    header_bad = any(REPLACEMENT_CHAR in c for c in df.columns)
    if header_bad or df.filter(bad).limit(1).count() > 0:
        raw = read_spreadsheet(spark, path, SINGLE_BYTE)
        old, new = "".join(map(chr, WINDOWS_CHARACTERS)), "".join(WINDOWS_CHARACTERS.values())
        cells = [F.translate(F.col(f"`{c}`"), old, new).alias(c.translate(WINDOWS_CHARACTERS)) for c in raw.columns]
        return raw.select(*cells), SINGLE_BYTE
    return df, UTF8


def read_csv_or_empty(spark: SparkSession, path: str | None, columns: list[str]) -> DataFrame:
    """A delimited file as text columns, or an empty frame with ``columns`` when it is absent or empty."""
    empty = spark.createDataFrame([], StructType([StructField(c, StringType()) for c in columns]))
    if not path or not path_exists(spark, path):
        return empty
    df = read_spreadsheet(spark, path)
    if not df.columns:
        return empty
    return df


def read_first_existing(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The first of ``paths`` that exists, read as a delimited file."""
    for p in paths:
        if path_exists(spark, p):
            return read_spreadsheet(spark, p)
    raise FileNotFoundError(f"none of these files exists: {paths}")


def with_file_row_index(df: DataFrame, name: str = "row_index") -> DataFrame:
    """Add each line's 0-based position in its file, following file order.

    Within a task, ``monotonically_increasing_id`` grows with the position in
    the file split being read. A small table of (file, split start) ->
    (lines, first id) gives every split the number of lines in the earlier
    splits of its file; position = lines before + id - first id. No window
    runs over the lines themselves.
    """
    tagged = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
    )
    splits = tagged.groupBy("_file", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("_file", "_start", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    out = join_small(tagged, splits, ["_file", "_start"], "inner")
    return out.withColumn(name, (F.col("_before") + F.col("_id") - F.col("_first")).cast("bigint")).drop(
        "_file", "_start", "_id", "_first", "_before"
    )


def dataset_name_of(path_col: F.Column) -> F.Column:
    """Data set name from a file path: the file name without its suffix."""
    return F.regexp_extract(path_col, r"([^/]+?)(\.[^./]*)?$", 1)


def read_case_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Delimited files matching a glob (one layout), with dataset_name from each file name and row_index."""
    raw = spark.read.options(**CSV_OPTIONS).csv(pattern)
    raw = raw.toDF(*[normalise_heading(c) for c in raw.columns])
    named = raw.withColumn("dataset_name", dataset_name_of(F.col("_metadata.file_name")))
    return with_file_row_index(named)


def normalise_row_key(c: F.Column) -> F.Column:
    """Row key text: '12.0' becomes '12', other text is kept trimmed, blank becomes null."""
    t = strip_ws(c.cast("string"))
    whole = t.rlike(r"^[+-]?\d+(\.0*)?$")
    return F.when(t.isNull() | (t == ""), F.lit(None)).when(whole, t.cast("double").cast("bigint").cast("string")).otherwise(t)


def read_issue_report(spark: SparkSession, path: str) -> DataFrame:
    """An exported issue report, checked for its required columns, with a normalised row key."""
    df = read_spreadsheet(spark, path)
    missing = [c for c in ISSUE_REPORT_REQUIRED if c not in df.columns]
    if missing:
        raise ValueError(f"issue report {path} lacks columns {missing}; it has {df.columns}")
    return df.withColumn("row_key", normalise_row_key(F.col("row_index")))


def read_expected_assertions(spark: SparkSession, path: str) -> DataFrame:
    """Golden assertions from a delimited file, row_index as a nullable integer."""
    df = read_spreadsheet(spark, path)
    return df.withColumn("row_index", F.expr("try_cast(trim(row_index) as bigint)"))


def read_fault_log(spark: SparkSession, path: str) -> DataFrame:
    """A JSON fault log, either one array of faults or an object with an ``issues`` array.

    Faults without a record id or row index are left out; blank or null fault
    types become UNKNOWN.
    """
    fault = FAULT_LOG_SCHEMA.simpleString()
    text = spark.read.text(path, wholetext=True).select(F.ltrim("value").alias("value"))
    as_array = text.filter(F.col("value").startswith("[")).select(
        F.explode(F.from_json("value", f"array<{fault}>")).alias("f")
    )
    as_object = text.filter(F.col("value").startswith("{")).select(
        F.explode(F.from_json("value", f"struct<issues: array<{fault}>>")["issues"]).alias("f")
    )
    faults = as_array.unionByName(as_object).select("f.*")
    return faults.filter(F.col("record_id").isNotNull() & F.col("row_index").isNotNull()).withColumn(
        "poison_type",
        F.when(F.col("poison_type").isNull() | (strip_ws("poison_type") == ""), F.lit("UNKNOWN")).otherwise(
            strip_ws("poison_type")
        ),
    )


def count_rows(spark: SparkSession, path: str) -> int:
    """Number of lines of a delimited data set (header excluded, blank lines skipped)."""
    return read_spreadsheet(spark, path).count()


def ledger_tables_from_files(spark: SparkSession, paths: list[str], source_kind: str = "sales") -> tuple[DataFrame, DataFrame]:
    """Uploaded delimited ledgers as the review's (ledger_rows, ledger_files) tables.

    Each file becomes one data set named after the file. Its headings are kept
    as they are in ``ledger_files.headings`` (the review maps them); its lines
    are placed under the canonical name each heading maps to, so the review
    reads every layout the same way. Files are read one layout at a time: the
    loop runs over the given files, not over their lines.
    """
    row_frames, file_rows = [], []
    for i, path in enumerate(paths):
        df, encoding = read_with_encoding_fallback(spark, path)
        name = os.path.splitext(os.path.basename(path))[0]
        original = spark.read.options(**CSV_OPTIONS, encoding=encoding).csv(path).columns
        if encoding == SINGLE_BYTE:
            original = [h.translate(WINDOWS_CHARACTERS) for h in original]
        file_rows.append((i + 1, name, source_kind, os.path.basename(path), encoding.lower(), original))
        row_frames.append((name, df, original))
    files = spark.createDataFrame(
        [(fid, n, k, fn, enc, heads, None, None, None) for fid, n, k, fn, enc, heads in file_rows],
        "file_id bigint, dataset_name string, source_kind string, file_name string, encoding string, "
        "headings array<string>, period_start date, period_end date, uploaded_at timestamp_ntz",
    )
    mapping = {
        (r.dataset_name, r.canonical_field): r.source_heading for r in heading_matches(files).collect()
    }
    out = None
    for name, df, original in row_frames:
        norm = dict(zip([normalise_heading(h) for h in original], df.columns))
        cells = []
        for c in CANONICAL_COLUMNS:
            src = mapping.get((name, c))
            cells.append((F.col(norm[normalise_heading(src)]) if src is not None else F.lit(None)).cast("string").alias(c))
        lines = with_file_row_index(df).select(
            F.lit(name).alias("dataset_name"), "row_index", *cells, F.current_timestamp().cast("timestamp_ntz").alias("received_at")
        )
        out = lines if out is None else out.unionByName(lines)
    rows = out.select(
        F.xxhash64("dataset_name", "row_index").alias("line_id"), "dataset_name", "row_index", *CANONICAL_COLUMNS, "received_at"
    )
    return rows, files
