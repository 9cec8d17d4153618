"""Continuous review of delivered ledger lines and saved decisions.

Lines arrive as files in a landing location and are read with Structured
Streaming. Every job keeps a checkpoint and writes each micro-batch with
``foreachBatch`` into a folder named by the batch id, replacing that folder
if the batch is replayed; a restart after a failure therefore neither loses
nor repeats output.

* A line counts once, whenever its copies arrive. The ids of each batch's new
  lines are kept in a table by month of arrival, which copies share; a batch
  reads the months of its own lines and leaves out what other batches have
  passed on. So a line is never too late, and a replayed batch finds its own
  lines again.
* Line-level rules need only the line and its file's mapping, so they run
  per micro-batch against the (small) file profile, read again for every
  batch so that files registered while the stream runs are mapped too.
* Running counts are written as per-batch partial counts; the current totals
  are their sum, so a replayed batch overwrites its own partial only.
* Decisions are upserted by issue: each batch adds its latest save per issue,
  and readers take the one with the largest ``decision_seq``. No batch reads or
  rewrites what earlier ones wrote.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators import ingest, review, rules
from ledgerlens.operators.findings import issue_id
from ledgerlens.sources.files import path_exists


def read_stream(spark: SparkSession, source: str, schema) -> DataFrame:
    """A streaming read of Parquet files under ``source`` (a folder or a glob)."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 64).parquet(source)


def _month() -> Column:
    """The month in which a line arrived, the same for all of its copies."""
    return F.coalesce(F.substring(F.col("received_at").cast("string"), 1, 7), F.lit("none"))


def new_lines(batch: DataFrame, batch_id: int, seen_dir: str) -> DataFrame:
    """The batch's lines that no other batch has passed on, once each."""
    spark = batch.sparkSession
    months = [os.path.join(seen_dir, f"month={r.month}") for r in batch.select(_month().alias("month")).distinct().collect()]
    known = [path for path in months if path_exists(spark, path)]
    lines = batch.dropDuplicates(["line_id"])
    if known:
        seen = spark.read.schema("line_id bigint, month string, batch bigint").option("basePath", seen_dir).parquet(*known)
        lines = lines.join(seen.filter(F.col("batch") != batch_id).select("line_id"), "line_id", "left_anti").select(*batch.columns)
    return lines


def _start(stream: DataFrame, out_dir: str, checkpoint: str, transform=None) -> StreamingQuery:
    """Write each micro-batch's new lines, or what ``transform`` makes of them, to a folder of its own.

    The ids of lines passed on are kept beside the checkpoint and written last:
    a batch that fails before is replayed whole.
    """
    seen_dir = f"{checkpoint.rstrip('/')}-line-ids"

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = new_lines(batch, batch_id, seen_dir).persist()
        df = transform(lines) if transform is not None else lines
        df.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))
        ids = lines.select("line_id", _month().alias("month"), F.lit(batch_id).alias("batch"))
        ids.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month", "batch").parquet(seen_dir)
        lines.unpersist()

    return (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_line_dedup(spark: SparkSession, source: str, schema, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Append every new distinct line to the table at ``out_dir``."""
    return _start(read_stream(spark, source, schema), out_dir, checkpoint)


ProfileSource = Callable[[], DataFrame]


def line_findings_of_batch(batch: DataFrame, profile: DataFrame) -> DataFrame:
    """Line-local findings of one micro-batch of distinct lines."""
    placed = ingest.place_canonical(batch, profile).filter("supported")
    parsed = rules.parse_lines(placed)
    f = rules.line_findings(parsed, None, rules.LOCAL_RULES)
    return f.select(
        "dataset_name",
        issue_id(F.col("rule_id"), F.col("row_index"), F.col("fields")).alias("issue_id"),
        "rule_id",
        "issue_type",
        "row_index",
    )


def start_row_findings(
    spark: SparkSession, source: str, schema, profile: ProfileSource, out_dir: str, checkpoint: str
) -> StreamingQuery:
    """Append the line-local findings of newly arrived lines to the table at ``out_dir``.

    ``profile`` returns the current file profile; it is called once per micro-batch.
    """
    lines = read_stream(spark, source, schema)
    return _start(lines, out_dir, checkpoint, lambda b: line_findings_of_batch(b, profile()))


def start_finding_counts(
    spark: SparkSession, source: str, schema, profile: ProfileSource, out_dir: str, checkpoint: str
) -> StreamingQuery:
    """Per micro-batch, write partial counts of findings per (data set, rule) and of lines per data set."""
    lines = read_stream(spark, source, schema)

    def partial(batch: DataFrame) -> DataFrame:
        current = profile()
        supported = ingest.place_canonical(batch, current).filter("supported")
        seen = supported.groupBy("dataset_name").agg(F.count(F.lit(1)).alias("lines_seen"))
        found = line_findings_of_batch(batch, current).groupBy("dataset_name", "rule_id").agg(
            F.count(F.lit(1)).alias("finding_count")
        )
        seen_rows = seen.select("dataset_name", F.lit(None).cast("string").alias("rule_id"), F.lit(0).cast("bigint").alias("finding_count"), "lines_seen")
        found_rows = found.select("dataset_name", "rule_id", "finding_count", F.lit(0).cast("bigint").alias("lines_seen"))
        return seen_rows.unionByName(found_rows)

    return _start(lines, out_dir, checkpoint, partial)


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Running totals: the sum of all per-batch partial counts."""
    parts = spark.read.parquet(out_dir)
    seen = parts.groupBy("dataset_name").agg(F.sum("lines_seen").cast("bigint").alias("lines_seen"))
    found = (
        parts.filter(F.col("rule_id").isNotNull())
        .groupBy("dataset_name", "rule_id")
        .agg(F.sum("finding_count").cast("bigint").alias("finding_count"))
    )
    return found.join(seen, "dataset_name", "left").select("dataset_name", "rule_id", "finding_count", "lines_seen")


DECISION_COLUMNS = ["dataset_name", "issue_id", "decision_seq", "decision", "note", "evidence_checked", "saved_at"]
DECISION_SCHEMA = "dataset_name string, issue_id string, decision_seq bigint, decision string, note string, evidence_checked string, saved_at timestamp_ntz"


def _latest(df: DataFrame) -> DataFrame:
    latest = df.groupBy("dataset_name", "issue_id").agg(
        F.max_by(F.struct(*DECISION_COLUMNS[2:]), F.col("decision_seq")).alias("d")
    )
    return latest.select("dataset_name", "issue_id", "d.*")


def start_decision_upsert(spark: SparkSession, source: str, schema, table_dir: str, checkpoint: str) -> StreamingQuery:
    """Add each micro-batch's latest save per issue to the table that ``current_decisions`` reads.

    A batch writes its own folder; if it is replayed, it replaces that folder.
    """
    stream = read_stream(spark, source, schema)

    def add(batch: DataFrame, batch_id: int) -> None:
        keyed = review.keyed_decisions(batch).filter(F.col("issue_id").isNotNull()).select(*DECISION_COLUMNS)
        _latest(keyed).write.mode("overwrite").parquet(os.path.join(table_dir, f"batch={batch_id}"))

    return (
        stream.writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_decisions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest save of every issue over all batches; empty before the first batch."""
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], DECISION_SCHEMA)
    return _latest(spark.read.schema(DECISION_SCHEMA).parquet(table_dir))
