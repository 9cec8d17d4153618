"""Reports on jobs that write tables: each runs its job into a folder of its own and reads back what is there."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import injection, mapping, release, summaries
from ledgerlens.operators.guidance import finding_guidance as guidance_of
from ledgerlens.operators.sampling import draw_rows
from ledgerlens.plans import jobs
from ledgerlens.plans.review_run import ReviewRun, review_run
from ledgerlens.session import work_dir
from ledgerlens.sources import tables


def testbed_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of injected faults that the review finds, by kind, over a test bed made from clean lines."""
    out = work_dir(spark, "testbed")
    jobs.write_testbed(spark, base_dir, out)
    return injection.recall_by_kind(tables.read_table(spark, out, tables.FAULT_LOG), ReviewRun(spark, out).findings)


def decision_save_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per data set, the saves taken and turned away, and the summary that follows from those taken."""
    out = work_dir(spark, "decisions")
    jobs.persist_decisions(spark, base_dir, out)

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("dataset_name").agg(F.count(F.lit(1)).alias(name))

    counts = [
        count(tables.read_table(spark, base_dir, tables.REVIEW_DECISIONS), "saves"),
        count(spark.read.parquet(os.path.join(out, "quarantine")), "rejected_saves"),
        count(spark.read.parquet(os.path.join(out, "review_history")), "history_entries"),
    ]
    summary = spark.read.parquet(os.path.join(out, "review_summary"))
    joined = reduce(lambda a, b: a.join(b, "dataset_name", "left"), counts, summary).fillna(0, ["saves", "rejected_saves", "history_entries"])
    return joined.select(
        "dataset_name", "saves", "rejected_saves", "history_entries", "total_issues",
        "unresolved_issues", "high_risk_open", "completion_rate", "is_review_complete",
    )


def evaluation_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tables that an evaluation of the review writes, and the rows in each."""
    out = work_dir(spark, "evaluation")
    jobs.write_evaluation(spark, base_dir, out)
    counts = [
        spark.read.parquet(os.path.join(out, name)).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name in jobs.EVALUATION_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def finding_guidance(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each finding means and what to do about it, in plain sentences."""
    return guidance_of(review_run(spark, base_dir).findings)


def heading_repair_guide(spark: SparkSession, base_dir: str) -> DataFrame:
    """How to name the headings of each uploaded file so that it can be reviewed."""
    return mapping.heading_repair_guide(tables.read_table(spark, base_dir, tables.LEDGER_FILES))


def issue_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings per data set by status, risk level, review state and category."""
    return summaries.issue_breakdown(review_run(spark, base_dir).queue)


def dashboard_priorities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twelve findings that the dashboard shows first, per data set."""
    run = review_run(spark, base_dir)
    return summaries.dashboard_priorities(run.queue, run.kept_outliers)


def reviewed_ledger_release(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each reviewed line can be used, by what reviewers decided about its findings."""
    run = review_run(spark, base_dir)
    lines = run.lines.where("supported").select("line_id", "dataset_name", "row_index")
    return release.release_status(lines, run.queue).select("line_id", "dataset_name", "row_index", "finding_count", "open_findings", "release_status")


def missed_fault_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """A random sample of lines without findings, and how many lines each one stands for."""
    run = review_run(spark, base_dir)
    lines = release.lines_to_recheck(run.lines.where("supported").select("line_id", "dataset_name", "row_index"), run.findings)
    drawn = draw_rows(lines, ["dataset_name"], ["line_id"], release.recheck_size, release.RECHECK_SEED)
    return drawn.withColumn("weight", F.col("population_size") / F.col("sample_size")).select(
        "line_id", "dataset_name", "row_index", "population_size", "sample_size", "weight", "draw_number"
    )
