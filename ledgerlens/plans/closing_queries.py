"""Reports around the end of a review: late lines, reviewers' throughput, the submission pack and copies to share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import rereview, throughput
from ledgerlens.operators.joins import join_small
from ledgerlens.operators.release import LINE
from ledgerlens.operators.review import keyed_decisions
from ledgerlens.plans import jobs
from ledgerlens.plans.review_run import review_run
from ledgerlens.plans.workflow_queries import late_line_report
from ledgerlens.schema import CANONICAL_COLUMNS
from ledgerlens.session import checkpoint_root, work_dir
from ledgerlens.sources import tables


def clean_baseline_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """A clean ledger from real sales and purchases, on which tests of the review build."""
    return spark.read.parquet(jobs.write_baseline(spark, base_dir, work_dir(spark, "baseline")))


def late_line_rereview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings that come or go once late lines are in. Only data sets with late lines are reviewed a second time."""
    run = review_run(spark, base_dir)
    checkpoint_root(spark)
    late = late_line_report(spark, base_dir).select("line_id", *LINE).checkpoint()
    touched = late.select("dataset_name").distinct()
    findings = join_small(run.findings, touched, "dataset_name", "left_semi")
    punctual = run.with_typed_lines(run.typed_lines_without(touched, late.select("line_id")))
    changed = rereview.compare_findings(punctual.findings, findings, run.latest_decisions).where("outcome != 'still_raised'")
    marked = join_small(changed, late.select(*LINE, F.lit(True).alias("late")).distinct(), LINE, "left")
    return marked.select(
        "dataset_name", "issue_id", "rule_id", "row_index", F.when(F.col("outcome") == "new", "new").otherwise("withdrawn").alias("change"),
        F.coalesce("late", F.lit(False)).alias("on_late_line"), "decision",
    )


def pre_submission_pack(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each ledger is usable, how much is held back, and what is still open."""
    return spark.read.parquet(jobs.write_submission_pack(spark, base_dir, work_dir(spark, "submission")))


def shareable_ledger_copy(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledgers with references, names and descriptions hidden; a review finds the same in them."""
    copy = spark.read.parquet(jobs.write_shareable_copy(spark, base_dir, work_dir(spark, "share")))
    return copy.select("line_id", *LINE, *CANONICAL_COLUMNS)


def rule_feedback(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often reviewers uphold or dismiss each rule's findings."""
    return throughput.rule_feedback(review_run(spark, base_dir).queue)


def decision_turnaround(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours from a finding's first save to its latest, by data set and decision."""
    return throughput.decision_turnaround(keyed_decisions(tables.read_table(spark, base_dir, tables.REVIEW_DECISIONS)))


def review_backlog_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each data set's findings stood at the end of every day with saves."""
    run = review_run(spark, base_dir)
    return throughput.backlog_history(run.queue, run.keyed_decisions)
