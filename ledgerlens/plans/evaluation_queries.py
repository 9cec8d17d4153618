"""Reports that score the review and build its test inputs: fault-injection
detection quality, golden assertions, usefulness comparison, the realistic
VAT ledger from retail lines, and the published spend feeds.

Every function takes a SparkSession and the folder holding the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import evaluation, injection, public_spend, realism
from ledgerlens.plans.review_queries import run_status
from ledgerlens.plans.review_run import review_run
from ledgerlens.sources import tables


def _testbeds(run) -> DataFrame:
    return evaluation.datasets_of_kind(run.profile, "testbed")


def _cases(run) -> DataFrame:
    return evaluation.datasets_of_kind(run.profile, "case")


def detection_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row-level detection of injected faults per testbed data set, plus the overall row."""
    run = review_run(spark, base_dir)
    return evaluation.detection_quality(run.table(tables.FAULT_LOG), run.findings, _testbeds(run))


def recall_by_fault_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Injected, detected and missed rows per fault type, worst recall first."""
    run = review_run(spark, base_dir)
    return evaluation.recall_by_fault_type(run.table(tables.FAULT_LOG), run.findings, _testbeds(run))


def missed_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Injected faults whose row the review did not flag, one readable line each."""
    run = review_run(spark, base_dir)
    return evaluation.missed_cases(run.table(tables.FAULT_LOG), run.findings, _testbeds(run))


def fault_counts_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logged faults by type and source side."""
    return evaluation.fault_counts_by_type(tables.read_table(spark, base_dir, tables.FAULT_LOG))


def assertion_eval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Golden expected findings of case data sets classified against the review's findings."""
    run = review_run(spark, base_dir)
    return evaluation.assertion_eval(run.table(tables.EXPECTED_FINDINGS), run.findings, _cases(run))


def assertion_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passed and failed golden assertions per case data set."""
    run = review_run(spark, base_dir)
    evaluated = assertion_eval(spark, base_dir)
    return evaluation.assertion_summary(evaluated, _cases(run), run_status(spark, base_dir))


def usefulness_side_by_side(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bare error list beside the enriched findings of case data sets."""
    run = review_run(spark, base_dir)
    return evaluation.usefulness_side_by_side(run.report, _cases(run))


def usefulness_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much the enrichment adds, per case data set."""
    return evaluation.usefulness_summary(usefulness_side_by_side(spark, base_dir))


def usefulness_task_pack(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbered review tasks per case data set."""
    run = review_run(spark, base_dir)
    return evaluation.usefulness_task_pack(run.report, _cases(run))


def evaluation_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assertion results and usefulness results stacked per case data set."""
    a = assertion_summary(spark, base_dir).select(
        F.lit("assertions").alias("track"), "dataset_name", "total_assertions", "passed", "exact_match_rate"
    )
    u = usefulness_summary(spark, base_dir).select(
        F.lit("usefulness").alias("track"), "dataset_name", "items", "enhanced_better", "mean_gap"
    )
    return a.unionByName(u, allowMissingColumns=True).select(
        "track", "dataset_name", "total_assertions", "passed", "exact_match_rate", "items", "enhanced_better", "mean_gap"
    )


def _realism_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    retail = tables.read_table(spark, base_dir, tables.RETAIL_LINES)
    cal = tables.read_table(spark, base_dir, tables.MONTH_CALIBRATION)
    return realism.realism_lines(retail, cal)


def vat_treatment_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """VAT treatment, rate, calibration group and category of every retail line."""
    retail = tables.read_table(spark, base_dir, tables.RETAIL_LINES)
    return realism.classify(retail).select(
        "retail_line_id",
        "vat_treatment",
        F.col("rate_dec").cast("double").alias("vat_rate"),
        "calibration_group",
        "category",
    )


def realism_vat_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """A realistic VAT ledger built from retail sales lines."""
    return realism.realism_output(_realism_lines(spark, base_dir))


def realism_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts by treatment and rate, money totals and month range of the realistic ledger."""
    retail = tables.read_table(spark, base_dir, tables.RETAIL_LINES)
    cal = tables.read_table(spark, base_dir, tables.MONTH_CALIBRATION)
    return realism.realism_summary(realism.annotated_lines(retail, cal))


def calibration_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retail lines per month and calibration group, and whether a multiplier was found."""
    return realism.calibration_coverage(_realism_lines(spark, base_dir))


def public_spend_adapt(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three published spend feeds in the canonical ledger layout."""
    return public_spend.adapt(tables.read_table(spark, base_dir, tables.PUBLIC_SPEND)).drop("file_name")


def public_spend_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings per rule for each adapted published spend file."""
    adapted = public_spend.adapt(tables.read_table(spark, base_dir, tables.PUBLIC_SPEND))
    return public_spend.findings_per_rule(public_spend.as_ledger_lines(adapted))


def fault_injection_testbed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fault log of a controlled corruption of the supported sales and purchase ledgers."""
    run = review_run(spark, base_dir)
    kinds = run.profile.filter(F.col("source_kind").isin("sales", "purchases")).select("dataset_name", F.col("source_kind").alias("source_type"))
    source = run.parsed.join(kinds, "dataset_name", "left_semi")
    _, log = injection.inject(injection.clean_lines(source, run.findings))
    return log.join(kinds, "dataset_name")
