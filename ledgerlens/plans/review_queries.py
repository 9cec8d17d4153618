"""Reports of the review itself: file mapping, canonical lines, each rule's
findings, outlier fences and the full run's findings and issue report.

Every function takes a SparkSession and the folder holding the input tables
and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import mapping, near_duplicates, outliers
from ledgerlens.operators.findings import issue_id
from ledgerlens.operators.rules import optional_profile_long
from ledgerlens.plans.review_run import review_run
from ledgerlens.schema import CANONICAL_COLUMNS


def ledger_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct delivered lines of every data set under the canonical columns."""
    lines = review_run(spark, base_dir).lines
    return lines.select("line_id", "dataset_name", "row_index", *CANONICAL_COLUMNS, "received_at")


def input_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file and canonical field: the heading that feeds it, how it matched, the file status."""
    return review_run(spark, base_dir).diagnostics.drop("field_order")


def unsupported_input_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data sets stopped before any rule because a required column is not mapped."""
    return mapping.unsupported_inputs(review_run(spark, base_dir).files)


def _with_id(df: DataFrame) -> DataFrame:
    return df.withColumn("issue_id", issue_id(F.col("rule_id"), F.col("row_index"), F.col("fields")))


def missing_required_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose date, net amount, VAT amount or description is missing."""
    f = review_run(spark, base_dir).line_findings(["VR001", "VR004", "VR006", "VR013"])
    return _with_id(f).select(
        "dataset_name", "row_index", "rule_id", "issue_type", F.get(F.col("fields"), 0).alias("field_name"), "issue_id"
    )


def optional_field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per data set and optional column: mapped, holds a value, and so enabled for the rules."""
    return optional_profile_long(review_run(spark, base_dir).optional_profile)


def optional_field_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values in the optional columns a data set actually uses."""
    f = review_run(spark, base_dir).line_findings(["VR017", "VR012", "VR014", "VR019"])
    return _with_id(f).select(
        "dataset_name", "row_index", "rule_id", "issue_type", F.get(F.col("fields"), 0).alias("field_name"), "issue_id"
    )


def invalid_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Present transaction dates that are not a real calendar date in an accepted shape."""
    f = review_run(spark, base_dir).line_findings(["VR002"])
    return _with_id(f).select(
        "dataset_name", "row_index", "rule_id", "issue_type", F.col("text_value").alias("date_text"), "issue_id"
    )


def non_numeric_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Present net and VAT amounts that are not plain numbers."""
    f = review_run(spark, base_dir).line_findings(["VR005", "VR007"])
    return _with_id(f).select(
        "dataset_name",
        "row_index",
        "rule_id",
        "issue_type",
        F.get(F.col("fields"), 0).alias("field_name"),
        F.col("text_value").alias("value"),
        "issue_id",
    )


def vat_rate_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """VAT against net at the 20 %, 5 % and 0 % bands, honouring the declared VAT code."""
    f = review_run(spark, base_dir).line_findings(["VR021"])
    return _with_id(f).select(
        "dataset_name",
        "row_index",
        "rule_id",
        "issue_type",
        F.col("rate").alias("observed_rate"),
        F.col("band").alias("matched_rate"),
        "status",
        "risk_level",
        "issue_id",
    )


def negative_net(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines with a negative net amount."""
    f = review_run(spark, base_dir).line_findings(["VR016"])
    return _with_id(f).select(
        "dataset_name", "row_index", "rule_id", "issue_type", F.col("amount").alias("net_value"), "issue_id"
    )


def zero_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose net and VAT amounts are both zero."""
    f = review_run(spark, base_dir).line_findings(["VR018"])
    return _with_id(f).select("dataset_name", "row_index", "rule_id", "issue_type", "issue_id")


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line repeating another line of its data set in all canonical columns."""
    f = review_run(spark, base_dir).exact_duplicates
    return _with_id(f).select("dataset_name", "row_index", "rule_id", "issue_type", "group_size", "issue_id")


def duplicate_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose trimmed invoice reference occurs more than once in the data set."""
    f = review_run(spark, base_dir).duplicate_references
    return _with_id(f).select(
        "dataset_name",
        "row_index",
        "rule_id",
        "issue_type",
        F.col("text_value").alias("reference"),
        F.col("group_size").alias("occurrences"),
        "issue_id",
    )


def inconsistent_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines where gross differs from net plus VAT by more than one penny."""
    f = review_run(spark, base_dir).line_findings(["VR011"])
    return _with_id(f).select(
        "dataset_name", "row_index", "rule_id", "issue_type", F.col("amount").alias("difference"), "issue_id"
    )


def sign_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose net, VAT and gross carry conflicting signs."""
    f = review_run(spark, base_dir).line_findings(["VR020"])
    return _with_id(f).select("dataset_name", "row_index", "rule_id", "issue_type", "issue_id")


def iqr_global(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per data set: interquartile fences, mean and population std of numeric net amounts."""
    return review_run(spark, base_dir).global_fences.select(
        "dataset_name", "valid_count", "q1", "q3", "lower_bound", "upper_bound", "mean", "std_pop"
    )


def iqr_contextual(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every net amount outside its counterparty's (or its data set's) fences, before the cap."""
    return review_run(spark, base_dir).fence_outliers.select(
        "dataset_name",
        "row_index",
        "net_value",
        "lower_bound",
        "upper_bound",
        "anomaly_score",
        "detection_scope",
        "context_label",
    )


def anomaly_cap(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most severe net-amount outliers per data set, as unusual-amount findings."""
    kept = review_run(spark, base_dir).kept_outliers
    return kept.select(
        "dataset_name",
        "row_index",
        F.lit("VR015").alias("rule_id"),
        F.lit("unusual_net_amount").alias("issue_type"),
        F.concat(F.lit("ISSUE-VR015-ROW-"), F.col("row_index").cast("string"), F.lit("-NET_AMOUNT")).alias(
            "issue_id"
        ),
        "net_value",
        "lower_bound",
        "upper_bound",
        "anomaly_score",
        "detection_scope",
        F.when(F.col("net_value") > F.col("upper_bound"), "High Value").otherwise("Low Value").alias("value_flag"),
    )


def zscore_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net amounts beyond two population standard deviations of the data set mean, capped."""
    run = review_run(spark, base_dir)
    cands = outliers.zscore_candidates(run.nets, run.global_fences)
    kept = outliers.keep_most_severe(cands, run.global_fences, "z_score")
    return kept.select("dataset_name", "row_index", "net_value", "z_score", "lower_bound", "upper_bound")


def iqr_global_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate fences over all lines of all data sets at once."""
    return outliers.approx_global_fences(review_run(spark, base_dir).nets)


def iqr_contextual_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate per-counterparty fences for groups of at least four lines."""
    return outliers.approx_contextual_fences(review_run(spark, base_dir).nets).select(
        "dataset_name",
        F.col("cp_key").alias("counterparty_ref"),
        "line_count",
        "q1",
        "q3",
        "lower_bound",
        "upper_bound",
    )


def review_run_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All findings of the whole review over every supported data set."""
    return review_run(spark, base_dir).findings.select(
        "dataset_name", "issue_id", "rule_id", "issue_type", "record_id", "row_index", "status", "risk_level"
    )


def issue_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each finding as a report row with catalogue texts and the checked column and value."""
    return review_run(spark, base_dir).report.drop("emit_order", "fields")


def run_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per data set, the run outcome: unsupported, stopped for review, or completed."""
    run = review_run(spark, base_dir)
    counts = run.findings.groupBy("dataset_name").agg(F.count(F.lit(1)).alias("finding_count"))
    lines = run.line_counts.withColumnRenamed("total_records", "line_count")
    base = run.profile.select("dataset_name", "supported")
    j = base.join(lines, "dataset_name", "left").join(counts, "dataset_name", "left")
    fc = F.coalesce("finding_count", F.lit(0)).cast("bigint")
    return j.select(
        "dataset_name",
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        fc.alias("finding_count"),
        F.when(~F.col("supported"), "unsupported_input")
        .when(fc > 0, "stopped_after_reporting")
        .otherwise("completed")
        .alias("status"),
        F.when(~F.col("supported"), "unsupported_input").when(fc > 0, "review_required").alias("stop_reason"),
    )


def date_outside_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid transaction dates outside the VAT period the file claims to cover."""
    run = review_run(spark, base_dir)
    return near_duplicates.date_outside_period(run.parsed, run.profile)


def near_duplicates_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of lines that look like one transaction keyed twice with a penny changed."""
    return near_duplicates.near_duplicate_pairs(review_run(spark, base_dir).parsed)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of lines that are probably one transaction entered several times."""
    run = review_run(spark, base_dir)
    return near_duplicates.duplicate_groups(run.parsed, near_duplicates.near_duplicate_pairs(run.parsed))


def vat_code_rate_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared VAT code against the observed VAT/net band, counted per data set.

    Each line with numeric net (at least 1.00 in size) and VAT falls in one
    observed band: 20 %, 5 %, 0 % (each within one percentage point) or
    'other'. Counting lines per (data set, declared code, band) shows
    systematic miscoding (a code used with the wrong rate) that line-level
    prompts only show one line at a time.
    """
    parsed = review_run(spark, base_dir).parsed
    n = F.abs(F.col("net_dec"))
    v = F.abs(F.col("vat_dec"))
    tol = F.lit("0.01").cast("decimal(4,2)") * n

    def near(rate: str) -> F.Column:
        return F.abs(v - F.lit(rate).cast("decimal(4,2)") * n) <= tol

    band = F.when(near("0.20"), "20%").when(near("0.05"), "5%").when(near("0"), "0%").otherwise("other")
    lines = parsed.filter(
        F.col("net_ok") & F.col("vat_ok") & F.col("net_dec").isNotNull() & F.col("vat_dec").isNotNull() & (n >= 1)
    ).select("dataset_name", F.coalesce("code", F.lit("(none)")).alias("vat_code"), band.alias("observed_band"))
    return lines.groupBy("dataset_name", "vat_code", "observed_band").agg(F.count(F.lit(1)).alias("line_count"))


def period_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each file's lines fit the VAT period it claims to cover.

    One row per supported data set whose file names both period ends: lines,
    lines with a valid date, those inside the period, the share inside (of the
    dated lines, null when none is dated), and the earliest and latest date.
    A file whose lines mostly fall outside its period was probably labelled
    with the wrong quarter.
    """
    run = review_run(spark, base_dir)
    periods = run.profile.filter(
        F.col("supported") & F.col("period_start").isNotNull() & F.col("period_end").isNotNull()
    ).select("dataset_name", "period_start", "period_end")
    d = F.col("date_value")
    inside = (d >= F.col("period_start")) & (d <= F.col("period_end"))
    days = run.parsed.groupBy("dataset_name", "date_value").agg(F.count(F.lit(1)).alias("n")).join(periods, "dataset_name")

    def lines(condition: F.Column) -> F.Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    agg = days.groupBy("dataset_name", "period_start", "period_end").agg(
        F.sum("n").alias("lines"),
        lines(d.isNotNull()).alias("dated_lines"),
        lines(inside).alias("inside_period"),
        F.min("date_value").alias("earliest_date"),
        F.max("date_value").alias("latest_date"),
    )
    return agg.select(
        "dataset_name",
        "period_start",
        "period_end",
        "lines",
        "dated_lines",
        "inside_period",
        F.when(F.col("dated_lines") > 0, F.col("inside_period") / F.col("dated_lines")).alias("inside_share"),
        "earliest_date",
        "latest_date",
    )
