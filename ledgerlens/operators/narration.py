"""Per-data-set briefing records: a nested snapshot for downstream narration
and a rule-based plain-language explanation.

Both are built from small per-data-set aggregates: counts per issue type
(a few dozen types at most), the five representative findings, the three
largest outlier deviations. Collected lists are therefore bounded by those
fixed sizes, never by the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.findings import fill_column_name


def type_label(issue_type: Column) -> Column:
    """A readable label for an issue type: words separated by spaces."""
    return F.replace(issue_type, F.lit("_"), F.lit(" "))


def _count_map(df: DataFrame, key: str, value: str) -> DataFrame:
    return df.groupBy("dataset_name").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col(key), F.col(value))))).alias(f"by_{key}")
    )


def narration_snapshot(
    summary: DataFrame, findings: DataFrame, keyed_decisions: DataFrame, samples: DataFrame, outliers: DataFrame
) -> DataFrame:
    """One nested record per supported data set.

    ``samples`` are the representative findings (at most five per data set),
    ``outliers`` the capped unusual-amount findings (at most fifty per data set).
    """
    types = findings.groupBy("dataset_name", "issue_type").agg(F.count(F.lit(1)).alias("n"))
    decisions = keyed_decisions.groupBy("dataset_name", "decision").agg(F.count(F.lit(1)).alias("n"))
    sample_list = samples.groupBy("dataset_name").agg(
        F.array_sort(
            F.collect_list(F.struct("pick_order", "issue_id", "issue_type", "row_index", "column_name", "value"))
        ).alias("sample_findings")
    )
    w = Window.partitionBy("dataset_name").orderBy(F.col("anomaly_score").desc(), F.col("row_index"))
    largest = (
        outliers.withColumn("k", F.row_number().over(w))
        .filter(F.col("k") <= 3)
        .groupBy("dataset_name")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        F.col("k").alias("rank"),
                        "row_index",
                        "net_value",
                        "lower_bound",
                        "upper_bound",
                        "anomaly_score",
                        "detection_scope",
                    )
                )
            ).alias("largest_deviations")
        )
    )
    j = (
        summary.select("dataset_name", "total_records", "total_issues", "unresolved_issues", "high_risk_open")
        .join(_count_map(types, "issue_type", "n"), "dataset_name", "left")
        .join(_count_map(decisions, "decision", "n"), "dataset_name", "left")
        .join(sample_list, "dataset_name", "left")
        .join(largest, "dataset_name", "left")
    )
    return j.select(
        "dataset_name",
        "total_records",
        "total_issues",
        "unresolved_issues",
        "high_risk_open",
        F.col("by_issue_type").alias("counts_by_issue_type"),
        F.col("by_decision").alias("counts_by_decision"),
        "sample_findings",
        "largest_deviations",
    )


def explanation_text(summary: DataFrame, findings: DataFrame, k: int = 3) -> DataFrame:
    """What the review found in each supported data set, in words taken from its own rules.

    The ``k`` rules that matter most, those with high-risk findings first and
    then by number of findings, give main_findings (how many lines each concerns),
    meaning (why the first of them matters) and next_steps (the check that each
    recommends). ``result`` gives the share of lines without any finding.
    """
    rules = findings.groupBy("dataset_name", "rule_id").agg(
        F.count_if(F.lower("risk_level") == "high").alias("high"),
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("row_index").alias("lines"),
        F.min("issue_type").alias("issue_type"),
        F.min(fill_column_name(F.col("recommended_manual_check"), F.col("column_name"))).alias("check"),
        F.min("why_it_matters").alias("why"),
    )
    first = Window.partitionBy("dataset_name").orderBy((F.col("high") > 0).desc(), F.col("n").desc(), "rule_id")
    ranked = rules.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= k)
    said = F.format_string("%s on %d lines", type_label(F.col("issue_type")), F.col("lines"))
    entries = ranked.groupBy("dataset_name").agg(
        F.array_sort(F.collect_list(F.struct("place", said.alias("said"), "why", "check"))).alias("rules")
    )
    clean = F.col("total_records") - F.col("records_with_issues")
    share = F.when(F.col("total_records") > 0, 100.0 * clean / F.col("total_records")).otherwise(100.0)
    known = F.filter("rules.check", lambda text: text.isNotNull())
    return summary.join(entries, "dataset_name", "left").select(
        "dataset_name",
        F.format_string("%.1f %% of %d lines passed every rule.", share, F.col("total_records")).alias("result"),
        F.coalesce(F.array_join("rules.said", "; "), F.lit("")).alias("main_findings"),
        F.coalesce(F.get("rules.why", 0), F.lit("")).alias("meaning"),
        F.coalesce(F.array_distinct(known), F.array().cast("array<string>")).alias("next_steps"),
    )
