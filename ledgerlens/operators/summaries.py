"""Aggregates over findings and the review queue: counts, rankings and KPIs.

Rankings per data set ("top five issue types", "three priority items") use
``row_number() <= k`` over small per-type aggregates or, for per-finding
rankings, a filter Spark plans as a partial top-k ahead of the shuffle.
Ties are broken by emission order: the (stage, row_index, order-in-stage)
triple in which a review raises its findings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import ordinal_positions
from ledgerlens.schema import (
    DECISION_RANK,
    ISSUE_TYPE_RANK,
    PIVOT_ISSUE_TYPES,
    REVIEW_SIGNAL_TYPES,
    RISK_RANK,
    STATUS_BUCKETS,
    STATUS_RANK,
    UNRESOLVED_STATES,
)


def rank_of(mapping: dict, key: Column, default: int) -> Column:
    return F.coalesce(F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])[key], F.lit(default))


def issues_by_rule(findings: DataFrame) -> DataFrame:
    return findings.groupBy("dataset_name", "rule_id", "issue_type").agg(
        F.count(F.lit(1)).alias("finding_count"),
        F.count_if(F.col("risk_level") == "High").alias("high_risk_count"),
    )


def top_issue_types(findings: DataFrame, k: int | None = 5) -> DataFrame:
    """Most frequent issue types per data set (all of them if ``k`` is None); ties to the type raised first."""
    counts = findings.groupBy("dataset_name", "issue_type").agg(
        F.count(F.lit(1)).alias("finding_count"), F.min("emit_order").alias("first_seen")
    )
    w = Window.partitionBy("dataset_name").orderBy(F.col("finding_count").desc(), F.col("first_seen"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    if k is not None:
        ranked = ranked.filter(F.col("rank") <= k)
    return ranked.select(
        "dataset_name",
        "rank",
        F.concat(F.lit("finding_type_"), F.col("rank").cast("string")).alias("metric"),
        "issue_type",
        "finding_count",
        "first_seen",
    )


def top_fields(findings: DataFrame, k: int = 3) -> DataFrame:
    """Fields named most often by findings per data set; ties to the field named first."""
    named = findings.select(
        "dataset_name", "emit_order", F.posexplode("fields").alias("pos", "field")
    ).select("dataset_name", F.trim("field").alias("field_name"), F.struct("emit_order", "pos").alias("seen"))
    counts = named.groupBy("dataset_name", "field_name").agg(
        F.count(F.lit(1)).alias("finding_count"), F.min("seen").alias("first_seen")
    )
    w = Window.partitionBy("dataset_name").orderBy(F.col("finding_count").desc(), F.col("first_seen"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        "dataset_name",
        "rank",
        F.concat(F.lit("field_to_check_"), F.col("rank").cast("string")).alias("metric"),
        "field_name",
        "finding_count",
    )


def priority_items(queue: DataFrame, k: int = 3) -> DataFrame:
    """The first pending findings a reviewer should open, per data set."""
    pending = queue.filter(F.col("decision") == "pending")
    w = Window.partitionBy("dataset_name").orderBy(
        rank_of(RISK_RANK, F.col("risk_level"), 3), F.col("row_index"), F.col("emit_order")
    )
    ranked = pending.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        "dataset_name",
        "rank",
        F.concat(F.lit("priority_item_"), F.col("rank").cast("string")).alias("metric"),
        "issue_id",
        "risk_level",
        "row_index",
    )


def queue_order(queue: DataFrame) -> DataFrame:
    """Queue rows numbered 1..n per data set in the reviewer's default order.

    The numbering is a range-partitioned sort (``ordinal_positions``), so even
    the largest data set's queue is spread over many tasks.
    """
    return ordinal_positions(queue, ["dataset_name"], queue_sort_keys(), "queue_position")


def queue_sort_keys() -> list[Column]:
    return [
        rank_of(DECISION_RANK, F.col("decision"), 99),
        rank_of(RISK_RANK, F.col("risk_level"), 3),
        rank_of(STATUS_RANK, F.col("status"), 99),
        rank_of(ISSUE_TYPE_RANK, F.col("issue_type"), 99),
        F.col("row_index"),
        F.col("issue_id"),
    ]


def _zero(c: str) -> Column:
    """A count column, 0 where the data set has no row to count."""
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def review_summary(lines: DataFrame, findings: DataFrame, queue: DataFrame, keyed: DataFrame, supported: DataFrame) -> DataFrame:
    """One row per supported data set: records, open work, decision counts and completion."""
    recs = lines.groupBy("dataset_name").agg(F.count(F.lit(1)).alias("total_records"))
    q = queue.groupBy("dataset_name").agg(
        F.count(F.lit(1)).alias("total_issues"),
        F.count_distinct("record_id").alias("records_with_issues"),
        F.count_if(F.col("review_state").isin(UNRESOLVED_STATES)).alias("unresolved_issues"),
        F.count_if(F.col("review_state").isin(UNRESOLVED_STATES) & (F.col("risk_level") == "High")).alias("high_risk_open"),
        F.count_if(F.col("review_state") == "escalated").alias("escalated_issues"),
    )
    d = keyed.groupBy("dataset_name").agg(
        F.count_if(F.col("decision") == "corrected").alias("corrected"),
        F.count_if(F.col("decision") == "false_positive").alias("false_positive"),
        F.count_if(F.col("decision") == "accepted_with_note").alias("accepted_with_note"),
        F.count_if(F.col("decision") == "excluded_from_review_set").alias("excluded"),
    )
    j = supported.join(recs, "dataset_name", "left").join(q, "dataset_name", "left").join(d, "dataset_name", "left")
    z = _zero
    total = z("total_issues")
    unresolved = z("unresolved_issues")
    with_issues = z("records_with_issues")
    return j.select(
        "dataset_name",
        z("total_records").alias("total_records"),
        total.alias("total_issues"),
        with_issues.alias("records_with_issues"),
        F.greatest(z("total_records") - with_issues, F.lit(0)).cast("bigint").alias("records_without_issues"),
        unresolved.alias("unresolved_issues"),
        z("high_risk_open").alias("high_risk_open"),
        z("escalated_issues").alias("escalated_issues"),
        z("corrected").alias("corrected"),
        z("false_positive").alias("false_positive"),
        z("accepted_with_note").alias("accepted_with_note"),
        z("excluded").alias("excluded"),
        F.when(total == 0, F.lit(0.0))
        .otherwise(F.bround((total - unresolved).cast("double") * 100.0 / total.cast("double"), 1))
        .alias("completion_rate"),
        ((unresolved == 0) & (z("high_risk_open") == 0)).alias("is_review_complete"),
    )


def dataset_issue_pivot(lines: DataFrame, findings: DataFrame, supported: DataFrame) -> DataFrame:
    """One wide row per supported data set: lines, findings, and a count per issue type."""
    recs = lines.groupBy("dataset_name").agg(F.count(F.lit(1)).alias("rows"))
    counts = findings.groupBy("dataset_name").agg(
        F.count(F.lit(1)).alias("total_issues"),
        *[F.count_if(F.col("issue_type") == t).alias(t) for t in PIVOT_ISSUE_TYPES],
    )
    j = supported.join(recs, "dataset_name", "left").join(counts, "dataset_name", "left")
    return j.select(
        "dataset_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["rows", "total_issues", *PIVOT_ISSUE_TYPES]],
    )


def dashboard_kpis(lines: DataFrame, queue: DataFrame, supported: DataFrame) -> DataFrame:
    recs = lines.groupBy("dataset_name").agg(F.count(F.lit(1)).alias("rows_loaded"))
    q = queue.groupBy("dataset_name").agg(
        F.count(F.lit(1)).alias("findings"),
        F.count_if(F.col("decision") == "pending").alias("pending"),
        F.count_if(F.col("decision") != "pending").alias("reviewed"),
        F.count_if(F.col("issue_type") == "exact_duplicate_row").alias("duplicate_rows"),
        F.count_if(F.col("issue_type").isin(REVIEW_SIGNAL_TYPES)).alias("review_signals"),
    )
    j = supported.join(recs, "dataset_name", "left").join(q, "dataset_name", "left")
    cols = ["rows_loaded", "findings", "pending", "reviewed", "duplicate_rows", "review_signals"]
    return j.select("dataset_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def queue_kpis(queue: DataFrame, history: DataFrame, supported: DataFrame) -> DataFrame:
    q = queue.groupBy("dataset_name").agg(
        F.count(F.lit(1)).alias("issues"),
        F.count_if(F.col("decision") == "pending").alias("pending"),
        F.count_if(F.col("decision") == "corrected").alias("corrected"),
        F.count_if(F.col("decision") == "accepted_with_note").alias("accepted"),
        F.count_if(F.col("decision") == "escalated").alias("escalated"),
        F.count_if((F.col("risk_level") == "High") & (F.col("decision") == "pending")).alias("open_high_risk"),
    )
    last = history.groupBy("dataset_name").agg(F.max_by("saved_at", "decision_seq").alias("last_saved_at"))
    j = supported.join(q, "dataset_name", "left").join(last, "dataset_name", "left")
    cols = ["issues", "pending", "corrected", "accepted", "escalated", "open_high_risk"]
    return j.select(
        "dataset_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols], "last_saved_at"
    )


def review_status_buckets(queue: DataFrame, supported: DataFrame) -> DataFrame:
    """Six fixed decision buckets per supported data set, zero buckets included."""
    buckets = F.array(
        *[
            F.struct(F.lit(label).alias("bucket"), F.lit(i + 1).alias("bucket_order"), F.lit(d).alias("decision"))
            for i, (label, d) in enumerate(STATUS_BUCKETS)
        ]
    )
    counts = queue.groupBy("dataset_name", "decision").agg(F.count(F.lit(1)).alias("item_count"))
    grid = supported.select("dataset_name", F.inline(buckets))
    j = grid.join(counts, ["dataset_name", "decision"], "left")
    return j.select(
        "dataset_name", "bucket", "bucket_order", F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count")
    )


def field_focus_counts(report: DataFrame, k: int = 8) -> DataFrame:
    """Fields findings point at (reported column, plus net_amount again for outliers), top k."""
    mentions = report.select(
        "dataset_name",
        F.explode(
            F.filter(
                F.array(
                    F.col("column_name"),
                    F.when(F.col("rule_id") == "VR015", F.lit("net_amount")),
                ),
                lambda x: x.isNotNull(),
            )
        ).alias("field_name"),
    )
    counts = mentions.groupBy("dataset_name", "field_name").agg(F.count(F.lit(1)).alias("mention_count"))
    w = Window.partitionBy("dataset_name").orderBy(F.col("mention_count").desc(), F.col("field_name"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("dataset_name", "rank", "field_name", "mention_count")


#: Issue category of each rule, for the summary's counts.
RULE_CATEGORIES = {
    "Required field presence": ["VR001", "VR004", "VR006"],
    "Date validity and period review": ["VR002"],
    "Numeric validity": ["VR005", "VR007"],
    "Duplicate transaction risk": ["VR008", "VR009"],
    "Amount consistency": ["VR011", "VR020"],
    "Reference and evidence traceability": ["VR012", "VR014"],
    "Digital record completeness": ["VR013", "VR017", "VR019"],
    "Unusual transaction review": ["VR015", "VR016", "VR018"],
    "VAT rate review": ["VR021"],
}


def issue_breakdown(queue: DataFrame) -> DataFrame:
    """Findings per data set by status, risk level, review state and category, in one pass."""
    category = F.coalesce(*[F.when(F.col("rule_id").isin(rules), name) for name, rules in RULE_CATEGORIES.items()])
    seen = queue.select("dataset_name", "status", "risk_level", "review_state", category.alias("category"))
    long = seen.unpivot("dataset_name", ["status", "risk_level", "review_state", "category"], "dimension", "value")
    return long.where("value IS NOT NULL").groupBy("dataset_name", "dimension", "value").agg(F.count(F.lit(1)).alias("finding_count"))


def dashboard_priorities(queue: DataFrame, outliers: DataFrame, k: int = 12) -> DataFrame:
    """The first ``k`` findings per data set for the dashboard, severe outliers ahead of mild ones."""
    scores = outliers.select("dataset_name", "row_index", F.lit("VR015").alias("rule_id"), "anomaly_score")
    scored = queue.join(scores, ["dataset_name", "row_index", "rule_id"], "left").fillna(0.0, ["anomaly_score"])
    order = [
        rank_of(DECISION_RANK, F.col("decision"), 99),
        rank_of(RISK_RANK, F.col("risk_level"), 3),
        rank_of(ISSUE_TYPE_RANK, F.col("issue_type"), 99),
        F.col("anomaly_score").desc(),
        F.col("row_index"),
        F.col("issue_id"),
    ]
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("dataset_name").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "dataset_name", "rank", "issue_id", "issue_type", "risk_level", "decision", "row_index", "anomaly_score"
    )
