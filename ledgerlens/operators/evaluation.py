"""Scoring the review against known answers.

* Fault injection: rows of fault-injected ("testbed") data sets that were
  deliberately corrupted are compared with the rows the review flagged, at
  row level: true/false positives, misses, precision and recall, overall and
  per fault type.
* Golden assertions: hand-written expected findings of "case" data sets are
  matched with actual findings on (data set, row, rule).
* Usefulness: a bare error list is compared with the enriched finding list.

All comparisons are joins on distinct row keys, never per-row loops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.cells import is_blank, strip_ws
from ledgerlens.operators.ordering import ordinal_positions


def poison_type(c: Column) -> Column:
    """Trimmed fault type, null or blank as UNKNOWN."""
    t = strip_ws(c)
    return F.when(c.isNull() | (t == ""), F.lit("UNKNOWN")).otherwise(t)


def safe_ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def datasets_of_kind(profile: DataFrame, kind: str) -> DataFrame:
    return profile.filter(F.col("source_kind") == kind).select("dataset_name")


def injected_rows(faults: DataFrame, testbeds: DataFrame) -> DataFrame:
    return faults.join(testbeds, "dataset_name", "left_semi").select("dataset_name", "row_index").distinct()


def flagged_rows(findings: DataFrame, testbeds: DataFrame) -> DataFrame:
    return findings.join(testbeds, "dataset_name", "left_semi").select("dataset_name", "row_index").distinct()


def detection_quality(faults: DataFrame, findings: DataFrame, testbeds: DataFrame) -> DataFrame:
    """Row-level tp/fp/fn, precision and recall per testbed data set, plus an ALL row."""
    inj = injected_rows(faults, testbeds).withColumn("inj", F.lit(True))
    flg = flagged_rows(findings, testbeds).withColumn("flg", F.lit(True))
    both = inj.join(flg, ["dataset_name", "row_index"], "full_outer")
    per = both.groupBy("dataset_name").agg(
        F.count_if(F.col("inj") & F.col("flg")).alias("tp"),
        F.count_if(F.col("flg") & F.col("inj").isNull()).alias("fp"),
        F.count_if(F.col("inj") & F.col("flg").isNull()).alias("fn"),
    )
    per = testbeds.join(per, "dataset_name", "left").select(
        "dataset_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["tp", "fp", "fn"]]
    )
    total = per.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ["tp", "fp", "fn"]]).select(
        F.lit("ALL").alias("dataset_name"), "tp", "fp", "fn"
    )
    out = per.unionByName(total)
    return out.select(
        "dataset_name",
        "tp",
        "fp",
        "fn",
        safe_ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        safe_ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
    )


def recall_by_fault_type(faults: DataFrame, findings: DataFrame, testbeds: DataFrame) -> DataFrame:
    """Per fault type: injected, detected and missed rows and recall, worst recall first."""
    typed = (
        faults.join(testbeds, "dataset_name", "left_semi")
        .select("dataset_name", "row_index", poison_type(F.col("poison_type")).alias("poison_type"))
        .distinct()
    )
    flg = flagged_rows(findings, testbeds).withColumn("flg", F.lit(True))
    j = typed.join(flg, ["dataset_name", "row_index"], "left")
    agg = j.groupBy("poison_type").agg(
        F.count(F.lit(1)).alias("injected_rows"), F.count_if(F.col("flg").isNotNull()).alias("detected_rows")
    )
    agg = agg.select(
        "poison_type",
        "injected_rows",
        "detected_rows",
        (F.col("injected_rows") - F.col("detected_rows")).alias("missed_rows"),
        safe_ratio(F.col("detected_rows"), F.col("injected_rows")).alias("recall"),
    )
    # One row per fault type: a handful of rows, ranked in one small window.
    w = Window.orderBy(F.col("recall").asc(), F.col("missed_rows").desc(), F.col("poison_type").asc())
    return agg.withColumn("sort_order", F.row_number().over(w))


def missed_cases(faults: DataFrame, findings: DataFrame, testbeds: DataFrame) -> DataFrame:
    """Every injected fault whose row was not flagged, with a readable line."""
    flg = flagged_rows(findings, testbeds)
    missed = faults.join(testbeds, "dataset_name", "left_semi").join(flg, ["dataset_name", "row_index"], "left_anti")
    pt = poison_type(F.col("poison_type"))
    parts = [F.col("record_id"), pt, F.col("field_changed"), F.col("original_value"), F.col("new_value")]
    return missed.select(
        "fault_id",
        "dataset_name",
        "row_index",
        pt.alias("poison_type"),
        F.concat_ws(" | ", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]).alias("line"),
    )


def fault_counts_by_type(faults: DataFrame) -> DataFrame:
    return (
        faults.select(
            poison_type(F.col("poison_type")).alias("poison_type"),
            "source_type",
            F.struct("dataset_name", "row_index").alias("row_key"),
        )
        .groupBy("poison_type", "source_type")
        .agg(F.count(F.lit(1)).alias("fault_count"), F.count_distinct("row_key").alias("distinct_rows"))
    )


def assertion_eval(expected: DataFrame, findings: DataFrame, cases: DataFrame) -> DataFrame:
    """Each golden expectation classified against actual findings, plus surplus actual keys."""
    key = ["dataset_name", "row_index", "rule_id"]
    actual = (
        findings.join(cases, "dataset_name", "left_semi")
        .groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("issue_id").alias("first_id"),
            F.first("issue_type").alias("a_type"),
            F.first("status").alias("a_status"),
            F.first("risk_level").alias("a_risk"),
        )
    )
    exp = expected.join(cases, "dataset_name", "left_semi").select(
        *key, "assertion_id", "issue_type", F.col("expected_status"), F.col("expected_risk")
    )
    j = exp.join(actual, key, "left")
    exact = (
        (F.col("a_type") == F.col("issue_type"))
        & (F.col("a_status") == F.col("expected_status"))
        & (F.col("a_risk") == F.col("expected_risk"))
    )
    kind = (
        F.when(F.col("n").isNull(), "missing_expected_issue")
        .when(F.col("n") > 1, "duplicate_actual_issue")
        .when(F.coalesce(exact, F.lit(False)), "pass")
        .otherwise("field_mismatch")
    )
    expected_rows = j.select(*key, "assertion_id", kind.alias("result_kind"), F.col("first_id").alias("actual_issue_id"))
    matched = exp.select(*key).distinct().join(actual.filter(F.col("n") == 1), key, "left_semi")
    surplus = actual.join(matched, key, "left_anti").select(
        *key,
        F.lit(None).cast("bigint").alias("assertion_id"),
        F.lit("unexpected_actual_issue").alias("result_kind"),
        F.col("first_id").alias("actual_issue_id"),
    )
    out = expected_rows.unionByName(surplus)
    return out.select(
        "dataset_name",
        "assertion_id",
        "row_index",
        "rule_id",
        "result_kind",
        "actual_issue_id",
        (F.col("result_kind") == "pass").alias("passed"),
    )


def assertion_summary(evaluated: DataFrame, cases: DataFrame, status: DataFrame) -> DataFrame:
    agg = evaluated.groupBy("dataset_name").agg(
        F.count_if(F.col("assertion_id").isNotNull()).alias("total_assertions"),
        F.count_if(F.col("result_kind") == "pass").alias("passed"),
        F.count_if(F.col("result_kind") == "missing_expected_issue").alias("missing_expected"),
        F.count_if(F.col("result_kind") == "duplicate_actual_issue").alias("duplicate_actual"),
        F.count_if(F.col("result_kind") == "field_mismatch").alias("field_mismatch"),
        F.count_if(F.col("result_kind") == "unexpected_actual_issue").alias("unexpected_actual"),
    )
    j = cases.join(agg, "dataset_name", "left").join(status.select("dataset_name", F.col("status").alias("run_status")), "dataset_name", "left")
    z = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in
         ["total_assertions", "passed", "missing_expected", "duplicate_actual", "field_mismatch", "unexpected_actual"]}
    return j.select(
        "dataset_name",
        z["total_assertions"].alias("total_assertions"),
        z["passed"].alias("passed"),
        (z["total_assertions"] - z["passed"]).alias("failed"),
        z["missing_expected"].alias("missing_expected"),
        z["duplicate_actual"].alias("duplicate_actual"),
        z["field_mismatch"].alias("field_mismatch"),
        z["unexpected_actual"].alias("unexpected_actual"),
        safe_ratio(z["passed"], z["total_assertions"]).alias("exact_match_rate"),
        "run_status",
    )


def _present(c: Column) -> Column:
    return F.when(is_blank(c), 0).otherwise(1)


def usefulness_side_by_side(report: DataFrame, cases: DataFrame) -> DataFrame:
    """Bare error list beside the enriched finding, with feature counts."""
    r = report.join(cases, "dataset_name", "left_semi")
    baseline = [
        F.concat(F.lit("row "), F.col("row_index").cast("string")).alias("baseline_row_label"),
        F.col("issue_type").alias("baseline_error"),
        F.col("column_name").alias("baseline_field"),
    ]
    enhanced = ["detection_summary", "why_it_matters", "recommended_manual_check", "risk_level"]
    s = r.select("dataset_name", "issue_id", *baseline, *enhanced)
    base_n = sum(_present(F.col(c)) for c in ["baseline_row_label", "baseline_error", "baseline_field"])
    enh_n = base_n + sum(_present(F.col(c)) for c in [*enhanced, "issue_id"])
    return s.select(
        "*",
        base_n.cast("int").alias("baseline_features"),
        enh_n.cast("int").alias("enhanced_features"),
        (enh_n - base_n).cast("int").alias("feature_gap"),
    )


def usefulness_summary(side: DataFrame) -> DataFrame:
    agg = side.groupBy("dataset_name").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("feature_gap") > 0).alias("enhanced_better"),
        F.avg("feature_gap").alias("mean_gap"),
    )
    return agg.select(
        "dataset_name",
        "items",
        "enhanced_better",
        "mean_gap",
        (F.col("enhanced_better") / F.col("items")).alias("enhanced_rate"),
        F.when(F.col("enhanced_better") == F.col("items"), "enhanced").otherwise("mixed").alias("verdict"),
    )


def usefulness_task_pack(report: DataFrame, cases: DataFrame) -> DataFrame:
    """Review tasks numbered per case data set in (row, rule, issue) order."""
    r = ordinal_positions(
        report.join(cases, "dataset_name", "left_semi"),
        ["dataset_name"],
        [F.col("row_index"), F.col("rule_id"), F.col("issue_id")],
        "task_number",
    )
    n = F.col("task_number")
    return r.select(
        "dataset_name",
        F.concat(F.upper("dataset_name"), F.lit("-"), F.format_string("%02d", n)).alias("task_id"),
        "issue_id",
        F.concat_ws(
            " | ",
            F.concat(F.lit("row "), F.col("row_index").cast("string")),
            F.col("issue_type"),
            F.coalesce(F.col("column_name"), F.lit("full row")),
        ).alias("short_error"),
    )
