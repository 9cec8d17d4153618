"""Assemble findings of all rules into one table and enrich them for reporting.

Each finding already carries the text of the cell it points at, so the
report needs no join back to the lines; the rule catalogue (one row per rule)
is the only dimension joined in.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.cells import is_blank
from ledgerlens.operators.joins import join_small

CATALOGUE_TEXTS = ["detection_summary", "why_it_matters", "possible_vat_review_impact", "recommended_manual_check"]


def record_id(row_index: Column) -> Column:
    """ROW-<i> for a line, DATASET for a data-set-level finding."""
    return F.when(row_index >= 0, F.concat(F.lit("ROW-"), row_index.cast("string"))).otherwise(F.lit("DATASET"))


def issue_id(rule_id: Column, row_index: Column, fields: Column) -> Column:
    """ISSUE-<rule>-<record>[-<FIELD>...]: at most three fields, upper case, spaces as underscores."""
    suffix = F.upper(F.replace(F.array_join(F.slice(fields, 1, 3), "-"), F.lit(" "), F.lit("_")))
    return F.concat(
        F.lit("ISSUE-"),
        rule_id,
        F.lit("-"),
        record_id(row_index),
        F.when(F.size(fields) > 0, F.concat(F.lit("-"), suffix)).otherwise(F.lit("")),
    )


def union_findings(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def enrich(findings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add ids, catalogue status/risk/texts and the emission order to raw findings."""
    cat = catalogue.select(
        "rule_id",
        F.col("status").alias("cat_status"),
        F.col("risk_level").alias("cat_risk"),
        *CATALOGUE_TEXTS,
    )
    j = join_small(findings, cat, "rule_id", "left")
    return j.select(
        "dataset_name",
        issue_id(F.col("rule_id"), F.col("row_index"), F.col("fields")).alias("issue_id"),
        "rule_id",
        "issue_type",
        record_id(F.col("row_index")).alias("record_id"),
        "row_index",
        F.coalesce("status", "cat_status").alias("status"),
        F.coalesce("risk_level", "cat_risk").alias("risk_level"),
        "fields",
        F.get(F.col("fields"), 0).alias("column_name"),
        "cell",
        F.struct("stage", "row_index", "sub").alias("emit_order"),
        *CATALOGUE_TEXTS,
        "text_value",
        "amount",
        "rate",
        "band",
        "group_size",
        "lower_bound",
        "upper_bound",
        "anomaly_score",
        "detection_scope",
        "context_label",
    )


def fill_column_name(text: Column, column_name: Column) -> Column:
    """Catalogue text with every {column_name} placeholder filled; other placeholders stay."""
    return F.when(column_name.isNull(), text).otherwise(F.replace(text, F.lit("{column_name}"), column_name))


def report_value() -> Column:
    """The text of the cell that a finding points at; 'blank' without one, null if it names no column."""
    return F.when(F.col("column_name").isNotNull(), F.when(is_blank("cell"), "blank").otherwise(F.col("cell")))


def issue_report(findings: DataFrame) -> DataFrame:
    """One report row per finding: checked column and value, catalogue texts, bounds for outliers."""
    is_outlier = F.col("rule_id") == "VR015"
    cn = F.col("column_name")
    return findings.select(
        "dataset_name",
        "issue_id",
        "rule_id",
        "issue_type",
        "row_index",
        "column_name",
        report_value().alias("value"),
        "status",
        "risk_level",
        fill_column_name(F.col("detection_summary"), cn).alias("detection_summary"),
        fill_column_name(F.col("why_it_matters"), cn).alias("why_it_matters"),
        fill_column_name(F.col("recommended_manual_check"), cn).alias("recommended_manual_check"),
        F.lit("open").alias("review_state"),
        F.when(is_outlier, F.col("amount")).alias("observed_value"),
        F.when(is_outlier, F.col("lower_bound")).alias("lower_bound"),
        F.when(is_outlier, F.col("upper_bound")).alias("upper_bound"),
        "emit_order",
        "fields",
    )
