"""Reviewer workflow: decisions, the work queue, the change history and the save gate.

Decision rows are keyed by (dataset_name, issue id); legacy rows carry the
id under ``finding_id``. The latest decision per issue is the row with the
largest ``decision_seq`` (save clocks drift, so ``saved_at`` is not used for
ordering); it is found with ``max_by`` in a partially aggregated group-by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.cells import strip_ws
from ledgerlens.operators.findings import fill_column_name
from ledgerlens.operators.joins import split_by
from ledgerlens.operators.ordering import previous_in_group
from ledgerlens.schema import DECISIONS


def _lookup(mapping: dict, key: Column) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])[key]


def decision_word(c: Column) -> Column:
    """Trimmed lower-case decision text, null or '' as pending; unknown words kept, white space alone gives ''."""
    return F.when(c.isNull() | (c == ""), "pending").otherwise(F.lower(strip_ws(c)))


def normalise_decision(c: Column) -> Column:
    """Known decision word, or pending for null, blank or unknown text."""
    w = F.lower(strip_ws(c))
    return F.when(w.isin(list(DECISIONS)), w).otherwise(F.lit("pending"))


def normalise_text(c: Column) -> Column:
    """Trimmed note or evidence text, null as the empty string."""
    return F.coalesce(strip_ws(c), F.lit(""))


def review_state(decision: Column) -> Column:
    return _lookup({k: v[0] for k, v in DECISIONS.items()}, decision)


def final_record_status(decision: Column) -> Column:
    return _lookup({k: v[1] for k, v in DECISIONS.items()}, decision)


def decision_label(decision: Column) -> Column:
    return _lookup({k: v[2] for k, v in DECISIONS.items()}, decision)


def keyed_decisions(decisions: DataFrame) -> DataFrame:
    """Decision rows with the coalesced issue id and normalised decision, note and evidence."""
    return decisions.select(
        "decision_seq",
        "dataset_name",
        F.coalesce("issue_id", "finding_id").alias("issue_id"),
        normalise_decision(F.col("decision")).alias("decision"),
        normalise_text(F.col("note")).alias("note"),
        normalise_text(F.col("evidence_checked")).alias("evidence_checked"),
        "saved_at",
    )


def latest_decisions(keyed: DataFrame) -> DataFrame:
    """The latest saved decision per (dataset_name, issue_id), by decision_seq."""
    latest = keyed.filter(F.col("issue_id").isNotNull()).groupBy("dataset_name", "issue_id").agg(
        F.max_by(F.struct("decision_seq", "decision", "note", "evidence_checked", "saved_at"), F.col("decision_seq")).alias("d")
    )
    return latest.select("dataset_name", "issue_id", "d.*")


def decision_flags(decision: Column) -> list[Column]:
    return [
        review_state(decision).alias("review_state"),
        final_record_status(decision).alias("final_record_status"),
        (decision == "escalated").alias("needs_escalation"),
        (decision == "corrected").alias("correction_made"),
    ]


def review_queue(findings: DataFrame, latest: DataFrame) -> DataFrame:
    """Every finding with its latest decision and the states that decision implies."""
    d = latest.select("dataset_name", "issue_id", "decision", "note", "evidence_checked", "saved_at")
    # Most findings wait for a decision: only the others are shuffled to meet theirs.
    key = F.xxhash64("dataset_name", "issue_id")
    decided, waiting = split_by(findings, key, d.select(key.alias("key")))
    # Keys are nearly unique: hashing the decisions spares sorting the wider findings.
    decided = decided.join(d.hint("shuffle_hash"), ["dataset_name", "issue_id"], "left")
    j = decided.unionByName(waiting, allowMissingColumns=True)
    decision = F.coalesce(F.col("decision"), F.lit("pending"))
    return j.select(
        "dataset_name",
        "issue_id",
        "rule_id",
        "issue_type",
        "record_id",
        "status",
        "risk_level",
        "row_index",
        fill_column_name(F.col("detection_summary"), F.col("column_name")).alias("detection_summary"),
        "emit_order",
        decision.alias("decision"),
        F.coalesce("note", F.lit("")).alias("note"),
        F.coalesce("evidence_checked", F.lit("")).alias("evidence_checked"),
        *decision_flags(decision),
    )


def decision_history(keyed: DataFrame, findings: DataFrame) -> DataFrame:
    """Saves that changed an issue's recorded (decision, note, evidence), in decision_seq order.

    Each issue starts at (pending, '', ''); a save enters the history when it
    differs from the save before it. Saves naming no finding are ignored.
    """
    known = findings.select("dataset_name", "issue_id")
    rows = keyed.join(known, ["dataset_name", "issue_id"], "left_semi")
    state = ["decision", "note", "evidence_checked"]
    with_prev = previous_in_group(rows, ["dataset_name", "issue_id"], [F.col("decision_seq")], state)
    changed = (
        (F.col("decision") != F.coalesce("prev_decision", F.lit("pending")))
        | (F.col("note") != F.coalesce("prev_note", F.lit("")))
        | (F.col("evidence_checked") != F.coalesce("prev_evidence_checked", F.lit("")))
    )
    hist = with_prev.filter(changed)
    return hist.select(
        "dataset_name",
        "issue_id",
        "decision_seq",
        "decision",
        "note",
        "evidence_checked",
        final_record_status(F.col("decision")).alias("final_record_status"),
        (F.col("decision") == "escalated").alias("needs_escalation"),
        (F.col("decision") == "corrected").alias("correction_made"),
        "saved_at",
    )


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (strip_ws(c) == "")


def save_gate(decisions: DataFrame, findings: DataFrame) -> DataFrame:
    """Each save, accepted or rejected with the first reason that applies."""
    known = findings.select("dataset_name", "issue_id", F.lit(True).alias("known"))
    d = decisions.select(
        "decision_seq",
        "dataset_name",
        F.coalesce("issue_id", "finding_id").alias("issue_id"),
        decision_word(F.col("decision")).alias("decision"),
        "note",
        "evidence_checked",
    )
    j = d.join(known, ["dataset_name", "issue_id"], "left")
    not_pending = F.col("decision") != "pending"
    reason = (
        F.when(F.col("known").isNull(), "unknown_issue")
        .when(not_pending & _blank("evidence_checked"), "missing_evidence")
        .when(not_pending & _blank("note"), "missing_note")
    )
    return j.select(
        "decision_seq",
        "dataset_name",
        "issue_id",
        "decision",
        reason.isNull().alias("accepted"),
        reason.alias("reject_reason"),
    )
