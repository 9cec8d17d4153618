"""What changes when a ledger is reviewed again with other lines: findings that go, stay or come."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.schema import CANONICAL_COLUMNS

FINDING = ["dataset_name", "issue_id"]


def compare_findings(before: DataFrame, after: DataFrame, latest: DataFrame) -> DataFrame:
    """Each finding of either review with its outcome (resolved, still_raised or new) and latest saved decision."""

    def raised(findings: DataFrame, first: bool) -> DataFrame:
        return findings.select(*FINDING, "rule_id", "row_index", F.lit(first).alias("first"), F.lit(not first).alias("second"))

    either = raised(before, True).unionByName(raised(after, False)).groupBy(*FINDING).agg(
        F.min("rule_id").alias("rule_id"), F.min("row_index").alias("row_index"), F.bool_or("first").alias("first"), F.bool_or("second").alias("second")
    )
    outcome = F.when(~F.col("second"), "resolved").when(~F.col("first"), "new").otherwise("still_raised")
    decided = either.join(latest.select(*FINDING, "decision"), FINDING, "left")
    return decided.select(*FINDING, "rule_id", "row_index", outcome.alias("outcome"), F.coalesce("decision", F.lit("pending")).alias("decision"))


def corrected_lines(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """``lines`` with the cells of ``corrections`` (line_id and canonical columns), which replace a line's own."""
    new = corrections.select("line_id", F.struct(*CANONICAL_COLUMNS).alias("new"))
    cell = {c: F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)) for c in CANONICAL_COLUMNS}
    return lines.join(new, "line_id", "left").withColumns(cell).select(*lines.columns)


def changed_cells(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """Every cell that a correction changes, with its previous and new text."""
    new = corrections.select("line_id", *[F.col(c).alias(f"new_{c}") for c in CANONICAL_COLUMNS])
    cells = [F.struct(F.lit(c).alias("field"), F.col(c).alias("previous_value"), F.col(f"new_{c}").alias("new_value")) for c in CANONICAL_COLUMNS]
    pairs = lines.join(new, "line_id").select("line_id", "dataset_name", "row_index", F.inline(F.array(*cells)))
    return pairs.where(~F.col("previous_value").eqNullSafe(F.col("new_value")))
