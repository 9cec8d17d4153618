"""Splits a reviewed ledger into lines that can be used and lines that are held back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.joins import join_small
from ledgerlens.schema import UNRESOLVED_STATES

LINE = ["dataset_name", "row_index"]
RECHECK_SEED = 20250


def release_status(lines: DataFrame, queue: DataFrame) -> DataFrame:
    """``lines`` with finding_count, open_findings and release_status.

    ``excluded``: reviewers took one of its findings out of the review set;
    ``held``: a finding still waits for a decision; ``cleared``: all are
    decided; ``normal``: there were none. Findings are counted per line before
    they meet the lines, which are shuffled only if the flagged ones are many.
    """
    state = F.col("review_state")
    flagged = queue.groupBy(*LINE).agg(
        F.count(F.lit(1)).alias("finding_count"),
        F.count_if(state.isin(UNRESOLVED_STATES)).alias("open_findings"),
        F.bool_or(state == "excluded").alias("excluded"),
    )
    joined = join_small(lines, flagged, LINE, "left").fillna(0, ["finding_count", "open_findings"])
    status = F.when(F.col("excluded"), "excluded").when(F.col("open_findings") > 0, "held").when(F.col("finding_count") > 0, "cleared").otherwise("normal")
    return joined.withColumn("release_status", status).drop("excluded")


def lines_to_recheck(lines: DataFrame, findings: DataFrame) -> DataFrame:
    """Lines without any finding, from which a sample shows what the review misses."""
    return join_small(lines, findings.select(*LINE).distinct(), LINE, "left_anti")


def recheck_size(lines: Column) -> Column:
    """One line in fifty, and at least one."""
    return F.greatest(F.lit(1), F.floor(lines / 50))
