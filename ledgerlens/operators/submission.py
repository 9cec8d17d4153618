"""Closing a review: how much of each ledger is usable, held back or still open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.cells import is_numeric, to_decimal, to_double
from ledgerlens.operators.joins import join_small
from ledgerlens.operators.release import LINE
from ledgerlens.schema import UNRESOLVED_STATES

USABLE = "release_status IN ('normal', 'cleared')"
HELD = "release_status = 'held'"


def total(amount: str, condition: str) -> Column:
    """Sum of the numeric cells of lines that meet ``condition``, rounded once; by doubles if a cell or the sum is beyond the decimal type."""
    cell = F.when(F.expr(condition), F.col(amount))
    exact = F.try_sum(to_decimal(cell))
    all_exact = F.count_if(is_numeric(cell) & to_decimal(cell).isNull()) == 0
    return F.coalesce(F.when(all_exact, F.round(exact, 2).cast("double")), F.round(F.sum(to_double(cell)), 2), F.lit(0.0))


def submission_pack(released: DataFrame, outside: DataFrame, summary: DataFrame) -> DataFrame:
    """One row for each data set of ``summary``: lines and amounts by use, usable lines outside the period, and open work.

    ``released`` holds lines with release_status, ``outside`` the lines dated outside their file's period.
    """
    counts = released.groupBy("dataset_name").agg(
        F.count_if(F.expr(USABLE)).alias("usable_lines"), F.count_if(F.expr(HELD)).alias("held_lines"),
        F.count_if(F.col("release_status") == "excluded").alias("excluded_lines"),
        total("net_amount", USABLE).alias("usable_net"), total("vat_amount", USABLE).alias("usable_vat"),
        total("net_amount", HELD).alias("held_net"), total("vat_amount", HELD).alias("held_vat"),
    )
    misdated = usable_outside(released, outside).groupBy("dataset_name").agg(F.count(F.lit(1)).alias("outside_period_lines"))
    work = summary.select("dataset_name", "unresolved_issues", "high_risk_open", "is_review_complete")
    joined = work.join(counts, "dataset_name", "left").join(misdated, "dataset_name", "left")
    return joined.fillna(0).select(*counts.columns, "outside_period_lines", *work.columns[1:])


def usable_outside(released: DataFrame, outside: DataFrame) -> DataFrame:
    """Usable lines that are dated outside the period their file claims."""
    return join_small(released.where(USABLE), outside.select(*LINE, "transaction_date", "days_outside"), LINE)


def open_findings(queue: DataFrame, lines: DataFrame) -> DataFrame:
    """Findings that still need work, with their lines, high risk first."""
    unresolved = queue.where(F.col("review_state").isin(UNRESOLVED_STATES))
    return unresolved.join(lines.drop("supported"), LINE, "left").orderBy(F.col("risk_level") != "High", *LINE, "issue_id")
