"""How reviewers get on: decisions by rule, time from first to last save, and the backlog day by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.quantiles import exact_quantiles

FINDING = ["dataset_name", "issue_id"]
#: What a decision means for the backlog; every other decision closes a finding.
STANDING = {"pending": "pending", "confirmed_issue": "in_review", "escalated": "escalated"}
STANDINGS = [*STANDING.values(), "closed"]


def _micros(time: str) -> Column:
    """Microseconds since 1970 on a clock without zones, which no session setting shifts."""
    minutes = (F.date_diff(F.to_date(time), F.lit("1970-01-01")) * 24 + F.hour(time)) * 60 + F.minute(time)
    return minutes.cast("long") * 60_000_000 + (F.extract(F.lit("SECOND"), F.col(time)) * 1_000_000).cast("long")


def rule_feedback(queue: DataFrame) -> DataFrame:
    """Per rule: its findings, those decided, upheld and dismissed, and the share dismissed of those decided."""
    decision = F.col("decision")
    counts = queue.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("finding_count"), F.count_if(decision != "pending").alias("decided"),
        F.count_if(decision.isin("confirmed_issue", "corrected")).alias("upheld"), F.count_if(decision == "false_positive").alias("dismissed"),
    )
    return counts.withColumn("dismissal_rate", F.when(F.col("decided") > 0, F.col("dismissed") / F.col("decided")))


def decision_turnaround(keyed: DataFrame) -> DataFrame:
    """Per data set and latest decision: findings, those saved again, and hours from first to latest save."""
    saves = keyed.where(F.col("issue_id").isNotNull()).groupBy(*FINDING).agg(
        F.min_by("saved_at", "decision_seq").alias("first"), F.max_by(F.struct("saved_at", "decision"), F.col("decision_seq")).alias("last"),
        (F.count(F.lit(1)) > 1).alias("resaved"),
    )
    hours = (_micros("last.saved_at") - _micros("first")) / 3.6e9
    spans = saves.select("dataset_name", F.col("last.decision").alias("decision"), "resaved", hours.alias("hours"))
    group = ["dataset_name", "decision"]
    counts = spans.groupBy(*group).agg(
        F.count(F.lit(1)).alias("finding_count"), F.count_if("resaved").alias("resaved_count"), F.avg("hours").alias("mean_hours"), F.max("hours").alias("max_hours")
    )
    middle = exact_quantiles(spans.where("resaved"), group, "hours", {"resaved_median_hours": 0.5}).drop("n")
    return counts.join(middle, group, "left")


def backlog_history(queue: DataFrame, keyed: DataFrame) -> DataFrame:
    """Per data set and day with saves: the saves, and how its findings stood at the day's end.

    A finding's changes of standing are added up per day, then over the days:
    no finding is repeated for days on which nothing happened to it.
    """
    per_day = keyed.join(queue.select(*FINDING), FINDING, "left_semi").groupBy(*FINDING, F.to_date("saved_at").alias("day")).agg(
        F.count(F.lit(1)).alias("saves"), F.max("decision_seq").alias("seq"), F.max_by("decision", "decision_seq").alias("decision")
    )
    decision = F.col("latest.decision")
    standing = F.coalesce(*[F.when(decision == word, name) for word, name in STANDING.items()], F.when(decision.isNotNull(), "closed"), F.lit("pending"))
    by_finding = Window.partitionBy(*FINDING).orderBy("day")
    known = per_day.withColumn("latest", F.max(F.struct("seq", "decision")).over(by_finding)).withColumn("now", standing)
    moved = known.withColumn("was", F.lag("now", 1, "pending").over(by_finding))
    changes = [F.sum((F.col("now") == s).cast("long") - (F.col("was") == s).cast("long")).alias(s) for s in STANDINGS]
    days = moved.groupBy("dataset_name", "day").agg(F.sum("saves").alias("saves"), *changes)
    so_far = Window.partitionBy("dataset_name").orderBy("day")
    totals = queue.groupBy("dataset_name").agg(F.count(F.lit(1)).alias("total_findings"))
    running = days.select("dataset_name", "day", "saves", *[F.sum(s).over(so_far).alias(s) for s in STANDINGS]).join(totals, "dataset_name")
    return running.select("dataset_name", "day", "saves", "total_findings", (F.col("total_findings") + F.col("pending")).alias("pending"), *STANDINGS[1:])
