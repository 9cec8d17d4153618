"""Batch jobs that write the review's outputs to storage.

Each job reads the input tables from one folder and writes Parquet (or text)
under an output folder. Jobs are safe to run again: tables are either
overwritten as a whole by the same deterministic result, or appended only
with rows that are not there yet (by key), so a rerun after a stop neither
loses nor repeats rows. No job overwrites a table it is reading; new versions
of the decision log go to a new folder.

Command line::

    python -m ledgerlens.plans.jobs review --tables DIR --out DIR
    python -m ledgerlens.plans.jobs ingest --tables DIR --out DIR
    python -m ledgerlens.plans.jobs decisions --tables DIR --out DIR
"""

from __future__ import annotations

import argparse
import json
import os
import secrets
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import (
    baseline, columns, evaluation, ingest, injection, mapping, near_duplicates, public_spend, realism, release, rereview, review, rules, sharing, submission,
)
from ledgerlens.operators.joins import join_small
from ledgerlens.operators.sampling import draw_rows
from ledgerlens.plans import evaluation_queries, review_queries, workflow_queries
from ledgerlens.plans.review_run import ReviewRun, forget_run, review_run
from ledgerlens.session import checkpoint_root, kept
from ledgerlens.sources import tables

LOG_SCHEMA = (
    "dataset_name string, issue_id string, decision_seq bigint, decision string, note string, "
    "evidence_checked string, final_record_status string, needs_escalation boolean, correction_made boolean, "
    "saved_at timestamp_ntz"
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def append_new(spark: SparkSession, df: DataFrame, path: str, key: list[str], partition_by: list[str] | None = None) -> None:
    """Append the rows of ``df`` whose key is not yet in the table at ``path``."""
    if _exists(spark, path):
        present = spark.read.parquet(path).select(*key)
        df = df.join(present, key, "left_anti")
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def ingest_ledger(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the canonical line table per data set and the per-file input diagnostics.

    Lines already present (by line_id) are not written again, so the job can
    be resumed or rerun over newly delivered lines.
    """
    forget_run(spark, tables_dir)  # lines may have landed since
    lines = review_queries.ledger_ingest(spark, tables_dir)
    append_new(spark, lines, os.path.join(out_dir, "canonical_lines"), ["line_id"], ["dataset_name"])
    review_queries.input_diagnostics(spark, tables_dir).write.mode("overwrite").parquet(
        os.path.join(out_dir, "input_diagnostics")
    )


def write_summaries(run: ReviewRun, out_dir: str) -> None:
    """Write every data set's review summary and findings summary."""
    for name, summary in (("review_summary", run.summary), ("findings_summary", workflow_queries.findings_summary_of(run))):
        summary.write.mode("overwrite").parquet(os.path.join(out_dir, name))


def write_review_run(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write a whole review run.

    Per data set: the canonical snapshot; for supported data sets the issue
    report, review and findings summaries, and an empty decision log and history
    unless earlier decisions are there;
    for unsupported ones the input diagnostics and a snapshot of their lines.
    One run status row per data set.
    """
    forget_run(spark, tables_dir)
    run = review_run(spark, tables_dir)
    run.lines.write.mode("overwrite").partitionBy("dataset_name").parquet(os.path.join(out_dir, "snapshot"))
    review_queries.issue_report(spark, tables_dir).write.mode("overwrite").partitionBy("dataset_name").parquet(
        os.path.join(out_dir, "issue_report")
    )
    write_summaries(run, out_dir)
    empty = spark.createDataFrame([], LOG_SCHEMA)
    for path in (os.path.join(out_dir, "review_log"), os.path.join(out_dir, "review_history")):
        if not _exists(spark, path):
            empty.write.parquet(os.path.join(path, "v=0") if path.endswith("log") else path)
    unsupported = review_queries.unsupported_input_gate(spark, tables_dir)
    review_queries.input_diagnostics(spark, tables_dir).join(unsupported.select("dataset_name"), "dataset_name", "left_semi").write.mode(
        "overwrite"
    ).parquet(os.path.join(out_dir, "unsupported_diagnostics"))
    review_queries.run_status(spark, tables_dir).write.mode("overwrite").parquet(os.path.join(out_dir, "run_status"))


def persist_decisions(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Append changed saves to the history and write the latest log to a new folder.

    Returns the folder of the new decision log version. Saves are checked by
    the save gate first: rejected ones go to a quarantine table with their
    reason and change nothing else; log, history and the summaries, which are
    then written anew, follow from accepted saves alone.
    """
    forget_run(spark, tables_dir)
    run = review_run(spark, tables_dir)
    gate = kept(review.save_gate(run.decisions, run.findings), "gate")
    append_new(spark, gate.filter(~F.col("accepted")), os.path.join(out_dir, "quarantine"), ["decision_seq"])
    accepted = run.decisions.join(gate.filter("accepted").select("decision_seq"), "decision_seq", "left_semi")
    decided = run.with_decisions(accepted)
    history = decided.history
    history_path = os.path.join(out_dir, "review_history")
    append_new(spark, history, history_path, ["decision_seq"])
    latest = spark.read.parquet(history_path).groupBy("dataset_name", "issue_id").agg(
        F.max_by(F.struct(*[c for c in history.columns if c not in ("dataset_name", "issue_id")]), "decision_seq").alias("d")
    ).select("dataset_name", "issue_id", "d.*")
    log_path = os.path.join(out_dir, "review_log", f"v={uuid.uuid4().hex[:12]}")
    latest.write.parquet(log_path)
    write_summaries(decided, out_dir)
    return log_path


def write_missed_cases(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """The missed-case lines as a text file."""
    evaluation_queries.missed_cases(spark, tables_dir).orderBy("fault_id").select("line").write.mode(
        "overwrite"
    ).text(os.path.join(out_dir, "missed_cases"))


def write_task_pack(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """One task file per case data set, plus a manifest of task counts."""
    pack = evaluation_queries.usefulness_task_pack(spark, tables_dir)
    pack.write.mode("overwrite").partitionBy("dataset_name").option("header", True).csv(os.path.join(out_dir, "tasks"))
    pack.groupBy("dataset_name").agg(F.count(F.lit(1)).alias("tasks")).write.mode("overwrite").json(
        os.path.join(out_dir, "task_manifest")
    )


def write_realism(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """The realistic VAT ledger, its one-row summary and a metadata record."""
    retail = tables.read_table(spark, tables_dir, tables.RETAIL_LINES)
    cal = tables.read_table(spark, tables_dir, tables.MONTH_CALIBRATION)
    annotated = realism.annotated_lines(retail, cal)
    realism.realism_output(annotated.filter("kept")).write.mode("overwrite").parquet(os.path.join(out_dir, "realism_ledger"))
    realism.realism_summary(annotated).write.mode("overwrite").json(os.path.join(out_dir, "realism_summary"))
    meta = {
        "source_tables": [tables.RETAIL_LINES, tables.MONTH_CALIBRATION],
        "rounding": "exact decimals, two places, halves away from zero",
        "export_countries": realism.EXPORT_COUNTRIES,
    }
    spark.createDataFrame([(json.dumps(meta),)], "metadata string").write.mode("overwrite").text(
        os.path.join(out_dir, "realism_metadata")
    )


def write_public_spend(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """One adapted ledger per published feed file."""
    adapted = public_spend.adapt(tables.read_table(spark, tables_dir, tables.PUBLIC_SPEND))
    adapted.write.mode("overwrite").partitionBy("file_name").parquet(os.path.join(out_dir, "public_spend_adapted"))


def write_fault_scores(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    run = review_run(spark, tables_dir)
    faults = run.table(tables.FAULT_LOG)
    testbeds = evaluation.datasets_of_kind(run.profile, "testbed")
    evaluation.detection_quality(faults, run.findings, testbeds).write.mode("overwrite").parquet(
        os.path.join(out_dir, "detection_quality")
    )


def write_testbed(spark: SparkSession, tables_dir: str, out_dir: str, seed: int = 42) -> dict[str, int]:
    """Write a fault-injected ledger, the clean lines it was made from and the log of its faults.

    The sales and purchase ledgers give the lines. The output folder holds
    review tables, so any report can be run on it. Returns the rows written by
    table, as counted by the writes themselves.
    """
    run = review_run(spark, tables_dir)
    kinds = run.profile.where(F.col("source_kind").isin("sales", "purchases")).select("dataset_name")
    clean = os.path.join(out_dir, "clean_lines.parquet")
    counts = {}

    def write(name: str, df: DataFrame) -> None:
        seen = Observation(name)
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(os.path.join(out_dir, f"{name}.parquet"))
        counts[name] = seen.get["rows"]

    write("clean_lines", injection.clean_lines(run.parsed.join(kinds, "dataset_name", "left_semi"), run.findings))
    lines, log = injection.inject(spark.read.parquet(clean), seed)
    rows, files = injection.as_review_tables(lines, run.profile)
    for name, df in ((tables.LEDGER_ROWS, rows), (tables.FAULT_LOG, log), (tables.LEDGER_FILES, files), (tables.RULE_CATALOGUE, run.catalogue)):
        write(name, df)
    added = spark.read.parquet(os.path.join(out_dir, f"{tables.FAULT_LOG}.parquet")).where("poison_type = 'duplicate'").count()
    if counts[tables.LEDGER_ROWS] != counts["clean_lines"] + added:
        raise RuntimeError(f"the test bed has lost or repeated lines: {counts}, {added} of them added")
    return counts


EVALUATION_TABLES = {
    name: getattr(evaluation_queries, name)
    for name in (
        "detection_quality", "recall_by_fault_type", "missed_cases", "assertion_eval",
        "assertion_summary", "usefulness_side_by_side", "usefulness_summary", "evaluation_overview",
    )
}


def write_evaluation(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Every table that scores the review, all from one review run; a rerun replaces them."""
    forget_run(spark, tables_dir)
    for name, query in EVALUATION_TABLES.items():
        query(spark, tables_dir).write.mode("overwrite").parquet(os.path.join(out_dir, name))


def write_release(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """The reviewed ledger in three tables: usable, held and excluded lines."""
    run = review_run(spark, tables_dir)
    lines = release.release_status(run.lines.where("supported"), run.queue)
    group = F.when(F.col("release_status").isin("normal", "cleared"), "usable").otherwise(F.col("release_status"))
    lines.withColumn("use", group).write.mode("overwrite").partitionBy("use").parquet(os.path.join(out_dir, "released_lines"))


def write_recheck_sample(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """A random sample of the lines without findings, with all their cells, for checking by hand."""
    run = review_run(spark, tables_dir)
    lines = release.lines_to_recheck(run.lines.where("supported"), run.findings)
    draw_rows(lines, ["dataset_name"], ["line_id"], release.recheck_size, release.RECHECK_SEED).write.mode("overwrite").parquet(
        os.path.join(out_dir, "recheck_sample")
    )


def write_repair_guide(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """What to change in the headings of every file that can't be reviewed."""
    files = review_run(spark, tables_dir).files
    stopped = mapping.unsupported_inputs(files).select("dataset_name")
    mapping.heading_repair_guide(files).join(stopped, "dataset_name", "left_semi").write.mode("overwrite").parquet(os.path.join(out_dir, "heading_repair_guide"))


def write_baseline(spark: SparkSession, tables_dir: str, out_dir: str, seed: int = 42) -> str:
    """A clean ledger from domestic sales and purchase lines, with drawn dates and VAT codes; returns its folder."""
    run = review_run(spark, tables_dir)
    kind = run.profile.where("supported AND source_kind = 'purchases'").select("dataset_name")
    purchases = ingest.distinct_lines(join_small(run.rows, kind, "dataset_name", "left_semi"))
    path = os.path.join(out_dir, "baseline_ledger")
    baseline.clean_baseline(tables.read_table(spark, tables_dir, tables.RETAIL_LINES), purchases, seed).write.mode("overwrite").parquet(path)
    return path


def write_column_profile(files: DataFrame, uploads: DataFrame, out_dir: str) -> str:
    """What every column of the uploads holds, and a finding for each missing cell that no canonical field covers.

    ``uploads`` is laid out as ``operators.columns`` says. Returns the folder of the profile.
    """
    uploads = kept(uploads, "uploads")  # both tables read every cell
    path = os.path.join(out_dir, "column_profile")
    columns.column_profile(files, uploads).write.mode("overwrite").parquet(path)
    columns.missing_extra_values(files, uploads).write.mode("overwrite").parquet(os.path.join(out_dir, "missing_extra_values"))
    return path


def write_rereview(run: ReviewRun, corrections: DataFrame, out_dir: str) -> str:
    """Take in corrected lines, review their data sets again and write what became of every finding.

    ``corrections`` holds line_id and the canonical columns as they should be.
    Also written: the corrected ledger, every changed cell, and the findings that
    are marked as corrected but still hold. Returns the folder of the outcomes.
    """
    checkpoint_root(run.spark)
    corrections = kept(corrections, "corrections")
    ids = corrections.select("line_id")
    before = join_small(run.lines, ids, "line_id", "left_semi")
    touched = before.select("dataset_name").distinct().checkpoint()
    corrected = kept(rules.parse_lines(rereview.corrected_lines(before, corrections)), "corrected")
    again = run.with_typed_lines(run.typed_lines_without(touched, ids).unionByName(corrected))
    same_lines, same_findings = (join_small(df, touched, "dataset_name", "left_anti") for df in (run.lines, run.findings))
    path = os.path.join(out_dir, "rereview")
    outcomes = rereview.compare_findings(run.findings, again.findings.unionByName(same_findings), run.latest_decisions)
    reopened = (F.col("decision") == "corrected") & (F.col("outcome") != "resolved")
    outcomes.withColumn("reopened", reopened).write.mode("overwrite").parquet(path)
    written = {
        "corrected_ledger": again.lines.unionByName(same_lines),
        "changed_cells": rereview.changed_cells(before, corrections),
        "reopened_findings": run.spark.read.parquet(path).where("reopened").orderBy("dataset_name", "row_index", "issue_id"),
    }
    for name, df in written.items():
        df.write.mode("overwrite").parquet(os.path.join(out_dir, name))
    return path


def write_corrections(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Review the ledgers again with the corrected lines of the table ``ledger_corrections``."""
    write_rereview(review_run(spark, tables_dir), tables.read_table(spark, tables_dir, tables.LEDGER_CORRECTIONS), out_dir)


def write_submission_pack(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """What is needed to close a review: amounts by use, open findings with their lines, and usable lines dated outside their period.

    Returns the folder of the pack, one row per data set.
    """
    run = review_run(spark, tables_dir)
    released = kept(release.release_status(run.lines.where("supported"), run.queue), "released")
    outside = near_duplicates.date_outside_period(run.parsed, run.profile)
    written = {
        "submission_pack": submission.submission_pack(released, outside, run.summary),
        "open_findings": submission.open_findings(run.queue, run.lines),
        "usable_outside_period": submission.usable_outside(released, outside),
    }
    for name, df in written.items():
        df.write.mode("overwrite").parquet(os.path.join(out_dir, name))
    return os.path.join(out_dir, "submission_pack")


def write_shareable_copy(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """The ledgers without references, names and descriptions, yet with the same findings under review; returns the folder.

    LEDGER_SHARE_KEY is the secret behind the replacements, and isn't written; without it each run takes a new one.
    """
    key = os.environ.get("LEDGER_SHARE_KEY") or secrets.token_hex(32)
    path = os.path.join(out_dir, "shareable_ledger")
    sharing.shareable_copy(review_queries.ledger_ingest(spark, tables_dir), key).write.mode("overwrite").parquet(path)
    return path


JOBS = {
    "baseline": write_baseline,
    "corrections": write_corrections,
    "submission-pack": write_submission_pack,
    "shareable-copy": write_shareable_copy,
    "testbed": write_testbed,
    "evaluation": write_evaluation,
    "release": write_release,
    "recheck-sample": write_recheck_sample,
    "repair-guide": write_repair_guide,
    "review": write_review_run,
    "ingest": ingest_ledger,
    "decisions": persist_decisions,
    "missed-cases": write_missed_cases,
    "task-pack": write_task_pack,
    "realism": write_realism,
    "public-spend": write_public_spend,
    "fault-scores": write_fault_scores,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a ledger review job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder holding the input tables")
    parser.add_argument("--out", required=True, help="output folder")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ledgerlens-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.tables, args.out)


if __name__ == "__main__":
    main()
