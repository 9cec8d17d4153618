"""Reviews of changed ledgers, the submission pack, shared copies and reviewers' throughput."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import columns, rules, sharing
from ledgerlens.operators.baseline import VAT_CODES, clean_baseline, day_weights
from ledgerlens.plans import closing_queries as cq
from ledgerlens.plans import jobs
from ledgerlens.plans.review_run import ReviewRun, review_run
from ledgerlens.schema import CANONICAL_COLUMNS

FINDING = ["dataset_name", "issue_id"]
LINE = dict(date="2025-03-04", description="Paper", net_amount="10.00", vat_amount="2.00", vat_code="SR", gross_amount="12.00",
            counterparty_ref="C1", document_reference="D1", category="Office")


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def keys(df):
    return Counter(map(tuple, df.select(*FINDING).collect()))


@pytest.fixture
def parsed(monkeypatch):
    """How many lines each call of the parser was given."""
    sizes, parse = [], rules.parse_lines
    monkeypatch.setattr(rules, "parse_lines", lambda lines: sizes.append(lines.count()) or parse(lines))
    return sizes


def test_a_second_review_parses_only_corrected_lines(spark, ledger, tmp_path, parsed):
    run = ReviewRun(spark, ledger.add("desk", CANONICAL_COLUMNS, [LINE | {"description": f"Paper {i}"} for i in range(5)]).write())
    corrections = run.lines.where("row_index = 3").select("line_id", *CANONICAL_COLUMNS).withColumn("date", F.lit(""))
    found = spark.read.parquet(jobs.write_rereview(run, corrections, str(tmp_path / "out")))
    assert [r.issue_id for r in found.where("outcome = 'new'").collect()] == ["ISSUE-VR001-ROW-3-DATE"]
    assert parsed == [5, 1]


def test_late_lines_are_left_out_without_parsing_the_others_again(spark, folder, parsed):
    review_run(spark, folder).typed_lines
    parsed.clear()
    assert cq.late_line_rereview(spark, folder).count() > 0
    assert parsed == []


def test_corrected_lines_are_reviewed_again(spark, ledger, tmp_path):
    """Line 1 gets its date, line 2 stays without one, and line 3 becomes a copy of line 0."""
    lines = [LINE | {"invoice_reference": f"A{i}", "description": f"Paper {i}"} for i in range(5)]
    lines[1]["date"] = lines[2]["date"] = ""
    ledger.add("desk", CANONICAL_COLUMNS, lines).add("other", CANONICAL_COLUMNS, [LINE | {"date": ""}])
    run = ReviewRun(spark, ledger.decide(1, "desk", "ISSUE-VR001-ROW-2-DATE", "corrected", "x", "x").write())
    wanted = {1: lines[1] | {"date": "2025-03-05"}, 2: lines[2] | {"category": "Post"}, 3: lines[0]}
    ids = {r.row_index: r.line_id for r in run.lines.where("dataset_name = 'desk'").collect()}
    schema = "line_id long, " + ", ".join(f"{c} string" for c in CANONICAL_COLUMNS)
    corrections = spark.createDataFrame([(ids[i], *map(line.get, CANONICAL_COLUMNS)) for i, line in wanted.items()], schema)
    out = str(tmp_path / "out")
    found = {(r.dataset_name, r.issue_id): (r.outcome, r.reopened) for r in spark.read.parquet(jobs.write_rereview(run, corrections, out)).collect()}
    assert found.pop(("desk", "ISSUE-VR001-ROW-1-DATE")) == ("resolved", False)
    assert found.pop(("desk", "ISSUE-VR001-ROW-2-DATE")) == ("still_raised", True)
    assert found.pop(("other", "ISSUE-VR001-ROW-0-DATE")) == ("still_raised", False)
    assert {outcome for outcome, _ in found.values()} == {"new"} and ("desk", "ISSUE-VR008-ROW-3") in found
    cells = {(r.row_index, r.field): (r.previous_value, r.new_value) for r in spark.read.parquet(f"{out}/changed_cells").collect()}
    assert cells == {(1, "date"): ("", "2025-03-05"), (2, "category"): ("Office", "Post"),
                     (3, "invoice_reference"): ("A3", "A0"), (3, "description"): ("Paper 3", "Paper 0")}
    assert spark.read.parquet(f"{out}/corrected_ledger").count() == 6
    assert [r.issue_id for r in spark.read.parquet(f"{out}/reopened_findings").collect()] == ["ISSUE-VR001-ROW-2-DATE"]


def test_late_lines_explain_the_difference_between_two_reviews(spark, folder):
    run = review_run(spark, folder)
    late = cq.late_line_report(spark, folder)
    first = ReviewRun.from_frames(
        spark, ledger_rows=run.rows.join(late, "line_id", "left_anti"), ledger_files=run.files, rule_catalogue=run.catalogue, review_decisions=run.decisions
    )
    changes = cq.late_line_rereview(spark, folder).cache()
    assert keys(first.findings) + keys(changes.where("change = 'new'")) - keys(changes.where("change = 'withdrawn'")) == keys(run.findings)
    assert changes.where("on_late_line").count() > 0 and changes.where("on_late_line AND change = 'withdrawn'").count() == 0


def test_a_shared_copy_hides_names_and_gives_the_same_findings(spark, folder):
    run = review_run(spark, folder)
    copy = sharing.shareable_copy(run.lines, "one secret").cache()
    assert keys(run.with_lines(copy).findings) == keys(run.findings)
    cell = spark.createDataFrame([(" Ann \t",), ("ann",), ("N/A",), ("  ",), (None,), ("Ann",)], "description string")
    first, other = ([r[0] for r in cell.select(sharing.hidden("description", key)).collect()] for key in ("one secret", "another"))
    assert first[0] == f" {first[5]} \t" and len({first[1], first[5], other[1], other[5]}) == 4
    assert first[2:5] == ["N/A", "  ", None]


def test_submission_pack_adds_exact_amounts(spark, ledger):
    nets = ["0.105", "-10", "1e-3", "7.00", "5"]
    lines = [LINE | {"invoice_reference": f"A{i}", "net_amount": n, "vat_amount": "0.10", "vat_code": "EXEMPT", "gross_amount": None} for i, n in enumerate(nets)]
    lines[3]["date"], lines[4]["vat_amount"] = "", "void"
    folder = ledger.add("desk", CANONICAL_COLUMNS, lines).write()
    for issue in review_run(spark, folder).findings.where("row_index < 3").collect():
        ledger.decide(len(ledger.decisions), "desk", issue.issue_id, "false_positive")
    spark.createDataFrame(ledger.decisions, spark.read.parquet(f"{folder}/review_decisions.parquet").schema).write.mode("overwrite").parquet(
        f"{folder}/review_decisions.parquet"
    )
    jobs.forget_run(spark, folder)
    row = cq.pre_submission_pack(spark, folder).first()
    assert (row.usable_lines, row.held_lines, row.excluded_lines, row.outside_period_lines) == (3, 2, 0, 0)
    assert (row.usable_net, row.usable_vat, row.held_net, row.held_vat) == (-9.89, 0.3, 12.0, 0.1)
    assert row.unresolved_issues >= 2 and not row.is_review_complete


def test_backlog_and_turnaround_equal_a_replay_of_the_log(spark, folder):
    run = review_run(spark, folder)
    findings = {(r.dataset_name, r.issue_id) for r in run.findings.select(*FINDING).collect()}
    log = defaultdict(list)
    for r in run.keyed_decisions.where("issue_id IS NOT NULL").collect():
        log[r.dataset_name, r.issue_id].append(r)
    totals, days = Counter(name for name, _ in findings), defaultdict(set)
    for finding in log.keys() & findings:
        days[finding[0]] |= {r.saved_at.date() for r in log[finding]}
    want = {}
    for name, on in days.items():
        saves = {f: log.get(f, []) for f in findings if f[0] == name}
        for day in on:
            last = [max((r for r in rows if r.saved_at.date() <= day), key=lambda r: r.decision_seq, default=None) for rows in saves.values()]
            stands = Counter("pending" if r is None else r.decision for r in last)
            pending, review, escalated = stands["pending"], stands["confirmed_issue"], stands["escalated"]
            want[name, day] = (sum(r.saved_at.date() == day for rows in saves.values() for r in rows), totals[name], pending, review, escalated,
                               totals[name] - pending - review - escalated)
    assert want and {(r[0], r[1]): tuple(r[2:]) for r in cq.review_backlog_history(spark, folder).collect()} == want

    spans = defaultdict(list)
    for (name, _), rows in log.items():
        rows.sort(key=lambda r: r.decision_seq)
        spans[name, rows[-1].decision].append(((rows[-1].saved_at - rows[0].saved_at).total_seconds() / 3600, len(rows) > 1))
    found = {(r.dataset_name, r.decision): r for r in cq.decision_turnaround(spark, folder).collect()}
    assert found.keys() == spans.keys()
    for key, hours in spans.items():
        again = sorted(h for h, resaved in hours if resaved)
        r = found[key]
        assert (r.finding_count, r.resaved_count) == (len(hours), len(again)) and r.max_hours == pytest.approx(max(h for h, _ in hours))
        assert r.mean_hours == pytest.approx(sum(h for h, _ in hours) / len(hours))
        middle = (again[(len(again) - 1) // 2] + again[len(again) // 2]) / 2 if again else None
        assert r.resaved_median_hours == (pytest.approx(middle) if again else None)


def test_rule_feedback_counts_latest_decisions(spark, ledger):
    ledger.add("desk", CANONICAL_COLUMNS, [LINE | {"invoice_reference": f"A{i}", "date": "", "description": f"Paper {i}"} for i in range(5)])
    for seq, (row, decision) in enumerate([(0, "false_positive"), (0, "corrected"), (1, "false_positive"), (2, "escalated"), (3, "odd word")]):
        ledger.decide(seq, "desk", f"ISSUE-VR001-ROW-{row}-DATE", decision)
    rows = {r.rule_id: r[1:] for r in cq.rule_feedback(spark, ledger.write()).collect()}
    assert rows == {"VR001": (5, 3, 1, 1, 1 / 3)}


def test_column_profile_covers_unknown_and_repeated_headings(spark, ledger, tmp_path):
    ledger.add("a", [" Date ", "Cost centre", "Cost centre", "date"], []).add("empty", ["Notes"], [])
    folder = ledger.write()
    files = spark.read.parquet(f"{folder}/ledger_files.parquet")
    cells = [["2025-01-02", " x ", "1.5", None], ["02/01/2025", "x", "", "N/A"], ["soon", "X", " 2 ", "3"]]
    uploads = spark.createDataFrame([("a", i, row) for i, row in enumerate(cells)], "dataset_name string, row_index long, cells array<string>")
    out = str(tmp_path / "out")
    found = {(r.dataset_name, r.position): (r.canonical_field, r.line_count, r.missing_count, r.distinct_count, r.numeric_count, r.date_count)
             for r in spark.read.parquet(jobs.write_column_profile(files, uploads, out)).collect()}
    assert found == {("a", 0): ("date", 3, 0, 3, 0, 2), ("a", 1): (None, 3, 0, 2, 0, 0), ("a", 2): (None, 3, 1, 2, 2, 0),
                     ("a", 3): (None, 3, 2, 1, 1, 0), ("empty", 0): (None, 0, 0, 0, 0, 0)}
    missing = columns.missing_extra_values(files, uploads).collect()
    assert sorted((r.row_index, r.position, r.column_name) for r in missing) == [(0, 3, "date"), (1, 2, "Cost centre"), (1, 3, "date")]
    assert len({r.issue_id for r in missing}) == 3


def test_baseline_draws_days_and_codes_by_weight(spark, folder):
    retail = spark.range(40_000).select(
        F.col("id").alias("retail_line_id"), F.lit("5").alias("invoice_no"), F.lit(" Cup ").alias("description"), F.lit(3).alias("quantity"),
        F.lit(0.115).alias("unit_price"), F.lit(None).cast("string").alias("customer_id"), F.when(F.col("id") % 2 == 0, " united kingdom").otherwise("France").alias("country"),
    )
    schema = f"line_id long, {', '.join(f'{c} string' for c in CANONICAL_COLUMNS)}"
    bought = [LINE | {"net_amount": n} for n in ("1e30", "-5", "void", "2.345")] + [LINE | {"description": "nan"}]
    purchases = spark.createDataFrame([(i, *map(line.get, CANONICAL_COLUMNS)) for i, line in enumerate(bought)], schema)
    rows = clean_baseline(retail, purchases, 7).collect()
    assert sorted(r.record_id for r in rows) == [f"REC-{i:05d}" for i in range(1, 20_003)]
    assert sorted(r.net_amount for r in rows if r.source_type == "purchase") == [2.35, 1e30]
    sale = next(r for r in rows if r.source_type == "sale" and r.vat_code == "SR")
    assert (sale.description, sale.net_amount, sale.vat_amount, sale.gross_amount, sale.counterparty_ref) == ("Cup", 0.35, 0.07, 0.42, "UNKNOWN")
    for weights, column in ((day_weights(), "date"), (VAT_CODES, "vat_code")):
        counts = Counter(r[column] for r in rows)
        for name, weight in weights.items():
            share = weight / sum(weights.values())
            assert abs(counts[name] / len(rows) - share) < 5 * (share * (1 - share) / len(rows)) ** 0.5
    assert sorted(rows) == sorted(clean_baseline(retail.repartition(3), purchases, 7).collect())


def test_baseline_is_built_from_tables(spark, folder):
    rows = cq.clean_baseline_ledger(spark, folder)
    assert {r.source_type for r in rows.select("source_type").distinct().collect()} == {"sale", "purchase"}
    assert rows.count() == rows.select("record_id").distinct().count()
