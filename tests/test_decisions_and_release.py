"""What reviewers' saves change: log, summaries, counts, guidance and which lines can be used, on made-up ledgers."""

from __future__ import annotations

from collections import Counter
from ledgerlens.plans import job_queries as jq
from ledgerlens.schema import CANONICAL_COLUMNS

LINE = dict(date="2025-03-04", description="Paper", net_amount="10.00", vat_amount="2.00", vat_code="SR", gross_amount="12.00",
            counterparty_ref="C1", document_reference="D1", category="Office")


def desk(ledger):
    lines = [LINE | {"invoice_reference": f"A{i}", "description": f"Paper {i}"} for i in range(6)]
    lines[1]["date"], lines[2]["date"], lines[3]["date"] = "", "", ""
    lines[3]["net_amount"], lines[4]["vat_amount"] = "{value}", "void"
    return ledger.add("desk", CANONICAL_COLUMNS, lines)


def test_rejected_saves_change_nothing(spark, ledger):
    """The finding's last save lacks a note; the one before it counts."""
    desk(ledger).decide(1, "desk", "ISSUE-VR001-ROW-1-DATE", "corrected", "from the invoice", "invoice")
    ledger.decide(2, "desk", "ISSUE-VR001-ROW-1-DATE", "escalated", " ", "invoice").decide(3, "desk", "ISSUE-GONE", "corrected", "x", "x")
    row = jq.decision_save_run(spark, ledger.write()).first()
    assert (row.saves, row.rejected_saves, row.history_entries) == (3, 2, 1)
    assert (row.total_issues, row.unresolved_issues, row.completion_rate) == (5, 4, 20.0) and not row.is_review_complete


def test_lines_are_released_by_the_state_of_their_findings(spark, ledger):
    desk(ledger).decide(1, "desk", "ISSUE-VR001-ROW-1-DATE", "false_positive").decide(2, "desk", "ISSUE-VR001-ROW-2-DATE", "excluded_from_review_set")
    folder = ledger.decide(3, "desk", "ISSUE-VR001-ROW-3-DATE", "corrected").write()
    found = {r.row_index: (r.finding_count, r.open_findings, r.release_status) for r in jq.reviewed_ledger_release(spark, folder).collect()}
    assert found == {0: (0, 0, "normal"), 1: (1, 0, "cleared"), 2: (1, 0, "excluded"), 3: (2, 1, "held"), 4: (1, 1, "held"), 5: (0, 0, "normal")}
    sample = jq.missed_fault_sample(spark, folder).collect()
    assert [(r.population_size, r.sample_size, r.weight, r.draw_number) for r in sample] == [(2, 1, 2.0, 1)] and sample[0].row_index in (0, 5)

    counts = {(r.dimension, r.value): r.finding_count for r in jq.issue_breakdown(spark, folder).collect()}
    assert counts["category", "Required field presence"] == 3 and counts["category", "Numeric validity"] == 2
    totals = Counter()
    for (dimension, _), n in counts.items():
        totals[dimension] += n
    assert totals["review_state"] == totals["category"] == 5
    first = jq.dashboard_priorities(spark, folder).orderBy("rank").collect()
    assert [r.rank for r in first] == [1, 2, 3, 4, 5] and [r.decision for r in first[:2]] == ["pending", "pending"]

    guidance = {r.issue_id: r for r in jq.finding_guidance(spark, folder).collect()}
    told = guidance["ISSUE-VR005-ROW-3-NET_AMOUNT"]
    assert "row 3" in told.finding_summary and "{value}" in told.trigger_reason and told.fields_to_check == "net_amount"
    assert all(text.strip() for r in guidance.values() for text in r[2:8])
