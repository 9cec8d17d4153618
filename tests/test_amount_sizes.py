"""Amounts of every size are judged, and single findings are looked up. All ledger lines are made up for the tests."""

from __future__ import annotations

import pytest
from ledgerlens.plans.review_run import ReviewRun

HEADINGS = ["date", "description", "net_amount", "vat_amount", "gross_amount"]
AMOUNT_RULES = ["VR011", "VR016", "VR018", "VR020", "VR021"]

#: Net, VAT and gross of a line, and the amount rules that it breaks.
AMOUNTS = [
    ("-1e27", "-1e26", "-1.1e27", ["VR016", "VR021"]),
    ("-1e-13", "0", "0", ["VR016"]),
    ("1e-13", "0", "0", []),
    ("1e27", "2e26", "1.2e27", []),
    ("1e27", "2e26", "5", ["VR011"]),
    ("0e5", "-0", "0.00", ["VR018"]),
    ("12345678901234567890.00", "2469135780246913578.00", "14814814681481481468.00", []),
    ("12345678901234567890.00", "2469135780246913578.00", "14814814681481481468.02", ["VR011"]),
    ("1e-13", "-1e27", "3", ["VR011", "VR020"]),
    ("\t-8.00 ", "-1.60", "-9.60", ["VR016"]),
]


def test_amounts_of_every_size(spark, ledger):
    lines = [
        dict(date="2025-06-02", description=f"line {i}", net_amount=net, vat_amount=vat, gross_amount=gross)
        for i, (net, vat, gross, _) in enumerate(AMOUNTS)
    ]
    run = ReviewRun(spark, ledger.add("sizes", HEADINGS, lines).write(), persist=False)
    found = run.findings.where(run.findings.rule_id.isin(AMOUNT_RULES)).select("row_index", "rule_id").collect()
    assert sorted(map(tuple, found)) == [(i, rule) for i, (*_, rules) in enumerate(AMOUNTS) for rule in rules]
