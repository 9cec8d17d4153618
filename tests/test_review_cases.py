"""Small hand-built ledgers with known findings, including odd cells."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.functions.cells import is_missing, is_numeric, parse_date, strip_ws
from ledgerlens.plans import job_queries
from ledgerlens.plans import review_queries as rq
from ledgerlens.plans.review_run import ReviewRun
from ledgerlens.schema import CANONICAL_COLUMNS

def book_sale(i, **changes):
    """A made-up sale of a bookshop that the review has nothing to say about."""
    net = 40 + i
    return dict(date=f"{i % 28 + 1} Jun 2025", invoice_reference=f"B-{i}", description=f"Atlas {i}", net_amount=f"{net}", vat_amount=f"{net / 5:.2f}",
                vat_code="SR", gross_amount=f"{net * 1.2:.2f}", counterparty_ref="READERS", document_reference=f"till {i}", category="Maps") | changes


# What is odd about a sale, and the rules that must say so.
ODD_SALES = [
    ({}, ""),
    (dict(date="30/02/2025"), "VR002"),
    (dict(date=None), "VR001"),
    (dict(net_amount="forty"), "VR005"),
    (dict(vat_amount="20 %"), "VR007"),
    (dict(vat_amount="n/a"), "VR006"),
    (dict(net_amount="-45", vat_amount="-9", gross_amount="-54"), "VR016"),
    (dict(net_amount="0", vat_amount="0.00", gross_amount="0"), "VR018"),
    (dict(net_amount="50", vat_amount="10", gross_amount="60.02"), "VR011"),
    (dict(net_amount="50", vat_amount="10", gross_amount="60.01"), ""),
    (dict(net_amount="50", vat_amount="10", gross_amount="-60"), "VR011 VR020"),
    (dict(net_amount="50", vat_amount="6", gross_amount="56"), "VR021"),
    (dict(category=" ", document_reference="", counterparty_ref=None, description="\t", vat_code="NULL"), "VR012 VR013 VR014 VR017 VR019"),
    (dict(invoice_reference=" B-0 "), "VR009"),
]


def test_each_odd_sale_draws_its_own_findings_only(spark, ledger):
    lines = [book_sale(i, **changes) for i, (changes, _) in enumerate(ODD_SALES)]
    folder = ledger.add("books", CANONICAL_COLUMNS, [*lines, book_sale(90), book_sale(90)]).write()
    expected = {i: set(rules.split()) for i, (_, rules) in enumerate(ODD_SALES)} | {len(lines): {"VR008", "VR009"}, len(lines) + 1: {"VR008", "VR009"}}
    expected[0] = {"VR009"}  # a later sale repeats its reference
    got = {i: set() for i in expected}
    for r in ReviewRun(spark, folder, persist=False).findings.where("rule_id != 'VR015'").collect():
        got[r.row_index].add(r.rule_id)
    assert got == expected


def test_outliers_lie_outside_their_own_or_the_ledgers_fences(spark, ledger):
    """Against numpy, for counterparties of one to twelve lines, some with an extreme amount."""
    rng = np.random.default_rng(21)
    lines = [book_sale(0, counterparty_ref=f"P{p}", net_amount=f"{rng.normal(100 * p, 9):.2f}") for p in range(1, 13) for _ in range(p)]
    for i in (0, 20, 50):
        lines[i]["net_amount"] = f"{4000 + i}"
    folder = ledger.add("parties", CANONICAL_COLUMNS, lines).write()

    def fences(nets):
        low, high = np.percentile(nets, [25, 75])
        return low - 1.5 * (high - low), high + 1.5 * (high - low)

    nets = [float(line["net_amount"]) for line in lines]
    expected = {}
    for i, line in enumerate(lines):
        own = [n for n, other in zip(nets, lines, strict=True) if other["counterparty_ref"] == line["counterparty_ref"]]
        scope = "contextual" if len(own) >= 4 else "global"
        low, high = fences(own if len(own) >= 4 else nets)
        if not low <= nets[i] <= high:
            expected[i] = scope
    assert {r.row_index: r.detection_scope for r in rq.iqr_contextual(spark, folder).collect()} == expected
    assert {expected[i] for i in (0, 20, 50)} == {"contextual", "global"}


def test_headings_decide_what_can_be_reviewed(spark, ledger):
    ledger.add("till", [" Narrative", "INVOICE DATE", "net", "Amount", "vat", "colour"], [book_sale(1)])
    ledger.add("notes", ["descriptoin", "amount"], [book_sale(1)])
    folder = ledger.write()
    guide = {(r.dataset_name, r.canonical_field): r for r in job_queries.heading_repair_guide(spark, folder).collect()}
    assert guide["till", "net_amount"].candidate_headings == ["net", "amount"]
    assert guide["till", "date"].field_status == "mapped" and "invoice_date" in guide["till", "date"].repair_guidance
    assert guide["till", "category"].field_status == "not_mapped" and guide["till", "category"].accepted_aliases == ["type"]
    stopped = guide["notes", "description"]
    assert stopped.field_status == "missing_required" and all(x in stopped.repair_guidance for x in ("details", "narrative", "descriptoin"))
    assert len(guide) == 20 and all(r.canonical_field in r.repair_guidance for r in guide.values())
    assert {r.dataset_name: r.missing_required for r in rq.unsupported_input_gate(spark, folder).collect()} == {"notes": ["date", "description", "vat_amount"]}
    assert {r.dataset_name for r in ReviewRun(spark, folder, persist=False).findings.collect()} <= {"till"}


def test_vat_rate_bands_and_codes(spark, ledger):
    heads = ["date", "description", "net_amount", "vat_amount", "vat_code"]
    lines = [
        dict(date="2026-01-05", description="a", net_amount="100", vat_amount="20", vat_code="SR"),
        dict(date="2026-01-05", description="b", net_amount="100", vat_amount="5", vat_code=" rr "),
        dict(date="2026-01-05", description="c", net_amount="100", vat_amount="5", vat_code="SR"),
        dict(date="2026-01-05", description="d", net_amount="-100", vat_amount="0", vat_code=None),
        dict(date="2026-01-05", description="e", net_amount="100", vat_amount="12", vat_code="SR"),
        dict(date="2026-01-05", description="f", net_amount="0.50", vat_amount="0.40", vat_code="SR"),
        dict(date="2026-01-05", description="g", net_amount="100", vat_amount="0", vat_code="exempt"),
    ]
    folder = ledger.add("vat", heads, lines).write()
    rows = {r.row_index: (r.issue_type, r.matched_rate, r.risk_level) for r in rq.vat_rate_check(spark, folder).collect()}
    assert rows == {
        2: ("vat_rate_review_prompt", "5%", "Medium"),
        3: ("vat_rate_review_prompt", "0%", "Medium"),
        4: ("math_inconsistent", None, "High"),
    }


def test_cell_functions_on_odd_text(spark):
    # Made-up cells covering padding, Unicode spaces, reader tokens and junk.
    cells = [" 12 ", " 12.50\t", "N/A", "  ", "", None, "1,234.50", "£12.00", "+5", ".5", "5.", "1e3",
             "inf", "-", "12 50", "0x1F", "nan", " NULL"]
    df = spark.createDataFrame([(c,) for c in cells], "c string").select(
        "c", is_missing("c").alias("m"), is_numeric("c").alias("n"), strip_ws("c").alias("t")
    )
    got = {r.c: (r.m, r.n) for r in df.collect()}
    assert got[" 12 "] == (False, True)
    assert got[" 12.50\t"] == (False, True)
    assert got["N/A"] == (True, False) and got["nan"] == (True, False)
    assert got["  "] == (True, False) and got[""] == (True, False) and got[None] == (True, False)
    assert got[" NULL"] == (False, False)
    for c in ["1,234.50", "£12.00", "inf", "-", "12 50", "0x1F"]:
        assert got[c] == (False, False), c
    for c in ["+5", ".5", "5.", "1e3"]:
        assert got[c] == (False, True), c


def test_date_shapes(spark):
    # Made-up date cells: accepted shapes, impossible days and junk.
    cases = {
        "2025-02-28": "2025-02-28", "2025-02-30": None, "2025-14-03": None, "31/02/2025": None,
        "5/1/2025": "2025-01-05", "3 SEP 2025": "2025-09-03", "3 september 2025": "2025-09-03",
        "Sept 2025": None, "Feb 2025": "2025-02-01", "03-2025": "2025-03-01", "Q3-2025": None,
        "2025-01-04 00:00:00": "2025-01-04", "2025-1-5 3:04": "2025-01-05", "2025/13/45": None,
        "next tuesday": None, " 2025-03-01 ": "2025-03-01",
    }
    df = spark.createDataFrame([(k,) for k in cases], "d string").select("d", parse_date("d").alias("v"))
    got = {r.d: (r.v.isoformat() if r.v else None) for r in df.collect()}
    assert got == cases


def test_near_duplicates_match_brute_force(spark, ledger):
    import itertools
    from decimal import Decimal

    rng = np.random.default_rng(7)
    lines = []
    for i in range(120):
        lines.append(dict(date="2026-01-0" + str(1 + i % 3), description=["a", "b"][i % 2], vat_amount="1",
                          counterparty_ref=["P", "Q", " P "][i % 3], net_amount=f"{10 + rng.integers(0, 4) / 100:.2f}"))
    lines += [dict(lines[0]) for _ in range(5)]
    heads = ["date", "description", "net_amount", "vat_amount", "counterparty_ref"]
    folder = ledger.add("nd", heads, lines).write()
    got = sorted((r.row_index_a, r.row_index_b) for r in rq.near_duplicates_query(spark, folder).collect())
    want = []
    for (i, a), (j, b) in itertools.combinations(enumerate(lines), 2):
        same = (a["date"].strip(), a["counterparty_ref"].strip(), a["description"].strip()) == (
            b["date"].strip(), b["counterparty_ref"].strip(), b["description"].strip())
        d = abs(Decimal(a["net_amount"]) - Decimal(b["net_amount"]))
        if same and Decimal(0) < d <= Decimal("0.01"):
            want.append((i, j))
    assert got == sorted(want)
    groups = {r.row_index: r.group_id for r in rq.near_duplicate_groups(spark, folder).collect()}
    for i, j in want:
        assert groups[i] == groups[j]
    for k in range(120, 125):
        assert groups[k] == groups[0]


def test_quartiles_by_counting_equal_those_of_sorted_values(spark):
    from ledgerlens.operators.quantiles import exact_quantiles

    rng = np.random.default_rng(11)
    groups = {f"g{i}": [float(x) / 4 for x in rng.integers(-500, 500, 100)] for i in range(7)}
    groups |= {"one": [5.0], "pair": [1.0, 3.0], "same": [-2.5] * 900 + [7.0], "wide": [-1e300, -0.01, 0.0, 0.01, 1e26, 1e300]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double").repartition(5)
    found = {r.g: r for r in exact_quantiles(df, ["g"], "v", {"q1": 0.25, "q2": 0.5, "q3": 0.75}).collect()}
    assert found.keys() == groups.keys()
    for g, values in groups.items():
        assert found[g].n == len(values)
        assert np.allclose([found[g].q1, found[g].q2, found[g].q3], np.percentile(values, [25, 50, 75]), rtol=1e-12)


def test_approximate_quartiles_hold_their_rank_guarantee(spark, data_root):
    import os

    base = os.path.join(data_root, "sf0.01")
    run = ReviewRun(spark, base, persist=False)
    nets = sorted(r.net_value for r in run.nets.collect())
    n = len(nets)
    row = rq.iqr_global_approx(spark, base).collect()[0]
    assert row.valid_count == n
    for q, p in ((row.q1, 0.25), (row.q3, 0.75)):
        exact_rank = p * (n - 1)
        ranks = [i for i, v in enumerate(nets) if v == q]
        assert ranks, "an approximate quartile must be one of the values"
        assert min(abs(r - exact_rank) for r in ranks) <= 0.001 * n
    by_group = {}
    for r in run.nets.filter(F.col("cp_key").isNotNull()).collect():
        by_group.setdefault((r.dataset_name, r.cp_key), []).append(r.net_value)
    for g in rq.iqr_contextual_approx(spark, base).collect():
        vals = sorted(by_group[(g.dataset_name, g.counterparty_ref)])
        assert g.line_count == len(vals) >= 4
        for q, p in ((g.q1, 0.25), (g.q3, 0.75)):
            exact_rank = p * (len(vals) - 1)
            ranks = [i for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1.0, 0.001 * len(vals))


def test_review_over_frames_at_hand(spark, data_root):
    import datetime as dt
    import os

    from tests.conftest import FILE_SCHEMA, ROW_SCHEMA

    # Made-up ledger lines given as DataFrames rather than a folder of tables.
    rows = spark.createDataFrame(
        [
            (1, "mem", 0, "2025-01-01", None, "a", "10", "2", None, None, None, None, None, dt.datetime(2025, 1, 1)),
            (2, "mem", 1, "31/02/2025", None, "b", "-4", "x", None, None, None, None, None, dt.datetime(2025, 1, 1)),
        ],
        ROW_SCHEMA,
    )
    files = spark.createDataFrame(
        [(1, "mem", "sales", "mem.csv", "utf-8", ["date", "description", "net_amount", "vat_amount"], None, None,
          dt.datetime(2025, 1, 1))],
        FILE_SCHEMA,
    )
    catalogue = spark.read.parquet(os.path.join(data_root, "sf0.001", "rule_catalogue.parquet"))
    run = ReviewRun.from_frames(spark, ledger_rows=rows, ledger_files=files, rule_catalogue=catalogue)
    got = sorted((r.rule_id, r.row_index) for r in run.findings.collect())
    assert got == [("VR002", 1), ("VR007", 1), ("VR016", 1)]


def test_forgotten_run_is_rebuilt(spark, data_root):
    import os

    from ledgerlens.plans.review_run import forget_run, review_run

    base = os.path.join(data_root, "sf0.001")
    first = review_run(spark, base)
    assert review_run(spark, base) is first
    forget_run(spark, base)
    assert review_run(spark, base) is not first
