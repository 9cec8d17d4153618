"""Exact samples and the fault-injected ledger that is built on them."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ledgerlens.operators import injection
from ledgerlens.operators.sampling import draw_rows
from ledgerlens.plans import job_queries, jobs
from ledgerlens.plans.review_run import ReviewRun
from ledgerlens.schema import CANONICAL_COLUMNS

FOUND_ALWAYS = {"gross_inconsistency", "missing_value", "invalid_numeric", "invalid_date_format", "duplicate"}


def made_up_lines(n):
    return [
        dict(date=f"2025-0{1 + i % 9}-1{i % 10}", invoice_reference=f"INV-{i:05d}", description=f"item {i}", net_amount=f"{50 + i % 40}.00",
             vat_amount=f"{(50 + i % 40) / 5:.2f}", vat_code="SR", gross_amount=f"{(50 + i % 40) * 1.2:.2f}", counterparty_ref=f"CP-{i % 8}",
             document_reference=f"DOC-{i}", category="Stock")
        for i in range(n)
    ]


def test_samples_have_their_size_and_dont_depend_on_the_order_of_rows(spark):
    rows = spark.range(3000).selectExpr("id", "if(id < 2400, 'big', if(id = 2999, 'one', 'small')) as g")

    def draw(df, seed=1):
        found = draw_rows(df, ["g"], ["id"], lambda n: F.greatest(F.lit(1), F.floor(n / 50)), seed).collect()
        return {(r.g, r.draw_number): r.id for r in found}, {(r.g, r.population_size, r.sample_size) for r in found}

    drawn, sizes = draw(rows)
    assert sizes == {("big", 2400, 48), ("small", 599, 11), ("one", 1, 1)}
    assert sorted(drawn) == sorted([("big", i) for i in range(1, 49)] + [("small", i) for i in range(1, 12)] + [("one", 1)])
    assert draw(rows.repartition(7).orderBy(F.desc("id")))[0] == drawn != draw(rows, seed=2)[0]
    assert not draw(rows.limit(0))[0]


def test_rows_are_equally_likely(spark):
    """A tenth of 200 rows, drawn 400 times: each row comes up 40 times, give or take five standard errors."""
    rows = spark.range(200).crossJoin(spark.range(400).withColumnRenamed("id", "trial"))
    drawn = draw_rows(rows, ["trial"], ["trial", "id"], lambda n: F.floor(n / 10), 5)
    counts = Counter({r.id: r["count"] for r in drawn.groupBy("id").count().collect()})
    assert sum(counts.values()) == 8000 and all(abs(counts[i] - 40) < 5 * 6 for i in range(200))


def test_test_bed_round_trip(spark, ledger, tmp_path):
    lines = made_up_lines(400)
    lines[7]["net_amount"], lines[7]["gross_amount"] = "1e30", "1.2e30"  # larger than any decimal type
    lines[7]["vat_amount"] = "2e29"
    folder = ledger.add("shop", CANONICAL_COLUMNS, lines).add("case", CANONICAL_COLUMNS, made_up_lines(3), kind="case").write()
    out = str(tmp_path / "testbed")
    counts = jobs.write_testbed(spark, folder, out)
    clean, log = spark.read.parquet(f"{out}/clean_lines.parquet"), spark.read.parquet(f"{out}/fault_log.parquet")
    n, kinds = clean.count(), Counter(r.poison_type for r in log.collect())
    assert kinds == {kind: max(1, n * share // 1000) for kind, share in injection.FAULTS.items()}
    assert counts["ledger_rows"] == n + kinds["duplicate"] and log.select("row_index").distinct().count() == sum(kinds.values())

    # Undoing what the log says gives the clean lines back.
    faulty = {r.row_index: r.asDict() for r in spark.read.parquet(f"{out}/ledger_rows.parquet").collect()}
    for r in log.collect():
        if r.poison_type == "duplicate":
            copy = faulty.pop(r.row_index)
            assert [copy[c] for c in CANONICAL_COLUMNS] == [faulty[int(r.original_value)][c] for c in CANONICAL_COLUMNS]
        else:
            assert faulty[r.row_index][r.field_changed] == r.new_value
            faulty[r.row_index][r.field_changed] = r.original_value
    assert {r.row_index: [r[c] for c in CANONICAL_COLUMNS] for r in clean.collect()} == {i: [r[c] for c in CANONICAL_COLUMNS] for i, r in faulty.items()}

    found = {r.poison_type: r.recall for r in injection.recall_by_kind(log, ReviewRun(spark, out).findings).collect()}
    assert len(found) == 8 and all(found[kind] == 1.0 for kind in FOUND_ALWAYS)


def test_every_kind_has_a_fault_in_a_small_ledger(spark, ledger):
    folder = ledger.add("tiny", CANONICAL_COLUMNS, made_up_lines(12)).write()
    assert sorted((r.poison_type, r.injected_rows) for r in job_queries.testbed_round_trip(spark, folder).collect()) == [(k, 1) for k in sorted(injection.FAULTS)]
