"""Clauses of single reports, on small made-up ledgers whose results are worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import review
from ledgerlens.plans import evaluation_queries as eq
from ledgerlens.plans import review_queries as rq
from ledgerlens.schema import CANONICAL_COLUMNS

LINE = dict(date="2025-03-04", invoice_reference="A1", description="Paper", net_amount="10.00", vat_amount="2.00", vat_code="SR",
            gross_amount="12.00", counterparty_ref="C1", document_reference="D1", category="Office")


def test_empty_cells_of_every_kind_are_equal(spark, ledger):
    lines = [LINE | {"category": c} for c in (None, "", "N/A", "nan", " ", "Office")]
    folder = ledger.add("shop", CANONICAL_COLUMNS, lines).write()
    found = {r.row_index: r.group_size for r in rq.exact_duplicates(spark, folder).collect()}
    assert found == {0: 4, 1: 4, 2: 4, 3: 4}


@pytest.mark.parametrize(("written", "word"), [(None, "pending"), ("", "pending"), ("  ", ""), (" Corrected ", "corrected"), ("Later?", "later?")])
def test_decision_words(spark, written, word):
    frame = spark.createDataFrame([(written,)], "decision string")
    assert frame.select(review.decision_word(F.col("decision"))).first()[0] == word


def test_tasks_name_the_full_row_for_repeated_lines(spark, ledger):
    folder = ledger.add("trial", CANONICAL_COLUMNS, [LINE, LINE], kind="case").write()
    errors = {r.short_error for r in eq.usefulness_task_pack(spark, folder).collect()}
    assert {"row 0 | exact_duplicate_row | full row", "row 1 | duplicate_invoice_reference | invoice_reference"} <= errors
