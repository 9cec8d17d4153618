"""Ledgers that can be passed on: references, names and descriptions hidden, the same findings under review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.cells import is_missing, strip_ws

HIDDEN = ["invoice_reference", "description", "counterparty_ref", "document_reference"]


def _keyed_digest(key: str, text: Column) -> Column:
    """A digest of ``text`` that nobody can work out without the key, nor extend with it unknown."""
    inner = F.sha2(F.concat(F.lit(f"{key}:inner:"), text).cast("binary"), 256)
    return F.sha2(F.concat(F.lit(f"{key}:outer:"), inner).cast("binary"), 256)


def hidden(column: str, key: str) -> Column:
    """The cell with its text replaced; missing cells and outer white space stay.

    Equal texts of a column get equal replacements, different ones different ones.
    """
    text = strip_ws(column)
    before = F.regexp_extract(column, r"(?U)^(\s*)", 1)
    after = F.regexp_extract(column, r"(?U)(\s*)$", 1)
    replaced = F.concat(before, F.lit("X"), _keyed_digest(key, F.concat(F.lit(f"{column}:"), text)), after)
    return F.when(is_missing(column), F.col(column)).otherwise(replaced)


def shareable_copy(lines: DataFrame, key: str) -> DataFrame:
    """``lines`` with the columns in HIDDEN replaced by keyed digests, all others as they are."""
    return lines.withColumns({c: hidden(c, key) for c in HIDDEN})
