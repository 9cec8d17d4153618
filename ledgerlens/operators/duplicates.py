"""Duplicate screening: exact repeats of a line and reused invoice references.

Both rules count group sizes with a ``groupBy`` (partially aggregated on the
map side, so a group holding a third of all lines still shuffles one row per
task) and join the sizes back to the lines of groups with two or more
members. The join back is a plain equi-join, so adaptive execution can split
the partitions of very large groups instead of sorting them in one task, as
a window over the group would.

Both first count 64-bit hashes, so that lines with a hash of their own, which
are most, are not shuffled again. Whole-line equality of the others compares a
SHA-256 fingerprint of the ten canonical cells (empty cells as null, other text
exact) instead of the cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.cells import missing_as_null, strip_ws
from ledgerlens.operators.joins import join_small, maybe_repeated
from ledgerlens.operators.rules import FINDING_COLUMNS
from ledgerlens.schema import CANONICAL_COLUMNS, RULE_STAGE
from ledgerlens.session import kept


def line_fingerprint() -> F.Column:
    """The first 128 bits of the SHA-256 of an unambiguous encoding of the ten canonical cells."""
    cells = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in map(missing_as_null, CANONICAL_COLUMNS)]
    return F.unhex(F.substring(F.sha2(F.concat(*cells), 256), 1, 32))


def _as_findings(df: DataFrame, rule: str, issue_type: str, fields: list[str]) -> DataFrame:
    """Fill the common finding columns around rule-specific ones already in ``df``."""
    present = set(df.columns)
    arr = F.array(*[F.lit(f) for f in fields]) if fields else F.array().cast("array<string>")
    defaults = {
        "rule_id": F.lit(rule),
        "issue_type": F.lit(issue_type),
        "fields": arr,
        "stage": F.lit(RULE_STAGE[rule]),
        "sub": F.lit(0),
    }
    types = dict(
        cell="string", status="string", risk_level="string", text_value="string", amount="double", rate="double",
        band="string", group_size="bigint", lower_bound="double", upper_bound="double",
        anomaly_score="double", detection_scope="string", context_label="string",
    )
    cols = []
    for c in FINDING_COLUMNS:
        if c in present:
            cols.append(F.col(c))
        elif c in defaults:
            cols.append(defaults[c].alias(c))
        else:
            cols.append(F.lit(None).cast(types[c]).alias(c))
    return df.select(*cols)


def exact_duplicate_findings(parsed: DataFrame) -> DataFrame:
    """VR008: every line equal to at least one other line of its data set."""
    # A short hash finds the few lines that may have an equal; only those are fingerprinted and compared.
    cells = [F.when(~F.col(f"m_{c}"), F.col(c)) for c in CANONICAL_COLUMNS]
    some = maybe_repeated(parsed, F.xxhash64("dataset_name", *cells))
    keyed = kept(some.select("dataset_name", "row_index", line_fingerprint().alias("fp")), "fingerprints")
    groups = (
        keyed.groupBy("dataset_name", "fp")
        .agg(F.count(F.lit(1)).alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    hits = keyed.join(groups.hint("shuffle_hash"), ["dataset_name", "fp"]).select("dataset_name", "row_index", "group_size")
    return _as_findings(hits, "VR008", "exact_duplicate_row", [])


def duplicate_reference_findings(parsed: DataFrame, wide_profile: DataFrame) -> DataFrame:
    """VR009: lines whose trimmed invoice reference occurs on two or more lines of the data set.

    Only data sets that use the invoice reference column take part.
    """
    enabled = wide_profile.filter("enabled_invoice_reference").select("dataset_name")
    refs = (
        join_small(parsed, enabled, "dataset_name", "left_semi")
        .select(
            "dataset_name",
            "row_index",
            F.col("invoice_reference").alias("cell"),
            strip_ws("invoice_reference").alias("text_value"),
        )
        .filter(F.col("text_value").isNotNull() & (F.col("text_value") != ""))
    )
    refs = maybe_repeated(refs, F.xxhash64("dataset_name", "text_value"))
    counts = (
        refs.groupBy("dataset_name", "text_value")
        .agg(F.count(F.lit(1)).alias("group_size"))
        .filter(F.col("group_size") >= 2)
    )
    hits = refs.join(counts.hint("shuffle_hash"), ["dataset_name", "text_value"])
    return _as_findings(hits, "VR009", "duplicate_invoice_reference", ["invoice_reference"])
