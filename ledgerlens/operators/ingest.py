"""Delivered lines placed under the canonical columns, one row per line.

A line delivered several times arrives as identical copies sharing a
``line_id``; the copies are collapsed first. Counting the ids shows which
lines came more than once, and only those are shuffled to be compared. A canonical column that the file's headings do not map is the
empty string on every line of that file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.joins import is_small, join_small
from ledgerlens.schema import CANONICAL_COLUMNS
from ledgerlens.session import kept

LINE_COLUMNS = ["line_id", "dataset_name", "row_index", *CANONICAL_COLUMNS, "received_at"]
#: Ids of repeated lines to broadcast at most (some 50 MB); with more, all lines are compared.
REPEATED_ID_LIMIT = 1_000_000


def distinct_lines(rows: DataFrame) -> DataFrame:
    """One row per delivered line: rows equal in every column, their line_id included, are copies."""
    counts = rows.where(F.col("line_id").isNotNull()).groupBy("line_id").agg(F.count(F.lit(1)).alias("n"))
    repeated = kept(counts.where("n > 1").select("line_id", F.lit(True).alias("repeated")), "repeated")
    if not is_small(repeated, REPEATED_ID_LIMIT):
        return rows.distinct()
    marked = rows.join(F.broadcast(repeated), "line_id", "left")
    once = F.col("line_id").isNotNull() & F.col("repeated").isNull()
    return marked.where(once).select(*rows.columns).unionByName(marked.where(~once).select(*rows.columns).distinct())


def place_canonical(lines: DataFrame, profile: DataFrame) -> DataFrame:
    """Blank out unmapped columns and attach the file's status.

    ``profile`` is the per-file table of ``mapping.file_profile``. The join is
    on the data set name; the profile has one row per file and is broadcast
    only when its row count is within the broadcast bound, otherwise the
    shuffle join runs with adaptive skew handling for the largest files.
    """
    prof = profile.select(
        "dataset_name",
        "supported",
        *[f"is_mapped_{c}" for c in CANONICAL_COLUMNS],
    )
    joined = join_small(lines, prof, "dataset_name", "left")
    placed = [
        F.when(F.coalesce(F.col(f"is_mapped_{c}"), F.lit(False)), F.col(c)).otherwise(F.lit("")).alias(c)
        for c in CANONICAL_COLUMNS
    ]
    return joined.select(
        "line_id",
        "dataset_name",
        "row_index",
        *placed,
        "received_at",
        F.coalesce("supported", F.lit(False)).alias("supported"),
    )


def canonical_lines(rows: DataFrame, profile: DataFrame) -> DataFrame:
    """Distinct delivered lines of every data set in the canonical layout."""
    return place_canonical(distinct_lines(rows), profile)
