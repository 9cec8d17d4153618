"""What the columns of uploaded files hold, those included that feed no canonical field.

Uploads are rows of (dataset_name, row_index, cells): the line's texts in the
order of the file's headings. Any number of files with any columns is one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.cells import is_missing, is_numeric, parse_date, strip_ws
from ledgerlens.operators.findings import issue_id, record_id
from ledgerlens.operators.joins import join_small
from ledgerlens.operators.mapping import heading_matches

COLUMN = ["dataset_name", "position"]


def heading_fields(files: DataFrame) -> DataFrame:
    """Each heading of each file by position (from 0), with the canonical field that it feeds, if any."""
    headings = files.select("dataset_name", F.posexplode("headings").alias("position", "heading"))
    return headings.join(heading_matches(files).select(*COLUMN, "canonical_field"), COLUMN, "left")


def column_profile(files: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per heading: its lines, missing cells, different texts, and cells that read as numbers or dates.

    Equal texts of a column are counted together first, so each is read once.
    """
    cells = uploads.select("dataset_name", F.posexplode("cells").alias("position", "cell"))
    texts = cells.groupBy(*COLUMN, F.when(~is_missing("cell"), strip_ws("cell")).alias("text")).agg(F.count(F.lit(1)).alias("n"))

    def total(condition: F.Column) -> F.Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    counts = {
        "line_count": F.sum("n"),
        "missing_count": total(F.col("text").isNull()),
        "distinct_count": F.count("text"),
        "numeric_count": total(is_numeric("text")),
        "date_count": total(parse_date("text").isNotNull()),
    }
    found = texts.groupBy(*COLUMN).agg(*[count.alias(name) for name, count in counts.items()])
    return heading_fields(files).join(found, COLUMN, "left").fillna(0, list(counts))


def missing_extra_values(files: DataFrame, uploads: DataFrame) -> DataFrame:
    """A finding for every missing cell under a heading that feeds no canonical field."""
    extra = heading_fields(files).where("canonical_field IS NULL").select(*COLUMN, "heading")
    cells = uploads.select("dataset_name", "row_index", F.posexplode("cells").alias("position", "cell"))
    missing = join_small(cells.where(is_missing("cell")).drop("cell"), extra, COLUMN)
    heading = F.coalesce(strip_ws("heading"), F.lit(""))
    return missing.select(
        "dataset_name", issue_id(F.lit("VR017"), F.col("row_index"), F.array(heading, F.col("position").cast("string"))).alias("issue_id"),
        F.lit("VR017").alias("rule_id"), F.lit("missing_required_review_field").alias("issue_type"),
        record_id(F.col("row_index")).alias("record_id"), "row_index", "position", heading.alias("column_name"),
    )
