"""Map each file's own headings onto the canonical ledger columns.

A file's headings are normalised (trimmed, lower case, spaces as
underscores). Each canonical column takes the first heading equal to its own
name, else the first equal to its first alias, then its second, and so on.
The alias lists of different columns never share a name, so the columns
cannot compete for one heading and the choice is a plain join of headings
with the (fixed, 36-row) candidate table followed by a per-file minimum.

Everything here reads the file table only, never the lines, so a file whose
required columns are missing is stopped before any line is touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.cells import strip_ws
from ledgerlens.schema import CANONICAL_COLUMNS, HEADING_ALIASES, REQUIRED_COLUMNS


def candidate_table(spark: SparkSession) -> DataFrame:
    """(canonical_field, field_order, rank, candidate): rank 0 is the exact name."""
    entries = F.array(
        *[
            F.struct(
                F.lit(field).alias("canonical_field"),
                F.lit(order).alias("field_order"),
                F.lit(rank).alias("rank"),
                F.lit(name).alias("candidate"),
            )
            for order, field in enumerate(CANONICAL_COLUMNS)
            for rank, name in enumerate([field] + HEADING_ALIASES[field])
        ]
    )
    return spark.range(1).select(F.inline(entries))


def field_entries() -> F.Column:
    """The ten canonical fields as an array of (canonical_field, field_order, required)."""
    return F.array(
        *[
            F.struct(
                F.lit(f).alias("canonical_field"), F.lit(i).alias("field_order"), F.lit(f in REQUIRED_COLUMNS).alias("required")
            )
            for i, f in enumerate(CANONICAL_COLUMNS)
        ]
    )


def normalised(heading: str | F.Column) -> F.Column:
    """A heading as it is compared: trimmed, lower case, spaces as underscores."""
    return F.replace(F.lower(strip_ws(heading)), F.lit(" "), F.lit("_"))


def heading_matches(files: DataFrame) -> DataFrame:
    """Best heading per (dataset_name, canonical_field) that has one."""
    spark = files.sparkSession
    headings = files.select("dataset_name", F.posexplode("headings").alias("pos", "heading")).withColumn("norm", normalised("heading"))
    cands = F.broadcast(candidate_table(spark))
    matched = headings.join(cands, headings["norm"] == cands["candidate"])
    return matched.groupBy("dataset_name", "canonical_field").agg(
        F.min(F.struct("rank", "pos", "heading")).alias("best")
    ).select(
        "dataset_name",
        "canonical_field",
        F.col("best.pos").alias("position"),
        F.col("best.heading").alias("source_heading"),
        F.when(F.col("best.rank") == 0, "exact").otherwise("alias").alias("mapping_type"),
    )


def input_diagnostics(files: DataFrame) -> DataFrame:
    """One row per (file, canonical field): feeding heading, match kind and file status."""
    grid = files.select("dataset_name", F.inline(field_entries()))
    diag = grid.join(heading_matches(files), ["dataset_name", "canonical_field"], "left").select(
        "dataset_name",
        "canonical_field",
        "field_order",
        "source_heading",
        F.coalesce("mapping_type", F.lit("missing")).alias("mapping_type"),
        "required",
    )
    return diag.join(file_status(files), "dataset_name").select(
        "dataset_name",
        "canonical_field",
        "source_heading",
        "mapping_type",
        "required",
        "file_status",
        "field_order",
    )


def file_status(files: DataFrame) -> DataFrame:
    """Per file: which canonical columns map, what is missing, and the status.

    Columns: dataset_name, mapped (map field -> true/false for exact/alias),
    missing_required (array in required order), file_status.
    """
    per_file = heading_matches(files).groupBy("dataset_name").agg(
        F.map_from_entries(
            F.collect_list(F.struct("canonical_field", F.col("mapping_type") == "exact"))
        ).alias("mapped")
    )
    prof = files.select("dataset_name").join(per_file, "dataset_name", "left").withColumn(
        "mapped", F.coalesce("mapped", F.create_map().cast("map<string,boolean>"))
    )
    missing_req = F.filter(
        F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]),
        lambda c: ~F.map_contains_key(F.col("mapped"), c),
    )
    all_exact = F.size(F.map_filter("mapped", lambda k, v: v)) == len(CANONICAL_COLUMNS)
    return prof.select(
        "dataset_name",
        "mapped",
        missing_req.alias("missing_required"),
        F.when(F.size(missing_req) > 0, "unsupported")
        .when(all_exact, "canonical")
        .otherwise("mapped")
        .alias("file_status"),
    )


def file_profile(files: DataFrame) -> DataFrame:
    """The file table joined with its mapping: one row per data set.

    Adds ``is_mapped_<column>`` flags for the ten canonical columns,
    ``missing_required``, ``file_status`` and ``supported``.
    """
    status = file_status(files)
    flags = [
        F.coalesce(F.map_contains_key("mapped", F.lit(c)), F.lit(False)).alias(f"is_mapped_{c}")
        for c in CANONICAL_COLUMNS
    ]
    return files.join(status, "dataset_name").select(
        "dataset_name",
        "source_kind",
        "file_name",
        "period_start",
        "period_end",
        "missing_required",
        "file_status",
        (F.col("file_status") != "unsupported").alias("supported"),
        *flags,
    )


def unsupported_inputs(files: DataFrame) -> DataFrame:
    """Data sets that cannot be reviewed, and why: a required column maps to no heading."""
    return file_status(files).filter(F.col("file_status") == "unsupported").select(
        "dataset_name",
        "missing_required",
        F.lit("unsupported_input").alias("run_status"),
        F.lit("unsupported_input").alias("stop_reason"),
    )


#: Letters that a heading may differ in and still be taken for a misspelling.
TYPING_ERRORS = 2


def heading_repair_guide(files: DataFrame) -> DataFrame:
    """For each file and canonical field: which headings could feed it, and what to change.

    Headings that no field knows but that are a few letters off an accepted name
    are pointed out. All of it is worked out in each file's own row.
    """
    names = F.create_map(*[x for c in CANONICAL_COLUMNS for x in (F.lit(c), F.array(*map(F.lit, [c, *HEADING_ALIASES[c]])))])
    known = F.array(*[F.lit(n) for c in CANONICAL_COLUMNS for n in [c, *HEADING_ALIASES[c]]])
    own = files.select("dataset_name", F.transform("headings", normalised).alias("own"))
    grid = input_diagnostics(files).join(own, "dataset_name").withColumn("accepted", names[F.col("canonical_field")])

    def misspelt(heading: F.Column) -> F.Column:
        return F.exists("accepted", lambda name: (F.levenshtein(heading, name, TYPING_ERRORS) >= 0) & (F.length(name) > 2 * TYPING_ERRORS))

    close = F.filter(F.array_except("own", known), misspelt)
    field, source = F.col("canonical_field"), normalised("source_heading")
    status = F.when(F.col("source_heading").isNotNull(), "mapped").when(F.col("required"), "missing_required").otherwise("not_mapped")
    listed = F.array_join("accepted", ", ")
    hint = F.when(F.size(close) > 0, F.concat(F.lit(" Is "), F.array_join(close, " or "), F.lit(" a misspelling of it?"))).otherwise("")
    advice = (
        F.when(F.col("mapping_type") == "exact", F.concat(field, F.lit(" is read from the heading of the same name; nothing needs changing.")))
        .when(F.col("mapping_type") == "alias", F.concat(field, F.lit(" is read from the heading "), source, F.lit("; rename it only if that is the wrong column.")))
        .when(F.col("required"), F.concat(F.lit("The file can't be reviewed without "), field, F.lit(": name its column one of "), listed, F.lit("."), hint))
        .otherwise(F.concat(field, F.lit(" is optional; to have it reviewed, name its column one of "), listed, F.lit("."), hint))
    )
    return grid.select(
        "dataset_name", "canonical_field", status.alias("field_status"), F.array_intersect("accepted", "own").alias("candidate_headings"),
        F.slice("accepted", 2, 100).alias("accepted_aliases"), advice.alias("repair_guidance"),
    )
