"""Fault injection: corrupt a clean ledger in controlled proportions and log every change.

Clean lines are those that the review has nothing to say about and that hold
every value a fault may spoil. Of n such lines, each kind of fault takes an exact
share, at least one line, in random order by a seeded hash: no line gets two
faults, and every rerun makes the same ones. Copies are added as new lines at
the end of their data set.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.cells import strip_ws
from ledgerlens.operators.joins import without
from ledgerlens.operators.ordering import ordinal_positions
from ledgerlens.operators.sampling import draw_rows
from ledgerlens.schema import CANONICAL_COLUMNS
from ledgerlens.session import kept

#: Lines in a thousand that get each kind of fault.
FAULTS = {
    "vat_math_inconsistency": 40,
    "gross_inconsistency": 30,
    "missing_value": 40,
    "invalid_numeric": 25,
    "invalid_date_format": 25,
    "semantic_risk": 5,
    "group_outlier_amount": 5,
    "duplicate": 10,
}
#: An outlier is so many times its counterparty's middle amount.
OUTLIER_FACTOR = 15

# Replacement texts for the malformed-value faults (made-up junk values).
JUNK_NUMBERS = ["twelve", "0x1F", "12 50", "#VALUE!", "GBP?", "1.2.3"]
JUNK_DATES = ["31/02/2025", "Q3-2025", "2025/13/45", "TBC", "next tuesday", "00/00/2025"]
# Made-up wording that a reviewer should notice in a description.
SENSITIVE_WORDING = ["personal gift", "cash withdrawal for director", "family holiday"]
BLANKED_FIELDS = ["description", "counterparty_ref", "date"]
SPOILT_AMOUNTS = ["net_amount", "vat_amount"]
#: What a line must hold to be a clean one.
NEEDED = ["date", "description", "net_amount", "vat_amount", "gross_amount", "counterparty_ref"]
LINE = ["dataset_name", "row_index"]


def clean_lines(parsed: DataFrame, findings: DataFrame) -> DataFrame:
    """Parsed lines without findings that hold all values in NEEDED, cells as written."""
    whole = reduce(lambda a, b: a & b, [~F.col(f"m_{c}") for c in NEEDED])
    return without(parsed.where(whole).select(*LINE, *CANONICAL_COLUMNS), findings, LINE)


def _number(salt: int, n: int) -> Column:
    """A repeatable number from 0 to n - 1 for a line."""
    return F.pmod(F.xxhash64(F.lit(salt), *LINE), F.lit(n)).cast("int")


def _pick(options: list[str], salt: int) -> Column:
    return F.get(F.array(*map(F.lit, options)), _number(salt, len(options)))


def _money(amount: Column) -> Column:
    """An amount as text with two decimals, whatever its size."""
    return F.coalesce(amount.try_cast("decimal(38,2)").cast("string"), F.format_string("%.2f", amount.cast("double")))


def _wrong_total(salt: int) -> Column:
    """Net and VAT together plus 0.50 to 20.00, by exact decimals where they hold the amounts."""
    extra = (_number(salt, 1951) + 50).cast("decimal(10,0)") * F.lit("0.01").cast("decimal(3,2)")
    net, vat = (strip_ws(c) for c in SPOILT_AMOUNTS)
    exact = F.try_add(F.try_add(net.try_cast("decimal(38,6)"), vat.try_cast("decimal(38,6)")), extra.cast("decimal(38,6)"))
    return F.coalesce(_money(exact), F.format_string("%.2f", (net.cast("double") + vat.cast("double")) * 2))


def inject(lines: DataFrame, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """(lines with faults, fault log) from ``clean_lines``; with fewer than eight lines, the last kinds find none left."""
    sizes = [lambda n, part=part: F.greatest(F.lit(1), F.floor(n * part / 1000)) for part in FAULTS.values()]
    drawn = draw_rows(lines, [], LINE, lambda n: sum(size(n) for size in sizes), seed)
    kind, upto = F.when(F.lit(False), ""), F.lit(0)
    for name, size in zip(FAULTS, sizes, strict=True):
        upto = upto + size(F.col("population_size"))
        kind = kind.when(F.col("draw_number") <= upto, name)
    net = strip_ws("net_amount").cast("double")
    usual = lines.groupBy("dataset_name", "counterparty_ref").agg(F.approx_percentile(F.abs(net), 0.5).alias("usual"))
    drawn = drawn.withColumn("fault", kind).join(usual, ["dataset_name", "counterparty_ref"])

    changes = {
        "vat_math_inconsistency": (F.lit("vat_amount"), _money(net * 0.12)),
        "gross_inconsistency": (F.lit("gross_amount"), _wrong_total(seed + 1)),
        "missing_value": (_pick(BLANKED_FIELDS, seed + 2), F.lit("")),
        "invalid_numeric": (_pick(SPOILT_AMOUNTS, seed + 3), _pick(JUNK_NUMBERS, seed + 4)),
        "invalid_date_format": (F.lit("date"), _pick(JUNK_DATES, seed + 5)),
        "semantic_risk": (F.lit("description"), F.concat("description", F.lit(" - "), _pick(SENSITIVE_WORDING, seed + 6))),
        "group_outlier_amount": (F.lit("net_amount"), _money((F.col("usual") + 1) * OUTLIER_FACTOR)),
    }
    field, new = (F.coalesce(*[F.when(F.col("fault") == k, v[i]) for k, v in changes.items()]) for i in (0, 1))
    drawn = kept(drawn.withColumns({"field_changed": field, "new_value": new}), "drawn")
    original = F.coalesce(*[F.when(F.col("field_changed") == c, F.col(c)) for c in CANONICAL_COLUMNS])
    cells = [F.when(F.col("field_changed") == c, F.col("new_value")).otherwise(F.col(c)).alias(c) for c in CANONICAL_COLUMNS]
    details = ["fault", "field_changed", "original_value", "new_value"]
    changed = drawn.where("fault != 'duplicate'").withColumn("original_value", original).select(*LINE, *cells, *details)

    ends = lines.groupBy("dataset_name").agg(F.max("row_index").alias("end"))
    copies = ordinal_positions(drawn.where("fault = 'duplicate'"), ["dataset_name"], [F.col("row_index")], "copy").join(ends, "dataset_name")
    added = copies.select(
        "dataset_name", (F.col("end") + F.col("copy")).alias("row_index"), *CANONICAL_COLUMNS, "fault", F.lit("row").alias("field_changed"),
        F.col("row_index").cast("string").alias("original_value"), F.lit("copy of an earlier row").alias("new_value"),
    )
    faulty = changed.unionByName(added)
    untouched = without(lines, changed, LINE)
    log = faulty.select(
        "dataset_name", F.format_string("REC-%05d", F.col("row_index") + 1).alias("record_id"), "row_index",
        F.col("fault").alias("poison_type"), "field_changed", "original_value", "new_value",
    )
    return untouched.unionByName(faulty.select(*untouched.columns)), log


def as_review_tables(lines: DataFrame, profile: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines as (ledger_rows, ledger_files) of data sets that hold all canonical columns, ready for a review."""
    rows = lines.select(F.xxhash64(*LINE).alias("line_id"), *lines.columns, F.lit("2025-01-01 00:00:00").cast("timestamp_ntz").alias("received_at"))
    files = profile.join(lines.select("dataset_name").distinct(), "dataset_name", "left_semi").select(
        F.xxhash64("dataset_name").alias("file_id"), "dataset_name", F.lit("testbed").alias("source_kind"), "file_name", F.lit("utf-8").alias("encoding"),
        F.array(*map(F.lit, CANONICAL_COLUMNS)).alias("headings"), "period_start", "period_end", F.lit("2025-01-01 00:00:00").cast("timestamp_ntz").alias("uploaded_at"),
    )
    return rows, files


def recall_by_kind(log: DataFrame, findings: DataFrame) -> DataFrame:
    """For each kind of fault, its lines, those with any finding, and the share found."""
    flagged = findings.select(*LINE, F.lit(True).alias("found")).distinct()
    counts = log.join(flagged, LINE, "left").groupBy("poison_type").agg(F.count(F.lit(1)).alias("injected_rows"), F.count("found").alias("detected_rows"))
    return counts.withColumn("recall", F.col("detected_rows") / F.col("injected_rows"))
