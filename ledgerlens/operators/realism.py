"""A realistic VAT ledger built from online-retail sales lines.

Each retail line gets a VAT treatment, rate, calibration group and category
from its country and description keywords (first match wins), a signed base
amount (cancellations negative), a monthly size multiplier from the
calibration table, and net, VAT and gross amounts rounded in exact decimals
(halves away from zero). The calibration table is tiny (one row per month
and group) and is joined as a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.cells import strip_ws
from ledgerlens.operators.joins import join_small

# Countries whose sales are zero-rated exports.
EXPORT_COUNTRIES = ["france", "germany", "spain", "belgium", "netherlands", "portugal"]

# Description keywords, checked in this order: (keywords, treatment, rate, calibration group).
TREATMENT_RULES = [
    (["postage"], "exempt_proxy", "0.00", "goods_zero"),
    (["book", "books", "cake cases", "food"], "zero_rated_goods", "0.00", "goods_zero"),
    (["energy", "warmer", "heating"], "reduced_rate_goods", "0.05", "goods_standard"),
]
DEFAULT_TREATMENT = ("standard_rate_goods", "0.20", "goods_standard")
EXPORT_TREATMENT = ("zero_rated_export", "0.00", "exports_zero")

# Category keywords, checked in this order.
CATEGORY_RULES = [
    (["postage"], "Logistics"),
    (["cake", "teacup", "snack"], "Hospitality supplies"),
    (["warmer", "light", "lantern"], "Home goods"),
    (["jumbo bag", "holder"], "Retail goods"),
]
EXPORT_CATEGORY = "Export sale"
DEFAULT_CATEGORY = "General merchandise"

RATE = "decimal(4,2)"
AMOUNT = "decimal(20,2)"


def _contains_any(text: Column, words: list[str]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


def classify(retail: DataFrame) -> DataFrame:
    """Add vat_treatment, vat_rate (decimal), calibration_group and category."""
    c = F.lower(strip_ws("country"))
    d = F.lower(F.coalesce(strip_ws("description"), F.lit("")))
    is_export = c.isin(EXPORT_COUNTRIES)

    def pick(i: int) -> Column:
        expr = F.when(is_export, F.lit(EXPORT_TREATMENT[i]))
        for words, *values in TREATMENT_RULES:
            expr = expr.when(_contains_any(d, words), F.lit(values[i]))
        return expr.otherwise(F.lit(DEFAULT_TREATMENT[i]))

    treatment = pick(0)
    cat = None
    for words, label in CATEGORY_RULES:
        cat = F.when(_contains_any(d, words), F.lit(label)) if cat is None else cat.when(_contains_any(d, words), F.lit(label))
    category = cat.when(treatment == EXPORT_TREATMENT[0], F.lit(EXPORT_CATEGORY)).otherwise(F.lit(DEFAULT_CATEGORY))
    return retail.select(
        "*",
        treatment.alias("vat_treatment"),
        pick(1).cast(RATE).alias("rate_dec"),
        pick(2).alias("calibration_group"),
        category.alias("category"),
    )


def round2(x: Column) -> Column:
    """Exact decimal rounded to two places, halves away from zero."""
    return F.round(x, 2).cast(AMOUNT)


def calibration_pairs(calibration: DataFrame) -> DataFrame:
    """One row per (month_key, calibration_group); repeated copies collapse."""
    return calibration.dropDuplicates(["month_key", "calibration_group"]).select(
        "month_key", "calibration_group", "multiplier", "direction_label"
    )


def annotated_lines(retail: DataFrame, calibration: DataFrame) -> DataFrame:
    """Every retail line with a ``kept`` flag and, for kept lines, its ledger columns.

    A line is kept when its invoice date reads as yyyy-MM-dd HH:mm, it has a
    description and an invoice number, and its unit price is positive.
    """
    ts = F.try_to_timestamp(F.col("invoice_date"), F.lit("yyyy-MM-dd HH:mm"))
    typed = classify(retail.withColumn("invoice_ts", ts))
    kept = (
        F.col("invoice_ts").isNotNull()
        & F.col("description").isNotNull()
        & F.col("invoice_no").isNotNull()
        & F.coalesce(F.col("unit_price") > 0, F.lit(False))
    )
    cancelled = F.upper(F.col("invoice_no")).startswith("C") | (F.col("quantity") < 0)
    price = F.col("unit_price").cast("decimal(20,6)")
    base = round2(F.abs(F.col("quantity")).cast("decimal(12,0)") * price)
    typed = typed.select(
        "*",
        kept.alias("kept"),
        F.when(cancelled, -base).otherwise(base).alias("base"),
        F.date_format("invoice_ts", "yyyy-MM").alias("month_key"),
    )
    cal = calibration_pairs(calibration)
    j = join_small(typed, cal, ["month_key", "calibration_group"], "left")
    mult = F.coalesce(F.col("multiplier"), F.lit(1.0))
    net = round2(F.col("base") * mult.cast("decimal(20,6)"))
    j = j.select("*", mult.alias("direction_multiplier"), F.col("multiplier").isNotNull().alias("matched"), net.alias("net_dec"))
    j = j.withColumn("vat_dec", round2(F.col("net_dec") * F.col("rate_dec")))
    j = j.withColumn("gross_dec", round2(F.col("net_dec") + F.col("vat_dec")))
    stock = strip_ws("stock_code")
    desc = strip_ws("description")
    doc = F.concat(
        F.lit("DOC-"),
        F.when(stock.isNull() | (stock == ""), F.lit("GEN")).otherwise(stock),
        F.lit("-"),
        F.upper(F.substring(F.sha1(F.encode(desc, "UTF-8")), 1, 8)),
    )
    return j.select(
        "retail_line_id",
        "kept",
        F.date_format("invoice_ts", "dd/MM/yyyy").alias("date"),
        F.col("invoice_no").alias("invoice_reference"),
        desc.alias("description"),
        "net_dec",
        "vat_dec",
        "gross_dec",
        "rate_dec",
        "vat_treatment",
        F.col("country").alias("counterparty_ref"),
        doc.alias("document_reference"),
        "category",
        "month_key",
        "calibration_group",
        "direction_multiplier",
        "matched",
        "direction_label",
    )


def realism_lines(retail: DataFrame, calibration: DataFrame) -> DataFrame:
    """Kept retail lines with signed, calibrated net, VAT and gross in exact decimals."""
    return annotated_lines(retail, calibration).filter("kept").drop("kept")


def realism_output(lines: DataFrame) -> DataFrame:
    """The realistic ledger in its published layout (amounts as doubles)."""
    return lines.select(
        "retail_line_id",
        "date",
        "invoice_reference",
        "description",
        F.col("net_dec").cast("double").alias("net_amount"),
        F.col("vat_dec").cast("double").alias("vat_amount"),
        F.col("gross_dec").cast("double").alias("gross_amount"),
        F.col("rate_dec").cast("double").alias("vat_rate"),
        "vat_treatment",
        "counterparty_ref",
        "document_reference",
        "category",
        "month_key",
        "direction_multiplier",
    )


def realism_summary(annotated: DataFrame) -> DataFrame:
    """One row over all retail lines (``annotated_lines``): counts, exact money totals, month range."""
    k = F.col("kept")

    def kept_sum(c: str) -> F.Column:
        return F.round(F.sum(F.when(k, F.col(c))), 2).cast("double")

    agg = annotated.agg(
        F.count(F.lit(1)).alias("input_row_count"),
        F.count_if(k).alias("output_row_count"),
        F.count_if(k & F.upper("invoice_reference").startswith("C")).alias("cancelled_row_count"),
        F.count_if(k & (F.col("vat_treatment") == "zero_rated_export")).alias("export_zero_rated_count"),
        F.count_if(k & (F.col("rate_dec") == F.lit("0.20").cast(RATE))).alias("standard_rated_count"),
        F.count_if(k & (F.col("rate_dec") == F.lit("0.05").cast(RATE))).alias("reduced_rated_count"),
        F.count_if(k & (F.col("rate_dec") == 0) & (F.col("vat_treatment") != "exempt_proxy")).alias("zero_rated_count"),
        F.count_if(k & (F.col("vat_treatment") == "exempt_proxy")).alias("exempt_count"),
        kept_sum("net_dec").alias("total_net_amount"),
        kept_sum("vat_dec").alias("total_vat_amount"),
        kept_sum("gross_dec").alias("total_gross_amount"),
        F.min(F.when(k, F.col("month_key"))).alias("min_month"),
        F.max(F.when(k, F.col("month_key"))).alias("max_month"),
    )
    return agg.select(
        "input_row_count",
        "output_row_count",
        "cancelled_row_count",
        "export_zero_rated_count",
        "standard_rated_count",
        "reduced_rated_count",
        "zero_rated_count",
        "exempt_count",
        F.coalesce("total_net_amount", F.lit(0.0)).alias("total_net_amount"),
        F.coalesce("total_vat_amount", F.lit(0.0)).alias("total_vat_amount"),
        F.coalesce("total_gross_amount", F.lit(0.0)).alias("total_gross_amount"),
        F.concat_ws(" to ", "min_month", "max_month").alias("month_range"),
    )


def calibration_coverage(lines: DataFrame) -> DataFrame:
    return lines.groupBy("month_key", "calibration_group").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.first("direction_multiplier").alias("multiplier"),
        F.first("matched").alias("matched"),
        F.first("direction_label").alias("direction_label"),
    )
