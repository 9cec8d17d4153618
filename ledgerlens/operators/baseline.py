"""A clean ledger to test reviews on: real sales and purchases with drawn dates and VAT codes."""

from __future__ import annotations

import datetime as dt
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.cells import MONEY, is_missing, strip_ws, to_decimal, to_double
from ledgerlens.operators.ordering import ordinal_positions

FIRST_DAY, DAYS = dt.date(2025, 1, 1), 90
#: How much more often a line falls on a weekday than on a day of the weekend.
WEEKDAY_WEIGHT = 4
#: Lines in a hundred with each VAT code.
VAT_CODES = {"SR": 75, "ZR": 15, "EXEMPT": 10}
SOURCE = ["source_type", "source_id"]


def day_weights() -> dict[str, int]:
    days = [FIRST_DAY + dt.timedelta(i) for i in range(DAYS)]
    return {day.isoformat(): WEEKDAY_WEIGHT if day.weekday() < 5 else 1 for day in days}


def draw(weights: dict[str, int], key: list[str], seed: int) -> Column:
    """One of the names in ``weights``, each as likely as its weight; a key and seed always draw the same.

    A hash of the key is a point on a line on which each name takes a stretch as long as its weight.
    """
    ends = list(accumulate(weights.values()))
    point = F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(ends[-1]))
    return F.get(F.lit(list(weights)), F.size(F.filter(F.lit(ends), lambda end: end <= point)))


def _sales(retail: DataFrame) -> DataFrame:
    price, quantity = F.col("unit_price"), F.col("quantity")
    sold = (F.upper(strip_ws("country")) == "UNITED KINGDOM") & (quantity > 0) & (price > 0)
    exact = quantity.cast("decimal(10,0)") * price.try_cast("decimal(20,6)")
    return retail.where(sold).select(
        F.lit("sale").alias("source_type"), F.col("retail_line_id").alias("source_id"), F.col("invoice_no").alias("reference_id"), "description",
        exact.try_cast(MONEY).alias("exact"), (quantity * price).alias("rough"), F.col("customer_id").alias("counterparty_ref"),
    )


def _purchases(lines: DataFrame) -> DataFrame:
    return lines.where(to_double("net_amount") > 0).select(
        F.lit("purchase").alias("source_type"), F.col("line_id").alias("source_id"), F.col("invoice_reference").alias("reference_id"), "description",
        to_decimal("net_amount").alias("exact"), to_double("net_amount").alias("rough"), "counterparty_ref",
    )


def clean_baseline(retail: DataFrame, purchases: DataFrame, seed: int) -> DataFrame:
    """One row for each domestic sale in ``retail`` and each line of ``purchases`` with an amount above zero and a description.

    Amounts are exact decimals rounded to pennies, halves away from zero; those
    beyond the decimal type are worked out as doubles.
    """
    lines = _sales(retail).unionByName(_purchases(purchases)).where(~is_missing("description"))
    lines = lines.withColumns({"date": draw(day_weights(), SOURCE, seed), "vat_code": draw(VAT_CODES, SOURCE, seed + 1)})
    taxed = F.col("vat_code") == "SR"
    net = F.round("exact", 2)
    vat = F.when(taxed, F.round(net * F.lit("0.20").cast("decimal(2,2)"), 2)).otherwise(0)
    rough_net = F.round("rough", 2)
    rough_vat = F.when(taxed, F.round(rough_net * 0.2, 2)).otherwise(0.0)
    numbered = ordinal_positions(lines, [], [F.col(c) for c in SOURCE], "number")
    return numbered.select(
        F.concat(F.lit("REC-"), F.format_string("%05d", "number")).alias("record_id"),
        *SOURCE, "date", "reference_id", strip_ws("description").alias("description"),
        F.coalesce(net.cast("double"), rough_net).alias("net_amount"),
        F.when(net.isNull(), rough_vat).otherwise(vat.cast("double")).alias("vat_amount"),
        F.coalesce((net + vat).cast("double"), rough_net + rough_vat).alias("gross_amount"),
        F.when(is_missing("counterparty_ref"), "UNKNOWN").otherwise(F.col("counterparty_ref")).alias("counterparty_ref"), "vat_code",
    )
