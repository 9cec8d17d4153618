"""What the text operators share: document rows, lower-casing, words and stored tables."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import work_dir

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Bits of the table that ``sifted`` broadcasts: 16 MB.
SIFT_BITS = 1 << 27

_KEPT = (string.digits + string.ascii_lowercase).encode()
#: Bytes of UTF-8 text to words: A-Z become a-z, other ASCII characters that are neither letters nor digits become spaces.
_WORD_BYTES = bytes(b if b > 127 or b in _KEPT else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def split_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8: runs of ASCII letters (lower-cased), digits and non-ASCII characters."""
    return text.encode().translate(_WORD_BYTES).split() if text else []


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z, and nothing else, in lower case."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def identified(docs: DataFrame) -> DataFrame:
    """The rows that stand for a document of their own: one for each ``doc_id``.

    Rows without a ``doc_id`` are left out, since no decision could name them.
    Where an id is on several rows, the row whose JSON form sorts last stays.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return docs
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    last = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.max_by(row, F.to_json(row)).alias("row"))
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(last.select("row.*"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read from there, so that nothing computes it again."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sifted(df: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` may be among the ids in ``wanted``, a table of one column; some others pass too.

    A join with ``wanted`` that follows then shuffles few rows in vain. The ids
    set bits of a table of SIFT_BITS, whose size doesn't grow with them.
    """

    def slot(name: str) -> Column:
        return F.pmod(F.xxhash64(F.col(name).cast("long")), F.lit(SIFT_BITS))

    slots = wanted.select(slot(wanted.columns[0]).alias("_slot")).withColumn("_bucket", F.bitmap_bucket_number("_slot"))
    marks = slots.repartition("_bucket").groupBy("_bucket").agg(F.bitmap_construct_agg(F.bitmap_bit_position("_slot")).alias("_bits"))
    held = df.withColumn("_bucket", F.bitmap_bucket_number(slot(column))).join(F.broadcast(marks), "_bucket")
    at = F.bitmap_bit_position(slot(column)).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return held.where(F.getbit(byte, at % 8) == 1).select(*df.columns)


def running_total(df: DataFrame, group: str, bucket: str, order: list[str], value: str, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over the rows of the same group that come before a row.

    Rows are in the order of ``bucket``, then of ``order``. Only one bucket of a
    group meets in one task; the buckets' own totals carry the sum across.
    """
    earlier = Window.unboundedPreceding, -1
    cells = df.groupBy(group, bucket).agg(F.sum(value).alias("_cell"))
    before = F.sum("_cell").over(Window.partitionBy(group).orderBy(bucket).rowsBetween(*earlier))
    cells = cells.select(group, bucket, F.coalesce(before, F.lit(0)).alias("_before"))
    inside = F.sum(value).over(Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(*earlier))
    total = F.col("_before") + F.coalesce(inside, F.lit(0))
    return df.join(cells, [group, bucket]).withColumn(name, total).drop("_before")
