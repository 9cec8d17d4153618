"""Join helpers with an explicit bound on what is broadcast.

Small dimension-like inputs (per-file profiles, per-group bounds) are joined
to the line table many times. Broadcasting them avoids shuffling the lines,
but their size grows with the number of files or groups, so a broadcast is
only used after the rows have been counted and, by the width of their columns,
found to fit a bound in bytes: a list of line numbers may hold many more rows than
a table of texts. Beyond the
bound both sides are shuffled and the narrower one is hashed, so the lines
need no sorting; adaptive query execution splits the partitions of hot keys.

Where few rows have a partner, ``split_by`` finds those that surely have none
by a table of bits, whose size doesn't grow with the keys, so that only the
others need shuffling.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType, TimestampType

from ledgerlens.session import kept

#: Bytes that the rows of a broadcast side may take, as estimated from their columns.
BROADCAST_BYTES = 64 << 20
#: Bits of the table that ``split_by`` broadcasts: 16 MB.
SIFT_BITS = 1 << 27


def broadcast_rows(df: DataFrame) -> int:
    """How many rows of ``df`` may be broadcast: 8 bytes for each column and row, 32 for texts and nested values, and 16 for the row itself."""
    flat = (BooleanType, NumericType, DateType, TimestampType, TimestampNTZType)
    width = 16 + sum(8 if isinstance(field.dataType, flat) else 32 for field in df.schema)
    return BROADCAST_BYTES // width


def is_small(df: DataFrame, limit: int | None = None) -> bool:
    """Whether ``df`` holds at most ``limit`` rows, or as many as may be broadcast (reads at most one row more)."""
    limit = broadcast_rows(df) if limit is None else limit
    return df.limit(limit + 1).count() <= limit


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    limit: int | None = None,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it is proven small.

    The check counts at most ``limit + 1`` rows of ``small``; callers pass
    small sides that are cheap to read again (checkpointed or read from a
    table).
    """
    side = F.broadcast(small) if is_small(small, limit) else small.hint("shuffle_hash")
    return big.join(side, on, how)


def split_by(df: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose ``key`` may be in ``keys``, and rows whose key surely isn't, or is null.

    ``key`` is a 64-bit hash, and ``keys`` a table of one column of such hashes.
    """
    slots = keys.select(F.pmod(F.col(keys.columns[0]), F.lit(SIFT_BITS)).alias("_slot")).withColumn("_bucket", F.bitmap_bucket_number("_slot"))
    marks = slots.repartition("_bucket").groupBy("_bucket").agg(F.bitmap_construct_agg(F.bitmap_bit_position("_slot")).alias("_bits"))
    slotted = df.withColumn("_slot", F.pmod(key, F.lit(SIFT_BITS))).withColumn("_bucket", F.bitmap_bucket_number("_slot"))
    held = slotted.join(F.broadcast(kept(marks, "marks")), "_bucket", "left")
    at = F.bitmap_bit_position("_slot").cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, at % 8) == 1, F.lit(False))
    return held.where(marked).select(*df.columns), held.where(~marked).select(*df.columns)


def maybe_repeated(df: DataFrame, key: Column) -> DataFrame:
    """The rows of ``df`` whose ``key``, a 64-bit hash, occurs more than once; some others pass too."""
    often = df.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("_key")
    return split_by(df, key, often)[0]


def without(df: DataFrame, others: DataFrame, on: list[str]) -> DataFrame:
    """The rows of ``df`` whose ``on`` is not in ``others``, as a left anti join gives them, but wide rows are not shuffled."""
    key = F.when(reduce(Column.__and__, [F.col(c).isNotNull() for c in on]), F.xxhash64(*on))
    some, rest = split_by(df, key, others.select(key.alias("_key")).where("_key IS NOT NULL"))
    missed = kept(some.select(*on).join(others.select(*on), on, "left_anti").distinct(), "missed")
    return rest.unionByName(join_small(some, missed, on, "left_semi"))
