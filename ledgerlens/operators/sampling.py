"""Random samples of an exact size, drawn without sorting or gathering a group.

A seeded hash of a row's key puts it at a place in a random order. Rows are
first counted by group and the hash's leading bits, which shows in which of
these cells a sample ends. Only rows of the cells up to there are ranked, each
cell for itself. The same seed draws the same rows, however the table is split,
ordered or delivered again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.joins import join_small

#: Leading bits of the hash that name a cell.
CELL_BITS = 12


def draw_rows(df: DataFrame, group: list[str], key: list[str], size: Callable[[Column], Column], seed: int) -> DataFrame:
    """``size(n)`` of each group's n rows, with population_size, sample_size and draw_number.

    ``group`` may be empty for one sample of all rows; ``key`` tells rows apart and
    holds no nulls. Each row of a group is equally likely; ``draw_number`` runs from 1 in
    random order. A group smaller than its sample is drawn whole.
    """
    # The second hash spreads rows whose keys differ in few bits, and settles ties of the first.
    place = F.struct(F.xxhash64(F.lit(seed), *key).alias("first"), F.hash(F.lit(seed), *key).alias("second"), *key)
    placed = df.withColumn("_place", place).withColumn("_cell", F.shiftright("_place.first", 64 - CELL_BITS))
    by_group = Window.partitionBy(*group)
    counts = placed.groupBy(*group, "_cell").agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(by_group.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1))
    cells = counts.select(*group, "_cell", F.sum("_rows").over(by_group).alias("population_size"), F.coalesce(before, F.lit(0)).alias("_before"))
    cells = cells.withColumn("sample_size", F.least(size(F.col("population_size")).cast("long"), "population_size"))
    needed = join_small(placed, cells.where("_before < sample_size"), [*group, "_cell"])
    inside = F.row_number().over(Window.partitionBy(*group, "_cell").orderBy("_place"))
    ranked = needed.withColumn("draw_number", F.col("_before") + inside).where("draw_number <= sample_size")
    return ranked.select(*df.columns, "population_size", "sample_size", "draw_number")
