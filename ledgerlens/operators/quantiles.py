"""Exact quantiles of groups of any size, without sorting a large group in one task.

Groups of up to WHOLE_GROUP rows are shuffled once and sorted. In larger ones,
equal values are counted together, then added up over cells of nearly equal
values. The cells' totals show where the wanted ranks lie; only the distinct
values of those cells are ordered. Values of one cell differ by less than half
a per cent (or 0.004 near zero).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.joins import join_small
from ledgerlens.session import kept

#: Cells for each factor of e between values.
CELLS = 256
#: Rows of a group that one task may sort.
WHOLE_GROUP = 1_000_000


def _cell(value: Column) -> Column:
    """A whole number that grows with ``value``."""
    size = F.log1p(F.abs(value)) * CELLS
    return F.floor(F.when(value < 0, -size).otherwise(size))


def exact_quantiles(values: DataFrame, group: list[str], value: str, fractions: dict[str, float]) -> DataFrame:
    """Per group: ``n`` and one column for each of ``fractions``, by its name.

    A quantile between two values is interpolated linearly. ``group`` and ``value`` hold no nulls.
    """
    # A group is no larger than all the rows that share its first column.
    sizes = kept(values.groupBy(group[0]).agg(F.count(F.lit(1)).alias("_size")), "sizes")
    large = sizes.where(F.col("_size") > WHOLE_GROUP).select(group[0])
    if large.isEmpty():
        return _sorted_quantiles(values, group, value, fractions)
    small, rest = (join_small(values, large, group[0], how) for how in ("left_anti", "left_semi"))
    return _sorted_quantiles(small, group, value, fractions).unionByName(_counted_quantiles(rest, group, value, fractions))


def _places(fractions: dict[str, float]) -> dict[str, Column]:
    """Where each quantile lies among the n values of a group, from 0."""
    return {name: F.lit(float(share)) * (F.col("n") - 1) for name, share in fractions.items()}


def _interpolated(ranked: DataFrame, group: list[str], places: dict[str, Column], at: Callable[[Column], Column]) -> DataFrame:
    """The quantiles at ``places``, where ``at`` is the aggregate that gives the value of a rank."""
    ends = [end for name, place in places.items() for end in (at(F.floor(place)).alias(f"_low_{name}"), at(F.ceil(place)).alias(f"_high_{name}"))]
    found = ranked.groupBy(*group, "n").agg(*ends)

    def between(name: str, place: Column) -> Column:
        low, high = F.col(f"_low_{name}"), F.col(f"_high_{name}")
        return F.when(low == high, low).otherwise((F.ceil(place) - place) * low + (place - F.floor(place)) * high).alias(name)

    return found.select(*group, "n", *[between(name, place) for name, place in places.items()])


def _sorted_quantiles(values: DataFrame, group: list[str], value: str, fractions: dict[str, float]) -> DataFrame:
    by_group = Window.partitionBy(*group)
    positive_zero = (F.col(value) + F.lit(0)).alias(value)
    ranked = values.select(*group, positive_zero).select(
        *group, value, F.row_number().over(by_group.orderBy(value)).alias("_rank"), F.count(F.lit(1)).over(by_group).alias("n")
    )
    return _interpolated(ranked, group, _places(fractions), lambda rank: F.min(F.when(F.col("_rank") - 1 == rank, F.col(value))))


def _counted_quantiles(values: DataFrame, group: list[str], value: str, fractions: dict[str, float]) -> DataFrame:
    counts = kept(values.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_rows")), "counts").withColumn("_cell", _cell(F.col(value)))
    by_group = Window.partitionBy(*group)
    before = F.sum("_inside").over(by_group.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1))
    cells = counts.groupBy(*group, "_cell").agg(F.sum("_rows").alias("_inside")).select(
        *group, "_cell", "_inside", F.sum("_inside").over(by_group).alias("n"), F.coalesce(before, F.lit(0)).alias("_before")
    )
    places = _places(fractions)
    ranks = F.array(*[rank for place in places.values() for rank in (F.floor(place), F.ceil(place))])
    wanted = cells.where(F.exists(ranks, lambda rank: (rank >= F.col("_before")) & (rank < F.col("_before") + F.col("_inside"))))

    inside = F.sum("_rows").over(Window.partitionBy(*group, "_cell").orderBy(value))
    ordered = counts.join(wanted.drop("_inside"), [*group, "_cell"]).withColumn("_upto", F.col("_before") + inside)

    return _interpolated(ordered, group, places, lambda rank: F.min(F.when(F.col("_upto") > rank, F.col(value))))
