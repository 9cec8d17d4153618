"""Positions of rows within groups, without sorting a whole group in one task.

``row_number()`` over a window partitioned by a group sends every row of the
group to one task. When one data set holds a fifth of all lines that task
sorts a fifth of the table. ``ordinal_positions`` computes the same numbers
with a range-partitioned sort instead:

1. rows are range-partitioned on (group, order keys) and sorted within each
   partition, so a large group is spread over consecutive partitions;
2. each row takes ``monotonically_increasing_id()``, which grows with its
   place inside its partition;
3. a tiny table of (partition, group) -> (row count, first id) gets, per
   group, the running total of rows in earlier partitions;
4. position = rows in earlier partitions + place inside this partition + 1.

The order keys must make the order total (end them with a unique key) so the
positions are deterministic. The sorted, tagged rows are written to
the shared checkpoint folder because the counts and the final projection
both read them and must see the same partitioning; a lost executor
re-reads them instead of re-sorting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.joins import join_small
from ledgerlens.session import kept


def _shuffle_partitions(spark) -> int:
    """The session's shuffle partition count, or 200 when it is not a plain number."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    return int(value) if str(value).isdigit() else 200


def ordinal_positions(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """``df`` with a 1-based ``name`` column: the row's place in its group under ``order``."""
    spark = df.sparkSession
    n = partitions or _shuffle_partitions(spark)
    keys = [F.col(c) for c in group_cols] + list(order)
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
    )
    tagged = kept(tagged, "ordered")
    counts = tagged.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_id").alias("_first")
    )
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", *group_cols, "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")
    )
    offsets = kept(offsets, "offsets")
    out = join_small(tagged, offsets, ["_part", *group_cols], "inner")
    return out.withColumn(name, (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("bigint")).drop(
        "_part", "_id", "_first", "_before"
    )


def previous_in_group(
    df: DataFrame, group_cols: list[str], order: list[Column], carry: list[str], prefix: str = "prev_"
) -> DataFrame:
    """``df`` with the ``carry`` columns of the previous row of its group (null for the first row).

    The previous row is found by joining positions p and p - 1, an equi-join
    on (group, position) that spreads even the largest group over many tasks.
    """
    pos = ordinal_positions(df, group_cols, order, "_pos")
    prev = pos.select(
        *group_cols, (F.col("_pos") + 1).alias("_pos"), *[F.col(c).alias(prefix + c) for c in carry]
    )
    return pos.join(prev, [*group_cols, "_pos"], "left").drop("_pos")
