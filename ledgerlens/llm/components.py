"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.documents import stored


def _to_lowest(links: DataFrame) -> DataFrame:
    """The links (node, other) with each node's lowest ``other`` as ``low``."""
    return links.join(links.groupBy("node").agg(F.min("other").alias("low")), "node")


def components(links: DataFrame) -> DataFrame:
    """node and root (the lowest node that it is linked to, over any number of links) for each node in ``links``.

    ``links`` has the columns a and b. Each round ties every node's higher
    neighbours, then its lower ones, to the lowest, which halves distances and
    keeps the number of links. Rounds end when all links go to a root. No node's
    links meet in one place: only their minimum does.
    """
    now = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    now = stored(now.where("node != other").distinct(), "links")
    state = None
    while True:
        both = now.unionByName(now.select(F.col("other").alias("node"), F.col("node").alias("other")))
        higher = _to_lowest(both).where("other > node").select(F.col("other").alias("node"), F.least("low", "node").alias("other"))
        lower = _to_lowest(higher.distinct())
        tied = lower.select("node", F.col("low").alias("other"))
        tied = tied.unionByName(lower.select(F.col("other").alias("node"), F.col("low").alias("other")))
        now = stored(tied.where("node != other").distinct(), "links")
        before, state = state, now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            roots = now.select(F.col("other").alias("node")).distinct()
            return now.unionByName(roots.select("node", F.col("node").alias("other"))).withColumnRenamed("other", "root")
