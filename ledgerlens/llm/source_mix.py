"""Mixing sources to target shares with a low-discrepancy schedule.

The mix is a row of slots. Slot i is given to the source in whose share of
[0, 1) the i-th multiple of the golden ratio falls, so every stretch of the mix
holds the sources in nearly the right proportions. A source's documents,
shuffled and read as one endless stream, are cut into equal blocks of words, one
for each of its slots. DataFrame functions only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.documents import identified, running_total, stored

GOLDEN = (math.sqrt(5) - 1) / 2
WORD = r"[^\x20\x09-\x0D]+"


def sized(docs: DataFrame) -> DataFrame:
    """doc_id, source and size (words between ASCII white space; 0 for null) of each document."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return identified(docs).select("doc_id", "source", size.alias("size"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """source_no, source, source_size and target for each source of ``sized`` documents.

    Sources in code-point order (null last) take the weights in turn and share
    the total size by weight. No target passes ``max_repeats`` times its source's
    size; what is over goes to the others by weight. Each source that is not at
    its limit thus has the same ratio of target to weight, ``level``, found by
    going through the sources in the order in which they would reach the limit.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    table = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("source_no", F.row_number().over(order))
    table = table.select("*", F.get(turn, (F.col("source_no") - 1) % len(weights)).alias("weight"), (F.col("source_size") * float(max_repeats)).alias("most"))
    whole, first = Window.partitionBy(), Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    earlier = first.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    table = table.withColumn("level", left / weight_left)
    free = F.col("level") * F.col("weight") <= F.col("most")
    level = F.max(F.when(free, F.col("level"))).over(whole)
    target = F.when(free, F.least(level * F.col("weight"), F.col("most"))).otherwise(F.col("most"))
    return table.select("source_no", "source", "source_size", target.alias("target"))


def slot_schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """slot, source_no and rank (the slot's place among its source's slots, from 0).

    There is a slot for every ``block_words`` of the mix, and 64 for each source.
    A closing slot for each source makes sure that the smallest has one.
    """
    n_sources, words = targets.agg(F.count(F.lit(1)), F.coalesce(F.sum("target"), F.lit(0.0))).first()
    slots, cells = math.ceil(words / block_words) + 64 * n_sources, 4 * n_sources + 1024
    upto = Window.orderBy("source_no")
    share = F.coalesce(F.sum("target").over(upto.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)) / max(words, 1.0)
    spans = targets.select("source_no", share.alias("low")).withColumn("high", F.lead("low", 1, 2.0).over(upto))

    def cell(at: str) -> Column:
        return F.least(F.floor(F.col(at) * cells), F.lit(cells - 1))

    spans = spans.select("*", F.explode(F.sequence(cell("low"), cell("high"))).alias("cell"))

    # Multiples are taken in two parts, so that their fractions stay exact in long schedules.
    part = 1 << 20
    i = F.col("id") + 1
    point = ((i % part) * GOLDEN + F.floor(i / part) * (part * GOLDEN % 1)) % 1
    points = targets.sparkSession.range(slots).select(F.col("id").alias("slot"), point.alias("point"))
    placed = points.withColumn("cell", cell("point")).join(spans, "cell").where("point >= low and point < high").select("slot", "source_no")
    closing = targets.select((F.col("source_no") + slots).alias("slot"), "source_no")
    placed = placed.unionByName(closing).select("*", F.floor(F.col("slot") / 65536).alias("stretch"), F.lit(1).alias("one"))
    return running_total(placed, "source_no", "stretch", ["slot"], "one", "rank").select("slot", "source_no", "rank")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3, block_words: int = 65536, seed: int = 0) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The mix, the ``sized`` documents it is made of and the ``source_targets``.

    A row of the mix is a run of words of one document: slot, source_no, doc_id,
    first_word (from 0) and n_words. Ordered by slot, the rows are the mix. A
    source gives its target, rounded to whole words, and reads each document at
    most ``max_repeats`` times. Texts without words give no row. Equal input and
    ``seed`` give an equal mix. Rows without an id and repeated ids are treated
    as ``identified`` says; null is a source of its own.
    """
    sizes = stored(sized(docs), "document-sizes")
    targets = stored(source_targets(sizes, weights, max_repeats), "source-targets")
    slots = stored(slot_schedule(targets, block_words), "slots")

    counts = slots.groupBy("source_no").agg(F.count(F.lit(1)).alias("n_slots"))
    plan = targets.join(counts, "source_no").withColumn("total", F.round("target").cast("long"))
    plan = plan.select("source_no", "source", "source_size", "total", F.greatest(F.ceil(F.col("total") / F.col("n_slots")), F.lit(1)).alias("block"))

    buckets = sizes.count() // 4096 + 1
    mixed = F.xxhash64(F.lit(seed), "doc_id")
    queue = sizes.where("size > 0").join(plan, sizes["source"].eqNullSafe(plan["source"])).drop("source")
    queue = queue.select("*", F.pmod(mixed, F.lit(buckets)).alias("bucket"), mixed.alias("place"))
    queue = running_total(queue, "source_no", "bucket", ["place", "doc_id"], "size", "start")

    laps = queue.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("lap"))
    laps = laps.withColumn("low", F.col("lap") * F.col("source_size") + F.col("start"))
    laps = laps.withColumn("high", F.least(F.col("low") + F.col("size"), F.col("total"))).where("low < high")
    ranks = F.sequence(F.floor(F.col("low") / F.col("block")), F.floor((F.col("high") - 1) / F.col("block")))
    pieces = laps.select("*", F.explode(ranks).alias("rank"))
    low = F.greatest("low", F.col("rank") * F.col("block"))
    high = F.least("high", (F.col("rank") + 1) * F.col("block"))
    pieces = pieces.select("source_no", "rank", "doc_id", (low - F.col("low")).alias("first_word"), (high - low).alias("n_words"))
    mix = slots.join(pieces, ["source_no", "rank"]).select("slot", "source_no", "doc_id", "first_word", "n_words")
    return mix, sizes, targets


def mixed_sizes(docs: DataFrame, **options) -> DataFrame:
    """For each document: doc_id, size, source_size, target (its source's) and taken (its words in the mix, repeats counted)."""
    mix, sizes, targets = mix_sources(docs, **options)
    taken = mix.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    rows = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop("source")
    return rows.join(taken, "doc_id", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
