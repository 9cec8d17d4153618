"""A Merkle manifest of a table: one digest that stands for every row, with a proof for each.

Each row's digest is a leaf. In a source's tree, FANOUT consecutive nodes make
one node of the next level, until one is left; the sources' last nodes make the
dataset's root in the same way. Levels are tables: a node finds each of its
siblings by an equijoin on the sibling's index, which it computes from its own,
and the nodes in a run's first slot, which then know the whole run, give the
next level. No tree, run of levels or source meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.documents import stored
from ledgerlens.operators.ordering import ordinal_positions

#: Nodes that make one node of the next level.
FANOUT = 3
#: What a row's digest covers, in this order.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")
STEP = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of texts put together, in lower-case hex."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*columns: str) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""

    def framed(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return digest(*map(framed, columns))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path of siblings lead to."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def _with_siblings(level: DataFrame) -> DataFrame:
    """``level`` (tree, at, size, digest) with the digests of a node's run before and after it, put together."""
    slot, first = F.col("at") % FANOUT, F.col("at") - F.col("at") % FANOUT
    before, after = [], []
    for shift in range(1, FANOUT):
        sibling = level.select("tree", F.col("at").alias("sibling"), F.col("digest").alias(f"digest_{shift}"))
        level = level.withColumn("sibling", first + (slot + shift) % FANOUT).join(sibling, ["tree", "sibling"], "left").drop("sibling")
        found = F.coalesce(f"digest_{shift}", F.lit(""))
        before.append(F.when(slot + shift >= FANOUT, found).otherwise(""))
        after.append(F.when(slot + shift < FANOUT, found).otherwise(""))
    return level.withColumns({"before": F.concat(*before), "after": F.concat(*after)}).drop(*[f"digest_{k}" for k in range(1, FANOUT)])


def _climb(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Paths and tops of trees whose leaves are numbered from 0 in ``at``, of ``size`` in their tree.

    Returns the leaves with ``path`` (siblings before and after, from the leaf
    up) and one row per tree with its last node: tree and top.
    """
    levels = []
    largest = leaves.agg(F.max("size")).first()[0] or 0
    nodes = leaves.select("tree", "at", "size", "digest")
    while True:
        levels.append(stored(_with_siblings(nodes), "manifest-level"))
        if largest <= 1:
            break
        largest = -(-largest // FANOUT)
        first = levels[-1].where((F.col("size") > 1) & (F.col("at") % FANOUT == 0))
        up = (F.col("at") / FANOUT).cast("long"), F.ceil(F.col("size") / FANOUT)
        nodes = first.select("tree", up[0].alias("at"), up[1].alias("size"), digest(F.col("digest"), F.col("after")).alias("digest"))

    none = F.array().cast(STEP)
    paths = levels[-1].select("tree", "at", none.alias("path"))
    for level in reversed(levels[:-1]):
        parents = stored(paths, "manifest-paths").select("tree", F.col("at").alias("parent"), F.col("path").alias("rest"))
        joined = level.withColumn("parent", F.floor(F.col("at") / FANOUT)).join(parents, ["tree", "parent"], "left")
        whole = F.concat(F.array(F.struct("before", "after")).cast(STEP), "rest")
        paths = joined.select("tree", "at", F.when(F.col("size") > 1, whole).otherwise(none).alias("path"))
    tops = levels[0].where("size = 1").select("tree", F.col("digest").alias("top"))
    for level in levels[1:]:
        tops = tops.unionByName(level.where("size = 1").select("tree", F.col("digest").alias("top")))
    return leaves.join(paths, ["tree", "at"]), tops


def merkle_manifest(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: doc_id, leaf, subroot, root and path.

    ``leaf`` covers the columns in COVERED, ``subroot`` the rows of the same
    source in the order of doc_id, ``root`` all rows, with sources ordered bytewise
    and the null source first. ``path`` holds the siblings that lead from the leaf to the root,
    see ``fold``. Every row is a leaf, repeated ones and those without an id too
    (these come first); rows that share an id are ordered by their digests. An
    empty table has no leaves and no root.
    """
    tree = F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source"))
    rows = stored(docs.select("doc_id", tree.alias("tree"), row_digest(*COVERED).alias("digest")), "manifest-rows")
    numbered = ordinal_positions(rows, ["tree"], [F.col("doc_id"), F.col("digest")], "at").withColumn("at", F.col("at") - 1)
    sizes = rows.groupBy("tree").agg(F.count(F.lit(1)).alias("size"))
    leaves, subroots = _climb(stored(numbered.join(sizes, "tree"), "manifest-leaves"))

    subroots = stored(subroots.select(F.lit("").alias("all"), F.col("tree").alias("name"), F.col("top").alias("digest")), "manifest-sources")
    places = ordinal_positions(subroots, ["all"], [F.col("name")], "at").select("name", F.col("all").alias("tree"), F.col("at") - 1, "digest")
    upper, root = _climb(places.toDF("name", "tree", "at", "digest").withColumn("size", F.lit(subroots.count())))
    sources = upper.join(root, "tree").select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), F.col("top").alias("root"), F.col("path").alias("upper"))
    found = leaves.join(sources, "tree")
    return found.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.concat("path", "upper").alias("path"))


def verify_copy(copy: DataFrame, manifest: DataFrame) -> DataFrame:
    """``manifest`` with what a copy of the documents makes of it: folded_root and verified.

    ``folded_root`` follows from the copy's row and the manifest's path; it is
    null, and ``verified`` false, for rows that either side lacks. Where rows
    share an id, each of the copy's is held against each of the manifest's.
    """
    rows = copy.select("doc_id", row_digest(*COVERED).alias("copied"))
    joined = manifest.join(rows, manifest["doc_id"].eqNullSafe(rows["doc_id"]), "full")
    doc_id = F.coalesce(manifest["doc_id"], rows["doc_id"]).alias("doc_id")
    held = joined.select(doc_id, "leaf", "subroot", "root", "path", fold(F.col("copied"), F.col("path")).alias("folded_root"))
    return held.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings on a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "").cast("binary"), 256)
