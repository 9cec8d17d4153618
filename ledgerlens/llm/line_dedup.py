"""Lines that many documents repeat, such as menus, notices and disclaimers, dropped from all but one.

Lines are exploded, hashed and counted by document; a document's dropped
positions are then cut out of its own array of lines. DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.documents import WHITE_SPACE, ascii_lower, identified


def _line_key(line: Column, min_chars: int) -> Column:
    """Digest of a line without outer white space and with A-Z in lower case; null for lines too short to count."""
    text = F.btrim(ascii_lower(line), F.lit(WHITE_SPACE))
    return F.when(F.length(text) >= min_chars, F.md5(text.cast("binary")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """For each document: doc_id, text (the lines that stay), n_lines and n_dropped.

    A line of at least ``min_chars`` characters found in at least ``min_docs``
    documents stays only in the document with the largest doc_id, there in every
    place. Null and empty texts are one empty line. Rows without an id and
    repeated ids are treated as ``identified`` says.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = identified(docs).select("doc_id", F.split(text, "\n", -1).alias("lines"))
    keyed = lines.select("doc_id", F.transform("lines", lambda x: _line_key(x, min_chars)).alias("keys"))

    own = keyed.select("doc_id", F.explode(F.array_distinct("keys")).alias("key")).where("key is not null")
    seen = own.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("keeper"))
    repeated = seen.where(F.col("n_docs") >= min_docs).select("key", "keeper")

    places = keyed.select("doc_id", F.posexplode("keys").alias("at", "key")).where("key is not null")
    drops = places.join(repeated, "key").where("doc_id != keeper")
    drops = drops.groupBy("doc_id").agg(F.sort_array(F.collect_list("at")).alias("drops"))

    # What lies between one dropped line and the next stays; the text's two ends count as dropped lines.
    none = F.array().cast("array<int>")
    edges = F.concat(F.array(F.lit(-1)), F.coalesce("drops", none), F.array(F.size("lines")))
    cut = lines.join(drops, "doc_id", "left").select("doc_id", "lines", edges.alias("edges"))
    between = F.transform(
        F.sequence(F.lit(0), F.size("edges") - 2),
        lambda i: F.slice("lines", F.get("edges", i) + 2, F.get("edges", i + 1) - F.get("edges", i) - 1),
    )
    return cut.select(
        "doc_id",
        F.array_join(F.flatten(between), "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("edges") - 2).cast("long").alias("n_dropped"),
    )
