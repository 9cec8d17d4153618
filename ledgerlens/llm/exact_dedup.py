"""Exact duplicates by polynomial fingerprints that combine over chunks.

A text is the number whose digits in base ``b`` are its bytes; its fingerprint
is that number modulo a prime. A chunk's share is its own fingerprint shifted
by the bytes that follow it, so the shares of a text's chunks, computed in any
task and order, add up to the fingerprint of the whole. Texts with equal
fingerprints are then compared chunk by chunk, and told apart if they differ.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.documents import ascii_lower, identified, stored

#: Bytes hashed and compared at a time.
CHUNK_BYTES = 1 << 18
#: (prime, base) of each part of a fingerprint; primes under 2**31 keep sums of products within 64 bits.
FIELDS = ((2147483647, 1000003), (2147483629, 16777619))
KEY = ["print_a", "print_b", "n_bytes"]


@functools.cache
def _powers(prime: int, base: int, n: int) -> np.ndarray:
    """base**(n-1), ..., base, 1 modulo prime."""
    out = np.ones(1, dtype=np.uint64)
    while len(out) < n:
        out = np.concatenate([out * np.uint64(pow(base, len(out), prime)) % np.uint64(prime), out])
    return out[len(out) - n :]


def chunk_share(chunk: bytes, after: int, prime: int, base: int) -> int:
    """What a chunk followed by ``after`` more bytes adds to its text's fingerprint."""
    digits = np.frombuffer(chunk, dtype=np.uint8).astype(np.uint64)
    powers = _powers(prime, base, CHUNK_BYTES)
    return int(np.dot(digits, powers[len(powers) - len(digits) :])) % prime * pow(base, after, prime) % prime


def _chunks(content: Column) -> Column:
    """Pieces of a binary column of CHUNK_BYTES each; one empty piece for empty content."""
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length(content) - 1, F.lit(0)), F.lit(CHUNK_BYTES))
    return F.transform(starts, lambda at: F.substring(content, at + 1, F.lit(CHUNK_BYTES)))


def normalised(docs: DataFrame) -> DataFrame:
    """doc_id and the compared form of each text: UTF-8 with A-Z in lower case, empty for null."""
    content = F.coalesce(ascii_lower(F.col("text")), F.lit("")).cast("binary")
    return docs.select("doc_id", content.alias("content"))


def fingerprints(texts: DataFrame, fields=FIELDS) -> DataFrame:
    """doc_id, print_a, print_b and n_bytes of each row of ``normalised`` texts."""

    @F.pandas_udf("a long, b long")
    def shares(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for chunks, after in parts:
            rows = [[chunk_share(c, n, *field) for field in fields] for c, n in zip(chunks, after, strict=True)]
            yield pd.DataFrame(rows, columns=["a", "b"], dtype="int64")

    size = F.octet_length("content").alias("n_bytes")
    pieces = texts.select("doc_id", size, F.posexplode(_chunks(F.col("content"))).alias("part", "chunk"))
    after = F.col("n_bytes") - F.col("part") * CHUNK_BYTES - F.octet_length("chunk")
    added = pieces.select("doc_id", "n_bytes", shares("chunk", after.cast("long")).alias("share"))
    sums = added.groupBy("doc_id", "n_bytes").agg(F.sum("share.a").alias("a"), F.sum("share.b").alias("b"))
    return sums.select("doc_id", (F.col("a") % fields[0][0]).alias("print_a"), (F.col("b") % fields[1][0]).alias("print_b"), "n_bytes")


def exact_groups(docs: DataFrame, fields=FIELDS) -> DataFrame:
    """For each document: doc_id, keep_id, group_size and kept.

    Texts are equal when they are identical after lower-casing A-Z; null counts
    as empty. Of equal texts the row with the largest doc_id stays: ``keep_id``
    names it. An empty table gives an empty result; rows without an id and
    repeated ids are treated as ``identified`` says.
    """
    texts = normalised(identified(docs))
    prints = stored(fingerprints(texts, fields), "fingerprints")
    groups = prints.groupBy(*KEY).agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    shared = prints.join(groups.where("group_size > 1"), KEY, "left_semi")

    # Of each position, tasks pass on the smallest and largest chunk that they have met: one chunk if all are equal.
    chunks = texts.join(shared, "doc_id").select(*KEY, F.posexplode(_chunks(F.col("content"))).alias("part", "chunk"))
    met = chunks.groupBy(*KEY, "part").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
    clashes = stored(met.where("low != high").select(*KEY).distinct(), "clashes")

    found = prints.join(groups, KEY)
    if not clashes.isEmpty():
        differing = texts.join(prints.join(clashes, KEY, "left_semi"), "doc_id").select("doc_id", "content")
        classes = differing.groupBy("content").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        apart = differing.join(classes, "content").select("doc_id", "keep_id", "group_size")
        found = found.join(clashes, KEY, "left_anti").select(*apart.columns).unionByName(apart)
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text another row with a larger doc_id repeats; columns unchanged."""
    docs = identified(docs)
    return docs.join(exact_groups(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
