"""Documents whose sets of five-word shingles are alike, by MinHash with Bayesian pruning.

Documents with equal sets are one text from the start. Texts that agree in a
band of MinHash values are brought together. There pairs are compared a few
values at a time; a pair is dropped once the posterior probability that its
Jaccard similarity reaches the threshold is below a tolerance. What remains is
verified on the whole sets.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.documents import identified, sifted, stored
from ledgerlens.llm.ngrams import mix, ngram_hashes

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: MinHash values: BANDS times ROWS. A pair at the threshold agrees in no band with probability (1 - 0.8**6)**32 < 0.0001.
BANDS, ROWS = 32, 6
#: Values compared before each look at the posterior, and the probability below which a pair is dropped.
STEP, TOLERANCE = 16, 1e-6
#: Texts, and shingles in all, that are compared with each other in one place.
BLOCK_TEXTS, BLOCK_SHINGLES = 2048, 1 << 20

_FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """For each of BANDS * ROWS orders of all shingles, the lowest of these; ``shingles`` is not empty."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(len(_FACTORS), 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(low), 4096):
        out = np.minimum(out, (low[at : at + 4096] * _FACTORS[:, None]).min(axis=1))
    return out


@functools.cache
def least_matches(threshold: float, tolerance: float = TOLERANCE) -> list[int]:
    """After each STEP values, the fewest matches with which a pair stays.

    With similarity equally likely to be anything from 0 to 1 beforehand, m matches
    in n values leave P(similarity >= t) = P(at most m successes in n + 1 trials of t).
    """
    out = []
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def _compare(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """text, root and n_links of the texts in one place.

    Rows with ``side`` 0 are compared with each other, or, if the place holds two
    blocks, with those of side 1 only. Root is the lowest text it is linked to here.
    """
    texts, copies, side = rows["text_id"].to_numpy(), rows["copies"].to_numpy(), rows["side"].to_numpy()
    sets = [np.frombuffer(x, dtype=np.uint64) for x in rows["shingles"]]
    sizes = np.array(list(map(len, sets)))
    hashes = np.stack([np.frombuffer(x, dtype=np.uint32) for x in rows["minhash"]])
    _, places = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(places, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(places), dtype=bool)
    root, n_links = np.arange(len(texts)), np.zeros(len(texts), dtype=np.int64)
    two = rows["first"].iloc[0] != rows["second"].iloc[0]

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    need = least_matches(threshold)
    for i in range(len(texts)):
        if two and side[i]:
            continue
        others = np.flatnonzero(side) if two else np.arange(i + 1, len(texts))
        others = others[np.minimum(sizes[others], sizes[i]) >= threshold * np.maximum(sizes[others], sizes[i])]
        matches = np.zeros(len(others), dtype=np.int64)
        for step, least in enumerate(need):
            if not len(others):
                break
            part = slice(step * STEP, (step + 1) * STEP)
            matches += (hashes[others, part] == hashes[i, part]).sum(axis=1)
            others, matches = others[matches >= least], matches[matches >= least]
        if not len(others):
            continue
        marked[sets[i]] = True
        for j in others:
            shared = np.count_nonzero(marked[sets[j]])
            if shared >= threshold * (sizes[i] + sizes[j] - shared) - 1e-9:
                n_links[i] += copies[j]
                n_links[j] += copies[i]
                a, b = top(i), top(j)
                root[max(a, b, key=texts.__getitem__)] = min(a, b, key=texts.__getitem__)
        marked[sets[i]] = False
    return pd.DataFrame({"text_id": texts, "root": texts[[top(i) for i in range(len(texts))]], "n_links": n_links})


def _signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, two digests of the set of shingles, and the digest of each band (none for texts without words)."""

    @F.pandas_udf("n_shingles int, set_a long, set_b long, bands array<long>")
    def sign(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            shingles = np.unique(ngram_hashes(text, SHINGLE_WORDS))
            bands = np.zeros(0, dtype=np.uint64)
            if len(shingles):
                values = minhash(shingles).astype(np.uint64).reshape(BANDS, ROWS)
                bands = np.zeros(BANDS, dtype=np.uint64)
                for column in values.T:
                    bands = mix(bands ^ column) + np.uint64(1)
            digests = (int(x.sum(dtype=np.uint64).astype(np.int64)) for x in (shingles, mix(shingles)))
            rows.append((len(shingles), *digests, bands.astype(np.int64)))
        return pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "bands"])

    return docs.select("doc_id", sign("text").alias("found")).select("doc_id", "found.*")


def _candidates(texts: DataFrame) -> DataFrame:
    """text_id, root and n_shingles of texts that agree with another in a band; texts with one root can be similar."""
    keys = texts.select("text_id", F.posexplode("bands").alias("band", "key"))
    first = keys.groupBy("band", "key").agg(F.min("text_id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    ties = keys.join(first, ["band", "key"]).where("text_id != a").select("a", F.col("text_id").alias("b"))
    return components(ties.distinct()).withColumnRenamed("node", "text_id").join(texts.drop("bands"), "text_id")


def _compared(docs: DataFrame, near: DataFrame, threshold: float) -> DataFrame:
    """text_id, root and n_links from each place in which a text of ``near`` is compared.

    Texts under one root are dealt into blocks by a hash, so that each pair of
    blocks, and each block with itself, fits one place.
    """

    @F.pandas_udf("shingles binary, minhash binary")
    def sets(texts: pd.Series) -> pd.DataFrame:
        found = [np.unique(ngram_hashes(text, SHINGLE_WORDS)) for text in texts]
        return pd.DataFrame({"shingles": [x.tobytes() for x in found], "minhash": [minhash(x).tobytes() for x in found]})

    def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for part in parts for row in part.itertuples(index=False))
        for _, place in itertools.groupby(rows, key=lambda row: (row.root, row.first, row.second)):
            yield _compare(pd.DataFrame(place), threshold)

    totals = near.groupBy("root").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("shingles"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_TEXTS), F.ceil(F.col("shingles") / BLOCK_SHINGLES))
    dealt = near.join(totals.select("root", blocks.alias("blocks")), "root")
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("text_id"), F.col("blocks")))
    whole = sifted(docs.select(F.col("doc_id").alias("text_id"), "text"), "text_id", near.select("text_id")).join(dealt, "text_id")
    whole = whole.select("text_id", "copies", "root", "own", "blocks", sets("text").alias("found"))
    placed = whole.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    placed = placed.select(
        "root", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"),
        (F.col("own") > F.col("other")).cast("int").alias("side"), "text_id", "copies", "found.*",
    )
    place = ["root", "first", "second"]
    placed = placed.repartition(*place).sortWithinPartitions(*place, "text_id")
    return placed.mapInPandas(compare, "text_id long, root long, n_links long")


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """For each document: doc_id, class_id and n_links.

    Two documents are linked if their sets of five-word shingles have a Jaccard
    similarity of at least ``threshold``; a text of one to four words is one
    shingle. ``n_links`` counts a document's links, copies included. ``class_id``
    is the largest doc_id among the documents that links connect, directly or
    through others. Texts without words are linked to nothing. Rows without an id
    and repeated ids are treated as ``identified`` says.
    """
    docs = identified(docs).select("doc_id", "text")
    signed = stored(_signatures(docs), "signatures")
    some = signed.where("n_shingles > 0")
    key = ["set_a", "set_b", "n_shingles"]
    classes = some.groupBy(*key).agg(F.max("doc_id").alias("text_id"), F.count(F.lit(1)).alias("copies"))
    texts = some.select(F.col("doc_id").alias("text_id"), "bands").join(classes, "text_id").select("text_id", "n_shingles", "copies", "bands")
    near = stored(_candidates(texts), "candidates")
    links = stored(_compared(docs, near, threshold), "compared")

    joined = components(links.select(F.col("text_id").alias("a"), F.col("root").alias("b")))
    top = joined.join(joined.groupBy("root").agg(F.max("node").alias("class_id")), "root").select(F.col("node").alias("text_id"), "class_id")
    counts = links.groupBy("text_id").agg(F.sum("n_links").alias("n_links"))
    found = classes.join(top, "text_id", "left").join(counts, "text_id", "left")
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    found = found.select(*key, F.coalesce("class_id", "text_id").alias("class_id"), n_links.alias("n_links"))
    alone = signed.where("n_shingles = 0").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return some.join(found, key).select("doc_id", "class_id", "n_links").unionByName(alone)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class, the one with the largest doc_id; columns unchanged."""
    docs = identified(docs)
    dropped = near_duplicate_classes(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
