"""Passages of 50 words or more that several documents share, by sparse suffix arrays.

Of each text only the suffixes at anchors are kept: the places whose run of
words has the lowest hash nearby. Equal passages choose the same places, whatever
surrounds them, and so have suffixes with a common beginning. Sorted by what
follows, these are neighbours; all of one beginning are compared, and matches
extended to the left and to the right. Where too many suffixes begin alike to
compare each with each, hashes of all their passages of 50 words are counted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.documents import identified, sifted, stored
from ledgerlens.llm.ngrams import ngram_hashes

MIN_WORDS = 50
#: Words of the hashed run, and the runs in a row of which one is chosen.
RUN, SPAN = 8, 32
#: Bytes that stand for a word in the stored surroundings of a suffix.
WORD_BYTES = 2
#: The anchor of a shared passage has at least so many of its words from there on.
BEGINNING = MIN_WORDS - SPAN + 1
#: Suffixes with one beginning that are compared each with each; more are left to hashes.
NEIGHBOURS = 32


def anchors(text: str | None) -> np.ndarray:
    """For each run of MIN_WORDS words in a text, in order: the place of the lowest hash, the first of equals, in its first SPAN runs of RUN words."""
    runs = ngram_hashes(text, RUN)
    count = len(runs) - (MIN_WORDS - RUN)
    if count <= 0:
        return np.zeros(0, dtype=np.int64)
    return np.lib.stride_tricks.sliding_window_view(runs, SPAN)[:count].argmin(axis=1) + np.arange(count)


def _suffixes(docs: DataFrame) -> DataFrame:
    """doc_id, at (an anchor's first word) and head (the hash of BEGINNING words from there on)."""

    @F.pandas_udf("at array<int>, head array<long>")
    def choose(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            places = np.unique(anchors(text))
            heads = ngram_hashes(text, BEGINNING)[places] if len(places) else places
            out.append((places.astype(np.int32), heads.astype(np.int64)))
        return pd.DataFrame(out, columns=["at", "head"])

    return docs.select("doc_id", choose("text").alias("x")).select("doc_id", F.explode(F.arrays_zip("x.at", "x.head")).alias("x")).select("doc_id", "x.*")


def _surroundings(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``places`` with the codes of MIN_WORDS words from there on (after) and of those before, read backwards."""

    @F.pandas_udf("after array<binary>, before array<binary>")
    def cut(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        out = []
        for text, starts in zip(texts, places, strict=True):
            codes = ngram_hashes(text, 1).view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES]
            back = codes[::-1]
            ends = len(codes) - starts
            out.append(([codes[at : at + MIN_WORDS].tobytes() for at in starts], [back[at : at + MIN_WORDS].tobytes() for at in ends]))
        return pd.DataFrame(out, columns=["after", "before"])

    lists = places.groupBy("doc_id").agg(F.collect_list(F.struct("at", "head")).alias("places"))
    found = docs.join(lists, "doc_id").select("doc_id", "places", cut("text", "places.at").alias("x"))
    zipped = F.arrays_zip("places.at", "places.head", "x.after", "x.before")
    return found.select("doc_id", F.explode(zipped).alias("x")).select("doc_id", "x.*")


def _common(a: bytes, b: bytes) -> int:
    """Words that two stretches of word codes have in common from their beginning on."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size // WORD_BYTES
    differ = np.frombuffer(a[:size], np.uint8) != np.frombuffer(b[:size], np.uint8)
    return int(differ.argmax()) // WORD_BYTES


def _compared(group: list[tuple]) -> Iterator[tuple]:
    """(doc_id, start, end, other_id) of each suffix that shares MIN_WORDS with one of another document.

    ``group`` holds (head, after, before, doc_id, at), sorted. Other_id is the lowest such document.
    """
    best: dict[int, tuple] = {}
    follow = [_common(x[1], y[1]) for x, y in zip(group, group[1:])]
    for i, (_, _, before, doc, _) in enumerate(group):
        right = MIN_WORDS
        for j in range(i + 1, len(group)):
            # Sorted suffixes have in common what all neighbours between them have.
            right = min(right, follow[j - 1])
            rival = group[j]
            if rival[3] != doc and (left := _common(before, rival[2])) + right >= MIN_WORDS:
                for k, other in ((i, rival[3]), (j, doc)):
                    old = best.get(k, (0, 0, other))
                    best[k] = max(old[0], left), max(old[1], right), min(old[2], other)
    for i, (left, right, other) in best.items():
        yield group[i][3], group[i][4] - left, group[i][4] + right, other


def _matches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What ``_compared`` finds among sorted suffixes, of which all with one beginning are in the same task."""
    rows = chain.from_iterable(part.itertuples(index=False, name=None) for part in parts)
    found = [x for _, group in groupby(rows, itemgetter(0)) for x in _compared(list(group))]
    yield pd.DataFrame(found, columns=["doc_id", "start", "end", "other_id"])


def _crowded(docs: DataFrame, heads: DataFrame) -> DataFrame:
    """doc_id, start, end and other_id of each run of MIN_WORDS words whose anchor has one of ``heads`` and that another document holds."""

    @F.pandas_udf("start array<int>, head array<long>, hashes array<array<long>>")
    def cut(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            places = anchors(text)
            if not len(places):
                out.append(([], [], []))
                continue
            starts = np.append(0, np.flatnonzero(np.diff(places)) + 1)
            heads = ngram_hashes(text, BEGINNING)[places[starts]]
            hashes = np.split(ngram_hashes(text, MIN_WORDS).view(np.int64), starts[1:])
            out.append((starts.astype(np.int32), heads.view(np.int64), hashes))
        return pd.DataFrame(out, columns=["start", "head", "hashes"])

    runs = docs.select("doc_id", cut("text").alias("x")).select("doc_id", F.explode(F.arrays_zip("x.start", "x.head", "x.hashes")).alias("x"))
    runs = stored(sifted(runs.select("doc_id", "x.*"), "head", heads).select("doc_id", "start", "hashes"), "crowded")
    runs = runs.select("doc_id", "start", F.posexplode("hashes").alias("after", "hash")).select("doc_id", (F.col("start") + F.col("after")).alias("start"), "hash")
    common = runs.groupBy("hash").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    other = F.when(F.col("doc_id") == F.col("a"), F.col("b")).otherwise(F.col("a"))
    return runs.join(common, "hash").select("doc_id", "start", (F.col("start") + MIN_WORDS).alias("end"), other.alias("other_id"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents that share a passage of MIN_WORDS words or more with another: doc_id, n_repeated and passages.

    ``passages`` holds start and end (words, counted from 0), apart from each other
    and in order, with ``other_id``: the lowest doc_id met among those that share
    it. ``n_repeated`` counts their words. Words are compared without case (A-Z)
    and punctuation. Documents without such a passage, null and short texts give
    no row. Rows without an id and repeated ids are treated as ``identified`` says.
    """
    docs = identified(docs).select("doc_id", "text")
    suffixes = stored(_suffixes(docs), "suffixes")
    shared = suffixes.groupBy("head").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n")).where("a < b")
    shared = stored(shared.select("head", "n"), "beginnings")
    few, many = (shared.where(x).select("head") for x in (F.col("n") <= NEIGHBOURS, F.col("n") > NEIGHBOURS))
    near = _surroundings(docs, suffixes.join(few, "head")).select("head", "after", "before", "doc_id", "at")
    ordered = near.repartition("head").sortWithinPartitions("head", "after")
    spans = ordered.mapInPandas(_matches, "doc_id long, start int, end int, other_id long").unionByName(_crowded(docs, many))

    @F.pandas_udf("array<struct<start: int, end: int, other_id: long>>")
    def joined(lists: pd.Series) -> pd.Series:
        return lists.map(_joined)

    spans = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end", "other_id")).alias("spans"))
    words = F.aggregate("passages", F.lit(0), lambda n, x: n + x["end"] - x["start"]).cast("long")
    return spans.select("doc_id", joined("spans").alias("passages")).select("doc_id", words.alias("n_repeated"), "passages")


def _joined(spans: Iterable[dict]) -> list[dict]:
    """Spans with those that overlap or touch made one."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda x: (x["start"], x["end"])):
        if out and span["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], span["end"])
            out[-1]["other_id"] = min(out[-1]["other_id"], span["other_id"])
        else:
            out.append(dict(span))
    return out
