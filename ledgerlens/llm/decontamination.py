"""Test questions that leaked into documents, found by Wu-Manber search over words.

A window is 13 words of a benchmark item in a row. The search looks at two words
at the end of where a window could lie. A shift table says how far the search may
jump, since no window holds those words further right; where it says nothing, the
jump is longest. Where the two words can end a window, the windows in that bucket
are compared with the text word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.documents import identified, split_words

WINDOW = 13
#: Characters of benchmark text compiled into one set of tables; a larger benchmark takes more searches.
BLOCK_CHARS = 8 << 20


class WindowSearch:
    """Shift tables and buckets for word windows; ``windows`` maps each to the ids of its items."""

    def __init__(self, windows: dict[tuple[bytes, ...], list]):
        self.shortest = min(map(len, windows))
        self.block = min(2, self.shortest)
        self.longest_jump = self.shortest - self.block + 1
        self.jumps: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], list] = defaultdict(list)
        for words, items in windows.items():
            # Only the first ``shortest`` words of a window enter the tables.
            for end in range(self.block, self.shortest + 1):
                key = words[end - self.block : end]
                self.jumps[key] = min(self.jumps.get(key, self.longest_jump), self.shortest - end)
            self.buckets[key].append((list(words), items))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, list]]:
        """(first word, word after the last, item ids) of each occurrence of each window."""
        at, size, block, shortest = self.shortest, len(words), self.block, self.shortest
        jump, longest = self.jumps.get, self.longest_jump
        while at <= size:
            key = tuple(words[at - block : at])
            step = jump(key, longest)
            if step:
                at += step
                continue
            start = at - shortest
            for window, items in self.buckets[key]:
                if words[start : start + len(window)] == window:
                    yield start, start + len(window), items
            at += 1


def item_windows(items: list[tuple[int, str | None]], window: int = WINDOW) -> list[dict[tuple[bytes, ...], list]]:
    """Windows of items in two groups: full ones, and whole items that are shorter. Items without words have none."""
    groups: list[dict[tuple[bytes, ...], list]] = [defaultdict(list), defaultdict(list)]
    for item, text in items:
        words = split_words(text)
        for at in range(max(len(words) - window, 0) + 1 if words else 0):
            key = tuple(words[at : at + window])
            if item not in groups[len(key) < window][key]:
                groups[len(key) < window][key].append(item)
    return [g for g in groups if g]


def _benchmark_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Items with an id and a text, as many at a time as BLOCK_CHARS hold."""
    block, chars = [], 0
    for item, text in benchmark.where("item_id is not null and text is not null").select("item_id", "text").toLocalIterator():
        block.append((item, text))
        chars += len(text)
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    yield block


def _search(docs: DataFrame, items: list[tuple[int, str]], window: int) -> DataFrame:
    searches: list[WindowSearch] = []

    @F.pandas_udf("n_words long, hits array<int>, items array<long>")
    def scan(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        if not searches:
            searches.extend(WindowSearch(g) for g in item_windows(items, window))
        for texts in parts:
            rows = []
            for text in texts:
                words = split_words(text)
                hits, found = set(), set()
                for search in searches:
                    for start, end, ids in search.find(words):
                        hits.update(range(start, end))
                        found.update(ids)
                rows.append((len(words), sorted(hits), sorted(found)))
            yield pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    return docs.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, min_percent: int = 5) -> DataFrame:
    """For each document: doc_id, n_words, n_hit, items (ids of the items found) and contaminated.

    A word is hit if it lies in an occurrence of a window of a benchmark item; an
    item shorter than a window counts as one whole. A document is contaminated if
    any word is hit and hits make up at least ``min_percent`` of its words. Null
    and empty texts have no words. Benchmark rows without an id or words are
    passed over. Rows of ``docs`` without an id and repeated ids are treated as
    ``identified`` says.
    """
    docs = identified(docs).select("doc_id", "text")
    parts = [_search(docs, items, window) for items in _benchmark_blocks(benchmark)]
    found = parts[0]
    if len(parts) > 1:
        for part in parts[1:]:
            found = found.unionByName(part)
        found = found.groupBy("doc_id").agg(
            F.max("n_words").alias("n_words"),
            F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
        )
    n_hit = F.size("hits").cast("long")
    contaminated = (n_hit > 0) & (n_hit * 100 >= F.col("n_words") * min_percent)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), "items", contaminated.alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``benchmark_overlap`` calls contaminated; columns unchanged."""
    docs = identified(docs)
    found = benchmark_overlap(docs, benchmark).where("contaminated").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
