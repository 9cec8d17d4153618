"""SentencePiece encoding and decoding of whole texts with merge-type vocabularies.

A text starts as single characters. An agenda holds every adjacent pair that
the vocabulary knows as one piece, ordered by the piece's score and then from
left to right; the best pair is joined until none is left. Where no piece of the
vocabulary reaches from a word into its surroundings, words are encoded apart
from each other and common ones are remembered. The sentencepiece library
encodes each batch's new words too, and its ids hold where the two differ.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: How the vocabulary writes a space.
SPACE = "▁"
#: Letters, or other characters, with the spaces before them.
WORDS = re.compile(r"▁*[^\W\d_²³¹¼½¾]+|▁*(?:[^\w▁]|[\d_²³¹¼½¾])+|▁+")
WHOLE = re.compile(r".+", re.DOTALL)
#: A character that joins no other.
FENCE = "\n"
#: Words that a Python worker remembers, and characters of text that it takes at a time.
MEMORY, BLOCK_CHARS = 400_000, 300_000
#: Up to this length, looking through a plain list finds the best pair sooner than a heap does.
SHORT = 40
NEVER = math.inf


class PieceEncoder:
    """Encodes texts as the library does for a model of merge type with byte fallback."""

    def __init__(self, model: bytes):
        self.library = library = SentencePieceProcessor(model_proto=model)
        ids = range(library.vocab_size())
        self.bytes = [i for i in ids if library.is_byte(i)]
        texts = {i: library.id_to_piece(i) for i in ids if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))}
        self.ids = {text: i for i, text in texts.items()}
        if len(self.bytes) != 256 or any(map(library.is_unused, ids)) or any(FENCE in text for text in self.ids):
            raise ValueError("only vocabularies with byte fallback, without unused pieces and line breaks, are supported")
        #: Smaller is better.
        self.ranks = {text: -library.get_score(i) for i, text in texts.items()}
        self.parts = (WORDS if all(map(WORDS.fullmatch, self.ids)) else WHOLE).findall
        self.known: dict[str, tuple[int, ...]] = {}
        self.corrected: set[str] = set()

    def merged(self, part: str) -> tuple[int, ...]:
        """Ids of a part of a text that no piece reaches across."""
        found: list[int] = []
        for piece in self._join_short(part) if len(part) <= SHORT else self._join(part):
            known = self.ids.get(piece)
            found.extend([known] if known is not None else [self.bytes[b] for b in piece.encode()])
        return tuple(found)

    def _join_short(self, part: str) -> list[str]:
        pieces, rank = list(part), self.ranks.get
        agenda = [rank(pair, NEVER) for pair in map(str.__add__, part, part[1:])]
        while agenda and (best := min(agenda)) < NEVER:
            i = agenda.index(best)
            pieces[i] = pair = pieces[i] + pieces.pop(i + 1)
            del agenda[i]
            if i:
                agenda[i - 1] = rank(pieces[i - 1] + pair, NEVER)
            if i < len(agenda):
                agenda[i] = rank(pair + pieces[i + 1], NEVER)
        return pieces

    def _join(self, part: str) -> Iterator[str]:
        """The same for parts of any length: joined neighbours are skipped, not moved."""
        pieces, rank = list(part), self.ranks.get
        after, before = list(range(1, len(pieces) + 1)), list(range(-1, len(pieces) - 1))
        agenda = [(rank(pair), i, pair) for i, pair in enumerate(map(str.__add__, part, part[1:])) if pair in self.ranks]
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            if not pieces[left] or right == len(pieces) or pieces[left] + pieces[right] != pair:
                continue  # one of the two has been joined to another piece since
            pieces[left], pieces[right] = pair, ""
            after[left] = end = after[right]
            if end < len(pieces):
                before[end] = left
                if (longer := pair + pieces[end]) in self.ranks:
                    heappush(agenda, (rank(longer), left, longer))
            start = before[left]
            if start >= 0 and (longer := pieces[start] + pair) in self.ranks:
                heappush(agenda, (rank(longer), start, longer))
        return filter(None, pieces)

    def learn(self, parts: list[str]) -> None:
        """Encode parts and hold them against what the library makes of them behind a FENCE."""
        start = len(self.library.encode(FENCE))
        for part, checked in zip(parts, self.library.encode([FENCE + part for part in parts], num_threads=1), strict=True):
            own, checked = self.merged(part), tuple(checked[start:])
            self.known[part] = checked
            if own != checked:
                self.corrected.add(part)

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], bool]]:
        """For each whole text its ids, the end id last, and whether the library agreed with all of them."""
        split = [self.parts(self.library.normalize(text)) for text in texts]
        self.learn(list(set().union(*split) - self.known.keys()))
        for parts in split:
            ids = list(chain.from_iterable(map(self.known.__getitem__, parts)))
            yield [*ids, self.library.eos_id()], not self.corrected or self.corrected.isdisjoint(parts)
        if len(self.known) > MEMORY:  # the oldest half holds the common words
            for word in list(islice(reversed(self.known), MEMORY // 2)):
                del self.known[word]


@functools.lru_cache(1)
def encoder_of(model: bytes) -> PieceEncoder:
    """The encoder that a Python worker keeps, with the words it remembers, from task to task."""
    return PieceEncoder(model)


def _blocks(texts: Iterable[str]) -> Iterator[list[str]]:
    """Texts in lists of about BLOCK_CHARS characters."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """For each row: doc_id, ids (array of int, the end id last), decoded (text) and agreed.

    ``model`` is the content of a SentencePiece model file of merge type. Null
    and empty texts give the end id alone. ``decoded`` is what the library makes
    of the ids. ``agreed`` is false where the library's ids replaced others. Rows are independent of each other:
    repeated rows and rows without an id each give a row.
    """
    settings = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("ids array<int>, decoded string, agreed boolean")
    def encode(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = encoder_of(settings.value)
        for texts in parts:
            for block in _blocks(texts):
                rows = [(np.array(ids, dtype="int32"), encoder.library.decode(ids), agreed) for ids, agreed in encoder.encode(block)]
                yield pd.DataFrame(rows, columns=["ids", "decoded", "agreed"])

    return docs.select("doc_id", encode(F.coalesce("text", F.lit(""))).alias("found")).select("doc_id", "found.*")
