"""Token counts of whole texts without encoding most of them.

A byte-level tokenizer first splits a text into pieces and then merges each piece
into tokens. Vocabulary strings that encode to one token by themselves are found
once, by encoding the vocabulary. A piece that is such a string counts as one;
only other pieces go through the merges, and each task remembers their counts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level BPE splits text into pieces before merging.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: The same for text of LATIN characters only, for which a faster pattern will do.
LATIN = re.compile(r"[\0-\x1b!-~ \xa1\xa7\xab\xbb\xbfÀ-ÖØ-öø-ɏ‐-‧]*")
LATIN_PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-zÀ-ÖØ-öø-ɏ]+| ?[0-9]+| ?[^\t-\r 0-9A-Za-zÀ-ÖØ-öø-ɏ]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
#: Characters outside these may be letters to one Unicode version and unassigned to another.
UNSURE = re.compile(r"[^\0-՗ऀ-౛ഀ-₎℀-ꟍ가-힣]")
#: Counts that a task keeps, and the longest piece that it keeps one for.
MEMORY, LONGEST = 400_000, 64

_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: Byte-level vocabularies write each byte as a character: visible ones as they are, others from U+0100 on.
BYTE_CHARACTERS = {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _SHOWN)}


class Remembered(dict):
    """Counts by text, found by ``count`` where missing and kept within MEMORY."""

    def __init__(self, count: Callable[[str], int], known: Iterable[str] = ()):
        super().__init__(dict.fromkeys(known, 1))
        self.count, self.limit = count, len(self) + MEMORY

    def __missing__(self, text: str) -> int:
        n = self.count(text)
        if len(text) <= LONGEST:
            if len(self) >= self.limit:
                for old in list(islice(reversed(self), MEMORY // 2)):
                    del self[old]
            self[text] = n
        return n


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Vocabulary strings that are one piece and encode to one token by themselves."""
    ids = range(tokenizer.get_vocab_size())
    texts = [tokenizer.decode([i], skip_special_tokens=False) for i in ids]
    codes = tokenizer.encode_batch(texts, add_special_tokens=False)
    return frozenset(t for i, t, code in zip(ids, texts, codes, strict=True) if code.ids == [i] and PIECE.fullmatch(t))


class TokenCounter:
    """Counts tokens as the tokenizer's ``encode`` does without begin, end or added special tokens."""

    def __init__(self, model: str, whole: frozenset[str] | None = None):
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.whole = whole_tokens(self.tokenizer) if whole is None else whole
        self.pieces = Remembered(self._merge, self.whole)
        special = [t["content"] for t in json.loads(model)["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, special))) if special else None

    def _merge(self, piece: str) -> int:
        if piece.isascii() and piece.isprintable():
            shown = piece.replace(" ", BYTE_CHARACTERS[32])
        else:
            shown = piece.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return len(self.tokenizer.model.tokenize(shown))

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        latin = LATIN.fullmatch(text)
        if not latin and UNSURE.search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        split = (LATIN_PIECE if latin else PIECE).findall
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.pieces.__getitem__, split(part))) for part in parts)


def _byte_level(model: str) -> bool:
    """Whether the rules that TokenCounter takes for granted are the tokenizer's own."""
    rules = json.loads(model)
    step = rules.get("pre_tokenizer") or {}
    plain = not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in rules["added_tokens"])
    return plain and rules.get("normalizer") is None and step.get("type") == "ByteLevel" and step.get("use_regex", True) and not step.get("add_prefix_space")


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """For each row: doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    ``tokenizer_path`` is the JSON file of a byte-level BPE tokenizer, read where
    the query is built. Null and empty texts have no tokens. Rows are independent
    of each other: repeated rows and rows without an id each give a row.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        model = file.read()
    if not _byte_level(model):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level tokenizer")
    settings = docs.sparkSession.sparkContext.broadcast((model, TokenCounter(model).whole))

    @F.pandas_udf("long")
    def count(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(*settings.value)
        for texts in parts:
            yield texts.map(counter.count).astype("int64")

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select("doc_id", n_bytes.alias("n_bytes"), count(F.coalesce("text", F.lit(""))).alias("n_tokens"))
    return counted.select("*", (F.col("n_tokens") > limit).alias("over_limit"))
