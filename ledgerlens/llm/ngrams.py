"""Hashes of every run of n words in a text, without a Python step for each word."""

from __future__ import annotations

import functools

import numpy as np

from ledgerlens.llm.documents import split_words

_BASE = 0x9E3779B97F4A7C15
#: Words hashed at a time.
_SLICE = 1 << 18


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base modulo 2**64, and of its inverse."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def mix(values: np.ndarray) -> np.ndarray:
    """The values with all their bits spread over each other."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def ngram_hashes(text: str | None, n: int) -> np.ndarray:
    """A 64-bit hash of each run of n words, in order; a text of fewer words, but not none, is one run.

    A run's hash is the number with its bytes as digits, taken from running sums over the slice.
    """
    words = split_words(text)
    if not words:
        return np.zeros(0, dtype=np.uint64)
    n, parts = min(n, len(words)), []
    for at in range(0, len(words) - n + 1, _SLICE):
        data = np.frombuffer(b" ".join(words[at : at + _SLICE + n - 1]) + b" ", dtype=np.uint8)
        power, inverse = (x[: len(data)] for x in _powers(1 << (len(data) - 1).bit_length()))
        sums = np.append(np.uint64(0), np.cumsum(data * power))
        ends = np.flatnonzero(data == 32)
        starts = np.append(0, ends[:-1] + 1)[: len(ends) - n + 1]
        parts.append(mix((sums[ends[n - 1 :]] - sums[starts]) * inverse[starts]))
    return np.concatenate(parts)
