"""Language of a text by error-correcting output codes.

Each language has a codeword. For each bit of the codewords a binary classifier
weighs a text's letter trigrams: how much more common each is in the languages
whose bit is 1 than in the others. The language whose codeword has the smallest
loss against all the classifiers' margins is chosen, so that a few wrong bits do
not matter; two languages with nearly equal loss make the text ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.documents import split_words

#: Hashed trigrams.
N_FEATURES = 1 << 14
UNKNOWN = "und"
#: Trigrams from which on a longer text gives no surer answer, and the scale of their mean weight.
ENOUGH, SCALE = 100, 0.1
_SLICE = 1 << 20


def trigram_counts(text: str) -> np.ndarray:
    """Counts of the byte trigrams in a text's words, hashed to N_FEATURES."""
    letters = np.frombuffer(b" " + b" ".join(split_words(text.lower())) + b" ", dtype=np.uint8)
    counts = np.zeros(N_FEATURES, dtype=np.int64)
    for at in range(0, len(letters) - 2, _SLICE):
        part = letters[at : at + _SLICE + 2].astype(np.uint32)
        code = part[:-2] << np.uint32(16) | part[1:-1] << np.uint32(8) | part[2:]
        counts += np.bincount(code * np.uint32(2654435761) >> np.uint32(18), minlength=N_FEATURES)
    return counts


def codewords(n: int) -> np.ndarray:
    """A row of -1 and 1 for each of n languages.

    Up to six languages get every way to part them in two; more get the random
    columns, of 200 draws, whose closest two rows differ most.
    """
    if n <= 6:
        parts = np.arange(1, 2 ** (n - 1)) if n > 1 else np.zeros(0, dtype=int)
        return np.array([(parts >> i & 1) * 2 - 1 for i in range(n)]).reshape(n, -1)
    random = np.random.default_rng(0)
    draws = (random.choice([-1, 1], (n, 8 * int(np.ceil(np.log2(n))) + 7)) for _ in range(200))
    return max(draws, key=lambda code: -np.max(code @ code.T - 2 * code.shape[1] * np.eye(n)))


@dataclass
class LanguageModel:
    """Languages, their codewords (a row each) and the classifiers' weights (a column for each bit)."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1 and whether a second language is about as likely."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        counts = trigram_counts(text)
        total = counts.sum()
        margins = counts @ self.weights / total * min(total, ENOUGH) * SCALE
        loss = np.logaddexp(0, -self.code * margins).sum(axis=1)
        odds = np.exp(loss.min() - loss)
        odds /= odds.sum()
        best = int(odds.argmax())
        return self.languages[best], float(odds[best]), bool(np.sum(odds > odds[best] / 2) > 1)


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """A model of the trigrams in all rows of ``labelled`` (text and lang); rows with a null in either are passed over.

    Tasks count trigrams by language; only the sums, N_FEATURES for each language,
    come to the driver. Without rows the model answers ``und`` to everything.
    """

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for rows in parts:
            for text, lang in zip(rows["text"], rows["lang"], strict=True):
                sums[lang] = sums.get(lang, 0) + trigram_counts(text)
        for lang, counts in sums.items():
            used = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "feature": used, "n": counts[used]})

    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    sums = rows.mapInPandas(count, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sums["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((N_FEATURES, 0)))
    shares = np.full((len(languages), N_FEATURES), 0.5)
    shares[[languages.index(x) for x in sums["lang"]], sums["feature"]] += sums["n"]
    shares /= shares.sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    if not code.size:
        return LanguageModel(languages, code, np.zeros((N_FEATURES, 0)))
    one, other = (side.T @ shares / side.sum(axis=0)[:, None] for side in ((code > 0) * 1.0, (code < 0) * 1.0))
    return LanguageModel(languages, code, np.log(one / other).T)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """For each row: doc_id, lang_pred, score and ambiguous. Null texts and texts without letters are ``und`` with score 0."""

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(model.predict, texts)), columns=["lang_pred", "score", "ambiguous"])

    return docs.select("doc_id", predict("text").alias("found")).select("doc_id", "found.*")
