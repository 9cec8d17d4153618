"""Toxic documents and the sentences that make them so, learned from labels of whole documents.

A document is toxic if any of its sentences is. Each sentence's score is a
logistic function of the telling word beginnings in it; a document's score is
the noisy-or of its sentences', and training fits that to the labels. A new
document's toxic sentences are then those with a high score of their own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.documents import identified, split_words

SENTENCE = re.compile(r"[^.!?\n]+")
#: Lengths in bytes of the word beginnings that serve as features.
BEGINNINGS = (4, 5, 6)
#: Score from which on a document, or a sentence, counts as toxic.
THRESHOLD = 0.3


def _features(words: list[bytes]) -> set[bytes]:
    return {word[:n] for word in words for n in BEGINNINGS}


def _logistic(x):
    return 1 / (1 + np.exp(-x))


@dataclass
class ToxicityModel:
    """Weights of word beginnings, and ``bias``: what a sentence without any of them has."""

    weights: dict[bytes, float]
    bias: float
    roots: frozenset[bytes] = field(init=False)

    def __post_init__(self):
        self.roots = frozenset(x[: BEGINNINGS[0]] for x in self.weights)

    def score(self, text: str | None) -> tuple[float, list[dict]]:
        """The document's score, and start, end and score of each toxic sentence.

        Sentences without a telling word count together as one, so that length alone makes no text toxic.
        """
        clean, found = 1 - _logistic(self.bias), []
        if text and not self.roots.isdisjoint({w[: BEGINNINGS[0]] for w in split_words(text)}):
            for sentence in SENTENCE.finditer(text):
                if known := self.weights.keys() & _features(split_words(sentence[0])):
                    score = float(_logistic(self.bias + sum(self.weights[x] for x in known)))
                    clean *= 1 - score
                    if score >= THRESHOLD:
                        found.append({"start": sentence.start(), "end": sentence.end(), "score": score})
        return float(1 - clean), found


def _telling(labelled: DataFrame, most: int) -> list[bytes]:
    """Up to ``most`` word beginnings that toxic documents hold far more often than others."""

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = (Counter(), Counter())
        for rows in parts:
            for text, toxic in zip(rows["text"], rows["toxic"], strict=True):
                seen[toxic].update(_features(split_words(text)))
        names = list(seen[0] | seen[1])
        yield pd.DataFrame({"feature": names, "n_toxic": [seen[1][x] for x in names], "n_other": [seen[0][x] for x in names]})

    totals = labelled.groupBy("toxic").count().collect()
    toxic, other = (sum(r["count"] for r in totals if r["toxic"] == x) for x in (1, 0))
    if not toxic:
        return []
    counts = labelled.select("text", "toxic").mapInPandas(count, "feature binary, n_toxic long, n_other long")
    counts = counts.groupBy("feature").agg(F.sum("n_toxic").alias("a"), F.sum("n_other").alias("b")).where("a >= 3")
    # How far the toxic share lies above the share of all documents, in standard deviations.
    share = toxic / (toxic + other)
    n = F.col("a") + F.col("b")
    excess = (F.col("a") - n * share) / F.sqrt(n * share * (1 - share) + 1)
    best = counts.select("feature", excess.alias("excess")).where("excess > 4").orderBy(F.desc("excess"), "feature").limit(most)
    return [bytes(r["feature"]) for r in best.collect()]


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = 12_000, max_features: int = 1_000) -> ToxicityModel:
    """A model fitted to about ``max_docs`` labelled documents, chosen by a hash of their ids.

    ``labels`` has doc_id and toxic (0 or 1). Rows with a null in either, and
    documents without a text, are passed over. Without toxic examples every
    text scores near 0.
    """
    labels = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    labels = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = max_docs / max(labels.count(), 1)
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    # At most about max_docs rows of two numbers.
    sample = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    names = _telling(sample, max_features)
    places = {x: i for i, x in enumerate(names)}

    @F.pandas_udf("array<array<int>>")
    def bags(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [sorted(places[x] for x in known) for s in SENTENCE.findall(text) if (known := places.keys() & _features(split_words(s)))])

    if not names:
        return ToxicityModel({}, -8.0)
    rows = sample.select("doc_id", "toxic", bags("text").alias("bags")).toPandas().sort_values("doc_id")
    return _train(names, rows["bags"].tolist(), rows["toxic"].to_numpy(dtype=float))


def _train(names: list[bytes], bags: list, toxic: np.ndarray, steps: int = 400, rate: float = 0.1, decay: float = 1e-6) -> ToxicityModel:
    """Weights and bias with the largest likelihood of the documents' labels under noisy-or, by Adam."""
    flat = [(doc, known) for doc, sentences in enumerate(bags) for known in sentences]
    doc = np.array([d for d, _ in flat], dtype=int)
    row = np.repeat(np.arange(len(flat)), [len(k) for _, k in flat])
    column = np.concatenate([k for _, k in flat]).astype(int) if flat else np.zeros(0, dtype=int)
    values = np.append(np.zeros(len(names)), -3.0)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        score = _logistic(values[-1] + np.bincount(row, values[column], minlength=len(flat)))
        plain = _logistic(values[-1])
        log_clean = np.bincount(doc, np.log1p(-np.minimum(score, 1 - 1e-9)), minlength=len(toxic)) + np.log1p(-plain)
        clean = np.exp(log_clean)
        # d log-likelihood / d log_clean: 1 for clean documents, -clean / (1 - clean) for toxic ones.
        pull = np.where(toxic == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0) / len(toxic)
        slope = pull[doc] * score
        gradient = np.append(np.bincount(column, slope[row], minlength=len(names)), slope.sum() + pull.sum() * plain) + decay * np.append(values[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        values -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(dict(zip(names, values[:-1].tolist(), strict=True)), float(values[-1]))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """For each row: doc_id, score and sentences (start, end and score of each toxic one). Null and empty texts have the score of a plain sentence."""

    @F.pandas_udf("score double, sentences array<struct<start: int, end: int, score: double>>")
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(model.score, texts)), columns=["score", "sentences"])

    return docs.select("doc_id", score("text").alias("found")).select("doc_id", "found.*")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the documents that score THRESHOLD or more; columns unchanged."""
    docs = identified(docs)
    toxic = toxicity_scores(docs, model).where(F.col("score") >= THRESHOLD).select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(*docs.columns)
