"""A training corpus from raw documents: clean, deduplicated, free of test questions and mixed by source."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.decontamination import drop_contaminated
from ledgerlens.llm.documents import stored
from ledgerlens.llm.exact_dedup import drop_exact_duplicates
from ledgerlens.llm.near_duplicates import drop_near_duplicates
from ledgerlens.llm.source_mix import mixed_sizes
from ledgerlens.llm.toxicity import drop_toxic, fit_toxicity
from ledgerlens.sources.tables import read_table


def clean(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that a model of the labelled ones doesn't find toxic."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, tables, "labels")))


def unique(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def distinct(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def untested(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark questions worth mentioning."""
    return drop_contaminated(docs, read_table(spark, tables, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    return mixed_sizes(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", clean),
    ("exact duplicates", unique),
    ("near duplicates", distinct),
    ("benchmark decontamination", untested),
    ("source mix", mixed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``; each one's result is stored before the next begins."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
