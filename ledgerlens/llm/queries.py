"""The text operators applied to whole tables in a folder, with digests in place of long results.

Each function takes a session and the folder that holds ``documents.parquet``
and the other tables it names.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.decontamination import benchmark_overlap
from ledgerlens.llm.documents import ascii_lower
from ledgerlens.llm.exact_dedup import exact_groups
from ledgerlens.llm.language_id import fit_languages, identify_languages
from ledgerlens.llm.line_dedup import drop_repeated_lines
from ledgerlens.llm.near_duplicates import near_duplicate_classes
from ledgerlens.llm.piece_encoding import encode_pieces
from ledgerlens.llm.pii_surrogates import replace_pii
from ledgerlens.llm.repeated_passages import repeated_passages
from ledgerlens.llm.source_mix import mixed_sizes
from ledgerlens.llm.token_counts import token_counts
from ledgerlens.llm.toxicity import THRESHOLD, fit_toxicity, toxicity_scores
from ledgerlens.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _fold(parts: int) -> Column:
    """A document's part of ``parts``, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each document that lie in passages of ``benchmark``, and whether they make it contaminated."""
    found = benchmark_overlap(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), _sha256(names).alias("items_sha256"), "contaminated")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a mix of all sources, at weights 1, 2 and 3 in turn, takes of each document."""
    return mixed_sizes(read_table(spark, tables, "documents"))


def exact_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which of equal texts stays, with the digest of each text as compared."""
    docs = read_table(spark, tables, "documents")
    digests = docs.select("doc_id", _sha256(F.coalesce(ascii_lower(F.col("text")), F.lit(""))).alias("text_sha256"))
    return exact_groups(docs).join(digests, "doc_id")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of each document; a third of the ids is held out from learning."""
    docs = read_table(spark, tables, "documents")
    held_out = (_fold(3) == 1).alias("held_out")
    found = identify_languages(docs, fit_languages(docs.where(_fold(3) != 1)))
    return found.select("doc_id", held_out, "lang_pred", "score", "ambiguous")


def repeated_line_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of each document, how many of them were dropped as repeated, and the digest of what stays."""
    kept = drop_repeated_lines(read_table(spark, tables, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of each document under the tokenizer TOKENIZER in the folder that TOKENIZER_DIR names."""
    return token_counts(read_table(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of each document's ids under PIECE_MODEL in the folder that TOKENIZER_DIR names, and of the text they decode to."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        found = encode_pieces(read_table(spark, tables, "documents"), file.read())
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), _sha256(ids).alias("ids_sha256"), _sha256(F.col("decoded")).alias("decoded_sha256"), "agreed")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of each document with its toxic sentences; a quarter of the ids is held out from learning."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    found = toxicity_scores(docs, fit_toxicity(docs, labels.where(_fold(4) != 2)))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "sentences")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The class of near-duplicate documents that each document is in, and how many others it resembles."""
    return near_duplicate_classes(read_table(spark, tables, "documents"))


def shared_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that share passages of 50 words or more with others, and where these lie."""
    return repeated_passages(read_table(spark, tables, "documents"))


def documents_with_surrogates(spark: SparkSession, tables: str) -> DataFrame:
    """Documents with personal data replaced under the key in SURROGATE_KEY, or a new one that nobody keeps."""
    return replace_pii(read_table(spark, tables, "documents"), os.environ.get("SURROGATE_KEY") or secrets.token_hex())
