"""Encoding and decoding with a SentencePiece vocabulary against the library, on made-up texts."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from ledgerlens.llm import piece_encoding

ALPHABET = " ▁  \n\tabcdeé中文字漢한글かなяжцш😀€0123..<>\x00​�²½'s"


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def texts():
    r = random.Random(3)
    odd = ["".join(r.choice(ALPHABET) for _ in range(r.randint(0, 60))) for _ in range(2000)]
    return [*odd, "", "the words of the text", "the" * 30_000, "中文" * 500, " " * 50, "<s>no tag</s>", "a" * 41]


def test_every_text_is_encoded_as_the_library_does(model, texts):
    encoder, library = piece_encoding.PieceEncoder(model), SentencePieceProcessor(model_proto=model)
    for text, (ids, agreed) in zip(texts, encoder.encode(texts), strict=True):
        assert (ids, agreed) == (library.encode(text, add_eos=True), True)


def test_both_ways_to_join_agree(model, texts):
    encoder = piece_encoding.PieceEncoder(model)
    for text in texts[:300]:
        assert encoder._join_short(text) == list(encoder._join(text))


def test_forgotten_words_are_encoded_again(model, texts, monkeypatch):
    monkeypatch.setattr(piece_encoding, "MEMORY", 10)
    encoder = piece_encoding.PieceEncoder(model)
    first = list(encoder.encode(texts[:50]))
    assert len(encoder.known) < 2000 and list(encoder.encode(texts[:50])) == first


def test_rows_keep_their_place(spark, model):
    rows = [(1, None, "x"), (2, "", "x"), (3, "Hello  world\n", "y"), (3, "Hello  world\n", "y"), (None, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = piece_encoding.encode_pieces(docs, model).collect()
    end = SentencePieceProcessor(model_proto=model).eos_id()
    assert sorted((r.doc_id or 0, r.decoded) for r in found) == [(0, "a"), (1, ""), (2, ""), (3, "Hello  world\n"), (3, "Hello  world\n")]
    assert all(r["ids"][-1] == end and r.agreed for r in found) and [r["ids"] for r in found if r.doc_id in (1, 2)] == [[end], [end]]
    assert piece_encoding.encode_pieces(docs.limit(0), model).count() == 0
