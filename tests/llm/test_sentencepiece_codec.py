"""Ids and decoded texts against the SentencePiece library."""

from __future__ import annotations

import random

import pytest
import sentencepiece

from shoptrail.llm.sentencepiece_codec import MODEL, PieceTable, encode_and_decode
from tests.llm.conftest import tokenizer_file


@pytest.fixture(scope="module")
def model():
    with open(tokenizer_file(MODEL), "rb") as file:
        data = file.read()
    return PieceTable(data), sentencepiece.SentencePieceProcessor(model_proto=data)


def test_random_texts(model):
    table, library = model
    rng = random.Random(1)
    letters = list("abcdetheing   \n\t▁éß日本語한국😀0123.,'-\x00 ")
    for _ in range(10_000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 40)))
        assert table.encode(text) == library.encode(text), repr(text)


def test_runs_of_spaces(model):
    table, library = model
    for count in range(60):
        for text in (" " * count, "a" + " " * count + "b", " " * count + "the"):
            assert table.encode(text) == library.encode(text)


def test_odd_table(make_docs, odd_rows, model):
    library = model[1]
    found = encode_and_decode(make_docs(odd_rows), tokenizer_file(MODEL)).select("row.doc_id", "ids", "decoded").collect()
    want = [(i, library.encode(text or ""), library.decode(library.encode(text or ""))) for i, text in odd_rows]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))
    assert encode_and_decode(make_docs([]), tokenizer_file(MODEL)).count() == 0
