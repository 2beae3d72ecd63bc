"""Documents with the oddities that every operator has to take."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, n_words string, spans string"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build a documents table from (doc_id, text) or (doc_id, text, lang) rows, with columns named like results."""

    def build(rows):
        full = [(i, text, *(rest or ["en"]), "web", len(text or ""), "r", "w", "s") for i, text, *rest in rows]
        return spark.createDataFrame(full, SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Invented rows: missing ids and texts, blanks, repeated rows, odd white space, and one long text."""
    long = " ".join(f"w{i % 9973}" for i in range(40_000))
    passage = " ".join(f"Shared{i}" for i in range(30))
    return [
        (1, None), (2, ""), (3, " \t\n "), (None, "no id here"), (None, None), (4, "one"), (4, "one"),
        (5, f"start {passage} end"), (6, f"other start\n{passage}\x0bother end é日本"), (7, "b " * 50),
        (8, long), (9, long + " tail"), (10, passage), (11, "x" * 20_000), (12, "UPPER lower Upper"),
    ]
