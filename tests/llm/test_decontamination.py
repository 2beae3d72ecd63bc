"""Benchmark passages against a search for every window in every text."""

from __future__ import annotations

import random
import re

import numpy as np

from shoptrail.llm.decontamination import find_benchmark_passages

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def words_of(text):
    return WORD.findall((text or "").encode().translate(LOWER))


def expected(text, items, window):
    words, hit, names = words_of(text), set(), set()
    for name, item in items:
        parts = words_of(item)
        size = min(window, len(parts))
        windows = {tuple(parts[i:i + size]) for i in range(len(parts) - size + 1)} if size else set()
        for start in range(len(words) - size + 1):
            if tuple(words[start:start + size]) in windows:
                hit.update(range(start, start + size))
                names.add("" if name is None else str(name))
    return len(words), len(hit), sorted(names)


def check(spark, docs, rows, items, **options):
    table = spark.createDataFrame(items, "item_id long, text string")
    result = find_benchmark_passages(docs, table, **options).select("row.doc_id", "n_words", "n_hit", "items").collect()
    want = sorted((str(i), *expected(text, items, options.get("window", 10))) for i, text in rows)
    assert sorted((str(r[0]), *r[1:]) for r in result) == want


def test_odd_rows_and_items(spark, make_docs, odd_rows):
    items = [(1, "SHARED3, shared4; shared5"), (2, None), (3, "..."), (None, "no id"), (4, "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11"),
             (4, "one"), (5, "b b b"), (1, "SHARED3, shared4; shared5")]
    check(spark, make_docs(odd_rows), odd_rows, items)


def test_repeated_words_and_blocks(spark, make_docs):
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choices("abc", k=n))
    rows = [(i, text(rng.randint(0, 60))) for i in range(80)]
    items = [(i, text(rng.randint(1, 12))) for i in range(9)]
    check(spark, make_docs(rows), rows, items, window=7)
    check(spark, make_docs(rows), rows, items, window=7, block_bytes=40)


def test_without_items_or_documents(spark, make_docs):
    check(spark, make_docs([(1, "a b")]), [(1, "a b")], [])
    check(spark, make_docs([]), [], [(1, "a b")])


def test_spans_point_at_the_words(spark, make_docs):
    items = spark.createDataFrame([(1, "b c d")], "item_id long, text string")
    row = find_benchmark_passages(make_docs([(1, "a b c d e")]), items).first()
    assert np.frombuffer(row["spans"], "<i4").tolist() == [1, 3]
