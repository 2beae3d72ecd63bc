"""Passage removal against a direct pass over all windows in order."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shoptrail.llm.substring_dedup import _pack, crowded_minimisers, remove_repeated_passages


def expected(rows, window):
    """(words, removed, kept text) per distinct row, by remembering every window seen so far."""
    seen, out = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for start in range(len(words) - window + 1):
            key = tuple(words[start:start + window])
            if key in seen:
                gone[start:start + window] = [True] * window
            seen.add(key)
        kept = b" ".join(w for w, g in zip(words, gone) if not g).decode()
        out[doc_id, text] = (len(words), sum(gone), kept)
    return out


def found(docs, rows, **options):
    result = remove_repeated_passages(docs, **options).select("row.doc_id", "n_words", "n_removed", "kept_text").collect()
    assert len(result) == len(rows)
    return result


def test_odd_rows(make_docs, odd_rows):
    want = expected(odd_rows, 20)
    by_result = {(i, *w) for (i, _), w in want.items()}
    assert {tuple(r) for r in found(make_docs(odd_rows), odd_rows)} == by_result


def test_many_overlapping_passages(make_docs):
    rng = random.Random(5)
    phrases = [" ".join(rng.choices("abcdefgh", k=rng.randint(3, 12))) for _ in range(12)]
    rows = [(i, " ".join(rng.choices(phrases, k=rng.randint(1, 9)))) for i in range(300)]
    want = expected(rows, 8)
    for crowd in ({}, {"crowd": 20, "sample": 1.0}, {"crowd": 0, "sample": 1.0}):
        for r in found(make_docs(rows).repartition(5), rows, window=8, seed=3, **crowd):
            assert (r["n_words"], r["n_removed"], r["kept_text"]) == want[r["doc_id"], rows[r["doc_id"]][1]]


def test_edges_of_a_common_passage_spread_over_buckets(make_docs):
    passage = " ".join(f"p{i}" for i in range(25))
    rows = [(i, " ".join([*(f"a{i}-{k}" for k in range(14)), passage, *(f"b{i}-{k}" for k in range(14))])) for i in range(2000)]
    docs = make_docs(rows)
    crowded = crowded_minimisers(docs, 20, 5, crowd=500, sample=1.0)
    assert 0 < len(crowded) < 20
    keyed = docs.selectExpr("doc_id", "text", "0L twin")
    packed = keyed.mapInArrow(_pack(20, 5, 16, crowded), "bucket int, strings binary, windows binary")
    sizes = {r[0]: r[1] for r in packed.groupBy("bucket").agg(F.sum(F.length("strings") + F.length("windows"))).collect()}
    assert len(sizes) == 16 and max(sizes.values()) < 2 * sum(sizes.values()) / 16


def test_layout_keeps_white_space(make_docs):
    passage = " ".join(map(str, range(20)))
    rows = [(1, passage), (2, f"first\n\nsecond  {passage}\nlast\n")]
    kept = {r["doc_id"]: r["kept_text"] for r in found(make_docs(rows), rows, layout=True)}
    assert kept == {1: passage, 2: "first\n\nsecond  last\n"}


def test_empty_table(make_docs):
    assert found(make_docs([]), []) == []
