"""Held-out accuracy on invented languages, and odd rows."""

from __future__ import annotations

import random

import numpy as np

from shoptrail.llm.language_id import (UNKNOWN, WINDOW, fit_language_model, held_out, identify_language,
                                        sample_limit, text_windows)

SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "ein", "der"], "cc": ["é", "eau", "oux", "le"]}


def invented(lang, rng, words=30):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_held_out_accuracy_and_odd_rows(make_docs, odd_rows):
    rng = random.Random(4)
    known = {100 + i: rng.choice(sorted(SYLLABLES)) for i in range(240)}
    rows = [(i, invented(lang, rng), lang) for i, lang in known.items()] + [(i, t, None) for i, t in odd_rows]
    docs = make_docs(rows)
    network = fit_language_model(docs.where(~held_out()))
    found = identify_language(docs, network).select("row.doc_id", "text", "lang_pred", "score", held_out("row.doc_id").alias("out")).collect()
    assert len(found) == len(rows)
    test = [r for r in found if r["out"] and r["doc_id"] in known]
    assert len(test) > 50 and np.mean([r["lang_pred"] == known[r["doc_id"]] for r in test]) > 0.95
    for r in found:
        if not any(c.isalpha() for c in r["text"] or ""):
            assert (r["lang_pred"], r["score"]) == (UNKNOWN, 0)
        else:
            assert r["lang_pred"] in SYLLABLES and 0 <= r["score"] <= 1


def test_without_labels_or_rows(make_docs):
    docs = make_docs([(1, "some text", None)])
    assert fit_language_model(docs) is None
    assert identify_language(docs, None).first()["lang_pred"] == UNKNOWN
    assert identify_language(make_docs([]), None).count() == 0


def test_windows_cover_whole_texts():
    data, offsets = np.frombuffer(b"x" * (2 * WINDOW + 5) + b"yz", np.uint8), np.array([0, 2 * WINDOW + 5, 2 * WINDOW + 5, 2 * WINDOW + 7])
    windows, row, length = text_windows(data, offsets)
    assert row.tolist() == [0, 0, 0, 2] and length.tolist() == [WINDOW, WINDOW, 5, 2]
    assert bytes(windows[3][:3]) == b"yz\0"


def test_large_languages_keep_their_share_of_the_sample():
    for rows in (10 ** 9, 10 ** 11, 10 ** 13):
        assert abs(sample_limit(rows, 600) / 2 ** 63 * rows - 600) < 1
    assert sample_limit(5, 600) == 2 ** 63 - 1
