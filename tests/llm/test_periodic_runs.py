"""Periodic runs against a search of every period, on small tables and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shoptrail.llm.periodic_runs import derive, find_runs, periodic_runs, run_summary


def plain_runs(words, least=12):
    """All runs, by comparing the text with itself at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= max(least, 2 * period):
                    found.setdefault((start, i + period - start), period)
                start = None
    return sorted((start, period, length) for (start, length), period in found.items())


def invented_words(rng):
    """Words from a small vocabulary, with loops, loops of loops and long copies."""
    words = []
    for _ in range(rng.randint(0, 6)):
        part = [rng.choice("abcdefgh"[:rng.randint(1, 8)]) for _ in range(rng.randint(1, 12))]
        words += part * rng.choice([1, 2, 3, 9])
        words += words[-rng.randint(1, 30):] * rng.choice([0, 1, 2])
    return words


@pytest.mark.parametrize("seed", range(5))
def test_equals_search_of_every_period(seed):
    rng = random.Random(seed)
    texts = [invented_words(rng) for _ in range(300)]
    first = np.cumsum([0, *map(len, texts)])
    values = np.array([ord(w) for t in texts for w in t], np.uint64)
    runs = find_runs(values, first)
    row = np.searchsorted(first, runs.start, side="right") - 1
    got = [[] for _ in texts]
    for r, start, stop, period in zip(row, runs.start, runs.stop, runs.period):
        got[r].append((start - first[r], period, stop - start))
    assert got == [plain_runs(t) for t in texts]


def test_grammar_derives_each_word_once():
    values = np.array([1, 2, 1, 2, 3, 3, 3, 3, 3, 1, 2, 3, 9], np.uint64)
    nodes = derive(values, np.array([0, 9, 9, 13]))
    assert len(nodes.rule) == 11  # one less than its words per row
    spelled = {}
    for rule, start, stop in zip(nodes.rule, nodes.start, nodes.stop):
        assert spelled.setdefault(rule, values[start:stop].tolist()) == values[start:stop].tolist()
    assert len(spelled) < 11


def test_one_repeated_word_takes_few_steps():
    runs = find_runs(np.full(200_000, 7, np.uint64), np.array([0, 200_000]))
    assert [x.tolist() for x in runs] == [[0], [200_000], [1]]


def test_odd_rows(make_docs, odd_rows):
    rows = [*odd_rows, (20, "a " * 7 + "b\t" + "a b c " * 5), (21, "x y\n" * 6), (21, "x y\n" * 6), (22, "日本 é " * 8 + "end")]
    got = sorted((str(r["row"]["doc_id"]), r["n_words"], [(x["start"], x["period"], x["length"]) for x in r["runs"]], r["collapsed"])
                 for r in periodic_runs(make_docs(rows).repartition(3)).collect())
    want = []
    for doc_id, text in rows:
        words = (text or "").encode().split()
        runs = plain_runs(words) if len(words) < 1000 else [(0, 9973, 40_000)]
        gone = {i for start, period, length in runs for i in range(start + period, start + length)}
        want.append((str(doc_id), len(words), runs, b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    assert got == sorted(want)


def test_summary_names_the_longest_run(make_docs):
    found = {r["doc_id"]: r for r in run_summary(make_docs([(1, "a b " * 8 + "c " * 16), (2, None)])).collect()}
    assert (found[1]["n_runs"], found[1]["start"], found[1]["length"], found[1]["period"]) == (2, 0, 16, 2)
    assert found[1]["exponent_milli"] == 8000
    assert found[2]["n_runs"] == 0 and found[2]["start"] is None and found[2]["runs_sha256"] == found[2]["collapsed_sha256"]


def test_empty_table(make_docs):
    assert periodic_runs(make_docs([])).count() == 0
