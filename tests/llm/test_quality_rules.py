"""Counts of the quality rules, the exact bound, and the rate of falsely rejected documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from fractions import Fraction

from shoptrail.llm.quality_rules import CUTOFFS, FALSE_REJECTION, at_most, choose_cutoff, judge_quality

WORD = re.compile("[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_odd_rows(spark, make_docs, odd_rows):
    rows = [*odd_rows, (20, "a#b\n\na#b\n \né & é\na#b"), (21, "1 2 3 4 5 6 7 8 9 " * 5)]
    labels = spark.createDataFrame([(5, 1), (5, 1), (99, 1), (None, 0)], "doc_id long, quality int")
    found = judge_quality(make_docs(rows), labels).collect()
    want = sorted((str(i), *counts(t)) for i, t in rows)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert sorted((str(r["row"]["doc_id"]), *(r[n] for n in names)) for r in found) == want
    for r in found:
        failed = r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"]
        assert (r["base_failed"], r["kept"]) == (failed, not failed)  # too few labels to reject by strain
    assert judge_quality(make_docs([]), labels).count() == 0


def test_exact_binomial_bound():
    for trials, successes, rate in [(30, 2, 0.1), (200, 0, 0.01), (7, 7, 0.5)]:
        p = Fraction(rate)
        exact = sum(math.comb(trials, k) * p ** k * (1 - p) ** (trials - k) for k in range(successes + 1))
        assert math.isclose(at_most(successes, trials, rate), exact, rel_tol=1e-9)


def test_false_rejections_stay_within_the_limit():
    rng, broken = random.Random(8), 0
    for _ in range(200):
        # Of all good documents, the share above cutoff c is 0.02 / (1 + 10 c) here.
        strains = [0.1 * (0.02 / max(rng.random(), 1e-9) - 1) for _ in range(3000)]
        cutoff = choose_cutoff(len(strains), [sum(s > c for s in strains) for c in CUTOFFS], error=0.05)
        broken += 0.02 / (1 + 10 * cutoff) > FALSE_REJECTION
    assert broken <= 20


def test_few_labels_reject_nothing():
    assert choose_cutoff(50, [0] * len(CUTOFFS), error=0.05) == math.inf


def test_junk_is_rejected_and_good_text_kept(spark, make_docs):
    """Invented texts: the junk carries a symbol behind every word."""
    rng = random.Random(1)
    text = lambda mark: " ".join(f"word{rng.randint(0, 5000)}{mark}" for _ in range(40))
    rows = [(i, text("##" if i % 10 == 0 else "")) for i in range(3000)]
    labels = spark.createDataFrame([(i, int(i % 10 != 0)) for i in range(0, 3000)], "doc_id long, quality int")
    kept = {r[0] for r in judge_quality(make_docs(rows), labels).where("kept").select("row.doc_id").collect()}
    assert kept == {i for i in range(3000) if i % 10}
