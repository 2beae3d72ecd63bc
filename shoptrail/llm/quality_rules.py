"""Filter documents by quality rules whose cutoffs have a guaranteed error rate.

A document's strain is its worst rule value relative to that rule's usual
limit.  Each stratum (here: each language) rejects documents whose strain is
above its own cutoff.  Cutoffs are chosen on labelled documents: going from the
most lenient cutoff to the strictest, each is tested with an exact binomial
bound on the share of good documents that it rejects, and the last one to pass
before the first failure is taken.  Testing in a fixed order needs no correction
over the cutoffs; the error probability is divided by the number of strata.  So
with probability ``CONFIDENCE``, no stratum rejects more than ``FALSE_REJECTION``
of its good documents.  A stratum with too few labels to show that rejects
nothing by strain.

Documents that are very short or mostly made of repeated passages fail outright.

Defined results: NULL, empty and blank texts have no words and fail.  NULL is a
stratum of its own.  Labels without a document are ignored, and a document with
several labels counts once per label.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import words as W
from shoptrail.session import checkpoint_root
from shoptrail.sources.tables import table_path

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

FALSE_REJECTION = 0.01
CONFIDENCE = 0.95

# Usual limits of the rules, as shares: symbols per word, repeated lines among
# lines, repeated words among words, capitals among the letters A to Z.
LIMITS = {"n_symbols": ("n_words", 0.1), "n_dup_lines": ("n_lines", 0.3),
          "n_repeat_words": ("n_words", 0.2), "n_capitals": ("n_letters", 0.3)}
# Strains that may serve as a cutoff, from lenient to strict.
CUTOFFS = [round(4 * 0.9 ** k, 4) for k in range(40)]

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_letters"]


def _byte_class(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


_SYMBOL = _byte_class(SYMBOLS)
_CAPITAL = _byte_class(bytes(range(ord("A"), ord("Z") + 1)))
_LETTER = _CAPITAL | _byte_class(bytes(range(ord("a"), ord("z") + 1)))
_CHARACTER = np.array([b & 0xC0 != 0x80 for b in range(256)])  # first byte of a code point


def _per_row(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many marks each row has, given the rows' bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[bounds])


def repeated_words(words: W.Words, window: int) -> np.ndarray:
    """Per row: words inside a window that occurs more than once in the row."""
    row = words.rows()
    usable = np.flatnonzero(W.window_starts(words, window))
    key = W.window_hashes(W.fingerprints(words), window)[usable]
    key = W.mix(key + row[usable].astype(np.uint64))
    order = np.argsort(key)
    equal = key[order[1:]] == key[order[:-1]]
    again = np.zeros(len(usable), dtype=bool)
    again[order[1:][equal]] = True
    again[order[:-1][equal]] = True
    edge = np.zeros(len(row) + 1, dtype=np.int64)
    np.add.at(edge, usable[again], 1)
    np.add.at(edge, usable[again] + window, -1)
    return _per_row(np.cumsum(edge[:-1]) > 0, words.first)


def repeated_lines(text: str | None) -> tuple[int, int]:
    """(lines with a word, those equal to an earlier line)."""
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines), len(lines) - len(set(lines))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.text_slices(batch):
            texts = part.column("text")
            words = W.split_words(texts)
            data, offsets = W.text_bytes(texts)
            lines = np.array([repeated_lines(t) for t in texts.to_pylist()]).reshape(-1, 2)
            counts = {
                "n_words": np.diff(words.first),
                "word_chars": _per_row(W.NOT_SPACE[data] & _CHARACTER[data], offsets),
                "n_symbols": _per_row(_SYMBOL[data], offsets),
                "n_dup_lines": lines[:, 1],
                "n_repeat_words": repeated_words(words, REPEAT_WINDOW),
                "n_lines": lines[:, 0],
                "n_capitals": _per_row(_CAPITAL[data], offsets),
                "n_letters": _per_row(_LETTER[data], offsets),
            }
            yield pa.record_batch([part.column("row"), *(pa.array(counts[c], pa.int64()) for c in _COUNTS)],
                                  names=["row", *_COUNTS])


def measure(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` but text in a struct ``row``, with the counts that the rules use."""
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("row"), "text")
    types = "".join(f", {c} long" for c in _COUNTS)
    return rows.mapInArrow(_measure, f"row {rows.schema['row'].dataType.simpleString()}{types}")


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def strain() -> Column:
    """The worst rule value, where 1 is the rule's usual limit."""
    shares = [F.col(part) / F.greatest(F.col(whole), F.lit(1)) / limit for part, (whole, limit) in LIMITS.items()]
    return F.greatest(*shares)


def at_most(successes: int, trials: int, rate: float) -> float:
    """Exact probability of ``successes`` or fewer among ``trials`` of the given rate."""
    logs = [math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
            + k * math.log(rate) + (trials - k) * math.log1p(-rate) for k in range(successes + 1)]
    top = max(logs)
    return min(1.0, math.exp(top) * sum(math.exp(x - top) for x in logs))


def choose_cutoff(good: int, rejected: list[int], error: float, rate: float = FALSE_REJECTION) -> float:
    """The strictest cutoff shown to reject at most ``rate`` of the good documents.

    ``rejected`` has the good documents above each of CUTOFFS.
    """
    chosen = math.inf
    for cutoff, count in zip(CUTOFFS, rejected):
        if count > rate * good or at_most(count, good, rate) > error:
            break
        chosen = cutoff
    return chosen


def controlled_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str) -> dict[str | None, float]:
    """The cutoff of each stratum, from the labelled documents that pass the outright rules."""
    good = (
        measured.where(~base_failed()).select("row.doc_id", F.col(f"row.{stratum}").alias("stratum"), strain().alias("strain"))
        .join(labels.where("quality = 1").select("doc_id"), "doc_id")
    )
    above = [F.count_if(F.col("strain") > c).alias(f"above_{i}") for i, c in enumerate(CUTOFFS)]
    counts = good.groupBy("stratum").agg(F.count(F.lit(1)).alias("good"), *above).collect()
    error = (1 - CONFIDENCE) / max(1, len(counts))
    return {r["stratum"]: choose_cutoff(r["good"], list(r[2:]), error) for r in counts}


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The columns of ``docs`` but text in a struct ``row``, the counts, ``base_failed`` and ``kept``.

    ``docs`` has ``doc_id``, ``text`` and the stratum column; ``labels`` has
    ``doc_id`` and ``quality``, 1 for good documents.
    """
    checkpoint_root(docs.sparkSession)
    measured = measure(docs).checkpoint()  # one pass over the texts serves both steps
    cutoff = F.lit(math.inf)
    for name, value in controlled_cutoffs(measured, labels, stratum).items():
        cutoff = F.when(F.col(f"row.{stratum}").eqNullSafe(F.lit(name)), F.lit(value)).otherwise(cutoff)
    return measured.withColumns({"base_failed": base_failed(), "kept": ~base_failed() & (strain() <= cutoff)})


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality counts and whether it is kept."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text", "lang")
    judged = judge_quality(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")
