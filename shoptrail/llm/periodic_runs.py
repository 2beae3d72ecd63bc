"""Find periodic runs of words in documents, on a grammar of the texts.

A run is a stretch of words that repeats with a period of q words, holds the
period at least twice and cannot be extended on either side.  Generated or
scraped text that loops shows up as long runs.

1. *Grammar.*  As in Re-Pair, neighbouring symbols that occur together most
   often are replaced by a new symbol, until each document is one symbol.  All
   documents of a slice share the grammar.  Each round replaces many pairs at
   once: every pair that is more frequent than those it overlaps with.
2. *Boundaries.*  Every run crosses the boundary between the two halves of the
   smallest nonterminal that covers it.  So each nonterminal is searched once, for
   runs across its boundary, however often it occurs.  A run of period q has a
   match of words q apart next to the boundary or q words before it, which leaves
   few places to extend.
3. *Translation.*  The runs found are moved to every place where the nonterminal
   is derived.  Those cut off at its border are parts of a run that a larger
   nonterminal reports whole, and merge into it.

Words are runs of characters other than ASCII white space, compared by 64-bit
fingerprints.  Defined results: NULL, empty and blank texts have no runs and an
empty collapsed text.  Repeated rows each keep their result, other columns travel
along untouched, and an empty table gives an empty result.  A text is searched
whole in one task, in memory of some 300 times its number of words in bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm import words as W

MIN_LENGTH = 12

# Any match of words q apart that makes up a run of 12 words is at least six
# words long, so four equal neighbours lie on one side of each of its words.
_GRAM = 4
_CHUNK = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Nodes(NamedTuple):
    """Every derivation of a nonterminal: its rule, and the words it spans, cut at ``middle``."""

    rule: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    stop: np.ndarray


class Runs(NamedTuple):
    start: np.ndarray
    stop: np.ndarray
    period: np.ndarray


def _chosen_pairs(left: np.ndarray, right: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Pairs to replace in one round: their places, their numbers, and how many differ."""
    pairs, number, counts = np.unique(left[joined] << 32 | right[joined], return_inverse=True, return_counts=True)
    # More frequent pairs come first; frequencies count by their binary logarithm
    # and ties are broken at random, which keeps the number of rounds logarithmic.
    rank = np.empty(len(pairs), np.int64)
    rank[np.lexsort([W.mix(pairs.view(np.uint64)), np.frexp(counts)[1]])] = np.arange(len(pairs))
    weight = np.full(len(joined) + 2, -1)
    weight[1:-1][joined] = rank[number]
    here, before, after = weight[1:-1], weight[:-2], weight[2:]
    # Equal neighbours are one symbol repeated: every second pair is taken.
    places = np.arange(len(here))
    offset = places - np.maximum.accumulate(np.where(here != before, places, 0))
    taken = joined & (here >= before) & (here >= after) & (offset % 2 == 0)
    numbers = np.zeros(len(joined), np.int64)
    numbers[joined] = number
    at = np.flatnonzero(taken)
    return at, numbers[at], len(pairs)


def derive(values: np.ndarray, first: np.ndarray) -> Nodes:
    """The nonterminals of a common grammar of all rows, wherever they are derived."""
    symbol = np.unique(values, return_inverse=True)[1].astype(np.int64)
    start, stop = np.arange(len(values)), np.arange(1, len(values) + 1)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    fresh, found = len(values), []
    while len(symbol) and (joined := row[1:] == row[:-1]).any():
        at, number, pairs = _chosen_pairs(symbol[:-1], symbol[1:], joined)
        found.append(Nodes(fresh + number, start[at], start[at + 1], stop[at + 1]))
        symbol[at], stop[at] = fresh + number, stop[at + 1]
        fresh += pairs
        left = np.ones(len(symbol), bool)
        left[at + 1] = False
        symbol, start, stop, row = symbol[left], start[left], stop[left], row[left]
    return Nodes(*map(np.concatenate, zip(*found))) if found else Nodes(*[np.zeros(0, np.int64)] * 4)


class Matches:
    """Lengths of equal stretches, from hashes of all windows of 1, 2, 4, ... words."""

    def __init__(self, values: np.ndarray, longest: int):
        self.levels = [values]
        while (size := 1 << len(self.levels)) <= longest:
            half = self.levels[-1]
            self.levels.append(W.mix(half[:-(size // 2)] * _MULTIPLIER + half[size // 2:]))

    def after(self, at: np.ndarray, shift: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """How many words from ``at`` on equal those ``shift`` later, which stay before ``stop``."""
        size = np.zeros(len(at), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            hashes, here = self.levels[level], at + size
            fits = here + shift + (1 << level) <= stop
            here = np.where(fits, here, 0)
            size += (fits & (hashes[here] == hashes[here + np.where(fits, shift, 0)])).astype(np.int64) << level
        return size

    def before(self, at: np.ndarray, shift: np.ndarray, start: np.ndarray) -> np.ndarray:
        """How many words before ``at``, none before ``start``, equal those ``shift`` later."""
        size = np.zeros(len(at), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            hashes, here = self.levels[level], at - size - (1 << level)
            fits = here >= start
            here = np.where(fits, here, 0)
            size += (fits & (hashes[here] == hashes[here + np.where(fits, shift, 0)])).astype(np.int64) << level
        return size


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item repeated ``counts`` times: its number, and the repetition's, from 0."""
    item = np.repeat(np.arange(len(counts)), counts)
    return item, np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts)


def _crossing(matches: Matches, nodes: Nodes, least: int) -> tuple[np.ndarray, Runs]:
    """Runs across the boundaries of the given nonterminals, each next to its nonterminal's number."""
    values, grams = matches.levels[0], matches.levels[_GRAM.bit_length() - 1]
    half = (nodes.stop - nodes.start) // 2
    found = []
    for before in (False, True):
        item, period = _spread(np.minimum(half, nodes.middle - nodes.start if before else nodes.stop - nodes.middle))
        period += 1
        at = nodes.middle[item] - (period if before else 1)
        same = values[at] == values[at + period]
        item, period, at = item[same], period[same], at[same]
        back, last = np.maximum(at - _GRAM + 1, 0), len(grams) - 1
        near = (grams[np.minimum(at, last)] == grams[np.minimum(at + period, last)]) | (
            grams[np.minimum(back, last)] == grams[np.minimum(back + period, last)])
        found.append((item[near], period[near], at[near]))
    item, period, at = map(np.concatenate, zip(*found))
    start = at - matches.before(at, period, nodes.start[item])
    stop = at + matches.after(at, period, nodes.stop[item]) + period
    good = np.flatnonzero(stop - start >= np.maximum(least, 2 * period))
    good = good[np.lexsort([period[good], stop[good], start[good], item[good]])]
    item, start, stop, period = item[good], start[good], stop[good], period[good]
    # One stretch has many periods: the smallest one counts.
    new = np.append(True, (item[1:] != item[:-1]) | (start[1:] != start[:-1]) | (stop[1:] != stop[:-1]))[:len(item)]
    return item[new], Runs(start[new], stop[new], period[new])


def find_runs(values: np.ndarray, first: np.ndarray, least: int = MIN_LENGTH) -> Runs:
    """All runs of ``least`` values or more, by start and period; row r owns values first[r] to first[r + 1]."""
    nodes = derive(values, first)
    nodes = Nodes(*(x[nodes.stop - nodes.start >= least] for x in nodes))
    if not len(nodes.rule):
        return Runs(*[np.zeros(0, np.int64)] * 3)
    matches = Matches(values, int((nodes.stop - nodes.start).max()))
    order = np.argsort(nodes.rule, kind="stable")
    begin = np.flatnonzero(np.append(True, np.diff(nodes.rule[order]) != 0))
    uses = np.diff(np.append(begin, len(order)))
    once = Nodes(*(x[order[begin]] for x in nodes))
    work = np.cumsum(once.stop - once.start)
    found = []
    for part in np.split(np.arange(len(begin)), np.flatnonzero(np.diff(work // _CHUNK)) + 1):
        item, runs = _crossing(matches, Nodes(*(x[part] for x in once)), least)
        item = part[item]
        run, use = _spread(uses[item])
        move = nodes.start[order[begin[item[run]] + use]] - once.start[item[run]]
        found.append(Runs(runs.start[run] + move, runs.stop[run] + move, runs.period[run]))
    start, stop, period = map(np.concatenate, zip(*found))
    row = np.searchsorted(first, start, side="right") - 1
    cut = (start > first[row]) & (values[start - 1] == values[start - 1 + period])
    after = np.minimum(stop, len(values) - 1)
    cut |= (stop < first[row + 1]) & (values[after] == values[after - period])
    start, stop, period = start[~cut], stop[~cut], period[~cut]
    order = np.lexsort([period, start])
    return Runs(start[order], stop[order], period[order])


def collapsed_texts(words: W.Words, runs: Runs) -> pa.Array:
    """Texts without the words that repeat a run's first period; words are joined by one space."""
    edge = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(edge, runs.start + runs.period, 1)
    np.add.at(edge, runs.stop, -1)
    kept = np.cumsum(edge[:-1]) == 0
    data, ends = W.gather(np.append(words.data, np.uint8(0x20)), words.start[kept], words.end[kept] + 1)
    data[ends[1:] - 1] = 0x20
    rows = np.concatenate([[0], np.cumsum(kept)])[words.first]
    # The space behind each row's last word goes.
    filled = np.diff(rows) > 0
    data = np.delete(data, ends[rows[1:][filled]] - 1)
    offsets = ends[rows] - np.concatenate([[0], np.cumsum(filled)])
    return pa.LargeStringArray.from_buffers(len(rows) - 1, pa.py_buffer(offsets.astype("<i8").tobytes()), pa.py_buffer(data.tobytes()))


def _search(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.text_slices(batch, limit=W.SLICE_BYTES // 4):
                words = W.split_words(part.column("text"))
                runs = find_runs(W.fingerprints(words), words.first, least)
                row = np.searchsorted(words.first, runs.start, side="right") - 1
                found = pa.StructArray.from_arrays([runs.start - words.first[row], runs.stop - runs.start, runs.period], fields=list(_RUN))
                offsets = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.record_batch(
                    [part.column("row"), np.diff(words.first), pa.ListArray.from_arrays(pa.array(offsets), found),
                     collapsed_texts(words, runs).cast(pa.string())], names=["row", "n_words", "runs", "collapsed"])

    return run


def periodic_runs(docs: DataFrame, least: int = MIN_LENGTH) -> DataFrame:
    """The columns of ``docs`` but text in a struct ``row``, with ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` holds (start, length, period) in words, by start and period, of every
    run of ``least`` words or more, which has to be 12 at least.  ``collapsed`` is
    the text with only the first period of each run.
    """
    if least < MIN_LENGTH:
        raise ValueError(f"runs of fewer than {MIN_LENGTH} words are not searched")
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("row"), "text")
    row_type = rows.schema["row"].dataType.simpleString()
    runs_type = "array<struct<start:long,length:long,period:long>>"
    return rows.mapInArrow(_search(least), f"row {row_type}, n_words long, runs {runs_type}, collapsed string")


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the longest one, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs.select("doc_id", "text"))
    top = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("top", top).select(
        "row.doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"), "top.length",
        (-F.col("top.period")).alias("period"),
        F.floor(1000 * F.col("top.length") / -F.col("top.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
