"""Find passages of benchmark items in documents.

Every run of ``WINDOW`` item words is a window; a shorter item is one window.
A document word is hit when a document passage equal to a window covers it.

The join follows prefix filtering.  A passage can only equal a window if it
holds all of the window's words, so one necessary word is enough to find it:
the window's rarest, counted over all documents.  Documents are joined with the
windows on that word alone.  The word's position in the window and the window's
length rule out candidates that would cross the ends of a text, and the rest
are compared word by word.

Benchmarks are small next to a corpus, but nothing relies on it: items are
taken in blocks of a fixed size, and only the index of one block is sent to the
executors at a time.

Defined results: NULL, empty and wordless texts have no words and are hit by
nothing; items without words have no window.  Items that share an id count
once, and NULL ids count as one item named ''.  Without items, no document is
contaminated.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import words as W
from shoptrail.sources.tables import table_path

WINDOW = 10
# Bytes of item text whose index is sent to the executors at a time.
BLOCK_BYTES = 8 << 20

_FILTER_BITS = 20


class Index(NamedTuple):
    """Windows of some items, ordered by the word that documents are joined on."""

    anchor: np.ndarray  # fingerprint of the window's rarest word
    offset: np.ndarray  # its position in the window
    begin: np.ndarray   # first word of the window in ``words``
    length: np.ndarray
    item: np.ndarray
    words: np.ndarray   # fingerprints of all item words
    names: list[str]


def _item_words(texts: list[str | None]) -> tuple[W.Words, np.ndarray]:
    words = W.split_words(pa.array(texts, pa.string()), W.LETTER_OR_DIGIT, lower=True)
    return words, W.fingerprints(words)


def build_index(items: list[tuple[str, str | None]], counts: dict[int, int], window: int) -> Index:
    """Index the windows of ``(name, text)`` items; ``counts`` has each word's occurrences."""
    words, prints = _item_words([text for _, text in items])
    rarity = np.array([counts.get(int(p), 0) for p in prints], dtype=np.int64)
    rows = []
    for item, (start, stop) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
        length = min(window, stop - start)
        for begin in range(start, stop - length + 1) if length else ():
            offset = int(np.argmin(rarity[begin:begin + length]))
            rows.append((begin + offset, offset, begin, length, item))
    at, offset, begin, length, item = np.array(rows, dtype=np.int64).reshape(-1, 5).T
    order = np.argsort(prints[at], kind="stable")
    return Index(prints[at][order], offset[order], begin[order], length[order], item[order],
                 prints, [name for name, _ in items])


def occurrences(words: W.Words, index: Index) -> tuple[np.ndarray, np.ndarray]:
    """(first word, window) of every place where a window occurs in the texts."""
    prints = W.fingerprints(words)
    low = np.uint64((1 << _FILTER_BITS) - 1)
    listed = np.zeros(1 << _FILTER_BITS, dtype=bool)
    listed[index.anchor & low] = True
    at = np.flatnonzero(listed[prints & low])
    left = np.searchsorted(index.anchor, prints[at], side="left")
    count = np.searchsorted(index.anchor, prints[at], side="right") - left
    at = np.repeat(at, count)
    window = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(left, count)
    # Positional and length bounds: the whole window lies inside the text.
    row = np.searchsorted(words.first, at, side="right") - 1
    start = at - index.offset[window]
    fits = (start >= words.first[row]) & (start + index.length[window] <= words.first[row + 1])
    start, window = start[fits], window[fits]
    for j in range(int(index.length.max(initial=0))):
        inside = j < index.length[window]
        equal = ~inside
        equal[inside] = prints[start[inside] + j] == index.words[index.begin[window[inside]] + j]
        start, window = start[equal], window[equal]
    return start, window


def _search(index: Index, names: list[str]):
    """Add one block's hits to each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.text_slices(batch):
                words = W.split_words(part.column("text"), W.LETTER_OR_DIGIT, lower=True)
                start, window = occurrences(words, index)
                row = np.searchsorted(words.first, start, side="right") - 1
                spans = part.column("spans").to_pylist()
                items = part.column("items").to_pylist()
                for r in np.unique(row):
                    mine = row == r
                    new = np.stack([start[mine] - words.first[r], index.length[window[mine]]], axis=1)
                    spans[r] += np.unique(new, axis=0).astype("<i4").tobytes()
                    items[r] = sorted({*items[r], *(index.names[i] for i in np.unique(index.item[window[mine]]))})
                hits = [_covered(s) for s in spans]
                done = {"n_words": pa.array(np.diff(words.first), pa.int64()), "n_hit": pa.array(hits, pa.int64()),
                        "spans": pa.array(spans, pa.binary()), "items": pa.array(items, pa.list_(pa.string()))}
                yield pa.record_batch([done[n] if n in done else part.column(n) for n in names], names=names)

    return run


def _covered(spans: bytes) -> int:
    """How many words the spans cover together."""
    if not spans:
        return 0
    pairs = np.frombuffer(spans, "<i4").reshape(-1, 2)
    return len(np.unique(np.concatenate([np.arange(a, a + n) for a, n in pairs])))


def _count(wanted: np.ndarray):
    """Per task: occurrences of the wanted words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = np.uint64((1 << _FILTER_BITS) - 1)
        listed = np.zeros(1 << _FILTER_BITS, dtype=bool)
        listed[wanted & low] = True
        total = np.zeros(len(wanted), dtype=np.int64)
        for batch in batches:
            for part in W.text_slices(batch):
                prints = W.fingerprints(W.split_words(part.column("text"), W.LETTER_OR_DIGIT, lower=True))
                prints = prints[listed[prints & low]]
                at = np.minimum(np.searchsorted(wanted, prints), len(wanted) - 1)
                total += np.bincount(at[wanted[at] == prints], minlength=len(wanted))
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(wanted[seen].view(np.int64)), pa.array(total[seen])], names=["word", "n"])

    return run


def word_counts(docs: DataFrame, wanted: np.ndarray) -> dict[int, int]:
    """How often each of the wanted words (sorted fingerprints) occurs in all documents."""
    if not len(wanted):
        return {}
    counts = docs.select("text").mapInArrow(_count(wanted), "word long, n long").groupBy("word").agg(F.sum("n"))
    return {word % (1 << 64): n for word, n in counts.collect()}


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                            block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The columns of ``docs`` but text in a struct ``row``, and what was found in the text.

    ``n_words``, ``n_hit``: words, and words inside an occurring window.
    ``spans``: (first word, length) pairs of the occurrences, as 32-bit integers.
    ``items``: sorted ids of the items with an occurring window.

    ``docs`` has a column ``text``, ``items`` has ``item_id`` and ``text``.
    """
    named = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"), "text")
    size = named.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    out = docs.select(F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("row"), "text",
                      F.lit(b"").alias("spans"), F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        part = [tuple(r) for r in named.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block).collect()]
        wanted = np.unique(_item_words([text for _, text in part])[1])
        index = build_index(part, word_counts(docs, wanted), window)
        types = {"row": out.schema["row"].dataType.simpleString(), "text": "string", "n_words": "long",
                 "n_hit": "long", "spans": "binary", "items": "array<string>"}
        if block == blocks - 1:
            del types["text"]
        out = out.mapInArrow(_search(index, list(types)), ", ".join(f"{k} {v}" for k, v in types.items()))
    return out


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words and benchmark items that it shares with the benchmark."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = find_benchmark_passages(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
    return found.select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
