"""Identify the language of documents with a convolutional network over bytes.

The network reads a window of ``WINDOW`` bytes.  Filters of several widths
slide over it, each filter keeps its largest response, and a softmax layer
turns the responses into a probability per language.  A document is cut into
consecutive windows over its whole length; its probabilities are the mean over
its windows, weighted by their length.

Training runs in numpy on the driver.  It takes at most ``SAMPLE_ROWS`` labelled
documents, spread evenly over the labels, and ``SAMPLE_WINDOWS`` windows of each,
so its cost is the same for any corpus.  Rows are drawn by a hash of their
columns, which makes the model independent of how the table is partitioned, and
only their windows leave the executors.

Defined results: NULL texts and texts without any letter are ``und`` with score
0.  Without labelled rows, every document is.  An empty table gives an empty
result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import words as W
from shoptrail.sources.tables import table_path

WINDOW = 256
WIDTHS = (2, 4, 6)
FILTERS = 16
SAMPLE_ROWS = 2400
SAMPLE_WINDOWS = 4
EPOCHS = 12
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")
_BATCH = 64
_HASHES = (1 << 63) - 1


class Network(NamedTuple):
    """``filters[w]`` has shape (width, 256, FILTERS): the response to each byte at each place."""

    labels: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    offset: np.ndarray


def text_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into zero-padded windows: bytes, row and length of each."""
    size = np.diff(offsets)
    count = -(-size // WINDOW)
    row = np.repeat(np.arange(len(size)), count)
    start = (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
    length = np.minimum(WINDOW, size[row] - start)
    at = (offsets[row] + start)[:, None] + np.arange(WINDOW)
    windows = np.where(np.arange(WINDOW) < length[:, None], data[np.minimum(at, len(data) - 1)], 0)
    return windows.astype(np.uint8), row, length


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def train(samples: list[bytes], labels: list[str], seed: int = 7) -> Network:
    """Fit the network with Adam; max pooling sends each gradient to one place of a window."""
    rng = np.random.default_rng(seed)
    names = sorted(set(labels))
    windows = np.stack([np.frombuffer(sample.ljust(WINDOW, b"\0"), np.uint8) for sample in samples])
    goal = np.searchsorted(names, labels)
    places = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    pooled = FILTERS * len(WIDTHS)
    params = [*places, np.zeros(pooled, np.float32),
              rng.normal(0, 0.1, (pooled, len(names))).astype(np.float32), np.zeros(len(names), np.float32)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(windows))
        for batch in np.array_split(order, -(-len(order) // _BATCH)):
            x, step = windows[batch], step + 1
            *places, bias, dense, offset = params
            tops, wheres = [], []
            for width, place in zip(WIDTHS, places):
                out = sum(place[o][x[:, o:WINDOW - width + 1 + o]] for o in range(width))
                wheres.append(out.argmax(axis=1))
                tops.append(out.max(axis=1))
            raw = np.concatenate(tops, axis=1) + bias
            hidden = np.maximum(raw, 0)
            error = _softmax(hidden @ dense + offset)
            error[np.arange(len(batch)), goal[batch]] -= 1
            error /= len(batch)
            back = (error @ dense.T) * (raw > 0)
            grads = []
            for i, width in enumerate(WIDTHS):
                grad = np.zeros_like(places[i])
                mine = back[:, i * FILTERS:(i + 1) * FILTERS]
                for o in range(width):
                    seen = np.take_along_axis(x, wheres[i] + o, axis=1)
                    np.add.at(grad[o], (seen, np.arange(FILTERS)[None, :]), mine)
                grads.append(grad)
            grads += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            rate = 0.01 * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for p, g, m, v in zip(params, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * m / (np.sqrt(v) + 1e-8)
    *places, bias, dense, offset = params
    return Network(names, places, bias, dense, offset)


class Reader:
    """The trained network, with the responses to two neighbouring bytes added up beforehand."""

    def __init__(self, network: Network):
        self.network = network
        self.pairs = [[(f[o][None, :, :] + f[o + 1][:, None, :]).reshape(65536, -1) for o in range(0, len(f), 2)]
                      for f in network.filters]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Probability of each label per window."""
        out = [np.zeros((0, len(self.network.labels)), np.float32)]
        for part in np.array_split(windows, -(-len(windows) // _BATCH)) if len(windows) else ():
            code = part[:, :-1].astype(np.int32) | (part[:, 1:].astype(np.int32) << 8)
            tops = []
            for width, pairs in zip(WIDTHS, self.pairs):
                places = WINDOW - width + 1
                total = pairs[0][code[:, :places]]
                for k, pair in enumerate(pairs[1:], 1):
                    total += pair[code[:, 2 * k:2 * k + places]]
                tops.append(total.max(axis=1))
            hidden = np.maximum(np.concatenate(tops, axis=1) + self.network.bias, 0)
            out.append(_softmax(hidden @ self.network.dense + self.network.offset))
        return np.concatenate(out)


def _predict(network: Network | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(network) if network else None
        for batch in batches:
            for part in W.text_slices(batch, limit=1 << 20):
                texts = part.column("text")
                best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
                known = np.array([bool(t and _LETTER.search(t)) for t in texts.to_pylist()]) & bool(network)
                if reader and known.any():
                    windows, row, length = text_windows(*W.text_bytes(texts))
                    total = np.zeros((len(texts), len(network.labels)))
                    np.add.at(total, row, reader.probabilities(windows) * length[:, None])
                    total /= np.maximum(np.bincount(row, length, len(texts)), 1)[:, None]
                    best, score = total.argmax(axis=1), np.clip(total.max(axis=1), 0, 1)
                names = [network.labels[b] if k else UNKNOWN for b, k in zip(best, known)]
                yield pa.record_batch([part.column("row"), part.column("text"), pa.array(names, pa.string()),
                                       pa.array(np.where(known, score, 0.0))], names=["row", "text", "lang_pred", "score"])

    return run


def sample_limit(rows: int, share: float) -> int:
    """The 63-bit hash below which about ``share`` of so many rows lie, all of them if there are fewer."""
    return int(min(1, share / rows) * _HASHES)


def _sample_windows() -> Column:
    """Up to SAMPLE_WINDOWS windows of the column ``data``, drawn by a hash of the text and their place."""
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length("data") - 1, F.lit(0)), F.lit(WINDOW))
    drawn = F.array_sort(F.transform(starts, lambda at: F.struct(F.xxhash64("hash", at).alias("order"), at.alias("at"))))
    return F.transform(F.slice(drawn, 1, SAMPLE_WINDOWS), lambda w: F.substring(F.col("data"), w["at"] + 1, F.lit(WINDOW)))


def fit_language_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Network | None:
    """Train on ``(text, lang)`` rows; None if no row has a label and a letter."""
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = sample_rows / len(counts)
    limits = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, sample_limit(n, share))])
    hashed = labelled.withColumn("hash", F.shiftrightunsigned(F.xxhash64(*labelled.columns), 1))
    sample = hashed.where(F.col("hash") < limits[F.col("lang")]).withColumn("data", F.encode("text", "utf-8"))
    rows = sample.select("lang", _sample_windows().alias("windows")).limit(2 * sample_rows).collect()
    found = sorted((r["lang"], bytes(window)) for r in rows for window in r["windows"])
    return train([window for _, window in found], [lang for lang, _ in found]) if found else None


def identify_language(docs: DataFrame, network: Network | None) -> DataFrame:
    """The columns of ``docs`` but text in a struct ``row``, then ``text``, ``lang_pred`` and ``score``."""
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("row"), "text")
    row_type = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_predict(network), f"row {row_type}, text string, lang_pred string, score double")


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """A fixed third of the documents, kept out of training to measure accuracy on."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of the rest."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text", "lang")
    network = fit_language_model(docs.where(~held_out()))
    found = identify_language(docs.select("doc_id", "text"), network)
    return found.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "lang_pred", "score")
