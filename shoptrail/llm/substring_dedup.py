"""Remove passages that already occur earlier in the corpus.

A window is ``WINDOW`` consecutive words.  A word goes when any window that
covers it also starts earlier: in a document with a smaller id, or earlier in
the same document.  All windows are judged on the input texts.

Equal windows must meet in one place.  Every window is sent by its minimiser,
the smallest fingerprint among its runs of ``SEED`` words.  Neighbouring windows
mostly share their minimiser, so they travel together as one packed string (a
super-k-mer) instead of one string per window.  Inside a bucket the windows are
sorted by a 128-bit fingerprint of their words, which puts equal ones side by
side.

A repeated packed string whose first copy lies in the same slice of input is
settled there and never shuffled, so a passage held by many documents reaches
its bucket once per slice at most.

Strings at the edges of a common passage differ but share their minimiser.  The
strings of a minimiser that a sample finds in more than ``CROWD`` places are taken
apart: each of their windows travels alone, as a fingerprint, to the bucket that
the fingerprint names.  The sample only decides the way, never the result.

Defined results: NULL and empty texts have no words and keep an empty text.
NULL ids sort before all others.  Rows that agree in id and text count as one
document; rows that share only the id are ordered by a checksum of the text.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import words as W
from shoptrail.llm.buckets import bucket_count
from shoptrail.sources.tables import table_path

WINDOW = 20
SEED = 5
CROWD = 20_000
SAMPLE = 0.02
# Text per bucket; a task holds the packed strings and window hashes of one.
BUCKET_BYTES = 8 << 20

_NO_ID = -(1 << 63)
_SPANS = "bucket int, strings binary, windows binary"
_WINDOWS = np.dtype([("one", "<u8"), ("two", "<u8"), ("doc", "<i8"), ("twin", "<i8"), ("at", "<i4")])
_PACKED = pa.schema([("doc", pa.int64()), ("twin", pa.int64()), ("at", pa.int32()),
                     ("repeats", pa.int32()), ("words", pa.large_binary())])
_REPEATS = pa.schema([("doc", pa.int64()), ("twin", pa.int64()), ("spans", pa.binary())])


def _packed(columns: list) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))
    with pa.ipc.new_stream(sink, _PACKED, options=options) as writer:
        writer.write_batch(pa.record_batch(columns, schema=_PACKED))
    return sink.getvalue().to_pybytes()


def _super_kmers(words: W.Words, window: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows sharing a minimiser: first word, number of windows, minimiser, identity."""
    prints = W.fingerprints(words)
    whole = W.window_hashes(prints, window)
    minimiser = W.window_minimum(W.window_hashes(prints, seed), window - seed + 1)
    usable = np.flatnonzero(W.window_starts(words, window))
    minimiser = minimiser[usable]
    fresh = np.ones(len(usable), dtype=bool)
    fresh[1:] = (np.diff(usable) != 1) | (minimiser[1:] != minimiser[:-1])
    # Two windows of one string at most `window` words apart cover all of it, so
    # first window, last window and length identify the string.
    begins = np.flatnonzero(fresh)
    run = np.arange(len(usable)) - np.repeat(begins, np.diff(np.append(begins, len(usable))))
    begins = np.flatnonzero(run % window == 0)
    count = np.diff(np.append(begins, len(usable)))
    first = usable[begins]
    identity = W.mix(whole[first] + W.mix(whole[first + count - 1] + count.astype(np.uint64)))
    return first, count, minimiser[begins], identity


def _windows(strings: pa.Array, doc: np.ndarray, twin: np.ndarray, at: np.ndarray, window: int) -> np.ndarray:
    """Every window of packed strings, with its fingerprint and place."""
    words = W.split_words(strings)
    usable = np.flatnonzero(W.window_starts(words, window))
    row = np.searchsorted(words.first, usable, side="right") - 1
    out = np.empty(len(usable), _WINDOWS)
    out["one"] = W.window_hashes(W.fingerprints(words), window)[usable]
    out["two"] = W.window_hashes(W.fingerprints(words, seed=1), window)[usable]
    out["doc"], out["twin"], out["at"] = doc[row], twin[row], at[row] + usable - words.first[row]
    return out


def _first_and_later(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of each set of equal windows, and those that start later than it."""
    found = found[np.lexsort([found[c] for c in ("at", "twin", "doc", "two", "one")])]
    same = np.zeros(len(found), dtype=bool)
    same[1:] = (found["one"][1:] == found["one"][:-1]) & (found["two"][1:] == found["two"][:-1])
    lead = found[np.maximum.accumulate(np.where(same, 0, np.arange(len(found))))]
    late = same & ((found["doc"] != lead["doc"]) | (found["twin"] != lead["twin"]) | (found["at"] != lead["at"]))
    return found[~same], found[late]


def _strings(words: W.Words, start: np.ndarray, end: np.ndarray) -> pa.Array:
    data, offsets = W.gather(words.data, start, end)
    return pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _count_minimisers(window: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.text_slices(batch):
                _, _, minimiser, _ = _super_kmers(W.split_words(part.column("text")), window, seed)
                found, counts = np.unique(minimiser, return_counts=True)
                yield pa.record_batch([found.view(np.int64), counts], names=["minimiser", "n"])

    return run


def crowded_minimisers(docs: DataFrame, window: int, seed: int, crowd: int = CROWD, sample: float = SAMPLE) -> np.ndarray:
    """Minimisers of more than about ``crowd`` packed strings, sorted."""
    counts = docs.select("text").sample(sample, seed=1).mapInArrow(_count_minimisers(window, seed), "minimiser long, n long")
    crowded = counts.groupBy("minimiser").agg(F.sum("n").alias("n")).where(F.col("n") > crowd * sample).collect()
    return np.sort(np.array([r["minimiser"] for r in crowded], np.int64).view(np.uint64))


def _pack(window: int, seed: int, buckets: int, crowded: np.ndarray):
    """Stage one: packed strings of each slice, one row per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.text_slices(batch):
                words = W.split_words(part.column(1))
                first, count, minimiser, identity = _super_kmers(words, window, seed)
                if not len(first):
                    continue
                row = np.searchsorted(words.first, first, side="right") - 1
                doc = part.column(0).to_numpy(zero_copy_only=False)[row]
                twin = part.column(2).to_numpy(zero_copy_only=False)[row]
                at = first - words.first[row]
                # Order equal strings by position; all but the first copy are settled.
                order = np.lexsort((at, twin, doc, identity))
                same = np.zeros(len(order), dtype=bool)
                same[1:] = identity[order[1:]] == identity[order[:-1]]
                lead = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
                later = (doc[order] != doc[lead]) | (twin[order] != twin[lead]) | (at[order] != at[lead])
                settled = np.zeros(len(order), dtype=bool)
                settled[order] = same & later
                repeats = np.where(settled, count, 0)
                start = words.start[first]
                end = np.where(settled, start, words.end[first + count + window - 2])
                # What is settled only has to reach its document.
                bucket = np.where(settled, W.mix(doc.view(np.uint64)), minimiser) % np.uint64(buckets)
                apart = np.isin(minimiser, crowded) & ~settled
                alone, later = _first_and_later(
                    _windows(_strings(words, start[apart], end[apart]), doc[apart], twin[apart], at[apart], window))
                alone = alone[np.argsort(alone["one"] % np.uint64(buckets), kind="stable")]
                ends = np.searchsorted(alone["one"] % np.uint64(buckets), np.arange(buckets + 1, dtype=np.uint64))
                more = _joined(later["doc"], later["twin"], later["at"], np.ones(len(later), np.int32))
                none = np.zeros(len(more[0]), np.int64)
                doc, twin, at, repeats, start, end, bucket = (np.concatenate([x[~apart], y]) for x, y in zip(
                    (doc, twin, at, repeats, start, end, bucket),
                    (*more, none, none, W.mix(more[0].view(np.uint64)) % np.uint64(buckets))))
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
                names, blobs, windows = [], [], []
                for name in np.flatnonzero(np.diff(cuts) + np.diff(ends)).tolist():
                    group, single = order[cuts[name]:cuts[name + 1]], alone[ends[name]:ends[name + 1]]
                    names.append(name)
                    blobs.append(_packed([doc[group], twin[group], at[group].astype(np.int32), repeats[group].astype(np.int32),
                                          _strings(words, start[group], end[group])]))
                    windows.append(single.tobytes())
                yield pa.record_batch([pa.array(names, pa.int32()), pa.array(blobs, pa.binary()), pa.array(windows, pa.binary())],
                                      names=["bucket", "strings", "windows"])

    return run


def _repeated_windows(window: int):
    """Stage two: in one bucket, the windows that also start earlier, per document."""

    def strings(table: pa.Table) -> Iterator[pa.RecordBatch]:
        for blob in table.column("strings"):
            yield from pa.ipc.open_stream(blob.as_buffer())

    def run(table: pa.Table) -> pa.Table:
        # Most windows occur once.  Their hashes alone tell, so only the rest is held with its places.
        single = [np.frombuffer(x.as_buffer(), _WINDOWS) for x in table.column("windows")]
        hashes = [x["one"] for x in single]
        for part in strings(table):
            words = W.split_words(part.column(4))
            hashes.append(W.window_hashes(W.fingerprints(words), window)[W.window_starts(words, window)])
        hashes = np.sort(np.concatenate(hashes))
        shared = np.unique(hashes[1:][hashes[1:] == hashes[:-1]])
        del hashes

        def repeated(windows: np.ndarray) -> np.ndarray:
            at = np.minimum(np.searchsorted(shared, windows["one"]), max(len(shared) - 1, 0))
            return windows[shared[at] == windows["one"]] if len(shared) else windows[:0]

        found, settled = [repeated(x) for x in single], []
        for part in strings(table):
            doc, twin, at, repeats = (part.column(i).to_numpy() for i in range(4))
            known = np.flatnonzero(repeats)
            settled.append((doc[known], twin[known], at[known], repeats[known]))
            found.append(repeated(_windows(part.column(4), doc, twin, at, window)))
        _, late = _first_and_later(np.concatenate(found))
        settled.append((late["doc"], late["twin"], late["at"], np.ones(len(late), np.int32)))
        return _by_document(*(np.concatenate(x) for x in zip(*settled)))

    return run


def _joined(doc: np.ndarray, twin: np.ndarray, at: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows in the order of their documents, neighbouring ones joined."""
    order = np.lexsort((at, twin, doc))
    doc, twin, at, count = doc[order], twin[order], at[order], count[order]
    gap = np.ones(len(doc), dtype=bool)
    gap[1:] = (doc[1:] != doc[:-1]) | (twin[1:] != twin[:-1]) | (at[1:] != at[:-1] + count[:-1])
    begin = np.flatnonzero(gap)
    return doc[begin], twin[begin], at[begin], np.add.reduceat(count, begin) if len(begin) else count


def _by_document(doc: np.ndarray, twin: np.ndarray, at: np.ndarray, count: np.ndarray) -> pa.Table:
    """One row per document with its (start, windows) pairs."""
    doc, twin, at, length = _joined(doc, twin, at, count)
    if not len(doc):
        return _REPEATS.empty_table()
    fresh = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (twin[1:] != twin[:-1])))
    spans = np.stack([at, length], axis=1).astype("<i4")
    data = [spans[a:b].tobytes() for a, b in zip(fresh, np.append(fresh[1:], len(doc)))]
    return pa.table([doc[fresh], twin[fresh], pa.array(data, pa.binary())], schema=_REPEATS)


def _keep_rest(window: int, layout: bool):
    """Stage three: cut the repeated words out of each text."""

    def cut(text: str | None, spans: list[bytes] | None) -> tuple[int, int, str]:
        raw = (text or "").encode()
        if not spans:
            words = raw.split()
            return len(words), 0, text or "" if layout else b" ".join(words).decode()
        words = W.split_words(pa.array([raw], pa.binary()))
        count = len(words.start)
        edge = np.zeros(count + 1, dtype=np.int64)
        for at, windows in np.frombuffer(b"".join(spans), "<i4").reshape(-1, 2):
            edge[at] += 1
            edge[at + windows + window - 1] -= 1
        gone = np.cumsum(edge[:-1]) > 0
        kept = np.flatnonzero(~gone)
        stop = np.append(words.start[1:], len(raw)) if layout else words.end
        pieces = [raw[words.start[i]:stop[i]] for i in kept]
        return count, int(gone.sum()), (b"" if layout else b" ").join(pieces).decode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.text_slices(batch):
                rows = [cut(t, s) for t, s in zip(part.column("text").to_pylist(), part.column("spans").to_pylist())]
                counts, removed, kept = zip(*rows)
                yield pa.record_batch(
                    [part.column("row"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                    names=["row", "n_words", "n_removed", "kept_text"])

    return run


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, seed: int = SEED, layout: bool = False,
                             crowd: int = CROWD, sample: float = SAMPLE) -> DataFrame:
    """All columns of ``docs`` in a struct ``row``, with ``n_words``, ``n_removed`` and ``kept_text``.

    ``docs`` has ``doc_id`` and ``text``; its other columns only travel along.
    ``kept_text`` joins the kept words by one space, or with ``layout`` leaves
    the white space behind each kept word as it was.
    """
    buckets = bucket_count(docs, BUCKET_BYTES)
    keyed = (F.coalesce("doc_id", F.lit(_NO_ID)).cast("long").alias("doc"), F.col("text"),
             F.crc32(F.coalesce("text", F.lit(""))).alias("twin"))
    crowded = crowded_minimisers(docs, window, seed, crowd, sample)
    repeats = (
        docs.select(*keyed).mapInArrow(_pack(window, seed, buckets, crowded), _SPANS)
        .repartition(buckets, "bucket").groupBy("bucket").applyInArrow(_repeated_windows(window), "doc long, twin long, spans binary")
        .groupBy("doc", "twin").agg(F.collect_list("spans").alias("spans"))
    )
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("row"), *keyed)
    joined = rows.join(repeats, ["doc", "twin"], "left").select("row", "text", "spans")
    row_type = joined.schema["row"].dataType.simpleString()
    return joined.mapInArrow(_keep_rest(window, layout),
                             f"row {row_type}, n_words long, n_removed long, kept_text string")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier passage, and a digest of the rest."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
