"""Group documents whose word n-gram sets are nearly equal.

Two documents link when the Jaccard similarity of their sets of distinct
3-word shingles is 0.9 or more, and links chain into components.  The work is
done in three steps, none of which emits the pairs of a group.

1. *Groups.*  Linked sets of size n differ in at most n / 9 shingles.  Each
   set is cut by shingle value into more parts than that, so linked sets agree
   in at least one whole part.  Sets that share a part meet in the group of the
   smallest set that has it; groups never grow along chains of shared parts.
   Equal sets count as one from here on.
2. *T-occurrence search* inside each group.  A set looks for those that share
   at least T of its shingles, following DivideSkip: the short inverted lists
   are merged and counted, the ids that can still reach T are probed by binary
   search in the long lists.  A search only covers sets that no earlier search
   has reached, so a group of near copies costs about one pass per member.
3. The links found are joined into components.

A group of more than ``SLICE`` sets is cut into slices, and every two slices are
searched in a task of their own.

Defined results: NULL, empty and blank texts have an empty set and link with
nothing.  A text of one or two words is one shingle.  NULL ids sort before all
others.  Rows that share an id keep their own rows.  One text of each component
is its first: that of the smallest id and, among rows that share it, of the smallest hash.  An empty table gives an
empty result.  Sets are told apart by 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import words as W
from shoptrail.llm.buckets import bucket_count, pick_rows
from shoptrail.operators.graph import connected_components
from shoptrail.session import checkpoint_root
from shoptrail.sources.tables import table_path

SHINGLE = 3
# Similarity as a share of PERCENT / 100; whole numbers keep the test exact.
PERCENT = 90
# Sets of one group that are searched together; a task holds two slices.
SLICE = 4096

_NO_ID = -(1 << 63)
_SHORT = 256
_DOCUMENTS = np.dtype([("doc", "<i8"), ("twin", "<i8"), ("set", "<i8"), ("size", "<i4")])
_PARTS = np.dtype([("part", "<u4"), ("set", "<i8")])
_FOUND = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("twin", pa.int64()), ("size", pa.int32())])


def shingle_sets(words: W.Words, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle fingerprints of every row."""
    prints = W.fingerprints(words)
    shingles = W.window_hashes(prints, size)
    sets = []
    for start, stop in zip(words.first[:-1], words.first[1:]):
        if stop - start >= size:
            sets.append(np.unique(shingles[start:stop - size + 1]))
        elif stop > start:
            sets.append(W.window_hashes(prints[start:stop], stop - start) + np.uint64(stop - start))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _set_id(shingles: np.ndarray) -> int:
    total = W.mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(W.mix(np.array([total], np.uint64)).view(np.int64)[0])


class Parts:
    """How sets of each size are cut into parts.

    Sizes fall into classes that grow by half.  A set is cut as its own class
    demands and, when a linked set can lie in the next class, as that one does.
    """

    def __init__(self, percent: int):
        self.percent = percent

    def differ(self, size: int) -> int:
        """The most shingles in which a set of this size and a linked one can differ."""
        return size * (100 - self.percent) // self.percent

    def classes(self, size: int) -> list[tuple[int, int]]:
        """(lower bound of the class, number of parts) for each class a set takes part in."""
        low = 1
        while (high := max(low + 1, low * 3 // 2)) <= size:
            low = high
        found = [(low, self.differ(high - 1) + 2)]
        if 100 * size >= self.percent * high:
            found.append((high, self.differ(max(high + 1, high * 3 // 2) - 1) + 2))
        return found

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """One key per part of a set; linked sets have one in common at least."""
        differ = self.differ(len(shingles))
        if not differ:
            return np.zeros(0, np.uint64)  # only equal sets link
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(W.mix(shingles))])
        keys = []
        for low, parts in self.classes(len(shingles)):
            steps = (np.arange(1, parts, dtype=np.float64) * (2.0 ** 64 / parts)).astype(np.uint64)
            cuts = np.concatenate([[0], np.searchsorted(shingles, steps), [len(shingles)]])
            key = W.mix(sums[cuts[1:]] - sums[cuts[:-1]] + W.mix(np.arange(parts, dtype=np.uint64) + np.uint64(low << 20)))
            filled = cuts[1:] > cuts[:-1]
            # Empty parts say nothing, unless all filled ones may differ.
            keys.append(key[filled] if filled.sum() > differ else key)
        return np.concatenate(keys)


def _cut(size: int, percent: int, buckets: int):
    """Per slice of input: the documents' set ids, and the part keys, by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = Parts(percent)
        for batch in batches:
            for piece in W.text_slices(batch):
                sets = shingle_sets(W.split_words(piece.column(1), lower=True), size)
                docs = np.zeros(len(sets), _DOCUMENTS)
                docs["doc"] = piece.column(0).to_numpy(zero_copy_only=False)
                docs["twin"] = piece.column(2).to_numpy(zero_copy_only=False)
                docs["size"] = [len(s) for s in sets]
                docs["set"] = [_set_id(s) for s in sets]
                _, distinct = np.unique(docs["set"], return_index=True)
                keys = [parts.keys(sets[i]) for i in distinct]
                rows = np.zeros(sum(map(len, keys)), _PARTS)
                if len(rows):
                    # Within a bucket half of the key is enough: chance matches only cost a search.
                    rows["part"] = np.concatenate(keys) >> np.uint64(32)
                    rows["set"] = np.repeat(docs["set"][distinct], [len(k) for k in keys])
                low = np.concatenate([np.zeros(0, np.uint64), *keys]) & np.uint64(0xFFFFFFFF)
                bucket = (low % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                rows, bucket = rows[order], bucket[order]
                docs = docs[np.argsort(docs["set"] % buckets, kind="stable")]
                home = docs["set"] % buckets
                filled = np.union1d(bucket, home)
                ends, homes = ((np.searchsorted(x, filled), np.searchsorted(x, filled, side="right")) for x in (bucket, home))
                blobs = [(b, rows[s:e].tobytes(), docs[t:f].tobytes()) for b, s, e, t, f in zip(filled.tolist(), *ends, *homes)]
                yield pa.record_batch([pa.array([x[0] for x in blobs], pa.int32()),
                                       pa.array([x[1] for x in blobs], pa.binary()),
                                       pa.array([x[2] for x in blobs], pa.binary())], names=["bucket", "parts", "docs"])

    return run


def _meet(table: pa.Table) -> pa.Table:
    """In one bucket: each set next to the smallest set id that shares a part with it.

    Rows with a size are documents instead: id, set id, hash of the text and size.
    """
    rows = np.concatenate([np.frombuffer(x.as_buffer(), _PARTS) for x in table.column("parts")])
    docs = np.concatenate([np.frombuffer(x.as_buffer(), _DOCUMENTS) for x in table.column("docs")])
    out = [pa.table([docs["doc"], docs["set"], docs["twin"], docs["size"]], schema=_FOUND)]
    if len(rows):
        rows = rows[np.argsort(rows["part"], kind="stable")]
        begin = np.flatnonzero(np.append(True, rows["part"][1:] != rows["part"][:-1]))
        least = np.repeat(np.minimum.reduceat(rows["set"], begin), np.diff(np.append(begin, len(rows))))
        pairs = np.stack([rows["set"], least], axis=1)[rows["set"] != least]
        pairs = pairs[np.lexsort(pairs.T)]
        pairs = pairs[np.append(True, (pairs[1:] != pairs[:-1]).any(axis=1))[:len(pairs)]]
        out.append(pa.table([pairs[:, 0], pairs[:, 1], pa.nulls(len(pairs), pa.int64()), pa.nulls(len(pairs), pa.int32())],
                            schema=_FOUND))
    return pa.concat_tables(out)


class Lists:
    """Inverted lists over the sets that no search has reached yet."""

    def __init__(self, sets: list[np.ndarray], waiting: np.ndarray):
        self.members = int(waiting.sum())
        ids = np.flatnonzero(waiting)
        owner = np.repeat(ids, [len(sets[i]) for i in ids])
        tokens = np.concatenate([sets[i] for i in ids]) if len(ids) else np.zeros(0, np.uint64)
        order = np.argsort(tokens, kind="stable")
        tokens, self.owner = tokens[order], owner[order]
        begin = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1])[:len(tokens)])
        self.tokens, self.bounds = tokens[begin], np.append(begin, len(tokens))

    def sharing(self, shingles: np.ndarray, least: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids that share at least ``least`` of these shingles, with the number they share."""
        at = np.minimum(np.searchsorted(self.tokens, shingles), len(self.tokens) - 1)
        at = at[self.tokens[at] == shingles]
        size = self.bounds[at + 1] - self.bounds[at]
        if size.max(initial=0) <= _SHORT:  # no list is long enough to be worth leaving out
            counts = np.bincount(self.owner[W.ranges(self.bounds[at], size)], minlength=count)
            ids = np.flatnonzero(counts >= least)
            return ids, counts[ids]
        at = at[np.argsort(size, kind="stable")]
        return occurring([self.owner[self.bounds[i]:self.bounds[i + 1]] for i in at], least, count)


def occurring(lists: list[np.ndarray], least: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids below ``count`` that lie in at least ``least`` of the lists, with the number of lists.

    ``lists`` are sorted by length.  The longest ones are left out of the merge
    and probed by binary search for the ids that can still reach ``least``.
    """
    if len(lists) < least:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    skip = min(least - 1, int(least / (1 + np.log2(len(lists[-1]) + 1))))
    short, long = lists[:len(lists) - skip], lists[len(lists) - skip:]
    merged = np.concatenate(short)
    if len(merged) * 8 > count:
        counts = np.bincount(merged, minlength=count)
        ids = np.flatnonzero(counts >= least - skip)
        counts = counts[ids]
    else:
        ids, counts = np.unique(merged, return_counts=True)
        ids, counts = ids[counts >= least - skip], counts[counts >= least - skip]
    for other in long:
        if not len(ids):
            break
        at = np.minimum(np.searchsorted(other, ids), len(other) - 1)
        counts = counts + (other[at] == ids)
    return ids[counts >= least], counts[counts >= least]


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the same sets as all links with the wanted similarity do."""
    sizes = np.array([len(s) for s in sets])
    waiting = sizes > 0
    lists, links = Lists(sets, waiting), []
    for seed in range(len(sets)):
        if not waiting[seed]:
            continue
        waiting[seed] = False
        reached = [seed]
        while reached:
            query = reached.pop()
            if (left := int(waiting.sum())) == 0:
                return links
            if left * 2 < lists.members:
                lists = Lists(sets, waiting)
            least = -(-percent * sizes[query] // 100)
            ids, shared = lists.sharing(sets[query], least, len(sets))
            union = sizes[query] + sizes[ids] - shared
            new = ids[waiting[ids] & (100 * shared >= percent * union)]
            waiting[new] = False
            reached.extend(new.tolist())
            links.extend((query, i) for i in new.tolist())
    return links


def _search(size: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        sets = {}
        for batch in table.to_batches():
            wanted = batch.column(batch.schema.get_field_index("set")).to_pylist()
            found = shingle_sets(W.split_words(batch.column(batch.schema.get_field_index("text")), lower=True), size)
            sets |= {w: s for w, s in zip(wanted, found) if _set_id(s) == w}
        ids = sorted(sets)
        links = spanning_links([sets[i] for i in ids], percent)
        return pa.table([[ids[a] for a, _ in links], [ids[b] for _, b in links]],
                        schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    return run


def _groups(edges: DataFrame, slice_sets: int) -> DataFrame:
    """``(set, places)``: the groups a set takes part in, as (group, left slice, right slice)."""
    edges = edges.distinct()
    inside = edges.select(F.col("b").alias("group"), F.col("a").alias("set")).unionByName(
        edges.select(F.col("b").alias("group"), F.col("b").alias("set")).distinct())
    slices = inside.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / slice_sets).cast("int").alias("slices"))
    mine = F.pmod(F.xxhash64("set", "group"), "slices").cast("int")
    placed = inside.join(slices, "group").withColumn("mine", mine)
    # Two slices also cover each one's own sets, so a slice only meets others.
    others = F.filter(F.sequence(F.lit(0), F.col("slices") - 1), lambda o: (o != F.col("mine")) | (F.col("slices") == 1))
    spread = placed.withColumn("other", F.explode(others))
    return spread.groupBy("set").agg(F.collect_set(
        F.struct("group", F.least("mine", "other").alias("left"), F.greatest("mine", "other").alias("right"))).alias("places"))


def ngram_components(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT, slice_sets: int = SLICE) -> DataFrame:
    """``(doc_id, n_shingles, component_id, twin, is_first)`` per row of ``docs``.

    ``component_id`` is the smallest id that links lead to, the document's own
    included.  ``twin`` is ``xxhash64(text)``, which with the id tells rows apart, and
    ``is_first`` marks the rows with the first text of a component.  ``docs`` has
    ``doc_id`` and ``text``; other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    buckets = bucket_count(docs)
    texts = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).cast("long").alias("doc"), "text", F.xxhash64("text").alias("twin"))
    found = (
        texts.mapInArrow(_cut(size, percent, buckets), "bucket int, parts binary, docs binary")
        .repartition(buckets, "bucket").groupBy("bucket").applyInArrow(_meet, "a long, b long, twin long, size int")
        .checkpoint()
    )
    members = found.where("size is not null").select(F.col("a").alias("doc"), F.col("b").alias("set"), "twin", "size")

    # One text stands for all with the same set.
    copies = members.groupBy("set", "doc", "twin").agg(F.count(F.lit(1)).alias("copies"))
    one = copies.groupBy("set").agg(F.min(F.struct("doc", "twin", "copies")).alias("one"))
    wanted = _groups(found.where("size is null").select("a", "b"), slice_sets).join(one, "set").select("one.*", "set", "places")
    links = (
        pick_rows(texts, wanted, ["doc", "twin"])
        .select("set", "text", F.explode("places").alias("place")).select("set", "text", "place.*")
        .groupBy("group", "left", "right").applyInArrow(_search(size, percent), "a long, b long")
    )
    linked = connected_components(links).select(F.col("node").alias("set"), F.col("component").alias("top"))
    placed = members.join(linked, "set", "left").withColumn("top", F.coalesce("top", "set")).where("size > 0")
    least = placed.groupBy("top").agg(F.min(F.struct("doc", "twin")).alias("first"))
    unlinked = members.where("size = 0").withColumn("first", F.struct("doc", "twin"))
    columns = (F.when(F.col("doc") != _NO_ID, F.col("doc")).alias("doc_id"), F.col("size").cast("long").alias("n_shingles"),
               F.when(F.col("first.doc") != _NO_ID, F.col("first.doc")).alias("component_id"), "twin",
               (F.struct("doc", "twin") == F.col("first")).alias("is_first"))
    return placed.join(least, "top").select(*columns).union(unlinked.select(*columns))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and its class of near duplicates."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return ngram_components(docs).select("doc_id", "n_shingles", "component_id")
