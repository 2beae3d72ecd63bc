"""Align the tokens that two tokenizers make of the same texts, and count which ids go together.

Both tokenizers cut a text into byte ranges.  Where a token of the first (A) and one of
the second (B) end at the same byte, a group ends; the ids of one group are linked with each
other.  How many documents link a pair of ids tells which B id an A id corresponds to, for
instance to carry embeddings over from one model to another.

* *Identity map.*  Most groups are one A token and the B token of the same bytes.  A table
  over the vocabulary names that B id, and these links are counted in vectors as long as the
  vocabulary, one per task.
* *Irregular groups.*  Only pairs from other groups are counted by a shuffle.  When the
  counts go back to the documents, the ``FREQUENT`` most frequent pairs are looked up in
  memory, so that the join that follows has no hot keys.

Texts are encoded without special tokens: their names inside a text are plain text.  A
starts from a space in front of the text, which the SentencePiece model B adds by itself.

Defined results: NULL and empty texts have no tokens, and neither have texts that one of the
tokenizers can't give back byte by byte, such as those with the model's own mark for spaces.
Repeated rows count as documents of their own, other columns travel along untouched, and an
empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import words as W
from shoptrail.llm.sentencepiece_codec import MARK, MODEL
from shoptrail.llm.token_files import SHOWN, TOKENIZER, CachedEncoder
from shoptrail.session import checkpoint_root
from shoptrail.sources.tables import table_path

FREQUENT = 1 << 16

# A pair of ids is one number: A's id, then B's in this many bits.
_BITS = 20
_LINKS = "array<struct<pair:long,n:long>>"


class Vocabulary(NamedTuple):
    """The bytes of every id, behind one another."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Vocabulary:
        if len(tokens) >> _BITS:
            raise ValueError(f"vocabularies of more than {1 << _BITS} ids are not supported")
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)]))

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of a sequence of ids, and where each one begins and ends in them."""
        return W.gather(self.data, self.offsets[ids], self.offsets[ids + 1])


class Aligner:
    """Both tokenizers, and for each id of the first the id of the second with the same bytes, or -1."""

    def __init__(self, path_a: str, path_b: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.first = CachedEncoder(path_a)
        self.first.tokenizer.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_file=path_b)
        shown = {c: b for b, c in SHOWN.items()}
        names = {i: name for name, i in self.first.tokenizer.get_vocab().items()}
        ours = [bytes(map(shown.get, names[i])) if i in names and shown.keys() >= set(names[i]) else b"" for i in range(max(names) + 1)]
        ids = range(self.second.vocab_size())
        single = [self.second.is_byte(i) for i in ids]
        theirs = [bytes([int(p[1:-1], 16)]) if s else p.replace(MARK, " ").encode()
                  for p, s in zip(map(self.second.id_to_piece, ids), single)]
        # A byte of its own only stands where the model has no piece for it.
        known = {theirs[i]: i for i in sorted(ids, key=lambda i: not single[i])}
        self.same = np.array([known.get(token, -1) if token else -1 for token in ours])
        self.a, self.b = Vocabulary.of(ours), Vocabulary.of(theirs)

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of every text by both tokenizers; none where the ids don't spell the text."""
        spaced = [f" {text}" if text else "" for text in texts]
        found = []
        for vocabulary, ids in ((self.a, [np.frombuffer(x, "<u4") for x in self.first.encode(spaced)]),
                                (self.b, self.second.encode([text or "" for text in texts], num_threads=1))):
            ids = [np.asarray(x, np.int64) for x in ids]
            data, offsets = vocabulary.spell(np.concatenate(ids))
            ends = offsets[np.cumsum([0, *map(len, ids)])]
            good = [data[s:e].tobytes() == text.encode() for s, e, text in zip(ends, ends[1:], spaced)]
            found.append((ids, good))
        (a, good_a), (b, good_b) = found
        none = np.zeros(0, np.int64)
        both = [x and y for x, y in zip(good_a, good_b)]
        return [x if g else none for x, g in zip(a, both)], [x if g else none for x, g in zip(b, both)]


class Alignment(NamedTuple):
    """Groups of a slice of documents: how many tokens each has, and the tokens in order."""

    a: np.ndarray
    b: np.ndarray
    size_a: np.ndarray
    size_b: np.ndarray
    doc: np.ndarray


def align(aligner: Aligner, ids_a: list[np.ndarray], ids_b: list[np.ndarray]) -> Alignment:
    """Cut the tokens of every document into groups, where both tokenizers end a token."""
    a, b = np.concatenate(ids_a), np.concatenate(ids_b)
    ends_a, ends_b = (np.cumsum(v.offsets[x + 1] - v.offsets[x]) for v, x in ((aligner.a, a), (aligner.b, b)))
    ends = np.zeros((2, int(ends_a[-1]) + 1 if len(a) else 1), bool)
    ends[0, ends_a], ends[1, ends_b] = True, True
    common = ends.all(axis=0)
    last_a, last_b = np.flatnonzero(common[ends_a]), np.flatnonzero(common[ends_b])
    doc = np.repeat(np.arange(len(ids_a)), [len(x) for x in ids_a])[last_a]
    return Alignment(a, b, np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1), doc)


def _distinct(groups: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (group, id) in order, with their number."""
    key, count = np.unique(groups << _BITS | ids, return_counts=True)
    return key >> _BITS, key & (1 << _BITS) - 1, count


def document_links(found: Alignment) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked pairs of every document: document, pair and how often it occurs, by document and pair."""
    begin_a, begin_b = (np.cumsum(size) - size for size in (found.size_a, found.size_b))
    plain = (found.size_a == 1) & (found.size_b == 1)
    odd = np.flatnonzero(~plain)
    # Within a group each id counts once, with its number, so a long group has few pairs.
    group, a, count_a = _distinct(np.repeat(odd, found.size_a[odd]), found.a[W.ranges(begin_a[odd], found.size_a[odd])])
    group_b, b, count_b = _distinct(np.repeat(odd, found.size_b[odd]), found.b[W.ranges(begin_b[odd], found.size_b[odd])])
    left, right = np.searchsorted(group_b, group), np.searchsorted(group_b, group, side="right")
    other = W.ranges(left, right - left)
    mine = np.repeat(np.arange(len(group)), right - left)
    pair = np.concatenate([found.a[begin_a[plain]] << _BITS | found.b[begin_b[plain]], a[mine] << _BITS | b[other]])
    doc = np.concatenate([found.doc[plain], found.doc[group[mine]]])
    count = np.concatenate([np.ones(int(plain.sum()), np.int64), count_a[mine] * count_b[other]])
    order = np.lexsort([pair, doc])
    pair, doc, count = pair[order], doc[order], count[order]
    new = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (doc[1:] != doc[:-1]))[:len(pair)])
    return doc[new], pair[new], np.add.reduceat(count, new) if len(new) else count


def group_texts(found: Alignment, docs: int) -> list[str]:
    """``a1,a2|b1;a3|b2`` per document: the ids of each group, in order."""
    a, b = iter(map(str, found.a.tolist())), iter(map(str, found.b.tolist()))
    groups = [f"{next(a)}|{next(b)}" if x == y == 1 else
              f"{','.join([next(a) for _ in range(x)])}|{','.join([next(b) for _ in range(y)])}"
              for x, y in zip(found.size_a.tolist(), found.size_b.tolist())]
    ends = np.searchsorted(found.doc, np.arange(docs + 1))
    return [";".join(groups[s:e]) for s, e in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def _aligner(path_a: str, path_b: str) -> Aligner:
    return Aligner(path_a, path_b)


def _lists(doc: np.ndarray, pair: np.ndarray, count: np.ndarray, docs: int) -> pa.Array:
    items = pa.StructArray.from_arrays([pair, count], names=["pair", "n"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(docs + 1)).astype(np.int32)), items)


def _align(name_a: str, name_b: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(SparkFiles.get(name_a), SparkFiles.get(name_b))
        for batch in batches:
            for part in W.text_slices(batch, limit=1 << 20):
                docs = part.num_rows
                ids_a, ids_b = aligner.encode(part.column("text").to_pylist())
                found = align(aligner, ids_a, ids_b)
                doc, pair, count = document_links(found)
                plain = aligner.same[pair >> _BITS] == pair & (1 << _BITS) - 1
                yield pa.record_batch(
                    [part.column("row"), pa.array(map(len, ids_a), pa.int64()), pa.array(map(len, ids_b), pa.int64()),
                     np.bincount(found.doc, minlength=docs), pa.array(group_texts(found, docs), pa.string()),
                     _lists(doc[plain], pair[plain], count[plain], docs), _lists(doc[~plain], pair[~plain], count[~plain], docs)],
                    names=["row", "n_a", "n_b", "n_groups", "groups", "same", "other"])

    return run


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Every document's tokens by two tokenizers, cut into groups of the same bytes.

    Returns the columns of ``docs`` but text in a struct ``row``, the numbers of tokens
    ``n_a`` and ``n_b`` and of groups, the ``groups`` as text, and the linked pairs of ids
    with their numbers: ``same`` those of equal bytes, ``other`` the rest.  A pair is A's id
    times 2 ** 20, plus B's id.
    """
    for path in (path_a, path_b):
        docs.sparkSession.sparkContext.addFile(path)
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("row"), "text")
    row_type = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(
        _align(os.path.basename(path_a), os.path.basename(path_b)),
        f"row {row_type}, n_a long, n_b long, n_groups long, groups string, same {_LINKS}, other {_LINKS}")


def _count_same(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per pair of equal bytes, in one vector over the ids of A."""
    counts, pairs = np.zeros(1 << _BITS, np.int64), np.zeros(1 << _BITS, np.int64)
    for batch in batches:
        pair = batch.column(0).flatten().field("pair").to_numpy()
        counts += np.bincount(pair >> _BITS, minlength=len(counts))
        pairs[pair >> _BITS] = pair
    used = np.flatnonzero(counts)
    yield pa.record_batch([pairs[used], counts[used]], names=["pair", "docs"])


def _look_up(pairs: np.ndarray, docs: np.ndarray, best: np.ndarray):
    """Sum up the counts of the pairs given; the others stay, next to the highest count of their A id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            row, pair, count = [], [], []
            for name in ("same", "other"):
                links = batch.column(name)
                row.append(np.repeat(np.arange(rows), np.diff(links.offsets.to_numpy())))
                pair.append(links.flatten().field("pair").to_numpy())
                count.append(links.flatten().field("n").to_numpy())
            row, pair, count = map(np.concatenate, (row, pair, count))
            at = np.minimum(np.searchsorted(pairs, pair), max(len(pairs) - 1, 0))
            known = pairs[at] == pair if len(pairs) else np.zeros(len(pair), bool)
            sums = np.zeros((3, rows), np.int64)
            np.add.at(sums[0], row, count)
            np.add.at(sums[1], row[known], count[known] * (docs[at[known]] == best[pair[known] >> _BITS]))
            np.add.at(sums[2], row[known], count[known] * docs[at[known]])
            rest = np.flatnonzero(~known)
            rest = rest[np.argsort(row[rest], kind="stable")]
            items = pa.StructArray.from_arrays([pair[rest], count[rest], best[pair[rest] >> _BITS]], names=["pair", "n", "best"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row[rest], np.arange(rows + 1)).astype(np.int32)), items)
            yield pa.record_batch([batch.column("key"), *sums, lists], names=["key", "n_links", "n_best", "count_sum", "rest"])

    return run


def _collected(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = counts.toArrow()
    return table.column(0).to_numpy(), table.column(1).to_numpy()


def link_counts(aligned: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Per ``key`` of ``aligned``: its links, those with the highest count of their A id, and the sum of counts.

    The count of a pair is the number of rows of ``aligned`` that link it.  ``aligned`` has
    a unique ``key`` and the pairs in ``same`` and ``other``.
    """
    checkpoint_root(aligned.sparkSession)
    same = aligned.select("same").mapInArrow(_count_same, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
    other = aligned.select(F.explode("other.pair").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("docs")).checkpoint()
    # At most one row per id of A, or ``frequent`` of them, come to the driver.
    same_pairs, same_docs = _collected(same)
    top_ids, top_docs = _collected(other.groupBy(F.shiftright("pair", _BITS).alias("a")).agg(F.max("docs").alias("docs")))
    often, often_docs = _collected(other.orderBy(F.desc("docs"), "pair").limit(frequent))
    best = np.zeros(1 << _BITS, np.int64)
    best[same_pairs >> _BITS] = same_docs
    best[top_ids] = np.maximum(best[top_ids], top_docs)
    pairs, docs = np.concatenate([same_pairs, often]), np.concatenate([same_docs, often_docs])
    order = np.argsort(pairs)

    found = aligned.select("key", "same", "other").mapInArrow(
        _look_up(pairs[order], docs[order], best[:int(np.flatnonzero(best)[-1]) + 1 if best.any() else 1]),
        "key long, n_links long, n_best long, count_sum long, rest array<struct<pair:long,n:long,best:long>>").checkpoint()
    rare = found.select("key", F.explode("rest").alias("link")).select("key", "link.*").join(other, "pair").select(
        "key", F.lit(0).alias("n_links"), F.when(F.col("docs") == F.col("best"), F.col("n")).otherwise(0).alias("n_best"),
        (F.col("n") * F.col("docs")).alias("count_sum"))
    sums = [F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")]
    return found.drop("rest").unionByName(rare).groupBy("key").agg(*sums)


def document_alignments(spark: SparkSession, tables_dir: str, path_a: str | None = None, path_b: str | None = None) -> DataFrame:
    """Per document: its tokens, groups and links, how common the links are, and a digest of the groups."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    folder = os.environ.get("TOKENIZER_DIR", "")
    found = align_tokenizers(docs, path_a or os.path.join(folder, TOKENIZER), path_b or os.path.join(folder, MODEL))
    checkpoint_root(spark)
    aligned = found.select(
        F.monotonically_increasing_id().alias("key"), "row.doc_id", "n_a", "n_b", "n_groups",
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"), "same", "other").checkpoint()
    return aligned.drop("same", "other").join(link_counts(aligned), "key").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
