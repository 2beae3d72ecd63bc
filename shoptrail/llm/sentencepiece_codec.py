"""Encode texts with a SentencePiece BPE model, and decode them again.

The encoder never runs the merges of a text.  The merge encoding of a prefix
ends in exactly one token, and that token is the only piece ending there which
is compatible with the last token of the prefix before it.  So one pass finds
the last token of every prefix: an automaton reports the pieces that end at
each character, and a pair test picks the right one.  The ids are then read off
backwards from the end of the text.

Texts are cut where no piece can reach across, in front of the marks that stand
for spaces, and the ids of units seen before are looked up.  Each Python worker
keeps up to ``CACHE_UNITS`` of them; more only cost time.

Defined results: NULL and empty texts have no ids and decode to ''.  Other
columns travel along untouched, and an empty table gives an empty result.  The
model must be a BPE model without text normalization and without user-defined
symbols; others are refused.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from shoptrail.llm import words as W
from shoptrail.sources.tables import table_path

MODEL = "piece_bpe_32k.model"
CACHE_UNITS = 300_000
MARK = "▁"

_NORMAL, _BYTE, _BPE = 1, 6, 2
_UNITS = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
_NEVER = float("inf")
_NO_PIECE = (-1, 1)


class PieceTable:
    """The pieces of a BPE model, and which of them may stand next to each other."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if proto.trainer_spec.model_type != _BPE or proto.normalizer_spec.precompiled_charsmap:
            raise ValueError("only BPE models without text normalization are supported")
        if any(p.type not in (_NORMAL, _BYTE, 2, 3) for p in proto.pieces):
            raise ValueError("models with user-defined or unused pieces are not supported")
        # Merges with a higher score come first, so the negative score is a rank.
        self.rank = {p.piece: -p.score for p in proto.pieces if p.type == _NORMAL}
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        if any(MARK in piece.lstrip(MARK) for piece in self.ids):
            raise ValueError("pieces that reach across a space are not supported")
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == 2)
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        self.prefix = proto.normalizer_spec.add_dummy_prefix
        self.squeeze = proto.normalizer_spec.remove_extra_whitespaces
        if self.squeeze:
            raise ValueError("models that remove white space are not supported")
        self.pieces = [p.piece for p in proto.pieces]
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.compatible: dict[int, bool] = {}
        self.units: dict[str, tuple[int, ...]] = {}

    def merge(self, text: str) -> list[str]:
        """Apply the merges one by one; only used on the few characters of a piece pair."""
        parts, rank = list(text), self.rank.get
        while len(parts) > 1:
            ranks = [rank(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == _NEVER:
                break
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between two neighbouring pieces standing."""
        if len(self.compatible) > CACHE_UNITS:
            self.compatible.clear()
        pair = [self.pieces[left], self.pieces[right]]
        found = self.compatible[left << 20 | right] = self.merge("".join(pair)) == pair
        return found

    def last_pieces(self, unit: str) -> list[tuple[int, int]]:
        """(id, characters) of the last piece of every prefix of the unit, by the prefix's length."""
        last = [_NO_PIECE] * (len(unit) + 1)
        known = self.compatible.get
        for end, piece in self.automaton.iter(unit):
            end += 1
            if last[end] is _NO_PIECE:
                before, right = last[end - piece[1]][0], piece[0]
                # A character without a piece never merges, so anything may follow it.
                if before < 0:
                    last[end] = piece
                else:
                    fits = known(before << 20 | right)
                    if fits or fits is None and self.may_follow(before, right):
                        last[end] = piece
        return last

    def encode_unit(self, unit: str) -> tuple[int, ...]:
        last, ids, end = self.last_pieces(unit), [], len(unit)
        while end:
            piece, size = last[end]
            end -= size
            if piece >= 0:
                ids.append(piece)
            else:
                ids.extend([self.bytes[b] for b in reversed(unit[end].encode())] if self.bytes else [self.unknown])
        ids.reverse()
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        """The ids of a text, as the library's encoder gives them."""
        if not text:
            return []
        if MARK in text or "  " in text or text[0] == " " or text[-1] == " " or not self.prefix:
            units = _UNITS.findall(MARK * self.prefix + text.replace(" ", MARK))
        else:
            units = (MARK + text.replace(" ", f" {MARK}")).split(" ")
        known = self.units
        distinct = set(units)
        if len(known) + len(distinct) > CACHE_UNITS:
            known.clear()
        for unit in distinct.difference(known):
            known[unit] = self.encode_unit(unit)
        return list(chain.from_iterable(map(known.__getitem__, units)))


@lru_cache(maxsize=1)
def _loaded(path: str) -> tuple[PieceTable, sentencepiece.SentencePieceProcessor]:
    with open(path, "rb") as file:
        model = file.read()
    return PieceTable(model), sentencepiece.SentencePieceProcessor(model_proto=model)


def _encode(name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, library = _loaded(SparkFiles.get(name))
        for batch in batches:
            for part in W.text_slices(batch, limit=1 << 20):
                ids = [table.encode(text or "") for text in part.column("text").to_pylist()]
                decoded = [library.decode(x) if x else "" for x in ids]
                yield pa.record_batch([part.column("row"), pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())],
                                      names=["row", "ids", "decoded"])

    return run


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """The columns of ``docs`` but text in a struct ``row``, with ``ids`` and the ``decoded`` text."""
    docs.sparkSession.sparkContext.addFile(model_path)
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("row"), "text")
    row_type = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_encode(os.path.basename(model_path)), f"row {row_type}, ids array<int>, decoded string")


def piece_ids(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Per document: its number of ids, and digests of the ids and of the decoded text."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = encode_and_decode(docs, model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    return found.select(
        "row.doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
