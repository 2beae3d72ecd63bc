"""Write tokenized documents as wavelet matrices, and read them back.

Every shard is one file that holds the token ids of consecutive documents.  An
id of b bits is spread over b bit-planes: plane by plane, from the highest bit,
the sequence is stably reordered so that zeros come before ones.  Counts of set
bits at regular places turn each plane into a rank and select structure, which
is enough to read any token, to count an id in any range and to find its n-th
occurrence without unpacking the file.  Planes are compressed in pieces of
``PIECE`` bits, so a lookup only unpacks the pieces it touches.

Shards hold documents in ascending order of doc_id, and the files' names in the
same order.  Executors write a file under a temporary name and rename it when
complete, so a repeated task leaves the same files.

Defined results: NULL and empty texts hold the end id only.  NULL ids come
first; rows that share an id are ordered by their text.  An empty table gives
no files and an empty result.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoptrail.llm import words as W
from shoptrail.llm.buckets import bucket_count
from shoptrail.session import work_dir
from shoptrail.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
PIECE = 1 << 19
CACHE_WORDS = 1_500_000

_MAGIC = b"WMTOKENS"
# Byte-level vocabularies show each byte as one character: printable ones as
# themselves, the others in order from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_HIDDEN = [b for b in range(256) if b not in _PRINTABLE]
SHOWN = {b: chr(b) for b in _PRINTABLE} | {b: chr(0x100 + i) for i, b in enumerate(_HIDDEN)}
# White space that the tokenizer may take as one run, or that ends the text.
_RUN = re.compile(r"[ \n][ \n]|[ \n]\Z")
# A word that ends in a letter or digit, before punctuation; apostrophes may begin a word ending.
_PUNCTUATED = re.compile(r"( ?\w*[^\W_])([!-&(-/:-@\[-`{-~]+)")
_NO_ID = -(1 << 63)


class WaveletMatrix:
    """A sequence of ids below 2 ** bits as bit-planes with rank and select."""

    def __init__(self, size: int, pieces: list[list[bytes]], ones: list[list[int]]):
        self.size, self.pieces, self.ones = size, pieces, ones
        self.zeros = [size - o[-1] for o in ones]
        self._plane = lru_cache(maxsize=64)(self._unpack)

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        planes, ones = [], []
        for bit in range(bits - 1, -1, -1):
            high = (ids & ids.dtype.type(1 << bit)) != 0
            parts = [high[i:i + PIECE] for i in range(0, len(high), PIECE)]
            planes.append([pa.compress(np.packbits(p).tobytes(), "zstd", asbytes=True) for p in parts])
            ones.append([0, *np.cumsum([int(p.sum()) for p in parts]).tolist()])
            ids = np.concatenate([np.compress(~high, ids), np.compress(high, ids)])
        return cls(len(ids), planes, ones)

    def _unpack(self, plane: int, piece: int) -> np.ndarray:
        size = min(PIECE, self.size - piece * PIECE)
        raw = pa.decompress(self.pieces[plane][piece], -(-size // 8), "zstd")
        return np.unpackbits(np.frombuffer(raw, np.uint8), count=size).view(bool)

    def _rank(self, plane: int, at: int) -> int:
        """Set bits of a plane before a position."""
        piece, rest = divmod(at, PIECE)
        return self.ones[plane][piece] + (int(np.count_nonzero(self._plane(plane, piece)[:rest])) if rest else 0)

    def _select(self, plane: int, bit: int, nth: int) -> int:
        """Position of the n-th (from 0) zero or one of a plane."""
        before = [o if bit else min(i * PIECE, self.size) - o for i, o in enumerate(self.ones[plane])]
        piece = int(np.searchsorted(before, nth, side="right")) - 1
        return piece * PIECE + int(np.flatnonzero(self._plane(plane, piece) == bit)[nth - before[piece]])

    def token(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for plane in range(len(self.pieces)):
            bit = int(self._plane(plane, at // PIECE)[at % PIECE])
            ones = self._rank(plane, at)
            at = self.zeros[plane] + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, start: int, stop: int) -> tuple[int, int]:
        for plane in range(len(self.pieces)):
            low, high = self._rank(plane, start), self._rank(plane, stop)
            if token >> (len(self.pieces) - 1 - plane) & 1:
                start, stop = self.zeros[plane] + low, self.zeros[plane] + high
            else:
                start, stop = start - low, stop - high
        return start, stop

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often an id occurs between two positions."""
        if token >> len(self.pieces):
            return 0
        first, last = self._range(token, start, self.size if stop is None else stop)
        return last - first

    def find(self, token: int, nth: int) -> int:
        """Position of the n-th occurrence of an id, counted from 0."""
        if nth >= self.count(token):
            raise IndexError(f"token {token} has no occurrence {nth}")
        at = self._range(token, 0, self.size)[0] + nth
        for plane in range(len(self.pieces) - 1, -1, -1):
            bit = token >> (len(self.pieces) - 1 - plane) & 1
            at = self._select(plane, bit, at - self.zeros[plane] if bit else at)
        return at

    def all(self) -> np.ndarray:
        """The whole sequence."""
        ids = np.zeros(self.size, dtype=np.uint16 if len(self.pieces) <= 16 else np.uint32)
        for plane in range(len(self.pieces) - 1, -1, -1):
            high = np.concatenate([self._unpack(plane, i) for i in range(len(self.pieces[plane]))] or [np.zeros(0, bool)])
            back = np.empty_like(ids)
            back[np.flatnonzero(~high)], back[np.flatnonzero(high)] = ids[:self.zeros[plane]], ids[self.zeros[plane]:]
            ids = back | high.astype(ids.dtype) << ids.dtype.type(len(self.pieces) - 1 - plane)
        return ids


def dump_shard(ids: np.ndarray, docs: np.ndarray, lengths: np.ndarray) -> bytes:
    """The file of one shard: header, document table and bit-planes."""
    matrix = WaveletMatrix.build(ids)
    table = pa.compress(np.concatenate([docs, lengths]).astype("<i8").tobytes(), "zstd", asbytes=True)
    header = json.dumps({"size": matrix.size, "docs": len(docs), "table": len(table), "ones": matrix.ones,
                         "pieces": [[len(p) for p in plane] for plane in matrix.pieces]}).encode()
    return b"".join([_MAGIC, len(header).to_bytes(8, "little"), header, table, *(p for plane in matrix.pieces for p in plane)])


def load_shard(data: bytes) -> tuple[WaveletMatrix, np.ndarray, np.ndarray]:
    """The tokens of a shard file, its document ids and their numbers of tokens."""
    if data[:8] != _MAGIC:
        raise ValueError("not a token file")
    at = 16 + int.from_bytes(data[8:16], "little")
    header = json.loads(data[16:at])
    table = np.frombuffer(pa.decompress(data[at:at + header["table"]], 16 * header["docs"], "zstd"), "<i8")
    at, pieces = at + header["table"], []
    for sizes in header["pieces"]:
        ends = at + np.cumsum([0, *sizes])
        pieces.append([data[a:b] for a, b in zip(ends, ends[1:])])
        at = int(ends[-1])
    return WaveletMatrix(header["size"], pieces, header["ones"]), table[:header["docs"]], table[header["docs"]:]


class CachedEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct word once.

    The tokenizer never joins a word with the single space, line break or
    punctuation that follows it, so texts can be cut there and the ids of the
    parts joined.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        kind = json.loads(self.tokenizer.to_str())
        if kind["normalizer"] or kind["pre_tokenizer"] != {"type": "ByteLevel", "add_prefix_space": False,
                                                             "trim_offsets": True, "use_regex": True}:
            raise ValueError("only byte-level tokenizers without normalization are supported")
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers."""
        parts = [self._parts(text) for text in texts]
        distinct = set().union(*parts)
        if len(self.known) + len(distinct) > CACHE_WORDS:
            self.known.clear()
        new = distinct.difference(self.known)
        split = {part: found.groups() for part in new if (found := _PUNCTUATED.fullmatch(part))}
        self._learn(new.difference(split).union(*split.values()).difference(self.known))
        for part, (word, tail) in split.items():
            self.known[part] = self.known[word] + self.known[tail]
        return [b"".join(map(self.known.__getitem__, words)) for words in parts]

    def _learn(self, parts: set[str]) -> None:
        """Encode new parts; those made of letters skip the search for word borders."""
        letters = [part for part in parts if part[part[:1] == " ":].isalpha()]
        shown = "\0".join(letters).encode().decode("latin-1").translate(SHOWN).split(SHOWN[0])
        for part, word in zip(letters, shown):
            self.known[part] = array("I", [token.id for token in self.tokenizer.model.tokenize(word)]).tobytes()
        words = list(parts.difference(letters))
        for start in range(0, len(words), 10_000):
            some = words[start:start + 10_000]
            for part, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.known[part] = array("I", found.ids).tobytes()

    @staticmethod
    def _parts(text: str) -> list[str]:
        line = text.replace("\n", "")
        if line.isprintable() and not _RUN.search(text):
            return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        # White space next to a space belongs to the same run: keep it in one part.
        words = text.split(" ")
        parts, loose = [words[0]], not words[0] or not words[0][-1].isprintable()
        for word in words[1:]:
            if loose or not word or not word[0].isprintable():
                parts[-1] += f" {word}"
            else:
                parts.append(f" {word}")
            loose = not word or not word[-1].isprintable()
        return parts


@lru_cache(maxsize=1)
def _encoder(path: str) -> CachedEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return CachedEncoder(path)


def _write(name: str, folder: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, docs, data = _encoder(SparkFiles.get(name)), [], []
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in W.text_slices(batch, limit=1 << 20):
                docs += part.column("doc").to_pylist()
                data += [ids + end for ids in encoder.encode([t or "" for t in part.column("text").to_pylist()])]
        if docs:
            lengths = np.array([len(d) // 4 for d in data])
            file = dump_shard(np.frombuffer(b"".join(data), "<u4"), np.array(docs), lengths)
            shard = TaskContext.get().partitionId()
            store, root = fs.FileSystem.from_uri(folder)
            store.create_dir(root, recursive=True)
            with store.open_output_stream(temporary := f"{root}/.{uuid.uuid4().hex}") as out:
                out.write(file)
            store.move(temporary, f"{root}/{shard:08d}.tokens")
            yield pa.record_batch([[shard], [f"{folder}/{shard:08d}.tokens"], [int(lengths.sum())]], names=["shard", "path", "n"])

    return run


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_stream(name) as file:
                matrix, docs, lengths = load_shard(file.read())
            ids = matrix.all()
            ends = np.cumsum(lengths)
            checks = [zlib.crc32(ids[e - n:e].astype("<u4").tobytes()) for e, n in zip(ends, lengths)]
            yield pa.record_batch([docs, start + ends - lengths, lengths, pa.array(checks, pa.int64())],
                                  names=["doc", "start", "n_tokens", "ids_crc32"])


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Write one token file per shard into ``folder``: ``(shard, path, n, start)``.

    ``start`` counts the ids of all shards before.  ``docs`` has ``doc_id`` and
    ``text``; ``folder`` is a URI that all executors reach.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_path)
    ordered = (
        docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).cast("long").alias("doc"), "text")
        # Rows that share an id may go to several shards, in the order of their texts.
        .repartitionByRange(bucket_count(docs), "doc", F.left("text", F.lit(64))).sortWithinPartitions("doc", "text")
    )
    written = ordered.mapInArrow(_write(os.path.basename(tokenizer_path), folder, end_id), "shard long, path string, n long")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return written.checkpoint().withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document of the files: its first position, number of ids and their checksum."""
    spread = files.select("path", "start").repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")
    return spread.mapInArrow(_read, "doc long, start long, n_tokens long, ids_crc32 long")


def token_file_index(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token files, and describe every document from what they hold."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    folder = work_dir(spark, "token-files")
    files = write_token_files(docs, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), folder)
    return read_token_files(files).select(
        F.when(F.col("doc") != _NO_ID, F.col("doc")).alias("doc_id"), "start", "n_tokens", "ids_crc32")
