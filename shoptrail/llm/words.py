"""Words of text columns as arrays: positions, fingerprints and windows.

Texts stay in the Arrow buffer they arrive in.  Every function works on all
rows of a slice at once, so no Python object is made per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text that one slice of a batch holds; arrays derived from a slice
# take some ten times as much.
SLICE_BYTES = 8 << 20

# Words are runs of the bytes marked True.  Both separators sets are ASCII, so
# bytes of UTF-8 sequences never split a character.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
LETTER_OR_DIGIT = np.zeros(256, dtype=bool)
LETTER_OR_DIGIT[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1),
                 *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_LANE_MASKS = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], dtype=np.uint64)
_LONG_WORD = 4096


class Words(NamedTuple):
    """Words of a text column: byte spans in ``data``; row r owns words first[r] to first[r + 1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def rows(self) -> np.ndarray:
        """The row that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds about ``limit`` bytes of text, one row at least."""
    index = batch.schema.get_field_index(column)
    sizes = np.cumsum(np.diff(text_bytes(batch.column(index))[1]))
    at = 0
    while at < batch.num_rows:
        before = sizes[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield batch.slice(at, stop - at)
        at = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, and where each row begins and ends in them."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) else "")
    width = np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Find the words of every text; NULL and empty texts have none."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]  # a word never runs on into the next row
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[1:-1][edges]
    closes[edges - 1] = inside[1:-1][edges - 1]
    start = np.flatnonzero(opens)
    return Words(data, start, np.flatnonzero(closes) + 1, np.searchsorted(start, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(32))) * _MULTIPLIERS[0]
    return values ^ (values >> np.uint64(29))


def fingerprints(words: Words, seed: int = 0) -> np.ndarray:
    """A 64-bit fingerprint per word, read eight bytes at a time."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    lanes = np.ndarray((len(words.data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    at, left = words.start, words.end - words.start
    out = mix(left.astype(np.uint64) + np.uint64(seed * 0x632BE59BD9B4E019 & 0xFFFFFFFFFFFFFFFF))
    for i in np.flatnonzero(left > _LONG_WORD):
        digest = hashlib.blake2b(padded[at[i]:words.end[i]].tobytes(), digest_size=8).digest()
        out[i] ^= np.frombuffer(digest, "<u8")[0]
    short = left <= _LONG_WORD
    todo = np.arange(len(at)) if short.all() else np.flatnonzero(short)
    at, left = at[todo], left[todo]
    while len(todo):
        lane = lanes[at] & _LANE_MASKS[np.minimum(left, 8)]
        mixed = mix(out[todo] ^ lane * _MULTIPLIERS[1]) if len(todo) < len(out) else mix(out ^ lane * _MULTIPLIERS[1])
        out[todo] = mixed
        more = np.flatnonzero(left > 8)
        todo, at, left = todo[more], at[more] + 8, left[more] - 8
    return out


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive values, in order; rows are not looked at."""
    count = max(0, len(values) - size + 1)
    out = np.zeros(count, dtype=np.uint64)
    for j in range(size):
        out *= _MULTIPLIERS[2]
        out += values[j:j + count]
    return mix(out)


def window_starts(words: Words, size: int) -> np.ndarray:
    """True for each position of window_hashes whose words all belong to one row."""
    count = max(0, len(words.start) - size + 1)
    last = np.repeat(words.first[1:], np.diff(words.first))
    return np.arange(count) + size <= last[:count]


def window_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` consecutive values."""
    out, span = values, 1
    while span < size:
        step = min(span, size - span)
        out = np.minimum(out[:-step], out[step:]) if len(out) > step else out[:0]
        span += step
    return out


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``size`` consecutive numbers from each start on, behind one another."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def gather(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Copy byte spans, which may overlap, behind one another; returns bytes and offsets."""
    size = end - start
    offsets = np.concatenate([[0], np.cumsum(size)])
    index = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)
    return data[index], offsets
