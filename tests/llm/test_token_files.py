"""Token files: lookups against plain arrays, and round trips of odd tables."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoptrail.llm.token_files import (TOKENIZER, CachedEncoder, WaveletMatrix, dump_shard, load_shard, read_token_files,
                                        write_token_files)
from tests.llm.conftest import tokenizer_file


@pytest.mark.parametrize("size, top", [(0, 1), (1, 1), (2000, 1), (3000, 50257), (600_000, 20)])
def test_lookups(size, top):
    ids = np.random.default_rng(size).integers(0, top, size)
    matrix = WaveletMatrix.build(ids)
    assert matrix.all().tolist() == ids.tolist()
    for at in range(0, size, size // 7 + 1):
        token = int(ids[at])
        assert matrix.token(at) == token
        assert matrix.count(token, at // 2, at) == np.count_nonzero(ids[at // 2:at] == token)
        assert matrix.find(token, np.count_nonzero(ids[:at] == token)) == at
    assert matrix.count(top + 70_000) == 0
    with pytest.raises(IndexError):
        matrix.find(0, size + 1)


def test_file_round_trip():
    ids, docs, lengths = np.array([5, 0, 9, 9, 0]), np.array([-3, 8]), np.array([2, 3])
    matrix, read_docs, read_lengths = load_shard(dump_shard(ids, docs, lengths))
    assert (matrix.all().tolist(), read_docs.tolist(), read_lengths.tolist()) == (ids.tolist(), [-3, 8], [2, 3])
    with pytest.raises(ValueError):
        load_shard(b"something else")


def test_cached_words_encode_like_whole_texts():
    rng = random.Random(1)
    letters = list("abc de'st.,!  \n\t\xa0　 \x85\x1céß日😀01_²-\x00 ")
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 30))) for _ in range(5000)]
    path = tokenizer_file(TOKENIZER)
    whole = Tokenizer.from_file(path)
    for text, ids in zip(texts, CachedEncoder(path).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_odd_table(make_docs, odd_rows, scratch):
    files = write_token_files(make_docs(odd_rows), tokenizer_file(TOKENIZER), f"file://{scratch}/tokens")
    found = read_token_files(files).orderBy("start").collect()
    whole, at, want = Tokenizer.from_file(tokenizer_file(TOKENIZER)), 0, []
    order = sorted(odd_rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    for _, text in order:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert [tuple(r[1:]) for r in found] == want


def test_empty_table(make_docs, scratch):
    files = write_token_files(make_docs([]), tokenizer_file(TOKENIZER), f"file://{scratch}/tokens")
    assert read_token_files(files).count() == 0
