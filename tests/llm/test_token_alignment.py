"""Alignments of two tokenizers against a plain loop over the libraries' tokens."""

from __future__ import annotations

import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from shoptrail.llm import token_alignment as A
from tests.llm.conftest import tokenizer_file

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def plain_groups(texts):
    """Per text: (A ids, B ids) of each group of tokens that cover the same bytes."""
    first = Tokenizer.from_file(tokenizer_file(FILES[0]))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(FILES[1]))
    shown = {c: b for b, c in A.SHOWN.items()}
    spell_a = lambda i: bytes(shown[c] for c in first.id_to_token(i))
    spell_b = lambda i: bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        want = f" {text}".encode()
        if not text or b"".join(map(spell_a, a)) != want or b"".join(map(spell_b, b)) != want:
            yield []
            continue
        groups, mine, theirs, size_a, size_b = [], [], [], 0, 0
        a, b = iter(a), iter(b)
        while size_a < len(want) or size_b < len(want):
            if size_a <= size_b:
                mine.append(next(a))
                size_a += len(spell_a(mine[-1]))
            else:
                theirs.append(next(b))
                size_b += len(spell_b(theirs[-1]))
            if size_a == size_b:
                groups.append((mine, theirs))
                mine, theirs = [], []
        yield groups


def expected(rows):
    found = list(plain_groups([text for _, text in rows]))
    links = [Counter((a, b) for mine, theirs in groups for a in mine for b in theirs) for groups in found]
    counts = Counter(pair for doc in links for pair in doc)
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(n, best.get(a, 0))
    return sorted((
        str(i), sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(doc.values()),
        sum(n for (a, b), n in doc.items() if counts[a, b] == best[a]), sum(n * counts[pair] for pair, n in doc.items()),
        ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups))
        for (i, _), groups, doc in zip(rows, found, links))


def found(spark, docs, **options):
    aligned = A.align_tokenizers(docs, *map(tokenizer_file, FILES)).selectExpr("monotonically_increasing_id() as key", "*").checkpoint()
    counted = {r["key"]: r for r in A.link_counts(aligned, **options).collect()}
    return sorted((str(r["row"]["doc_id"]), r["n_a"], r["n_b"], r["n_groups"], counted[r["key"]]["n_links"],
                   counted[r["key"]]["n_best"], counted[r["key"]]["count_sum"], r["groups"]) for r in aligned.collect())


def test_odd_rows(spark, make_docs, odd_rows):
    odd = ["<|endoftext|> and <s> are plain text", "a▁mark", " ", "  two  spaces \n\n lines\t", "日本語 é ü 👍🏽", "<0x41>", "a\0b", "=" * 300,
           " " * 500, "don't I'LL", "\xa0x y"]
    rows = [*odd_rows, *((100 + i, text) for i, text in enumerate(odd))]
    assert found(spark, make_docs(rows).repartition(3)) == expected(rows)


def test_rare_pairs_are_counted_by_a_join(spark, make_docs):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("aeioulmnrstkéö", k=rng.randint(2, 12))) for _ in range(200)]
    rows = [(i, " ".join(rng.choices(vocabulary, k=40))) for i in range(60)]
    assert found(spark, make_docs(rows), frequent=5) == expected(rows)


def test_empty_table(spark, make_docs):
    assert found(spark, make_docs([])) == []
