"""Near-duplicate classes against all pairs of a small table."""

from __future__ import annotations

import random

import numpy as np

from shoptrail.llm.buckets import pick_rows
from shoptrail.llm.ngram_join import Parts, _groups, ngram_components, occurring, spanning_links


def shingles(text):
    lower = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
    words = (text or "").encode().translate(lower).split()
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def expected(rows):
    """(id, set size, smallest linked id) of every row, by comparing all pairs."""
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g), key=lambda x: (x is not None, x)) for g in group}
    return sorted((str(i), len(s), str(least[g])) for (i, _), s, g in zip(rows, sets, group))


def found(docs, **options):
    return sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in ngram_components(docs, **options).collect())


def test_odd_rows(make_docs, odd_rows):
    assert found(make_docs(odd_rows)) == expected(odd_rows)


def test_chains_of_edits(make_docs):
    rng = random.Random(2)
    rows = []
    for family in range(12):
        words = [f"{family}-{rng.randint(0, 400)}" for _ in range(rng.choice([9, 14, 40, 90]))]
        for _ in range(15):
            words[rng.randrange(len(words))] = f"edit{rng.randint(0, 9)}"
            rows.append((len(rows), " ".join(words)))
    assert found(make_docs(rows).repartition(4)) == expected(rows)
    assert found(make_docs(rows), slice_sets=4) == expected(rows)


def test_near_copies_without_ids_keep_one_row_each(make_docs):
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join([*words, f"end{i}"]) for i in range(1000)]
    result = ngram_components(make_docs([(None, t) for t in [*texts, *texts[:300]]])).collect()
    assert len(result) == 1300 and {r["component_id"] for r in result} == {None}
    assert len({r["twin"] for r in result if r["is_first"]}) == 1


def test_groups_do_not_grow_along_chains(spark):
    """Neighbours in a chain share a part: each group holds the sets around one of them only."""
    edges = spark.createDataFrame([(i + 1, i) for i in range(50)] + [(900, 1)], "a long, b long")
    places = {r["set"]: {p["group"] for p in r["places"]} for r in _groups(edges, 4096).collect()}
    assert places[20] == {19, 20} and places[900] == {1} and places[2] == {1, 2}


def test_linked_sets_share_a_part():
    rng = np.random.default_rng(4)
    parts = Parts(90)
    for size in [9, 10, 13, 20, 31, 47, 72, 107, 300]:
        for _ in range(40):
            one = np.unique(rng.integers(0, 2 ** 63, size).astype(np.uint64) * np.uint64(2))
            lost = rng.integers(0, size // 10 + 1)
            two = one[lost:]
            if 100 * len(two) >= 90 * len(one) and len(two) >= 9:
                assert set(parts.keys(one).tolist()) & set(parts.keys(two).tolist())


def test_occurrences_equal_plain_counting():
    rng = np.random.default_rng(1)
    lists = sorted((np.flatnonzero(rng.random(60) < share) for share in rng.random(30)), key=len)
    counts = np.bincount(np.concatenate(lists), minlength=60)
    for least in (1, 5, 14, 29):
        ids, shared = occurring(lists, least, 60)
        assert ids.tolist() == np.flatnonzero(counts >= least).tolist()
        assert shared.tolist() == counts[counts >= least].tolist()


def test_links_connect_what_all_pairs_do():
    """Around one text: near copies, more than a short list holds, and others that share half of it."""
    rng = np.random.default_rng(6)
    base = rng.integers(0, 2 ** 63, 40).astype(np.uint64)
    fresh = lambda n: rng.integers(0, 2 ** 63, n).astype(np.uint64)
    sets = [np.unique(np.concatenate([base[3:], fresh(rng.integers(0, 4))])) for _ in range(300)]
    sets += [np.unique(np.concatenate([base[:20], fresh(20)])) for _ in range(20)]
    links = spanning_links(sets, 80)
    assert len(links) == 299 and {i for link in links for i in link} == set(range(300))


def test_one_row_per_key_either_way(spark):
    rows = spark.createDataFrame([(i % 7, f"t{i % 7}") for i in range(10)], "key long, text string")
    wanted = spark.createDataFrame([(1, 2), (2, 2), (5, 1), (99, 1)], "key long, copies long")
    for limit in (0, 100):
        assert sorted(map(tuple, pick_rows(rows, wanted, ["key"], limit).collect())) == [(1, "t1"), (2, "t2"), (5, "t5")]


def test_empty_table(make_docs):
    assert found(make_docs([])) == []
