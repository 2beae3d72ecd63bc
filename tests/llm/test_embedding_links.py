"""Near-duplicate embeddings against the cosines of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shoptrail.llm import embedding_links as E

SCHEMA = "vec_id long, embedding array<float>, label int, component string, row string"


def expected(rows, threshold=0.98):
    """(id, links, smallest linked id) of every row, by comparing all pairs."""
    good = [label is not None and bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)
            for _, v, label in rows]
    unit = [np.array(v, np.float32).astype(float) / np.linalg.norm(np.array(v, np.float32).astype(float)) if g else None
            for (_, v, _), g in zip(rows, good)]
    links, group = [0] * len(rows), list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if good[a] and good[b] and rows[a][2] == rows[b][2] and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= threshold:
                links[a] += 1
                links[b] += 1
                if group[a] != group[b]:
                    group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g), key=lambda x: (x is None, x)) for g in group}
    return sorted((str(i), n, str(least[g])) for (i, _, _), n, g in zip(rows, links, group))


def found(spark, rows, **options):
    table = spark.createDataFrame([(*r, "c", "r") for r in rows], SCHEMA).repartition(3)
    result = E.embedding_components(table, **options).collect()
    kept = [r["component_id"] for r in result if r["kept"] and r["component_id"] is not None]
    assert len(kept) == len(set(kept)) and set(kept) == {r["component_id"] for r in result} - {None}
    return sorted((str(r["vec_id"]), r["n_links"], str(r["component_id"])) for r in result)


def chains(rng, count, size=16):
    """Unit vectors that drift step by step, so that links chain beyond the threshold."""
    rows, vector = [], rng.normal(size=size)
    for i in range(count):
        vector = rng.normal(size=size) if rng.random() < 0.1 else vector + rng.normal(size=size) * rng.choice([0, 0.02, 0.2])
        rows.append((i, (vector * rng.choice([1e-3, 1, 50])).astype(np.float32).tolist(), int(rng.random() < 0.8)))
    return rows


@pytest.mark.parametrize("block_values", [E.BLOCK_VALUES, 40 * 16])
def test_equals_all_pairs(spark, block_values):
    rows = chains(np.random.default_rng(5), 250)
    assert found(spark, rows, block_values=block_values) == expected(rows)


def test_odd_rows(spark):
    one = [0.5, -0.25, 1.0]
    rows = [(1, one, 1), (2, one, 1), (2, one, 1), (None, one, 1), (3, [1.0, -0.5, 2.0], 1), (4, one, None), (5, None, 1),
            (6, [], 1), (7, [0.0, 0.0, 0.0], 1), (8, [0.5, None, 1.0], 1), (9, [0.5, float("nan"), 1.0], 1),
            (10, [float("inf"), 1.0, 1.0], 1), (11, [0.5, -0.25, 1.0, 0.0], 1), (12, one, 2), (None, [1.0, 9.0, 0.0], 1)]
    assert found(spark, rows) == expected(rows)
    assert found(spark, []) == []


def test_bounds_hold_for_every_pair():
    rng = np.random.default_rng(2)
    for size in (2, 64, 1500):
        x = E.quantise(rng.normal(size=(60, size)) * rng.choice([1, 100], size=(60, size)))
        y = E.quantise(np.concatenate([rng.normal(size=(20, size)), x.unit[:40] + rng.normal(size=(40, size)) * 0.1 / size]))
        assert (E.highest_cosines(x, y) >= x.unit @ y.unit.T).all()
        assert (E.highest_cosines(x, y) <= x.unit @ y.unit.T + 0.1).all()


def test_forest_connects_what_all_links_do():
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, 300, (2, 200))
    whole = E.Forest(300)
    for part in range(0, 200, 50):
        whole.add(a[part:part + 50], b[part:part + 50])
    group = np.arange(300)
    for x, y in zip(a, b):
        group[group == group[x]] = group[y]
    assert len({*zip(group, whole.top)}) == len(set(group)) == len(set(whole.top))
    assert sum(links.shape[1] for links in whole.links) == 300 - len(set(group))
