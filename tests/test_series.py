"""Price levels, review bursts, near names, listing turnover and word communities against brute force."""

from __future__ import annotations

import random
from itertools import combinations, product
from math import log

import numpy as np
import pytest

from shoptrail.operators.graph import communities
from shoptrail.plans import series
from shoptrail.plans.products import near_names
from tests.conftest import data_root, rows_of


def cheapest_split(values, penalty):
    """The best of all splits: cost, number of periods, then where they start."""
    splits = []
    for count in range(len(values)):
        for borders in combinations(range(1, len(values)), count):
            edges = [0, *borders, len(values)]
            cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + penalty for a, b in zip(edges, edges[1:]))
            splits.append((cost, count, edges[:-1]))
    least = min(splits)[0]
    return min((s for s in splits if s[0] <= least + 1e-9), key=lambda s: s[1:])[2]


def test_levels_equal_the_best_of_all_splits():
    rng = np.random.default_rng(1)
    for size in [1, 2, 3, *[9] * 40]:
        values = np.log(rng.choice([9000, 10_000, 12_000], size) + rng.choice([0, 0, 50], size))
        assert series.split_levels(values, 0.02) == cheapest_split(values, 0.02)
    assert series.split_levels(np.log([1, 2, 1, 2.0]), 0) == [0, 1, 2, 3]
    assert series.split_levels(np.zeros(5), 0) == [0]


def cheapest_bursts(days, counts, factor, start_cost):
    """The best of all labellings of the days from the first to the last."""
    span = days[-1] - days[0] + 1
    reviews = dict(zip(days - days[0], counts))
    base = counts.sum() / span
    found = []
    for labels in product([0, 1], repeat=span):
        means = [factor * base if x else base for x in labels]
        cost = sum(m - reviews.get(i, 0) * log(m) for i, m in enumerate(means))
        starts = [i for i in range(span) if labels[i] and (i == 0 or not labels[i - 1])]
        found.append((cost + start_cost * len(starts), sum(labels), labels))
    least = min(found)[0]
    return min(f for f in ((n, cost, labels) for cost, n, labels in found if cost <= least + 1e-9))[2]


@pytest.mark.parametrize("factor, start_cost", [(10, 5), (3, 0.5), (1.5, 0.1)])
def test_bursts_equal_the_best_of_all_labellings(factor, start_cost):
    rng = np.random.default_rng(2)
    some = 0
    for _ in range(25):
        days = np.append(0, np.flatnonzero(rng.random(10) < 0.5) + 1) + 700
        counts = rng.choice([1, 1, 2, 12, 40], len(days))
        labels = np.zeros(days[-1] - days[0] + 1, int)
        for first, last in series.find_bursts(days, counts, factor, start_cost):
            labels[first - 700:last - 699] = 1
            some += 1
        assert tuple(labels) == cheapest_bursts(days, counts, factor, start_cost)
    assert some


def test_price_levels_and_bursts_on_stored_tables(spark):
    levels = series.price_levels(spark, f"{data_root()}/odd")
    prices = spark.read.parquet(f"{data_root()}/odd/lowest_price_info.parquet").where("lowest_price > 0").select("id", "date").distinct()
    assert levels.selectExpr("sum(points)").first()[0] == prices.count()
    assert levels.where("change is null").count() == prices.select("id").distinct().count()
    assert series.review_bursts(spark, f"{data_root()}/odd", factor=3, start_cost=0.1).where("reviews < 1 or last_day < first_day").isEmpty()


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("max_edits", [1, 2])
def test_near_names_equal_all_distances(spark, max_edits):
    rng = random.Random(8)
    names = {"", "a", "가", " 가나 ", "가나", "👍👍", "👍"} | {"".join(rng.choices("가나다 x", k=rng.randint(1, 9))) for _ in range(60)}
    edited = {"", "ab"} | {n[:i] + rng.choice(["", "나", "zz"]) + n[i + rng.randint(0, 1):] for n in names for i in [rng.randint(0, len(n))]}
    found = near_names(spark.createDataFrame([(n,) for n in edited], "lookup_name string"),
                       spark.createDataFrame([(n,) for n in names], "name string"), max_edits)
    want = {(a, b, distance(a, b)) for a in edited for b in names if distance(a, b) <= max_edits}
    assert {tuple(r) for r in found.select("lookup_name", "name", "edits").collect()} == want


def test_planted_word_groups_become_communities(spark):
    rng = random.Random(3)
    groups = [[f"{g}{i}" for i in range(8)] for g in "abc"]
    edges = [(x, y, 5.0) for group in groups for x, y in combinations(group, 2) if rng.random() < 0.8]
    edges += [(rng.choice(groups[0]), rng.choice(groups[1]), 1.0), (rng.choice(groups[1]), rng.choice(groups[2]), 1.0)]
    found = {r["node"]: r["community"] for r in communities(spark.createDataFrame(edges, "a string, b string, weight double")).collect()}
    assert [len({found[w] for w in group}) for group in groups] == [1, 1, 1] and len(set(found.values())) == 3
