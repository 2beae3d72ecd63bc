"""Analyses on small made-up review and listing rows, checked against brute force."""

from __future__ import annotations

import itertools
import re


def _listed_rows(spark, tables_dir):
    from shoptrail.plans.listings import listing_products

    return listing_products(spark, tables_dir)


def test_identity_components_match_union_find(spark):
    from tests.conftest import data_root
    from shoptrail.operators import products as PRD
    from shoptrail.plans.common import accepted_products
    from shoptrail.plans.products import product_identity_components
    from shoptrail.sources.tables import read_captures

    tables = f"{data_root()}/odd"
    edges = [(r[0], r[1]) for r in PRD.details(accepted_products(read_captures(spark, tables)))
             .select("url", "name").collect() if r[0] is not None and r[1] is not None]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, n in edges:
        parent[find(("u", u))] = find(("n", n))
    groups = {}
    for u, n in edges:
        groups.setdefault(find(("u", u)), (set(), set()))
        groups[find(("u", u))][0].add(u)
        groups[find(("u", u))][1].add(n)
    want = {u: (min(us), len(us), len(ns)) for us, ns in groups.values() for u in us}
    got = {r["url"]: (r["component"], r["urls"], r["names"]) for r in product_identity_components(spark, tables).collect()}
    assert got == want


def test_union_listing_pages_has_a_column_per_key(spark):
    import json

    from tests.conftest import data_root
    from shoptrail.plans import listings

    tables = f"{data_root()}/sf0.01"
    products = {(r["capture_id"], r["pos"]): json.loads(r["product"])
                for r in listings.listing_products(spark, tables).collect()}
    wide = listings.union_listing_pages(spark, tables)
    keys = set().union(*[p.keys() for p in products.values()])
    assert keys <= set(wide.columns)
    rows = wide.collect()
    assert len(rows) == len(products)
    for r in rows:
        p = products[(r["capture_id"], r["pos"])]
        for k in ("rank", "brand", "productTitle"):
            assert r[k] == p.get(k)
