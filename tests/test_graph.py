"""Connected components on chains, hubs and odd edges."""

from __future__ import annotations

from shoptrail.operators.graph import connected_components, url_name_components


def test_long_chain_and_hub(spark):
    chain = [(i, i + 1) for i in range(1500)]
    hub = [(5000, 5001 + i) for i in range(300)]
    odd = [(9000, 9000), (None, 1), (9001, 9002), (9001, 9002), (9002, 9001)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(chain + hub + odd, "a long, b long")).collect()}
    want = {i: 0 for i in range(1501)} | {5000 + i: 5000 for i in range(301)} | {9001: 9001, 9002: 9001}
    assert found == want


def test_urls_linked_by_names(spark):
    rows = [("u1", "a"), ("u2", "a"), ("u2", "b"), ("u3", "b"), ("u9", "z"), ("u9", "y")]
    found = sorted(map(tuple, url_name_components(spark.createDataFrame(rows, "url string, name string")).collect()))
    assert found == [("u1", "u1", 3, 2), ("u2", "u1", 3, 2), ("u3", "u1", 3, 2), ("u9", "u9", 1, 2)]
