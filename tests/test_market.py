"""Market and monitoring jobs on small tables made up for the tests."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from shoptrail.plans import market, monitoring
from tests import pages as P


def product(i, name="n", brand="", **more):
    row = dict(id=i, name=name, url=f"u{i}", crawling_date=date(2024, 1, 1), registration_date=date(1900, 1, 1), company="",
               brand=brand, heart=0, rate=0, review_cnt=0, prd_price=1, ctg_1="a", ctg_2="b", ctg_3="c", ctg_4="d")
    return row | more


@pytest.fixture()
def tables(scratch):
    def make(**t):
        return P.write_tables(scratch, **t)
    return make


def test_price_index_ignores_a_changing_range(spark, tables):
    monday = [date(2024, 12, 23), date(2024, 12, 30), date(2025, 1, 6), date(2025, 1, 20)]
    prices = [(1, monday[0], 100), (1, monday[1], 200), (1, monday[2], 200), (2, monday[1], 5000), (2, monday[2], 2500),
              (3, monday[3], 7), (99, monday[0], 1)]
    d = tables(product_info=[product(i) for i in (1, 2, 3)],
               lowest_price_info=[dict(id=i, date=on, lowest_price=p) for i, on, p in prices])
    rows = sorted(market.category_price_index(spark, d).collect(), key=lambda r: (r["iso_year"], r["iso_week"]))
    assert [(r["iso_year"], r["iso_week"], r["products"], r["matched"]) for r in rows] == [
        (2024, 52, 1, 0), (2025, 1, 2, 1), (2025, 2, 2, 2), (2025, 4, 1, 0)]
    for row, want in zip(rows, [100, 200, 200 * math.sqrt(0.5), 200 * math.sqrt(0.5)]):
        assert math.isclose(row["price_index"], want)


def test_brands_are_found_in_names(spark, tables):
    rows = [product(1, "x", "Acme"), product(2, "y", "ACME"), product(3, "z", "ACME"), product(4, "w", "Acme Pro"),
            product(5, "New　acme  PRO kettle", " "), product(6, "Acmes kettle"), product(7, "pro Acme", ""), product(8, "")]
    found = {r["id"]: (r["brand"], r["imputed"]) for r in market.brand_imputation(spark, tables(product_info=rows)).collect()}
    assert found == {1: ("Acme", False), 2: ("ACME", False), 3: ("ACME", False), 4: ("Acme Pro", False),
                     5: ("Acme Pro", True), 6: ("", False), 7: ("ACME", True), 8: ("", False)}


def test_history_starts_a_version_at_each_change(spark, tables):
    page = lambda price: P.product_page(name="k", price=price)
    at = lambda day: dict(captured_at=datetime(2024, 3, day, 9))
    caps = [P.capture(4, "product", page("10"), **at(9)), P.capture(1, "product", page("10"), **at(5)),
            P.capture(2, "product", page("20"), **at(6)), P.capture(2, "product", page("20"), **at(6)),
            P.capture(3, "product", page("20"), **at(7))]
    d = tables(captures=caps, product_info=[product(1, "k"), product(2, "never captured")])
    rows = market.product_change_history(spark, d).where("name = 'k'").orderBy("version").collect()
    march = lambda day: date(2024, 3, day)
    assert [(r["version"], r["prd_price"], r["valid_from"], r["valid_to"], r["last_seen"]) for r in rows] == [
        (1, 1, date(2024, 1, 1), march(5), date(2024, 1, 1)), (2, 10, march(5), march(6), march(5)),
        (3, 20, march(6), march(9), march(7)), (4, 10, march(9), None, march(9))]


def test_refetch_lists_open_failures_only(spark, tables):
    at = lambda hour: dict(captured_at=datetime(2024, 3, 1, hour))
    listing = dict(run_id=1, category_id=2, product_set="model", page_index=1)
    caps = [P.capture(1, "product", P.product_page(), url="a", **at(1)), P.capture(2, "product", "", url="a", **at(2)),
            P.capture(3, "product", "", url="a", status=503, **at(3)), P.capture(3, "product", "", url="a", status=503, **at(3)),
            P.capture(4, "product", "", url="b", **at(1)), P.capture(5, "product", P.product_page(), url="b", **at(2)),
            P.capture(6, "listing_json", '{"a": 1}', url="c", attempt=2, **at(1), **listing),
            P.capture(7, "listing_json", "{", url="c", attempt=1, **at(2), **listing),
            P.capture(8, "chart", None, url="d", chart_range=1, **at(4))]
    rows = sorted(monitoring.refetch_worklist(spark, tables(captures=caps)).collect(), key=lambda r: r["url"])
    hour = lambda h: datetime(2024, 3, 1, h)
    assert [tuple(r) for r in rows] == [
        ("product", "a", None, None, "http_error", 503, 2, hour(2), hour(3), hour(1)),
        ("chart", "d", None, 1, "empty", 200, 1, hour(4), hour(4), None)]
