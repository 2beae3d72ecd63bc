"""Extraction jobs on hand-built pages, including broken and unusual ones."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from shoptrail.plans import categories, ingest, listings, prices, products, reviews, sales
from tests import pages as P


@pytest.fixture()
def tables(scratch):
    def make(**t):
        return P.write_tables(scratch, **t)
    return make


def collect(df, order):
    return [r.asDict() for r in df.orderBy(*order).collect()]


def test_product_details_and_defaults(spark, tables):
    caps = [
        P.capture(1, "product", P.product_page()),
        # a repeated delivery of the same capture counts once
        P.capture(1, "product", P.product_page()),
        P.capture(2, "product", P.product_page(name="Acme Cup C-2", price="12,900", grade=None, reviews=None,
                                               crumbs="가>나 >다>라>마", cells=[])),
    ]
    d = tables(captures=caps)
    rows = collect(products.product_details(spark, d), ["capture_id"])
    assert [r["capture_id"] for r in rows] == [1, 2]
    assert rows[0]["prd_price"] == 12900 and rows[0]["rate"] == Decimal("4.8") and rows[0]["review_cnt"] == 1234
    assert (rows[1]["ctg_1"], rows[1]["ctg_2"], rows[1]["ctg_4"]) == ("가", "나 ", "라")
    assert rows[1]["prd_price"] == 12900 and rows[1]["rate"] is None and rows[1]["review_cnt"] is None
    rec = collect(products.product_records(spark, d), ["capture_id"])[1]
    assert (rec["company"], rec["brand"], rec["heart"], rec["rate"], rec["review_cnt"]) == ("", "", 0, Decimal("0.0"), 0)
    assert rec["registration_date"] == date(1900, 1, 1) and rec["crawling_date"] == date(2024, 3, 8)


def test_attributes_last_cell_wins_and_catalogue_cell_has_no_label(spark, tables):
    cells = [("브랜드 ", "A"), ("브랜드 ", "B"), ("브랜드 카탈로그", None), ("등록일 ", "2021.13."), ("찜하기", "1,2a")]
    d = tables(captures=[P.capture(1, "product", P.product_page(cells=cells))])
    row = products.product_attributes(spark, d).collect()[0]
    assert row["brand"] == "B" and row["registration_date"] is None and row["heart"] is None
    assert row["company"] is None


def test_rejects_cover_every_product_capture(spark, tables, scratch):
    caps = [
        P.capture(1, "product", P.product_page()),
        P.capture(2, "product", P.product_page(), status=404),
        P.capture(3, "product", P.product_page(name=None)),
        P.capture(4, "product", P.product_page(price="가격 문의")),
        P.capture(5, "product", P.product_page(crumbs="가>나>다")),
        P.capture(6, "product", P.product_page(cells=[("제조사 ", None)])),
        P.capture(7, "product", P.BLOCKED),
        P.capture(8, "product", ""),
    ]
    d = tables(captures=caps)
    got = {r["capture_id"]: r["reject_reason"] for r in products.product_capture_rejects(spark, d).collect()}
    assert got == {1: None, 2: "bad_status", 3: "no_name", 4: "no_price", 5: "short_breadcrumb",
                   6: "attribute_without_value", 7: "bad_status", 8: "bad_status"}


def test_options_stop_at_first_broken_item(spark, tables):
    opts = [("a", "1,000원"), ("b", None), ("c", "3,000원")]
    d = tables(captures=[P.capture(1, "product", P.product_page(options=opts))])
    rows = collect(products.product_options(spark, d), ["pos"])
    assert [(r["pos"], r["option_name"], r["option_price"]) for r in rows] == [(1, "a", 1000)]


@pytest.mark.parametrize(
    "ticks, tips, captured, want",
    [
        (["03.01", "03.04"], ["1", "2", "3", "4", "5"], datetime(2024, 3, 8),
         [date(2024, 3, 1), date(2024, 3, 2), date(2024, 3, 4), date(2024, 3, 5), date(2024, 3, 7)]),
        (["12.28", "01.01"], ["1", "2", "3"], datetime(2024, 1, 5),
         [date(2023, 12, 28), date(2023, 12, 30), date(2024, 1, 1)]),
        (["03.01", "1"], ["1", "2"], datetime(2024, 3, 8), [date(2024, 3, 1), date(2024, 3, 1)]),
        (["02.29", "03.02"], ["1", "2"], datetime(2023, 3, 8), [date(2020, 2, 29), date(2020, 3, 1)]),
        (["02.30", "03.04"], ["1"], datetime(2024, 3, 8), []),
        (["03.01"], ["1"], datetime(2024, 3, 8), []),
    ],
)
def test_price_points_dates(spark, tables, ticks, tips, captured, want):
    caps = [P.capture(1, "chart", P.chart_page(ticks), captured_at=captured, tooltips=tips, chart_range=0,
                      product_url="https://shop.test/p/1")]
    d = tables(captures=caps)
    rows = collect(prices.price_points(spark, d), ["j"])
    assert [r["date"] for r in rows] == want


def test_price_points_capture_year_rule(spark, tables):
    caps = [P.capture(1, "chart", P.chart_page(["12.28", "01.01"]), captured_at=datetime(2024, 1, 5),
                      tooltips=["1", "2", "3"], chart_range=0)]
    rows = collect(prices.price_points(spark, tables(captures=caps), year_rule="capture"), ["j"])
    assert [r["date"] for r in rows] == [date(2024, 12, 28), date(2024, 6, 30), date(2024, 1, 1)]


def test_price_points_drop_blank_prices_and_keep_j(spark, tables):
    caps = [P.capture(1, "chart", P.chart_page(["03.01", "03.05"]), tooltips=["12,900", "", "13,000"],
                      chart_range=1)]
    rows = collect(prices.price_points(spark, tables(captures=caps)), ["j"])
    assert [(r["j"], r["price"]) for r in rows] == [(0, 12900), (2, 13000)]


def test_price_history_keeps_two_prices_on_one_date(spark, tables):
    caps = [
        P.capture(1, "chart", P.chart_page(["03.01", "1"]), tooltips=["9,900", "10,000", "9,900"],
                  product_url="u"),
    ]
    rows = collect(prices.price_history(spark, tables(captures=caps)), ["seq"])
    assert [(r["price"], r["seq"], r["n_points"]) for r in rows] == [(9900, 1, 2), (10000, 2, 1)]


def test_append_prices_stores_lowest_and_keeps_stored(spark, tables, scratch):
    caps = [P.capture(1, "chart", P.chart_page(["03.01", "1"]), tooltips=["9,900", "10,000", "9,900"]),
            P.capture(2, "chart", P.chart_page(["03.02", "1"]), tooltips=["500"])]
    product_info = [dict(id=7, name="Acme Kettle K-1", url="u")]
    stored = [dict(id=7, date=date(2024, 3, 2), lowest_price=800)]
    d = tables(captures=caps, product_info=product_info, lowest_price_info=stored)
    rows = collect(ingest.append_prices(spark, d, out_dir=f"{scratch}/o"), ["date"])
    assert [(r["date"], r["lowest_price"]) for r in rows] == [(date(2024, 3, 1), 9900), (date(2024, 3, 2), 800)]


def test_reviews_by_position_with_defaults(spark, tables):
    items = [
        dict(rate="평점4", etc=["구매", "abcd****", "23.05.29.", "색상: 흰색"], title='좋아요 "정말"', text="it's ok",
             thumb=True),
        dict(rate=None, etc=["구매", "efgh****"], title="t", text="x"),
        dict(rate="평점5", etc=["구매", "ijkl****", "23.02.30."], title=None, text="no title"),
    ]
    d = tables(captures=[P.capture(1, "review", P.review_page(items))])
    rows = collect(reviews.review_records(spark, d), ["pos"])
    assert [r["pos"] for r in rows] == [1, 2]
    first, second = rows
    assert first["review_title"] == "좋아요 정말" and first["review_text"] == "its ok"
    assert first["review_registration_date"] == date(2023, 5, 29) and first["review_prd_option"] == "색상: 흰색"
    assert first["review_rate"] == Decimal("4.0") and first["review_image"] == 1
    assert second["review_rate"] is None and second["review_registration_date"] == date(1900, 1, 1)
    assert second["review_prd_option"] == "" and second["user_id"] == "efgh****"


def test_review_cursor_marker(spark, tables):
    caps = [P.capture(1, "review", P.review_page([])),
            P.capture(2, "review", P.review_page([], marker="N=a:rev.page")),
            P.capture(3, "review", "<html><body>none</body></html>")]
    rows = {r["capture_id"]: r for r in reviews.review_cursor(spark, tables(captures=caps)).collect()}
    assert (rows[1]["now_page"], rows[1]["next_marker"], rows[1]["has_reviews"]) == (12, "N=a:rev.page,i:13", True)
    assert rows[2]["now_page"] is None and rows[2]["next_marker"] is None
    assert rows[3]["has_reviews"] is False


def test_option_variants_keep_second_half(spark, tables):
    caps = [P.capture(1, "sellers", P.sellers_page([f"옵션{i}\n{i},000원" for i in range(1, 6)], []))]
    rows = collect(sales.option_variants(spark, tables(captures=caps)), ["pos"])
    assert [r["option_name"] for r in rows] == ["옵션3", "옵션4", "옵션5"]


def test_seller_links_skip_images(spark, tables):
    caps = [P.capture(1, "sellers", P.sellers_page([], [("https://s.test/a", True), ("https://s.test/b", False)])),
            P.capture(2, "sellers", P.sellers_page([], None))]
    rows = sales.seller_links(spark, tables(captures=caps)).collect()
    assert [(r["capture_id"], r["pos"], r["seller_url"]) for r in rows] == [(1, 1, "https://s.test/b")]


def test_store_sales_any_prefix_and_missing_counts(spark, tables):
    caps = [P.capture(1, "store", P.store_page(7, 321), url="s1"),
            P.capture(2, "store", P.store_page(7, 321, prefix="var s = "), url="s2"),
            P.capture(3, "store", P.store_page(None, 5), url="s3"),
            P.capture(4, "store", "<html><script>x</script></html>", url="s4")]
    rows = collect(sales.store_sales(spark, tables(captures=caps)), ["capture_id"])
    assert [(r["capture_id"], r["sales_3days"], r["sales_6months"]) for r in rows] == [(1, 7, 321), (2, 7, 321)]


def test_sales_attribution_no_option_gets_empty_name(spark, tables):
    day = datetime(2024, 3, 8, 9)
    caps = [
        P.capture(1, "sellers", P.sellers_page([], [("https://s.test/a", False)]), product_url="p1",
                  option_name="색상: 흰색", captured_at=day),
        P.capture(2, "sellers", P.sellers_page([], [("https://s.test/a", False)]), product_url="p2",
                  captured_at=day),
        P.capture(3, "store", P.store_page(3, 30), url="https://s.test/a", captured_at=day),
        P.capture(4, "store", P.store_page(4, 40), url="https://s.test/a", captured_at=datetime(2024, 3, 9)),
    ]
    product_info = [dict(id=1, name="n1", url="p1"), dict(id=2, name="n2", url="p2")]
    rows = collect(sales.sales_attribution(spark, tables(captures=caps, product_info=product_info)), ["id"])
    assert [(r["id"], r["option_name"], r["sales_3days"], r["store_capture_id"]) for r in rows] == [
        (1, "색상: 흰색", 3, 3), (2, "", 3, 3)]


def test_category_discovery_last_leaf_in_depth_first_order(spark, tables):
    caps = [
        P.capture(1, "category", P.category_page("사료12", True), url="u1", run_id=1, path=[0, 1]),
        P.capture(2, "category", P.category_page("사료7", True), url="u2", run_id=1, path=[2, 0]),
        P.capture(3, "category", P.category_page("간식", True), url="u3", run_id=1, path=[2]),
        P.capture(4, "category", P.category_page("간식 하위", True), url="u4", run_id=1, path=[2, 1]),
        P.capture(5, "category", P.category_page("비잎", False), url="u5", run_id=1, path=[3]),
    ]
    d = tables(captures=caps)
    leaves = {r["capture_id"]: r for r in categories.category_leaves(spark, d).collect()}
    assert set(leaves) == {1, 3}
    assert leaves[1]["label"] == "사료12" and leaves[1]["clean_label"] == "사료"
    found = {r["clean_label"]: r["url"] for r in categories.category_discovery(spark, d).collect()}
    assert found == {"사료": "u1", "간식": "u3"}


def test_first_ok_attempt_and_page_prefix(spark, tables):
    def api(total=3, products=("a",)):
        import json
        return json.dumps({"shoppingResult": {"total": total, "products": [{"id": p} for p in products]}})
    run = dict(run_id=1, category_id=9, product_set="model")
    t = datetime(2024, 3, 8, 10)
    caps = [
        P.capture(1, "listing_json", P.GATEWAY, status=503, attempt=1, page_index=1, **run, captured_at=t),
        P.capture(2, "listing_json", P.BLOCKED, attempt=2, page_index=1, **run, captured_at=t),
        P.capture(3, "listing_json", api(), attempt=3, page_index=1, **run, captured_at=t),
        P.capture(4, "listing_json", api(), attempt=4, page_index=1, **run, captured_at=t),
        P.capture(5, "listing_json", api(), attempt=1, page_index=2, **run, captured_at=t),
        P.capture(6, "listing_json", api(), attempt=1, page_index=4, **run, captured_at=t),
        P.capture(7, "listing_json", '{"shoppingResult": {"tot', attempt=1, page_index=3, **run, captured_at=t),
    ]
    d = tables(captures=caps)
    acc = {r["page_index"]: r["capture_id"] for r in listings.accepted_attempt(spark, d).collect()}
    assert acc == {1: 3, 2: 5, 4: 6}
    kept = sorted(r["page_index"] for r in listings.valid_page_prefix(spark, d).collect())
    assert kept == [1, 2]
    labels = {r["capture_id"]: r["status_label"] for r in listings.response_status(spark, d).collect()}
    assert labels[1] == "http_error" and labels[2] == "blocked" and labels[7] == "invalid_json"


@pytest.mark.parametrize("total, want", [(0, 0), (80, 1), (81, 2), (801, 10), (None, None)])
def test_page_count(spark, tables, total, want):
    import json
    body = json.dumps({"shoppingResult": {"total": total, "products": []}})
    caps = [P.capture(1, "listing_json", body, attempt=1, page_index=1, run_id=1, category_id=9,
                      product_set="model")]
    row = listings.page_count(spark, tables(captures=caps)).collect()[0]
    assert row["n_pages"] == want


def test_mark_done_needs_id_and_product_set(spark, tables, scratch):
    import json
    body = json.dumps({"shoppingResult": {"total": 1, "products": [{"id": 1}]}})
    caps = [P.capture(1, "listing_json", body, attempt=1, page_index=1, run_id=1, category_id=9,
                      product_set="model")]
    cats = [dict(id=9, product_set="model", is_done=0, ctg_name_eng="a", ctg_fullname="A", ctg_param1="1",
                 ctg_param2="9"),
            dict(id=9, product_set="checkout", is_done=0, ctg_name_eng="a", ctg_fullname="A", ctg_param1="1",
                 ctg_param2="9")]
    d = tables(captures=caps, categories=cats)
    got = {r["product_set"]: r["is_done"] for r in categories.mark_categories_done(spark, d, f"{scratch}/c").collect()}
    assert got == {"model": 1, "checkout": 0}


def test_catalog_ingest_upserts_whole_rows_and_is_idempotent(spark, tables, scratch):
    stored = [dict(id=5, name="Acme Kettle K-1", url="old", crawling_date=date(2024, 1, 1),
                   registration_date=date(2020, 1, 1), company="X", brand="A", heart=1, rate=Decimal("4.0"),
                   review_cnt=1, prd_price=1, ctg_1="a", ctg_2="b", ctg_3="c", ctg_4="d")]
    options = [dict(id=5, option_name="색상: 흰색", option_price=100)]
    caps = [
        P.capture(1, "product", P.product_page(cells=[("제조사 ", "Y")]), url="new",
                  captured_at=datetime(2024, 3, 8)),
        P.capture(2, "product", P.product_page(name="New Cup N-9"), url="cup", captured_at=datetime(2024, 3, 9)),
    ]
    d = tables(captures=caps, product_info=stored, option_info=options, lowest_price_info=[])
    first = {r["name"]: r for r in ingest.product_catalog_ingest(spark, d, out_dir=f"{scratch}/a").collect()}
    kettle = first["Acme Kettle K-1"]
    assert kettle["id"] == 5 and kettle["brand"] == "" and kettle["company"] == "Y" and kettle["url"] == "new"
    assert first["New Cup N-9"]["id"] not in (None, 5)
    opts = {(r["id"], r["option_name"]): r["option_price"]
            for r in spark.read.parquet(f"{scratch}/a/option_info").collect()}
    assert opts[(5, "색상: 흰색")] == 100
    # merging the same captures into the merged tables again changes nothing
    again = P.write_tables(f"{scratch}", captures=caps)
    for name in ("product_info", "option_info", "lowest_price_info"):
        spark.read.parquet(f"{scratch}/a/{name}").write.mode("overwrite").parquet(f"{again}/{name}.parquet")
    second = {r["name"]: r.asDict() for r in ingest.product_catalog_ingest(spark, again, out_dir=f"{scratch}/b").collect()}
    assert second == {k: v.asDict() for k, v in first.items()}


def test_snapshot_rerun_replaces_only_that_day(spark, tables, scratch):
    import json
    import os

    def body(ids):
        return json.dumps({"shoppingResult": {"total": len(ids), "products": [{"id": i} for i in ids]}})

    cats = [dict(id=9, product_set="model", is_done=0, ctg_name_eng="pets", ctg_fullname="A>B>C>D",
                 ctg_param1="1", ctg_param2="9")]
    out = f"{scratch}/out"

    def run(cid, run_id, day, ids):
        caps = [P.capture(cid, "listing_json", body(ids), attempt=1, page_index=1, run_id=run_id, category_id=9,
                          product_set="model", captured_at=datetime(2024, 12, day, 9))]
        folder = f"{scratch}/t{cid}"
        os.makedirs(folder, exist_ok=True)
        P.write_tables(folder, captures=caps, categories=cats)
        return listings.listing_weekly_snapshot(spark, folder, out_dir=out)

    run(1, 1, 30, ["mon"])           # Monday
    run(2, 2, 31, ["tue-a"])         # Tuesday
    rows = run(3, 3, 31, ["tue-b"])  # Tuesday again: replaces Tuesday only
    got = sorted((r["day"], r["product_id"], r["year"], r["week"]) for r in rows.collect())
    assert got == [(date(2024, 12, 30), "mon", 2024, "01"), (date(2024, 12, 31), "tue-b", 2024, "01")]


def test_listing_items_page_stats_and_visit_plan(spark, tables):
    run = dict(run_id=4, category_id=9, product_set="model")
    page1 = P.listing_page([("A &amp; B", "u1", True), None, (None, None, True), ("C", "u3", False)])
    page2 = P.listing_page([("D", "u4", True)], has_next=False, now_page="현재 페이지 x")
    page4 = P.listing_page([("E", "u5", True)])
    caps = [
        P.capture(1, "listing_html", page1, attempt=1, page_index=1, **run),
        P.capture(2, "listing_html", P.listing_page([("X", "ux", True)], counter=False), attempt=1,
                  page_index=2, **run),
        P.capture(3, "listing_html", page2, attempt=2, page_index=2, **run),
        P.capture(4, "listing_html", page4, attempt=1, page_index=4, **run),
    ]
    d = tables(captures=caps)
    items = collect(listings.listing_items(spark, d), ["capture_id", "pos"])
    assert [(r["capture_id"], r["pos"], r["title"], r["product_url"], r["has_thumbnail"]) for r in items] == [
        (1, 1, "A & B", "u1", True), (1, 2, None, None, True), (1, 3, "C", "u3", False),
        (3, 1, "D", "u4", True), (4, 1, "E", "u5", True)]
    stats = {r["capture_id"]: r for r in listings.listing_page_stats(spark, d).collect()}
    assert (stats[1]["item_count"], stats[1]["last_page"], stats[1]["now_page"], stats[1]["has_next"]) == (4, 5, 2, True)
    assert stats[3]["now_page"] is None and stats[3]["has_next"] is False
    plan = collect(listings.browser_visit_plan(spark, d), ["visit"])
    # page 3 is missing, so page 4 is not kept; entries without a link take no visit number
    assert [(r["visit"], r["page_index"], r["product_url"]) for r in plan] == [(1, 1, "u1"), (2, 1, "u3"), (3, 2, "u4")]


def test_status_labels_for_empty_counterless_and_null_status(spark, tables):
    caps = [
        P.capture(1, "listing_html", P.listing_page([("A", "u", True)], counter=False), attempt=1, page_index=1),
        P.capture(2, "listing_html", "", attempt=1, page_index=1),
        P.capture(3, "listing_json", '{"shoppingResult": {"total": 1, "products": []}}', status=None),
        P.capture(4, "listing_json", '{"shoppingResult": {"total": 1, "products": []}}'),
        P.capture(5, "product", '<html><head><title>ERROR: The requested URL could not be retrieved</title></head></html>'),
    ]
    got = {r["capture_id"]: r["status_label"] for r in listings.response_status(spark, tables(captures=caps)).collect()}
    assert got == {1: "no_counter", 2: "empty", 3: "http_error", 4: "ok", 5: "gateway_error"}


def test_resume_offset_edges(spark, tables):
    stored = [dict(id=i, name=f"n{i}", url=f"u{i}") for i in (5, 1, 3)]
    d = tables(product_info=stored)
    assert [r["id"] for r in sales.sales_targets(spark, d, offset=1).collect()] == [3, 5]
    assert [r["id"] for r in sales.sales_targets(spark, d, offset=0).collect()] == [1, 3, 5]
    assert sales.sales_targets(spark, d, offset=3).count() == 0


def test_random_token_is_stable_per_seed(spark, tables):
    from shoptrail.plans import tokens

    # tokens are made up for the test; two rows are identical copies
    rows = [dict(sbth=c * 64, updated_at=datetime(2024, 1, i + 1)) for i, c in enumerate("abcde")]
    rows.append(dict(rows[0]))
    d = tables(request_tokens=rows)
    picks = [tuple(tokens.random_token(spark, d, seed).first()) for seed in range(40)]
    assert picks[:5] == [tuple(tokens.random_token(spark, d, seed).first()) for seed in range(5)]
    assert len(set(picks)) > 1 and all(p in {(r["sbth"], r["updated_at"]) for r in rows} for p in picks)


def test_sales_ingest_skips_non_targets_and_is_idempotent(spark, tables, scratch):
    day = datetime(2024, 3, 8, 9)
    caps = [
        P.capture(1, "sellers", P.sellers_page([], [("https://s.test/a", False)]), product_url="p1", captured_at=day),
        P.capture(2, "sellers", P.sellers_page([], [("https://s.test/a", False)]), product_url="p2", captured_at=day),
        P.capture(3, "store", P.store_page(3, 30), url="https://s.test/a", captured_at=day),
        P.capture(4, "store", P.store_page(5, 50), url="https://s.test/a", captured_at=datetime(2024, 3, 8, 20)),
    ]
    product_info = [dict(id=1, name="n1", url="p1"), dict(id=2, name="n2", url="p2")]
    stored = [dict(id=2, crawling_date=date(2024, 3, 8), url="https://s.test/a", sales_3days=1, sales_6months=1,
                   option_name="x")]
    d = tables(captures=caps, product_info=product_info, new_prd_sales=stored)
    rows = ingest.sales_count_ingest(spark, d, out_dir=f"{scratch}/s", offset=1).collect()
    got = sorted((r["id"], r["option_name"], r["sales_3days"]) for r in rows)
    # product 1 is skipped by the offset; product 2 gets the earlier store capture's counts once
    assert got == [(2, "", 3), (2, "x", 1)]
    # merging the same captures into the merged table again changes nothing
    import os

    again = f"{scratch}/again"
    os.makedirs(again)
    P.write_tables(again, captures=caps, product_info=product_info, new_prd_sales=[r.asDict() for r in rows])
    rows2 = ingest.sales_count_ingest(spark, again, out_dir=f"{scratch}/s2", offset=1).collect()
    assert sorted(tuple(r) for r in rows2) == sorted(tuple(r) for r in rows)


def test_page_manifest_limits_and_null_parameters(spark, tables):
    cats = [dict(id=1, product_set="model", is_done=0, ctg_name_eng="a", ctg_fullname="A", ctg_param1=None,
                 ctg_param2="1"),
            dict(id=2, product_set="model", is_done=1, ctg_name_eng="b", ctg_fullname="B", ctg_param1="p 2",
                 ctg_param2="2"),
            dict(id=2, product_set="model", is_done=1, ctg_name_eng="b", ctg_fullname="B", ctg_param1="p 2",
                 ctg_param2="2")]
    d = tables(categories=cats)
    rows = collect(listings.page_manifest(spark, d, page_limit=2, base_url="B/"), ["id", "page_index"])
    assert [(r["id"], r["page_index"], r["url"]) for r in rows] == [
        (1, 1, None), (1, 2, None),
        (2, 1, "B/p 2?catId=2&eq=&iq=&pagingIndex=1&pagingSize=80&productSet=model&sort=rel&viewType=list&xq="),
        (2, 2, "B/p 2?catId=2&eq=&iq=&pagingIndex=2&pagingSize=80&productSet=model&sort=rel&viewType=list&xq=")]
    assert listings.page_manifest(spark, d, page_limit=0).count() == 0
