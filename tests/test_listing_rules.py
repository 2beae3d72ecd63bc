"""JSON rules, snapshot partitions, streamed snapshots and token picks, on made-up captures."""

from __future__ import annotations

import json
import os
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoptrail.operators.html_tree import parse
from shoptrail.plans import listings, tokens
from shoptrail.streaming import captures_stream
from tests import pages as P
from tests.conftest import rows_of

RUN = dict(run_id=1, category_id=9, product_set="model", page_index=1)


def body(*products):
    return json.dumps({"shoppingResult": {"total": len(products), "products": list(products)}})


def category(i, name="pets"):
    return dict(id=i, product_set="model", is_done=0, ctg_name_eng=name, ctg_fullname="A>B>C>D", ctg_param1="1", ctg_param2=str(i))


@pytest.mark.parametrize("text, label", [
    ('{"a": 1}', "ok"), ('{"a": 1, "a": 2}', "ok"), ('{"a": 1} x', "invalid_json"), ('{"a": 1}{"a": 2}', "invalid_json"),
    ('{"a": 1}, {"a": 2}', "invalid_json"), ("{'a': 1}", "invalid_json"), ('{"a": ', "invalid_json"),
    ('{"a":1}]', "invalid_json"), ('{"a":1}}', "invalid_json"), ('{"a":1},"end":1', "invalid_json"), (' [1, 2] ', "ok"), ("3", "ok"),
])
def test_json_labels(spark, scratch, text, label):
    d = P.write_tables(scratch, captures=[P.capture(1, "listing_json", text)])
    assert listings.response_status(spark, d).first()["status_label"] == label


def test_good_retry_beats_a_body_with_text_behind_it(spark, scratch):
    caps = [P.capture(1, "listing_json", body({"id": "p"}) + "]", attempt=1, **RUN),
            P.capture(2, "listing_json", body({"id": "p"}), attempt=2, **RUN)]
    found = listings.accepted_attempt(spark, P.write_tables(scratch, captures=caps)).collect()
    assert [(r["capture_id"], r["attempt"]) for r in found] == [(2, 2)]


def test_repeated_keys_and_prices_with_commas(spark, scratch):
    text = body({"id": "p", "price": "12,900"}, {"id": "q", "price": "300"}).replace('"id": "q"', '"id": "old", "id": "q"')
    caps = [P.capture(1, "listing_json", text[:-2], attempt=1, **RUN), P.capture(2, "listing_json", text, attempt=2, **RUN)]
    rows = listings.listing_products(spark, P.write_tables(scratch, captures=caps)).orderBy("pos").collect()
    assert [(r["capture_id"], r["product_id"], r["price"]) for r in rows] == [(2, "p", None), (2, "q", 300)]


def test_wide_table_types(spark, scratch):
    text = body({"id": 1, "price": "22809", "tag": "x", "flag": True}, {"id": 2, "price": 15350, "tag": {"k": 1}, "more": None})
    d = P.write_tables(scratch, captures=[P.capture(1, "listing_json", text, attempt=1, **RUN)])
    found = listings.union_listing_pages(spark, d)
    assert dict(found.dtypes)["price"] == "bigint" and dict(found.dtypes)["flag"] == "boolean"
    assert [(r["id"], r["price"], r["tag"], r["flag"]) for r in found.orderBy("pos").collect()] == [
        (1, 22809, "x", True), (2, 15350, '{"k":1}', None)]


def test_categories_with_one_name_keep_their_partitions(spark, scratch):
    for number, (cid, i) in enumerate([(1, 9), (2, 10)]):
        os.makedirs(folder := f"{scratch}/{number}")
        caps = [P.capture(cid, "listing_json", body({"id": i}), attempt=1, **RUN | {"category_id": i}),
                P.capture(50, "listing_html", P.listing_page([("A", "u", True)]), attempt=1, **RUN | {"category_id": 11, "run_id": 3})]
        P.write_tables(folder, captures=caps, categories=[category(9), category(10), category(11, "toys")])
        rows = listings.listing_weekly_snapshot(spark, folder, out_dir=f"{scratch}/out")
    assert sorted(r["product_id"] for r in rows.collect()) == ["10", "9"]
    done = spark.read.parquet(f"{scratch}/out/categories").where("is_done = 1")
    assert sorted(r["id"] for r in done.collect()) == [10, 11]  # the browser path finished 11


def test_streamed_snapshot_follows_late_captures(spark, scratch):
    """A second page, a late winner, a run that moves to the next day, and a repeated delivery."""
    at = lambda day, hour: dict(captured_at=datetime(2024, 12, day, hour))
    page2 = RUN | {"page_index": 2}
    other = RUN | {"run_id": 2, "category_id": 10}
    batches = [
        [P.capture(5, "listing_json", body({"id": "a"}), attempt=2, **RUN, **at(30, 9)),
         P.capture(6, "listing_json", body({"id": "o"}), attempt=1, **other, **at(30, 9))],
        [P.capture(7, "listing_json", body({"id": "b"}), attempt=1, **page2, **at(30, 10))],
        [P.capture(4, "listing_json", body({"id": "c"}), attempt=1, **RUN, **at(30, 8))],
        [P.capture(8, "listing_json", "", attempt=3, **page2, **at(31, 1))],
        [P.capture(7, "listing_json", body({"id": "b"}), attempt=1, **page2, **at(30, 10))],
    ]
    d, out = f"{scratch}/t", f"{scratch}/out"
    os.makedirs(f"{d}/captures.parquet")
    P.write_tables(d, categories=[category(9), category(10)])
    for number, batch in enumerate(batches):
        os.makedirs(step := f"{scratch}/{number}")
        P.write_tables(step, captures=batch)
        pq.write_table(pq.read_table(f"{step}/captures.parquet"), f"{d}/captures.parquet/part-{number}.parquet")
        streamed = captures_stream.streaming_listing_snapshot(spark, d, out_dir=out)
        assert rows_of(streamed) == rows_of(listings.listing_weekly_snapshot(spark, d, out_dir=f"{scratch}/batch-{number}"))
    assert sorted(r["product_id"] for r in streamed.collect()) == ["b", "c", "o"]


def test_token_pick_does_not_depend_on_files(spark, scratch):
    rows = [dict(sbth=s, updated_at=None) for s in ("a", "a", "b", "c")]
    os.makedirs(f"{scratch}/many/request_tokens.parquet")
    P.write_tables(scratch, request_tokens=rows)
    whole = pq.read_table(f"{scratch}/request_tokens.parquet")
    for i in range(4):
        pq.write_table(pa.Table.from_batches(whole.slice(3 - i, 1).to_batches()), f"{scratch}/many/request_tokens.parquet/{i}.parquet")
    picks = [tokens.random_token(spark, scratch, seed=s).first()["sbth"] for s in range(40)]
    assert picks == [tokens.random_token(spark, f"{scratch}/many", seed=s).first()["sbth"] for s in range(40)]
    assert Counter(picks)["a"] > Counter(picks)["b"]


def test_text_around_a_bare_angle_is_one_piece():
    assert parse("<p>폭 < 10cm</p>").child_elements()[0].children == ["폭 < 10cm"]
