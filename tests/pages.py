"""Small captured pages rendered for tests.

All names, prices, texts and URLs here are made up for the tests.  Class
names carry a build suffix, as the shop's do, so prefix matching is exercised.
"""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from shoptrail import schemas
from pyspark.sql.pandas.types import to_arrow_schema

CAPTURE_FIELDS = [f.name for f in schemas.CAPTURES.fields]


def capture(capture_id, kind, body, *, url="https://shop.test/p/1", status=200,
            captured_at=datetime(2024, 3, 8, 10, 0), **context):
    row = {f: None for f in CAPTURE_FIELDS}
    row.update(capture_id=capture_id, kind=kind, url=url, status=status, body=body, captured_at=captured_at)
    row.update(context)
    return row


def write_tables(folder: str, **tables) -> str:
    """Write each ``name=[rows]`` as ``folder/name.parquet`` with its declared schema."""
    for name, rows in tables.items():
        schema = to_arrow_schema(schemas.TABLES[name])
        cols = {f.name: [r.get(f.name) for r in rows] for f in schema}
        pq.write_table(pa.table(cols, schema=schema), f"{folder}/{name}.parquet")
    return folder


def product_page(name="Acme Kettle K-1", price="12,900원", crumbs="가전>주방>주전자>전기", grade="평점4.8",
                 reviews="1,234", cells=None, options=None, float_name=None, extra=""):
    cells = cells if cells is not None else [("찜하기", "3,788"), ("제조사 ", "에이크산업"), ("브랜드 ", "Acme"),
                                             ("등록일 ", "2021.03.")]
    cell_html = "".join(
        f'<span class="top_cell__pOYYw">{label}{"" if value is None else f"<em>{value}</em>"}</span>'
        for label, value in cells
    )
    opts = options if options is not None else [("색상: 흰색", "13,500원"), ("색상: 검정", "12,900원")]
    opt_html = "".join(
        "<li><a>" + ("" if n is None else f'<span class="filter_text__MJkmQ">{n}</span>')
        + ("" if p is None else f'<span class="filter_price__ZLYFY">{p}</span>') + "</a></li>"
        for n, p in opts
    )
    title = "" if name is None else f"<h2>{name}</h2>"
    return (
        "<html><head><title>t</title></head><body>"
        + ("" if crumbs is None else f'<div class="top_breadcrumb__y0c73">{crumbs}</div>')
        + f'<div class="top_summary_title__hGNlN">{title}</div>'
        + ("" if price is None else f'<div><em class="lowestPrice_num__cYU_W">{price}</em></div>')
        + f"<div>{cell_html}</div>"
        + ("" if grade is None else f'<div class="top_grade__OIACP">{grade}</div>')
        + ("" if reviews is None else f'<a data-nclick="N=a:tab*s.srev" href="#r">리뷰 <em>{reviews}</em></a>')
        + f'<div class="filter_condition_group__k2Exf"><ul>{opt_html}</ul></div>'
        + f'<div class="floatingTab_info_area__YqEYR"><strong>{float_name or name or ""}</strong></div>'
        + '<script>var t="</p>";</script><p>배송<br>무료<p>'
        + extra + "</body></html>"
    )


def chart_page(ticks, name="Acme Kettle K-1"):
    spans = "".join(f'<text><tspan x="0">{t}</tspan></text>' for t in ticks)
    return (
        f'<html><body><svg><g>{spans}<text><tspan x="5">9</tspan></text></g></svg>'
        f'<div class="floatingTab_info_area__UhSYU"><strong>{name}</strong></div></body></html>'
    )


def review_page(items, name="Acme Kettle K-1", marker="N=a:rev.page,i:12"):
    lis = []
    for it in items:
        etc = "".join(f'<span class="reviewItems_etc__Tw9kQ">{e}</span>' for e in it.get("etc", []))
        rate = "" if it.get("rate") is None else f'<span class="reviewItems_average__Fy5fK">{it["rate"]}</span>'
        title = "" if it.get("title") is None else f'<em class="reviewItems_title__UDeKI">{it["title"]}</em>'
        text = "" if it.get("text") is None else f'<p class="reviewItems_text__WxW7c">{it["text"]}</p>'
        thumb = '<div class="reviewItems_review_thumb__x1"><img src="i.jpg"></div>' if it.get("thumb") else ""
        lis.append(f'<li><div class="reviewItems_etc_area__kRfdr">{rate}{etc}</div>{title}{text}{thumb}</li>')
    pager = (
        "" if marker is None else
        f'<div class="pagination_pagination__a1"><a class="pagination_now__b2" data-nclick="{marker}">1</a></div>'
    )
    return (
        f'<html><body><ul class="reviewItems_list_review__4Lh8w">{"".join(lis)}</ul>{pager}'
        f'<div class="floatingTab_info_area__YqEYR"><strong>{name}</strong></div></body></html>'
    )


def sellers_page(option_nodes, links):
    nodes = "".join(f"<li><a>{n}</a></li>" for n in option_nodes)
    tds = "".join(
        f'<td class="productByMall_mall_area__IEbRP"><a class="productByMall_mall__UM6xS" href="{href}">'
        + ('<img src="logo.png">' if img else "shop") + "</a></td>"
        for href, img in (links or [])
    )
    table = f'<table class="productByMall_list_seller__r5IT4"><tr>{tds}</tr></table>' if links is not None else ""
    return f'<html><body><div class="filter_condition_group__k2Exf"><ul>{nodes}</ul></div>{table}</body></html>'


def store_page(recent, total, prefix="window.__PRELOADED_STATE__="):
    amount = {}
    if recent is not None:
        amount["recentSaleCount"] = recent
    if total is not None:
        amount["cumulationSaleCount"] = total
    import json

    state = json.dumps({"product": {"A": {"saleAmount": amount}}})
    return f"<html><head><script>window.__APP__={{}}</script><script>{prefix}{state}</script></head></html>"


def category_page(label, leaf):
    active = '<li class="filter_active__q1"><a role="button">x</a></li>' if leaf else '<li class="filter_item__z"><a role="button">x</a></li>'
    return (
        f'<html><body><h4 class="filter_finder_cell_tit__aJ6uo"><a role="button"> {label} </a></h4>'
        f'<ul class="filter_finder_list__wbOB5">{active}</ul></body></html>'
    )


BLOCKED = '<html><body><div class="head">비정상적 요청이 감지되었습니다.</div></body></html>'
GATEWAY = "<html><head><title>504 Gateway Timeout</title></head><body></body></html>"


def listing_page(entries, last_page="5", now_page="현재 페이지2", has_next=True, counter=True):
    """A browser listing page; ``entries`` are (title, href, thumbnail) or None for a filler child."""
    items = []
    for e in entries:
        if e is None:
            items.append("<li><div class='ad__x'>ad</div></li>")
            continue
        title, href, thumb = e
        t = "" if title is None else f'<div class="basicList_title__-YkS6"><a href="{href}">{title}</a></div>'
        th = '<div class="thumbnail_thumb_wrap__z6AKn"><img src="i.jpg"></div>' if thumb else ""
        items.append(f"<li>{t}{th}</li>")
    pager = (
        '<div class="pagination_num__a1"><a href="#1">1</a>'
        f'<span class="pagination_btn_page__b2 active">{now_page}</span><a href="#5">{last_page}</a></div>'
        + ('<a class="pagination_next__c3" href="#n">next</a>' if has_next else "")
    )
    count = '<span class="subFilter_num__5cLe2">41</span>' if counter else ""
    return f'<html><body>{count}<ul class="list_basis__LHkoA"><div>{"".join(items)}</div></ul>{pager}</body></html>'
