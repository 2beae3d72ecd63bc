"""The forgiving HTML tree on pages with unclosed and misplaced tags."""

from __future__ import annotations

import pyarrow as pa

from shoptrail.operators import html_stage
from shoptrail.operators.html_stage import read_page
from shoptrail.operators.html_tree import parse


def test_unclosed_list_items_and_cells_close_like_a_browser():
    root = parse("<ul class='x'><li>a<li>b<li><span>c</span></ul><table><tr><td>1<td>2<tr><td>3</table>")
    ul = root.find("ul")
    assert [li.text() for li in ul.find_all("li")] == ["a", "b", "c"]
    assert [td.text() for td in root.find_all("td")] == ["1", "2", "3"]


def test_paragraph_closed_by_block_and_script_kept_raw():
    root = parse('<p>one<div class="d">two</div><script>var t="</p><b>";</script><p>three')
    assert root.find("div", "d").parent.tag == "#document"
    assert root.find("script").text() == 'var t="</p><b>";'
    assert root.find("b") is None


def test_entities_are_decoded_in_text_and_attributes():
    root = parse('<a href="/p?a=1&amp;b=2">Tom &amp; Jerry&nbsp;&#39;s</a>')
    a = root.find("a")
    assert a.get("href") == "/p?a=1&b=2"
    assert a.text() == "Tom & Jerry\xa0's"


def test_truncated_page_keeps_what_was_read():
    page = read_page("product", '<div class="top_summary_title__a"><h2>Kettle</h2></div><div class="top_bre')
    assert page["name"] == "Kettle"
    assert page["breadcrumb"] is None


def test_option_node_text_joins_non_blank_pieces():
    page = read_page("sellers", '<div class="filter_condition_group__Q9"><ul><li>x<br>\n<b> </b>y</li></ul></div>')
    assert page["option_nodes"] == ["x\ny"]


def test_large_batches_are_read_in_small_parts():
    """Made-up pages: no part holds more bodies than fit a slice, unless it is a single page."""
    sizes = [400_000, 10, None, 600_000, 700_000, 3_000_000, 0, 5] * 3
    bodies = [None if n is None else f"<title>{i}</title>" + "x" * n for i, n in enumerate(sizes)]
    batch = pa.record_batch({"capture_id": range(len(bodies)), "kind": ["review"] * len(bodies), "body": bodies})
    parts = list(html_stage._parse_batches(iter([batch]), keep_body=True))
    held = [[len(b or "") for b in part.column("body").to_pylist()] for part in parts]
    assert all(sum(h) <= html_stage.SLICE_BYTES or len(h) == 1 for h in held)
    rows = [row for part in parts for row in part.to_pylist()]
    assert [r["capture_id"] for r in rows] == list(range(len(bodies)))
    assert [r["page"] and r["page"]["title"] for r in rows] == [None if n is None else str(i) for i, n in enumerate(sizes)]
