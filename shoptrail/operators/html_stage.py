"""The HTML stage: the one Python step of every job that reads page bodies.

Captures are filtered by kind and pruned to the columns a job needs *before*
this stage (Catalyst cannot see through ``mapInArrow``).  Each Arrow batch is
parsed page by page with :mod:`shoptrail.operators.html_tree`, and the stage
returns only raw strings, flags and arrays in one ``page`` struct.  Typing,
cleaning, exploding, ranking and joining those values is done by Spark column
expressions downstream, inside whole-stage code generation.

Class names on the pages end in a build hash (``top_cell__pOYYw``), so classes
are matched by prefix.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from shoptrail.operators import html_tree
from shoptrail.operators.html_tree import Node, parse

# Ship the page-reading code with each task, so executors need no install of
# this package (it still works when the package is deployed with --py-files).
cloudpickle.register_pickle_by_value(html_tree)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

S = T.StringType()
B = T.BooleanType()

CELL = T.StructType([T.StructField("text", S), T.StructField("em", S)])
OPTION = T.StructType(
    [T.StructField("name", S), T.StructField("price", S)]
)
REVIEW = T.StructType(
    [
        T.StructField("has_etc_area", B),
        T.StructField("rate", S),
        T.StructField("etc", T.ArrayType(S)),
        T.StructField("title", S),
        T.StructField("text", S),
        T.StructField("has_thumb", B),
    ]
)
LINK = T.StructType([T.StructField("href", S), T.StructField("has_img", B)])
ENTRY = T.StructType(
    [
        T.StructField("title", S),
        T.StructField("href", S),
        T.StructField("has_title", B),
        T.StructField("has_thumbnail", B),
    ]
)

# Raw fields read from a page.  Fields that do not apply to a page's kind stay NULL.
PAGE = T.StructType(
    [
        # every kind: response status checks and the floating-tab lookup name
        T.StructField("title", S),
        T.StructField("head", S),
        T.StructField("desc", S),
        T.StructField("has_counter", B),
        T.StructField("float_name", S),
        # product
        T.StructField("has_summary", B),
        T.StructField("name", S),
        T.StructField("price", S),
        T.StructField("breadcrumb", S),
        T.StructField("grade", S),
        T.StructField("review_cnt", S),
        T.StructField("cells", T.ArrayType(CELL)),
        T.StructField("options", T.ArrayType(OPTION)),
        # chart
        T.StructField("ticks", T.ArrayType(S)),
        # review
        T.StructField("has_reviews", B),
        T.StructField("reviews", T.ArrayType(REVIEW)),
        T.StructField("marker", S),
        # sellers
        T.StructField("option_nodes", T.ArrayType(S)),
        T.StructField("has_seller_table", B),
        T.StructField("links", T.ArrayType(LINK)),
        # store
        T.StructField("script2", S),
        # listing_html
        T.StructField("item_count", T.IntegerType()),
        T.StructField("entries", T.ArrayType(ENTRY)),
        T.StructField("last_page", S),
        T.StructField("now_page", S),
        T.StructField("has_next", B),
        # category
        T.StructField("label", S),
        T.StructField("is_leaf", B),
    ]
)


def _first_text(root: Node, tag: str, prefix: str | None = None) -> str | None:
    node = root.find(tag, prefix)
    return None if node is None else node.text()


def _common(root: Node, out: dict) -> None:
    out["title"] = _first_text(root, "title")
    head = root.find("div", pred=lambda n: n.has_class("head"))
    out["head"] = None if head is None else head.text()
    desc = root.find("div", pred=lambda n: n.has_class("desc"))
    out["desc"] = None if desc is None else desc.text()
    area = root.find("div", "floatingTab_info_area")
    strong = None if area is None else area.find("strong")
    out["float_name"] = None if strong is None else strong.text()


def _product(root: Node, out: dict) -> None:
    summary = root.find("div", "top_summary_title")
    out["has_summary"] = summary is not None
    h2 = None if summary is None else summary.find("h2")
    out["name"] = None if h2 is None else h2.text()
    out["price"] = _first_text(root, "em", "lowestPrice_num")
    out["breadcrumb"] = _first_text(root, "div", "top_breadcrumb")
    out["grade"] = _first_text(root, "div", "top_grade")
    tab = root.find("a", pred=lambda n: n.get("data-nclick") == "N=a:tab*s.srev")
    em = None if tab is None else tab.find("em")
    out["review_cnt"] = None if em is None else em.text()
    cells = []
    for cell in root.find_all("span", "top_cell"):
        value = cell.find("em")
        cells.append({"text": cell.text(), "em": None if value is None else value.text()})
    out["cells"] = cells
    options = []
    group = root.find("div", "filter_condition_group")
    ul = None if group is None else group.find("ul")
    if ul is not None:
        for li in ul.find_all("li"):
            name = li.find("span", "filter_text")
            price = li.find("span", "filter_price")
            options.append(
                {
                    "name": None if name is None else name.text(),
                    "price": None if price is None else price.text(),
                }
            )
    out["options"] = options


def _chart(root: Node, out: dict) -> None:
    ticks = root.find_all("tspan", pred=lambda n: n.get("x") == "0")
    out["ticks"] = [t.text() for t in ticks[:2]]


def _review_item(li: Node) -> dict:
    """Fields of one review item, collected in a single walk of its subtree."""
    area = title = text = None
    thumb = False
    for node in li.elements():
        if area is None and node.matches("div", "reviewItems_etc_area"):
            area = node
        elif title is None and node.matches("em", "reviewItems_title"):
            title = node
        elif text is None and node.matches("p", "reviewItems_text"):
            text = node
        elif not thumb and node.matches("div", "reviewItems_review_thumb"):
            thumb = True
    rate, etc = None, []
    if area is not None:
        for node in area.elements():
            if node.tag != "span":
                continue
            if rate is None and node.has_class_prefix("reviewItems_average"):
                rate = node
            if node.has_class_prefix("reviewItems_etc"):
                etc.append(node.text())
    return {
        "has_etc_area": area is not None,
        "rate": None if rate is None else rate.text(),
        "etc": etc,
        "title": None if title is None else title.text(),
        "text": None if text is None else text.text(),
        "has_thumb": thumb,
    }


def _review(root: Node, out: dict) -> None:
    ul = root.find("ul", "reviewItems_list_review")
    out["has_reviews"] = ul is not None
    out["reviews"] = [] if ul is None else [_review_item(li) for li in ul.find_all("li")]
    now = root.find(
        "a", "pagination_now", pred=lambda n: n.has_ancestor("div", "pagination_pagination")
    )
    out["marker"] = None if now is None else now.get("data-nclick")


def _sellers(root: Node, out: dict) -> None:
    nodes = root.find_all("li", pred=lambda n: n.has_ancestor("div", "filter_condition_group"))
    out["option_nodes"] = [
        "\n".join(p for p in li.text_pieces() if p.strip()) for li in nodes
    ]
    table = root.find("table", "productByMall_list_seller")
    out["has_seller_table"] = table is not None
    links = []
    if table is not None:
        for td in table.find_all("td", "productByMall_mall_area"):
            a = td.find("a", "productByMall_mall")
            if a is not None:
                links.append({"href": a.get("href"), "has_img": a.find("img") is not None})
    out["links"] = links


def _store(root: Node, out: dict) -> None:
    scripts = root.find_all("script")
    out["script2"] = scripts[1].text() if len(scripts) > 1 else None


def _listing_html(root: Node, out: dict) -> None:
    ul = root.find("ul", "list_basis")
    box = None if ul is None else ul.find("div")
    children = [] if box is None else box.child_elements()
    out["item_count"] = len(children)
    entries = []
    for child in children:
        title = child.find("div", "basicList_title")
        thumb = child.find("div", "thumbnail_thumb_wrap")
        link = None if title is None else title.find("a")
        entries.append(
            {
                "title": None if title is None else title.text(),
                "href": None if link is None else link.get("href"),
                "has_title": title is not None,
                "has_thumbnail": thumb is not None,
            }
        )
    out["entries"] = entries
    pager = root.find("div", "pagination_num")
    if pager is not None:
        anchors = pager.find_all("a")
        out["last_page"] = anchors[-1].text() if anchors else None
        now = pager.find(
            "span", "pagination_btn_page", pred=lambda n: n.has_class("active")
        )
        out["now_page"] = None if now is None else now.text()
    out["has_next"] = root.find("a", "pagination_next") is not None


def _category(root: Node, out: dict) -> None:
    h4 = root.find("h4", "filter_finder_cell_tit")
    button = None if h4 is None else h4.find("a", pred=lambda n: n.get("role") == "button")
    out["label"] = None if button is None else button.text()
    leaf = False
    for ul in root.find_all("ul", "filter_finder_list"):
        for li in ul.find_all("li", "filter_active"):
            if li.find("a", pred=lambda n: n.get("role") == "button") is not None:
                leaf = True
                break
        if leaf:
            break
    out["is_leaf"] = leaf


_BY_KIND = {
    "product": _product,
    "chart": _chart,
    "review": _review,
    "sellers": _sellers,
    "store": _store,
    "listing_html": _listing_html,
    "category": _category,
}


def read_page(kind: str | None, body: str | None, common_only: bool = False) -> dict | None:
    """Raw fields of one page body, or NULL for a NULL body.

    With ``common_only`` only the fields every kind shares are read (status
    checks and the floating-tab name).
    """
    if body is None:
        return None
    # JSON bodies hold no markup; only block and gateway pages need the parser.
    root = parse(body) if "<" in body else Node("#document", {}, None)
    out: dict = {}
    _common(root, out)
    if kind == "listing_html":
        # The result counter is part of the status check of browser listings.
        out["has_counter"] = root.find("span", "subFilter_num") is not None
    extract = None if common_only else _BY_KIND.get(kind)
    if extract is not None:
        extract(root, out)
    return out


PAGE_ARROW = to_arrow_type(PAGE)

# Bytes of page bodies that are parsed at once; the trees and fields read from
# them take many times as much.
SLICE_BYTES = 1 << 20


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds about ``SLICE_BYTES`` of bodies, one page at least."""
    start = held = 0
    for at, size in enumerate(pc.binary_length(batch.column("body")).to_pylist()):
        if at > start and held + (size or 0) > SLICE_BYTES:
            yield batch.slice(start, at - start)
            start, held = at, 0
        held += size or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def _parse_batches(batches: Iterator[pa.RecordBatch], keep_body: bool,
                   common_only: bool = False) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = [i for i, name in enumerate(batch.schema.names) if keep_body or name != "body"]
        names = [batch.schema.names[i] for i in keep] + ["page"]
        for part in _slices(batch):
            pages = [read_page(k.as_py(), b.as_py(), common_only) for k, b in zip(part.column("kind"), part.column("body"))]
            yield pa.RecordBatch.from_arrays([part.column(i) for i in keep] + [pa.array(pages, type=PAGE_ARROW)], names=names)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan has fewer splits.

    A few large capture files (one row group each) scan as a handful of
    tasks, which would leave the Python stage on a handful of cores.  With
    many splits, as on a large table, the input is left as it is and nothing
    is shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def parse_pages(captures: DataFrame, keep_body: bool = False, common_only: bool = False) -> DataFrame:
    """Add the parsed ``page`` struct; ``body`` is dropped unless ``keep_body``.

    ``captures`` must carry ``kind`` and ``body``.  Select only the columns the
    job needs first: everything passes through Arrow to the Python worker.
    ``common_only`` reads just the fields all kinds share (see ``read_page``).
    """
    fields = [f for f in captures.schema.fields if keep_body or f.name != "body"]
    out_schema = T.StructType(fields + [T.StructField("page", PAGE)])
    parse = functools.partial(_parse_batches, keep_body=keep_body, common_only=common_only)
    return spread(captures).mapInArrow(parse, out_schema)
