"""Listing runs: accepted attempts, usable page prefixes and listed products.

A *category run* ``(run_id, category_id, product_set)`` is one crawl of one
category in one product set.  Its pages are fetched with retries; the first ok
attempt of a page is accepted, and a run is only trusted up to its first
missing or unusable page.

Scale notes: the winner of each page is picked with ``min_by`` and map-side
partial aggregation, so many attempts of one page (or one very large run)
are reduced before the shuffle; the per-run window then sees at most one row
per page within the page limit (10 or 21), and the run's end time is a
partially aggregated maximum.  No step gathers a run's raw captures in one
task, even when one category or run holds a large share of all captures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.columns import digits_to_long, integer_text, strip_label, CURRENT_PAGE_LABEL
from shoptrail.operators.status import parse_and_label
from shoptrail.schemas import LISTING_KINDS

RUN = ["run_id", "category_id", "product_set"]
PAGE_KEY = RUN + ["page_index"]
API_PAGE_LIMIT = 10  # pages per category on the API path
BROWSER_PAGE_LIMIT = 21  # pages per category on the browser path
PAGING_SIZE = 80  # products per listing page
SORT = "rel"

LISTING_COLUMNS = [
    "capture_id", "kind", "status", "body", "captured_at",
    "run_id", "attempt", "page_index", "category_id", "product_set",
]

_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def is_json_number(v: Column) -> Column:
    """True when a variant holds a JSON number."""
    t = F.schema_of_variant(v)
    return t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL")


def json_whole_number(v: Column) -> Column:
    """A JSON number as bigint; strings, objects and the rest give NULL."""
    return F.when(is_json_number(v), F.try_variant_get(v, "$", "bigint"))


def json_number_or_digits(v: Column) -> Column:
    """A JSON number, or a string of digits, as bigint; else NULL."""
    return F.when(is_json_number(v), F.try_variant_get(v, "$", "bigint")).when(
        F.schema_of_variant(v) == "STRING", digits_to_long(F.try_variant_get(v, "$", "string"))
    )


def product_set_filter(captures: DataFrame, product_set: str | None) -> DataFrame:
    """Restrict captures to one product set (``model`` or ``checkout``); None keeps all.

    The predicate is pushed into the Parquet scan.
    """
    return captures if product_set is None else captures.where(F.col("product_set") == product_set)


def labelled_listings(captures: DataFrame, kinds=LISTING_KINDS) -> DataFrame:
    """Listing captures of ``kinds`` with their status label.

    The HTML stage runs map-side, before any shuffle; browser pages drop their
    body there (their fields are in ``page``), API pages keep it for the
    JVM-side JSON steps.
    """
    pruned = captures.where(F.col("kind").isin(*kinds)).select(*LISTING_COLUMNS)
    return parse_and_label(pruned, keep_body=True).withColumn(
        "body", F.when(F.col("kind") == "listing_json", F.col("body"))
    )


def accepted_pages(labelled: DataFrame) -> DataFrame:
    """Per run and page, the ok capture with the smallest attempt.

    Ties on attempt go to the earliest ``(captured_at, capture_id)``; failed
    attempts never win.  The winner is chosen with ``min_by`` over an explicit
    order, so repeated deliveries (identical copies) cannot change it.
    """
    ok = labelled.where(F.col("status_label") == "ok")
    order = F.struct(
        F.col("attempt").isNull(), F.col("attempt"), F.col("captured_at"), F.col("capture_id")
    )
    payload = [c for c in ok.columns if c not in PAGE_KEY and c not in ("status_label",)]
    won = ok.groupBy(*PAGE_KEY).agg(F.min_by(F.struct(*payload), order).alias("w"))
    return won.select(*PAGE_KEY, "w.*")


# Reads each product element as its raw JSON text, keys in source order.
_PRODUCT_TEXTS = "shoppingResult struct<products: array<string>>"


def finished_pairs(labelled: DataFrame) -> DataFrame:
    """(category_id, product_set) pairs with an accepted listing page.

    A page is accepted exactly when one of its attempts is ok, so the pairs come
    from the ok labels directly, without picking each page's winner.
    """
    return labelled.where(F.col("status_label") == "ok").select("category_id", "product_set").distinct()


def with_json_shape(pages: DataFrame) -> DataFrame:
    """Parse listing API bodies: ``total``, ``products`` (variants) and ``product_texts``.

    The variant view types the values (a numeric total, an array of products);
    the text view keeps each product element exactly as sent, keys in order.
    """
    v = F.try_parse_json(F.col("body"))
    texts = F.from_json(F.col("body"), _PRODUCT_TEXTS)["shoppingResult"]["products"]
    return (
        pages.withColumn("v", v)
        .withColumn("product_texts", F.when(v.isNotNull(), texts))
        .withColumn("total", json_whole_number(F.try_variant_get("v", "$.shoppingResult.total", "variant")))
        .withColumn(
            "products", F.try_variant_get("v", "$.shoppingResult.products", "array<variant>")
        )
        .withColumn(
            "total_is_number",
            F.coalesce(is_json_number(F.try_variant_get("v", "$.shoppingResult.total", "variant")), F.lit(False)),
        )
        .drop("v")
    )


def page_facts(labelled: DataFrame) -> DataFrame:
    """Labelled pages with their product total and usability, without page contents.

    Steps that only pick pages shuffle these few columns instead of the bodies.
    """
    return with_json_shape(labelled).select(
        "capture_id", "kind", *RUN, "page_index", "attempt", "captured_at", "status_label", "total",
        (F.col("total_is_number") & F.col("products").isNotNull()).alias("json_usable"),
    )


def kept_pages(accepted: DataFrame, api_limit: int = API_PAGE_LIMIT,
               browser_limit: int = BROWSER_PAGE_LIMIT) -> DataFrame:
    """Pages of each run before its first missing or unusable page.

    ``accepted`` must carry the JSON shape columns for API pages.  A page is
    usable when it was accepted and, for API pages, reports a numeric total and
    a products array.  Among usable pages in page order, page p is kept exactly
    when it is the p-th usable page: any gap shifts every later page.
    """
    limit = F.when(F.col("kind") == "listing_json", F.lit(api_limit)).otherwise(F.lit(browser_limit))
    json_ok = F.col("json_usable") if "json_usable" in accepted.columns else (
        F.col("total_is_number") & F.col("products").isNotNull()
    )
    usable = F.col("page_index").between(F.lit(1), limit) & ((F.col("kind") != "listing_json") | json_ok)
    # After the filter a run has at most ``limit`` accepted pages, so the
    # window partition of even the largest run stays tiny.
    w = Window.partitionBy(*RUN).orderBy("page_index")
    return (
        accepted.where(usable)
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("page_index") == F.col("_rank"))
        .drop("_rank")
    )


def run_crawl_time(captures: DataFrame, kinds=LISTING_KINDS) -> DataFrame:
    """Latest ``captured_at`` of each run over all its listing captures, failed ones included.

    Needs no page content: it reads five columns straight from the scan.
    """
    listings = captures.where(F.col("kind").isin(*kinds)).select(*RUN, "captured_at")
    return listings.groupBy(*RUN).agg(F.max("captured_at").alias("crawling_date"))


def join_on_run(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on the run key with NULL key parts matching; keeps ``left``'s key columns."""
    renamed = right.select(*[F.col(c).alias(f"_run_{c}") for c in RUN],
                           *[c for c in right.columns if c not in RUN])
    cond = [left[c].eqNullSafe(renamed[f"_run_{c}"]) for c in RUN]
    return left.join(renamed, cond, how).drop(*[f"_run_{c}" for c in RUN])


def explode_products(pages: DataFrame) -> DataFrame:
    """One row per element of ``products``, 1-based ``pos``, with id, title, price and text.

    ``product`` is the element's JSON text as sent; ``p`` its variant for typed
    access.  Pages whose products are not an array give no rows.
    """
    texts = F.when(F.col("products").isNotNull(), F.col("product_texts"))
    exploded = pages.select("*", F.posexplode(texts).alias("_pos0", "product")).drop("products", "product_texts")
    return (
        exploded.withColumn("pos", (F.col("_pos0") + 1).cast("int"))
        .withColumn("p", F.try_parse_json("product"))
        .withColumn("product_id", F.try_variant_get("p", "$.id", "string"))
        .withColumn("title", F.try_variant_get("p", "$.productTitle", "string"))
        .withColumn("price", json_number_or_digits(F.try_variant_get("p", "$.price", "variant")))
        .drop("_pos0")
    )


def page_count(total: str, paging_size: int = PAGING_SIZE, page_limit: int = API_PAGE_LIMIT) -> Column:
    """``min(ceil(total / paging_size), page_limit)`` in exact integer arithmetic.

    ``div`` truncates toward zero, which is the ceiling for negative totals; a
    positive remainder adds one page.
    """
    quotient = F.expr(f"`{total}` div {paging_size}")
    remainder = F.expr(f"`{total}` % {paging_size}")
    ceiling = quotient + F.when((F.col(total) > 0) & (remainder != 0), F.lit(1)).otherwise(F.lit(0))
    # least() skips NULLs, so a missing total is carried through explicitly.
    return F.when(F.col(total).isNotNull(), F.least(ceiling, F.lit(page_limit))).cast("int")


def entries_with_items(pages: DataFrame) -> DataFrame:
    """Browser listing entries that hold a title or thumbnail, 1-based ``pos``."""
    entries = F.filter(F.col("page.entries"), lambda e: e["has_title"] | e["has_thumbnail"])
    return (
        pages.select("*", F.posexplode(entries).alias("_pos0", "e"))
        .withColumn("pos", (F.col("_pos0") + 1).cast("int"))
        .withColumn("title", F.col("e.title"))
        .withColumn("product_url", F.col("e.href"))
        .withColumn("has_thumbnail", F.col("e.has_thumbnail"))
        .drop("_pos0", "e")
    )


def page_stats(pages: DataFrame) -> DataFrame:
    """Item count, last linked page, current page and next link of browser pages."""
    return pages.select(
        "capture_id", "run_id", "page_index",
        F.coalesce(F.col("page.item_count"), F.lit(0)).alias("item_count"),
        integer_text(F.col("page.last_page")).alias("last_page"),
        integer_text(strip_label(F.col("page.now_page"), CURRENT_PAGE_LABEL)).alias("now_page"),
        F.coalesce(F.col("page.has_next"), F.lit(False)).alias("has_next"),
    )
