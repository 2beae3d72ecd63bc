"""Seller-comparison and store pages: option names, seller links, sales counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import embedded_json, first_line


def option_variants(pages: DataFrame) -> DataFrame:
    """Option names from the second half of a page's option nodes (index n // 2 on)."""
    nodes = F.coalesce(F.col("page.option_nodes"), F.array())
    n = F.size(nodes)
    half = F.slice(nodes, F.floor(n / 2).cast("int") + 1, n)
    kept = F.when(n > 0, half).otherwise(F.array())
    exploded = pages.select("*", F.posexplode(kept).alias("_pos0", "_node"))
    return exploded.select(
        "capture_id", "product_url",
        (F.col("_pos0") + 1).cast("int").alias("pos"),
        first_line("_node").alias("option_name"),
    )


def seller_links(pages: DataFrame) -> DataFrame:
    """Each seller's first store link in the page's first seller table, image links skipped."""
    links = F.filter(F.coalesce(F.col("page.links"), F.array()), lambda a: ~a["has_img"])
    exploded = pages.select("*", F.posexplode(links).alias("_pos0", "_link"))
    return exploded.select(
        "capture_id", "product_url", "option_name",
        (F.col("_pos0") + 1).cast("int").alias("pos"),
        F.col("_link.href").alias("seller_url"),
        "captured_at",
    )


def store_sales(pages: DataFrame) -> DataFrame:
    """Three-day and six-month sales counts from the second script's state object.

    The object is found by its braces, whatever the assignment prefix.  Pages
    missing either count, or whose object does not parse, give no row.
    """
    state = F.try_parse_json(embedded_json(F.col("page.script2")))
    counted = pages.select(
        "capture_id", "url", "captured_at",
        F.to_date("captured_at").alias("capture_date"),
        F.try_variant_get(state, "$.product.A.saleAmount.recentSaleCount", "bigint").alias("sales_3days"),
        F.try_variant_get(state, "$.product.A.saleAmount.cumulationSaleCount", "bigint").alias("sales_6months"),
    )
    return counted.where(F.col("sales_3days").isNotNull() & F.col("sales_6months").isNotNull())


def attribute_sales(products: DataFrame, links: DataFrame, stores: DataFrame) -> DataFrame:
    """Products x their seller pages x kept links x same-day store counts.

    ``products`` is ``(id, url)``; a seller page belongs to every product with
    that URL.  A link pairs with each store capture of its URL captured on the
    seller page's day.  All joins are equi-joins; adaptive execution splits a
    hot store URL's partition.
    """
    l = links.select(
        F.col("capture_id").alias("sellers_capture_id"), "product_url",
        F.coalesce("option_name", F.lit("")).alias("option_name"),
        F.col("seller_url"), F.to_date("captured_at").alias("_day"),
    )
    s = stores.select(
        F.col("capture_id").alias("store_capture_id"), F.col("url").alias("_store_url"),
        F.col("capture_date").alias("crawling_date"), "sales_3days", "sales_6months",
        F.col("captured_at").alias("store_captured_at"),
    )
    paired = l.join(s, (l["seller_url"] == s["_store_url"]) & (l["_day"] == s["crawling_date"]), "inner")
    p = products.select(F.col("id"), F.col("url").alias("_product_url"))
    joined = paired.join(p, paired["product_url"] == p["_product_url"], "inner")
    return joined.select(
        "id", "crawling_date", F.col("seller_url").alias("url"), "sales_3days", "sales_6months",
        "option_name", "sellers_capture_id", "store_capture_id", "store_captured_at",
    )
