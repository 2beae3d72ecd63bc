"""Ingest jobs: scan captures and merge extracted records into the stored tables.

Each job reads the stored tables, computes the merged table, and writes it as
a new Parquet version below ``out_dir`` (a fresh folder below the checkpoint
root by default), because Spark cannot overwrite a path it is reading.
Rejected pages and reviews are written next to it, with their reason.  The
returned DataFrame is the written table read back, so a later action never
recomputes the HTML stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import schemas
from shoptrail.operators import merge as M
from shoptrail.operators import prices as PR
from shoptrail.operators import products as P
from shoptrail.operators import sales as SA
from shoptrail.operators.reviews import REVIEW_KEY
from shoptrail.plans.common import ok_pages, product_pages
from shoptrail.plans.prices import CHART_COLUMNS
from shoptrail.plans.reviews import review_candidates
from shoptrail.plans.sales import SELLERS_COLUMNS, STORE_COLUMNS, targets
from shoptrail.session import work_dir
from shoptrail.sources.captures import split_captures
from shoptrail.sources.sinks import write_table
from shoptrail.sources.tables import read_captures, read_table

ARRIVAL = ["captured_at", "capture_id"]


def _publish(spark: SparkSession, df: DataFrame, path: str, schema, partition_by=None) -> DataFrame:
    write_table(df, path, partition_by)
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def scan_captures(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Captures read with their declared schema, one per capture_id, invalid rows set aside.

    Quarantined rows (with ``reject_reason``) are written below ``out_dir``;
    the accepted rows are returned with all sixteen columns unchanged.
    """
    accepted, quarantined = split_captures(read_captures(spark, tables_dir))
    write_table(quarantined, f"{out_dir or work_dir(spark, 'captures')}/quarantine")
    return accepted


# -- batches -----------------------------------------------------------------------


def page_options(pages: DataFrame) -> DataFrame:
    """Options of accepted product pages with the page name and arrival order."""
    return P.options(pages).select("capture_id", "captured_at", "name", "pos", "option_name", "option_price")


def resolve_options(options: DataFrame, product_info: DataFrame) -> DataFrame:
    """Options with the product id of their page's name; unresolved pages add nothing."""
    return P.resolve(options, "name", product_info).where(F.col("id").isNotNull())


def option_batch(pages: DataFrame, product_info: DataFrame) -> DataFrame:
    return resolve_options(page_options(pages), product_info)


def chart_price_points(charts: DataFrame) -> DataFrame:
    """Dated chart points with the chart's floating-tab name."""
    points = PR.chart_points(charts.withColumn("name", F.col("page.float_name")))
    return points.select("capture_id", "j", "name", "date", "price")


def resolve_points(points: DataFrame, product_info: DataFrame) -> DataFrame:
    """Chart points with the product id resolved from the chart's name."""
    keep = ["name", "date", "price"] + [c for c in ("bucket",) if c in points.columns]
    resolved = P.resolve(points.select(*keep), "name", product_info)
    return resolved.where(F.col("id").isNotNull())


def price_batch(charts: DataFrame, product_info: DataFrame) -> DataFrame:
    return resolve_points(chart_price_points(charts), product_info)


def add_options(option_info: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored options plus unseen (id, option_name) keys, first capture and position winning."""
    return M.insert_ignore(option_info, batch, ["id", "option_name"], ARRIVAL + ["pos"])


def add_prices(lowest_price_info: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored prices plus unseen (id, date) keys at their smallest new price.

    Columns of the stored table beyond the key and price (such as a bucket,
    which follows the id) are carried from the batch.
    """
    extra = [c for c in lowest_price_info.columns if c not in ("id", "date", "lowest_price")]
    new = batch.groupBy("id", "date").agg(
        F.min("price").alias("lowest_price"), *[F.min(c).alias(c) for c in extra]
    )
    stored = lowest_price_info.select("id", "date").distinct()
    added = new.join(stored, (new["id"] == stored["id"]) & (new["date"] == stored["date"]), "left_anti")
    return lowest_price_info.unionByName(added.select(*lowest_price_info.columns))


def review_batch(candidates: DataFrame, product_info: DataFrame) -> DataFrame:
    """Complete reviews of resolved products, stamped with the capture day."""
    ok = candidates.where(F.col("reject_reason").isNull())
    resolved = P.resolve(ok, "name", product_info).where(F.col("id").isNotNull())
    return resolved.select(
        F.col("id").alias("prd_id"), "user_id", F.to_date("captured_at").alias("crawling_date"),
        "review_registration_date", "review_prd_option", "review_title", "review_text",
        "review_rate", "review_image", "pos", *ARRIVAL,
        *[c for c in ("bucket",) if c in resolved.columns],
    )


def add_reviews(prd_review_info: DataFrame, batch: DataFrame) -> DataFrame:
    return M.insert_ignore(prd_review_info, batch, REVIEW_KEY, ARRIVAL + ["pos"])


def sales_batch(products: DataFrame, links: DataFrame, stores: DataFrame) -> DataFrame:
    """Attributed sales rows ordered by their store capture's arrival."""
    return SA.attribute_sales(products, links, stores).withColumnsRenamed(
        {"store_captured_at": "captured_at", "store_capture_id": "capture_id"})


def add_sales(new_prd_sales: DataFrame, batch: DataFrame) -> DataFrame:
    return M.insert_ignore(new_prd_sales, batch, ["id", "crawling_date", "url", "option_name"], ARRIVAL)


# -- jobs ----------------------------------------------------------------------------


def append_options(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored options plus unseen options of accepted product pages; stored prices never change."""
    captures = read_captures(spark, tables_dir)
    pages = product_pages(captures).where(F.col("reject_reason").isNull())
    batch = option_batch(pages, read_table(spark, tables_dir, "product_info"))
    updated = add_options(read_table(spark, tables_dir, "option_info"), batch)
    return _publish(spark, updated, out_dir or work_dir(spark, "option_info"), schemas.OPTION_INFO)


def append_prices(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored daily lowest prices plus unseen dates at their lowest captured price."""
    charts = ok_pages(read_captures(spark, tables_dir), "chart", CHART_COLUMNS)
    batch = price_batch(charts, read_table(spark, tables_dir, "product_info"))
    updated = add_prices(read_table(spark, tables_dir, "lowest_price_info"), batch)
    return _publish(spark, updated, out_dir or work_dir(spark, "lowest_price_info"), schemas.LOWEST_PRICE_INFO)


def merge_products_records(product_info: DataFrame, records: DataFrame) -> DataFrame:
    """``product_info`` after upserting typed product ``records`` (latest per name wins)."""
    return M.upsert_by_name(product_info, records, ARRIVAL)


def merge_products(product_info: DataFrame, pages: DataFrame) -> DataFrame:
    """``product_info`` after upserting the accepted product pages in ``pages``."""
    return merge_products_records(product_info, P.records(pages.where(F.col("reject_reason").isNull())))


def product_catalog_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert captured product pages by name, then append unseen options and prices.

    Writes the quarantined product pages, product_info, option_info and
    lowest_price_info below ``out_dir``.  Options and prices resolve names
    against the updated product table.  Returns the updated product_info.
    """
    out = out_dir or work_dir(spark, "catalog")
    captures = read_captures(spark, tables_dir)
    pages = product_pages(captures).persist()
    try:
        write_table(
            pages.where(F.col("reject_reason").isNotNull()).select(
                "capture_id", "url", "captured_at", "status_label", "reject_reason"
            ),
            f"{out}/product_quarantine",
        )
        products = _publish(
            spark, merge_products(read_table(spark, tables_dir, "product_info"), pages),
            f"{out}/product_info", schemas.PRODUCT_INFO,
        )
        accepted = pages.where(F.col("reject_reason").isNull())
        options = add_options(read_table(spark, tables_dir, "option_info"), option_batch(accepted, products))
        write_table(options, f"{out}/option_info")
    finally:
        pages.unpersist()
    charts = ok_pages(captures, "chart", CHART_COLUMNS)
    prices = add_prices(read_table(spark, tables_dir, "lowest_price_info"), price_batch(charts, products))
    write_table(prices, f"{out}/lowest_price_info")
    return products


def review_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add unseen complete reviews of resolved products to the stored review table.

    Reviews lacking a title or text are written to a quarantine table with
    their reason.  Returns the updated prd_review_info.
    """
    out = out_dir or work_dir(spark, "reviews")
    candidates = review_candidates(spark, tables_dir).persist()
    try:
        write_table(
            candidates.where(F.col("reject_reason").isNotNull()).select(
                "capture_id", "pos", "name", "captured_at", "reject_reason"
            ),
            f"{out}/review_quarantine",
        )
        batch = review_batch(candidates, read_table(spark, tables_dir, "product_info"))
        updated = add_reviews(read_table(spark, tables_dir, "prd_review_info"), batch)
        return _publish(spark, updated, f"{out}/prd_review_info", schemas.PRD_REVIEW_INFO)
    finally:
        candidates.unpersist()


def sales_count_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       offset: int = 400) -> DataFrame:
    """Append attributed store sales counts of the target products to new_prd_sales.

    Targets are the stored products after the resume offset in id order; seller
    pages of other products are skipped.  The table is written partitioned by
    ``crawling_date``.
    """
    out = out_dir or work_dir(spark, "sales")
    captures = read_captures(spark, tables_dir)
    products = targets(read_table(spark, tables_dir, "product_info"), offset)
    # Seller pages of products that are not targets find no partner in the
    # product join inside the attribution, so they add nothing.
    sellers = ok_pages(captures, "sellers", SELLERS_COLUMNS)
    stores = SA.store_sales(ok_pages(captures, "store", STORE_COLUMNS))
    batch = sales_batch(products, SA.seller_links(sellers), stores)
    updated = add_sales(read_table(spark, tables_dir, "new_prd_sales"), batch)
    return _publish(spark, updated, f"{out}/new_prd_sales", schemas.NEW_PRD_SALES, ["crawling_date"])


# -- DuckDB statements of the results ----------------------------------------------

SCAN_CAPTURES_SQL = """
SELECT DISTINCT ON (capture_id) * FROM captures
WHERE kind IN ('listing_json', 'listing_html', 'product', 'chart', 'review', 'sellers', 'store', 'category')
  AND url IS NOT NULL AND captured_at IS NOT NULL AND (chart_range IS NULL OR chart_range BETWEEN 0 AND 3)"""
