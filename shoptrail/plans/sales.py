"""Sales jobs: option variants, seller links, store counts, attribution and targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators import sales as SA
from shoptrail.plans.common import ok_pages
from shoptrail.sources.tables import read_captures, read_table

SELLERS_COLUMNS = ["capture_id", "kind", "body", "captured_at", "product_url", "option_name"]
STORE_COLUMNS = ["capture_id", "kind", "body", "captured_at", "url"]
RESUME_OFFSET = 400  # stored products skipped before the sales visit resumes


def option_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Option names offered on seller-comparison pages (second half of the option nodes)."""
    return SA.option_variants(ok_pages(read_captures(spark, tables_dir), "sellers", SELLERS_COLUMNS))


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SA.seller_links(ok_pages(read_captures(spark, tables_dir), "sellers", SELLERS_COLUMNS))


def seller_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store links of each seller-comparison page, image links skipped."""
    return _links(spark, tables_dir).select("capture_id", "product_url", "option_name", "pos", "seller_url")


def _stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SA.store_sales(ok_pages(read_captures(spark, tables_dir), "store", STORE_COLUMNS))


def store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-day and six-month sales counts of each store page."""
    return _stores(spark, tables_dir).select("capture_id", "url", "capture_date", "sales_3days", "sales_6months")


def sales_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored products joined to seller pages, kept links and same-day store counts."""
    products = read_table(spark, tables_dir, "product_info").select("id", "url")
    rows = SA.attribute_sales(products, _links(spark, tables_dir), _stores(spark, tables_dir))
    return rows.drop("store_captured_at")


def targets(product_info: DataFrame, offset: int = RESUME_OFFSET) -> DataFrame:
    """Stored products after the first ``offset`` in id order.

    Ids are unique, so skipping n rows is ``id > t`` with t the n-th smallest
    id, found with a top-n (bounded by n) in a scalar subquery instead of a
    global sort through one partition.
    """
    rows = product_info.select("id", "url")
    if offset <= 0:
        return rows
    cutoff = product_info.select("id").orderBy("id").limit(offset).agg(F.max("id").alias("t"))
    return rows.where(F.col("id") > cutoff.scalar())


def sales_targets(spark: SparkSession, tables_dir: str, offset: int = RESUME_OFFSET) -> DataFrame:
    """Stored products to visit for sales counts, in id order, after a resume offset."""
    return targets(read_table(spark, tables_dir, "product_info"), offset).orderBy("id")


# -- DuckDB statements of the results ----------------------------------------------

SALES_TARGETS_SQL = "SELECT id, url FROM product_info ORDER BY id OFFSET 400"

STORE_SALES_SQL = r"""
WITH c AS (SELECT DISTINCT ON (capture_id) * FROM captures WHERE kind = 'store' AND status = 200),
s AS (SELECT capture_id, url, CAST(captured_at AS DATE) AS capture_date,
             regexp_extract_all(body, '<script[^>]*>([\s\S]*?)</script>', 1) AS scripts FROM c),
j AS (SELECT *, regexp_extract(scripts[2], '\{[\s\S]*\}') AS js FROM s),
v AS (SELECT capture_id, url, capture_date,
        CASE WHEN json_valid(js) THEN TRY_CAST(json_extract(js, '$.product.A.saleAmount.recentSaleCount') AS BIGINT) END AS sales_3days,
        CASE WHEN json_valid(js) THEN TRY_CAST(json_extract(js, '$.product.A.saleAmount.cumulationSaleCount') AS BIGINT) END AS sales_6months
      FROM j)
SELECT * FROM v WHERE sales_3days IS NOT NULL AND sales_6months IS NOT NULL"""
