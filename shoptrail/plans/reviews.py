"""Review jobs: review records, the review cursor and stored-review analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators import reviews as R
from shoptrail.plans.common import ok_pages
from shoptrail.sources.tables import read_captures, read_table

REVIEW_COLUMNS = ["capture_id", "kind", "body", "captured_at", "product_url"]


def review_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All reviews of ok-status review pages, typed, with a reject reason where one applies."""
    pages = ok_pages(read_captures(spark, tables_dir), "review", REVIEW_COLUMNS)
    return R.typed_reviews(R.review_rows(pages))


def review_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each complete review on the captured review pages."""
    reviews = review_candidates(spark, tables_dir).where(F.col("reject_reason").isNull())
    return reviews.select(
        "capture_id", "pos", "name", "user_id", "review_registration_date", "review_prd_option",
        "review_title", "review_text", "review_rate", "review_image",
    )


def review_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per review page: reviews present, current review page and the next page's marker."""
    pages = ok_pages(read_captures(spark, tables_dir), "review", REVIEW_COLUMNS)
    return R.cursor(pages)


def product_review_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored reviews summarised per product."""
    return R.summary(read_table(spark, tables_dir, "prd_review_info"))


# -- DuckDB statements of the results ----------------------------------------------

PRODUCT_REVIEW_SUMMARY_SQL = """
SELECT prd_id, count(*) AS reviews, count(review_rate) AS rated, avg(CAST(review_rate AS DOUBLE)) AS avg_rate,
  count(*) FILTER (WHERE review_image = 1) AS with_image,
  min(review_registration_date) FILTER (WHERE review_registration_date <> DATE '1900-01-01') AS first_review,
  max(review_registration_date) FILTER (WHERE review_registration_date <> DATE '1900-01-01') AS last_review
FROM prd_review_info GROUP BY prd_id"""
