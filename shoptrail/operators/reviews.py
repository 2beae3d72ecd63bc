"""Review pages: review records, the review cursor, and stored-review analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import (
    UNKNOWN_DATE,
    WHITESPACE,
    marker_page,
    next_marker,
    rating,
    short_date,
    strip_quotes,
)


REVIEW_KEY = [
    "prd_id", "user_id", "review_registration_date", "review_prd_option", "review_title", "review_text",
]


def review_rows(pages: DataFrame) -> DataFrame:
    """Every review li of each page with its 1-based position and raw fields."""
    return pages.select("*", F.posexplode(F.coalesce(F.col("page.reviews"), F.array())).alias("_pos0", "r")) \
        .withColumn("pos", (F.col("_pos0") + 1).cast("int")).drop("_pos0")


def typed_reviews(rows: DataFrame) -> DataFrame:
    """Typed review fields plus ``reject_reason`` (a missing title or text).

    Metadata spans are read by position only: 1 is the user, 2 the date,
    3 the option.  A missing date is the stored tables' unknown date, a
    missing option is '', a missing user stays NULL.
    """
    r = F.col("r")
    reason = F.when(r["title"].isNull(), F.lit("no_title")).when(r["text"].isNull(), F.lit("no_text"))
    return rows.select(
        "*",
        F.col("page.float_name").alias("name"),
        F.get(r["etc"], 1).alias("user_id"),
        F.coalesce(short_date(F.get(r["etc"], 2)), F.lit(UNKNOWN_DATE).cast("date")).alias(
            "review_registration_date"
        ),
        F.coalesce(F.get(r["etc"], 3), F.lit("")).alias("review_prd_option"),
        strip_quotes(r["title"]).alias("review_title"),
        strip_quotes(r["text"]).alias("review_text"),
        rating(r["rate"]).alias("review_rate"),
        F.when(r["has_thumb"], F.lit(1)).otherwise(F.lit(0)).alias("review_image"),
        reason.alias("reject_reason"),
    ).drop("r")


def cursor(pages: DataFrame) -> DataFrame:
    """Whether a page lists reviews, its current review page and the next marker."""
    marker = F.col("page.marker")
    return pages.select(
        "capture_id", "product_url",
        F.coalesce(F.col("page.has_reviews"), F.lit(False)).alias("has_reviews"),
        marker_page(marker).alias("now_page"),
        next_marker(marker).alias("next_marker"),
    )


def summary(reviews: DataFrame) -> DataFrame:
    """Per product: reviews, rated reviews, mean rating, reviews with images, date range."""
    known = F.when(F.col("review_registration_date") != F.lit(UNKNOWN_DATE).cast("date"),
                   F.col("review_registration_date"))
    return reviews.groupBy("prd_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("review_rate").alias("rated"),
        F.avg(F.col("review_rate").cast("double")).alias("avg_rate"),
        F.count(F.when(F.col("review_image") == 1, F.lit(1))).alias("with_image"),
        F.min(known).alias("first_review"),
        F.max(known).alias("last_review"),
    )


def review_words(text: Column) -> Column:
    """Distinct lower-cased words of a review, split on any Unicode white space."""
    pieces = F.split(text, WHITESPACE + "+", -1)
    return F.array_distinct(F.filter(F.transform(pieces, lambda w: F.lower(w)), lambda w: w != ""))
