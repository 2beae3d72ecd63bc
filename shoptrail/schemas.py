"""Declared schemas of the input and stored tables.

Captured data is dirty, so nothing is inferred: every read names its schema.
"""

from pyspark.sql import types as T

CAPTURES = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("captured_at", T.TimestampNTZType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("page_index", T.IntegerType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("product_set", T.StringType()),
        T.StructField("product_url", T.StringType()),
        T.StructField("option_name", T.StringType()),
        T.StructField("chart_range", T.IntegerType()),
        T.StructField("tooltips", T.ArrayType(T.StringType())),
        T.StructField("path", T.ArrayType(T.IntegerType())),
    ]
)

# The capture kinds the collector produces.
CAPTURE_KINDS = (
    "listing_json",
    "listing_html",
    "product",
    "chart",
    "review",
    "sellers",
    "store",
    "category",
)
LISTING_KINDS = ("listing_json", "listing_html")

CATEGORIES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("product_set", T.StringType()),
        T.StructField("is_done", T.IntegerType()),
        T.StructField("ctg_name_eng", T.StringType()),
        T.StructField("ctg_fullname", T.StringType()),
        T.StructField("ctg_param1", T.StringType()),
        T.StructField("ctg_param2", T.StringType()),
    ]
)

REQUEST_TOKENS = T.StructType(
    [
        T.StructField("sbth", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

RATE = T.DecimalType(2, 1)

PRODUCT_INFO = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("crawling_date", T.DateType()),
        T.StructField("registration_date", T.DateType()),
        T.StructField("company", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("heart", T.LongType()),
        T.StructField("rate", RATE),
        T.StructField("review_cnt", T.LongType()),
        T.StructField("prd_price", T.LongType()),
        T.StructField("ctg_1", T.StringType()),
        T.StructField("ctg_2", T.StringType()),
        T.StructField("ctg_3", T.StringType()),
        T.StructField("ctg_4", T.StringType()),
    ]
)

OPTION_INFO = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("option_name", T.StringType()),
        T.StructField("option_price", T.LongType()),
    ]
)

LOWEST_PRICE_INFO = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("lowest_price", T.LongType()),
    ]
)

PRD_REVIEW_INFO = T.StructType(
    [
        T.StructField("prd_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("crawling_date", T.DateType()),
        T.StructField("review_registration_date", T.DateType()),
        T.StructField("review_prd_option", T.StringType()),
        T.StructField("review_title", T.StringType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("review_rate", RATE),
        T.StructField("review_image", T.IntegerType()),
    ]
)

NEW_PRD_SALES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("crawling_date", T.DateType()),
        T.StructField("url", T.StringType()),
        T.StructField("sales_3days", T.LongType()),
        T.StructField("sales_6months", T.LongType()),
        T.StructField("option_name", T.StringType()),
    ]
)

TABLES = {
    "captures": CAPTURES,
    "categories": CATEGORIES,
    "request_tokens": REQUEST_TOKENS,
    "product_info": PRODUCT_INFO,
    "option_info": OPTION_INFO,
    "lowest_price_info": LOWEST_PRICE_INFO,
    "prd_review_info": PRD_REVIEW_INFO,
    "new_prd_sales": NEW_PRD_SALES,
    "prd_sales_archive": NEW_PRD_SALES,
}
