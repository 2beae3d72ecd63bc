"""Response status: label every capture as ok or by its first failure.

Block and gateway pages often come back with HTTP 200, so the label looks at
the page as well as the status code.  Checks run in a fixed order and the
first that applies wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.html_stage import PAGE, parse_pages

# Page titles of a gateway or proxy error.
GATEWAY_TITLES = ("504 Gateway Timeout", "ERROR: The requested URL could not be retrieved")
# Headings of the shop's block pages: "abnormal request detected", "inappropriate request".
BLOCK_HEADS = ("비정상적 요청이 감지되었습니다.", "부적절한 요청입니다.")
# Description line of the block page: "service temporarily restricted due to inappropriate requests".
BLOCK_DESC = "부적절한 요청으로 서비스 연결이 일시적으로 제한 되었습니다."

STATUS_LABELS = ("http_error", "empty", "gateway_error", "blocked", "no_counter", "invalid_json", "ok")


def json_is_valid(body: Column) -> Column:
    """True when the whole text is one JSON value.

    The parser stops after the first value, so text behind it goes unnoticed.
    As a list's only element such text breaks the list, and as a member of an object it
    hides the member behind it, unless the body really is one value.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"value":'), body, F.lit(',"end":1}')))
    return listed.isNotNull() & F.coalesce(F.try_variant_get(member, "$.end", "int") == 1, F.lit(False))


def with_body_checks(captures: DataFrame) -> DataFrame:
    """Add the body checks the label needs before the HTML stage drops ``body``."""
    body = F.col("body")
    return captures.withColumn("body_empty", body.isNull() | (body == "")).withColumn(
        "json_valid",
        F.when((F.col("kind") == "listing_json") & ~F.col("body_empty"), json_is_valid(body)),
    )


def status_label() -> Column:
    """The label of a row carrying ``status``, ``kind``, the body checks and ``page``."""
    page = F.col("page")
    return (
        F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("http_error"))
        .when(F.col("body_empty"), F.lit("empty"))
        .when(page["title"].isin(*GATEWAY_TITLES), F.lit("gateway_error"))
        .when(page["head"].isin(*BLOCK_HEADS) | (page["desc"] == BLOCK_DESC), F.lit("blocked"))
        .when(
            (F.col("kind") == "listing_html") & ~F.coalesce(page["has_counter"], F.lit(False)),
            F.lit("no_counter"),
        )
        .when((F.col("kind") == "listing_json") & ~F.col("json_valid"), F.lit("invalid_json"))
        .otherwise(F.lit("ok"))
    )


def parse_and_label(captures: DataFrame, keep_body: bool = False, common_only: bool = False) -> DataFrame:
    """Run the HTML stage and attach ``status_label``.

    Bodies without markup (plain JSON) skip the Python worker: they cannot hold
    a title or block heading, and their ``page`` is an empty struct.  With
    ``keep_body`` the JVM-side body stays available for JSON extraction.
    """
    checked = with_body_checks(captures)
    has_markup = F.coalesce(F.col("body").contains("<"), F.lit(False))
    markup = checked.where(has_markup)
    plain = checked.where(~has_markup)
    parsed = parse_pages(markup, keep_body=keep_body, common_only=common_only)
    if not keep_body:
        plain = plain.drop("body")
    empty_page = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in PAGE.fields])
    plain = plain.withColumn("page", empty_page)
    return parsed.unionByName(plain).withColumn("status_label", status_label())
