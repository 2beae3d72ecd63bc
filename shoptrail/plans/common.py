"""Shared first steps of the page jobs: prune, parse once, drop repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators import products as P
from shoptrail.operators.html_stage import parse_pages
from shoptrail.operators.status import parse_and_label
from shoptrail.sources.tables import distinct_captures

PAGE_COLUMNS = ["capture_id", "kind", "status", "body", "url", "captured_at", "product_url",
                "option_name", "chart_range", "tooltips", "run_id", "page_index", "category_id",
                "product_set", "path"]


def ok_pages(captures: DataFrame, kind: str, columns: list[str] | None = None) -> DataFrame:
    """Parsed captures of one kind with HTTP status 200, one row per capture_id.

    The kind and status filters reach the Parquet scan; only ``columns`` (plus
    kind and body) travel to the HTML stage, and the de-duplication shuffles
    the small parsed rows rather than the bodies.
    """
    cols = columns or PAGE_COLUMNS
    selected = ["capture_id", "kind", "body"] + [c for c in cols if c not in ("capture_id", "kind", "body")]
    pages = captures.where((F.col("kind") == kind) & (F.col("status") == 200)).select(*selected)
    return distinct_captures(parse_pages(pages))


def product_pages(captures: DataFrame) -> DataFrame:
    """All product captures, parsed, labelled and given their ``reject_reason``."""
    pages = captures.where(F.col("kind") == "product").select(
        "capture_id", "kind", "status", "body", "url", "captured_at"
    )
    labelled = distinct_captures(parse_and_label(pages))
    return labelled.withColumn("reject_reason", P.reject_reason())


def accepted_products(captures: DataFrame) -> DataFrame:
    return product_pages(captures).where(F.col("reject_reason").isNull())
