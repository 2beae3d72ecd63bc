"""Streaming jobs equal their batch versions whatever the batch boundaries and restarts."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from shoptrail import schemas
from shoptrail.plans import ingest, listings
from shoptrail.streaming import captures_stream
from tests.conftest import data_root, rows_of

STORED = ("categories", "product_info", "option_info", "lowest_price_info", "prd_review_info", "new_prd_sales")


def split_tables(spark, source: str, target: str, parts: int) -> list[str]:
    """Copy the stored tables and split captures, in arrival order, into ``parts`` files.

    Returns the capture files; only the first is placed in ``target`` so a
    test can deliver the rest later, as new files arriving.
    """
    os.makedirs(target, exist_ok=True)
    for name in STORED:
        shutil.copy(f"{source}/{name}.parquet", f"{target}/{name}.parquet")
    caps = spark.read.schema(schemas.CAPTURES).parquet(f"{source}/captures.parquet")
    bounds = caps.agg(F.min("capture_id"), F.max("capture_id")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    staged = []
    for i in range(parts):
        out = f"{target}/_parts/{i}"
        caps.where((F.col("capture_id") >= lo + i * step) & (F.col("capture_id") < lo + (i + 1) * step)) \
            .coalesce(1).write.mode("overwrite").parquet(out)
        staged.append(next(f"{out}/{f}" for f in os.listdir(out) if f.endswith(".parquet")))
    os.makedirs(f"{target}/captures.parquet", exist_ok=True)
    return staged


def deliver(files: list[str], target: str) -> None:
    for i, f in enumerate(files):
        shutil.copy(f, f"{target}/captures.parquet/part-{i:05d}.parquet")


def test_incremental_ingest_survives_restart_and_equals_batch(spark, scratch):
    tables = f"{scratch}/tables"
    files = split_tables(spark, f"{data_root()}/sf0.001", tables, parts=3)
    out = f"{scratch}/stream"
    deliver(files[:2], tables)
    captures_stream.incremental_capture_ingest(spark, tables, out_dir=out, max_files_per_trigger=1)
    deliver(files, tables)  # the stream stopped; one more file arrived before the restart
    streamed = captures_stream.incremental_capture_ingest(spark, tables, out_dir=out, max_files_per_trigger=1)
    batch = ingest.product_catalog_ingest(spark, tables, out_dir=f"{scratch}/batch")
    assert rows_of(streamed) == rows_of(batch)
    for name in ("option_info", "lowest_price_info"):
        assert rows_of(captures_stream.merged_table(spark, out, name)) == rows_of(
            spark.read.parquet(f"{scratch}/batch/{name}"))
    # children resolve against the product table that includes every capture
    from shoptrail.operators import sales as SA
    from shoptrail.plans import reviews as RV
    from shoptrail.plans.common import ok_pages
    from shoptrail.plans.sales import SELLERS_COLUMNS, STORE_COLUMNS
    from shoptrail.sources.tables import read_captures, read_table

    updated = spark.read.parquet(f"{scratch}/batch/product_info")
    want_reviews = ingest.add_reviews(read_table(spark, tables, "prd_review_info"),
                                      ingest.review_batch(RV.review_candidates(spark, tables), updated))
    assert rows_of(captures_stream.merged_table(spark, out, "prd_review_info")) == rows_of(want_reviews)
    caps = read_captures(spark, tables)
    links = SA.seller_links(ok_pages(caps, "sellers", SELLERS_COLUMNS))
    stores = SA.store_sales(ok_pages(caps, "store", STORE_COLUMNS))
    want_sales = ingest.add_sales(read_table(spark, tables, "new_prd_sales"),
                                  ingest.sales_batch(updated.select("id", "url"), links, stores))
    got_sales = captures_stream.merged_table(spark, out, "new_prd_sales")
    assert rows_of(got_sales.select(*want_sales.columns)) == rows_of(want_sales)
    # a rerun with nothing new changes nothing
    again = captures_stream.incremental_capture_ingest(spark, tables, out_dir=out, max_files_per_trigger=1)
    assert rows_of(again) == rows_of(batch)


def test_late_captures_win_or_lose_as_in_one_batch(spark, scratch):
    """The newest captures come first; every batch keeps one row per name and key, not what it has read."""
    tables = f"{scratch}/tables"
    files = split_tables(spark, f"{data_root()}/sf0.001", tables, parts=3)
    out = f"{scratch}/stream"
    for count in (1, 3):
        deliver(files[::-1][:count], tables)
        streamed = captures_stream.incremental_capture_ingest(spark, tables, out_dir=out)
    batch = ingest.product_catalog_ingest(spark, tables, out_dir=f"{scratch}/batch")
    assert rows_of(streamed) == rows_of(batch)
    for name in ("option_info", "lowest_price_info"):
        assert rows_of(captures_stream.merged_table(spark, out, name)) == rows_of(
            spark.read.parquet(f"{scratch}/batch/{name}"))
    for name, key in {"product_records": ["name"], "points": ["name", "date"], "stores": ["url", "capture_date"]}.items():
        kept = captures_stream.read_winners(spark, out, name)
        assert kept.count() == kept.select(*key).distinct().count() > 0


def test_streaming_snapshot_equals_batch_snapshot(spark, scratch):
    tables = f"{scratch}/tables"
    files = split_tables(spark, f"{data_root()}/sf0.01", tables, parts=3)
    out = f"{scratch}/stream"
    deliver(files[:1], tables)
    captures_stream.streaming_listing_snapshot(spark, tables, out_dir=out, max_files_per_trigger=1)
    deliver(files, tables)
    streamed = captures_stream.streaming_listing_snapshot(spark, tables, out_dir=out, max_files_per_trigger=1)
    batch = listings.listing_weekly_snapshot(spark, tables, out_dir=f"{scratch}/batch")
    assert rows_of(streamed) == rows_of(batch)
    again = captures_stream.streaming_listing_snapshot(spark, tables, out_dir=out, max_files_per_trigger=1)
    assert rows_of(again) == rows_of(batch)
