"""Properties every run must keep, whatever the data layout."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoptrail import schemas
from shoptrail.operators import listings as L
from shoptrail.sources.captures import split_captures
from shoptrail.sources.tables import read_captures
from tests.conftest import data_root, rows_of


def test_accepted_and_quarantined_cover_every_capture_once(spark):
    captures = read_captures(spark, f"{data_root()}/odd")
    accepted, quarantined = split_captures(captures)
    ids_a = {r[0] for r in accepted.select("capture_id").collect()}
    ids_q = {r[0] for r in quarantined.select("capture_id").collect()}
    everything = {r[0] for r in captures.select("capture_id").distinct().collect()}
    assert ids_a.isdisjoint(ids_q) and ids_a | ids_q == everything
    assert accepted.count() == len(ids_a)
    assert accepted.schema == schemas.CAPTURES


def test_repartitioning_does_not_change_accepted_pages(spark):
    captures = read_captures(spark, f"{data_root()}/odd")
    base = L.accepted_pages(L.labelled_listings(captures)).select(*L.PAGE_KEY, "capture_id")
    shuffled = captures.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5))
    other = L.accepted_pages(L.labelled_listings(shuffled)).select(*L.PAGE_KEY, "capture_id")
    assert rows_of(base) == rows_of(other)


def test_repeated_deliveries_change_nothing(spark):
    captures = read_captures(spark, f"{data_root()}/sf0.01")
    doubled = captures.unionByName(captures.where(F.col("capture_id") % 3 == 0))
    once = L.kept_pages(L.with_json_shape(L.accepted_pages(L.labelled_listings(captures))))
    twice = L.kept_pages(L.with_json_shape(L.accepted_pages(L.labelled_listings(doubled))))
    cols = [*L.PAGE_KEY, "capture_id"]
    assert rows_of(once.select(*cols)) == rows_of(twice.select(*cols))


def test_html_stage_survives_messy_pages(spark):
    from shoptrail.operators.html_stage import parse_pages

    pages = spark.read.parquet(f"{data_root()}/sf0.01/pages.parquet").select(
        F.col("page_id").alias("capture_id"), F.lit("product").alias("kind"), F.col("html").alias("body")
    )
    parsed = parse_pages(pages)
    assert parsed.count() == pages.count()
    titles = parsed.where(F.col("page.title").isNotNull()).count()
    assert titles > 0
