"""Monitoring jobs: what to fetch again, and how much extraction rejects."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.operators.listings import PAGE_KEY
from shoptrail.operators.status import parse_and_label
from shoptrail.plans.common import product_pages
from shoptrail.plans.listings import listing_flow_sql
from shoptrail.plans.reviews import review_candidates
from shoptrail.schemas import LISTING_KINDS
from shoptrail.session import checkpoint_root
from shoptrail.sources.tables import distinct_captures, read_captures

DOCUMENT = ["kind", "url", "option_name", "chart_range"]


def refetch_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose latest fetch failed, with the failure and how long it has lasted.

    A failed attempt at a listing page does not count once another attempt at the
    page was accepted.
    """
    checkpoint_root(spark)
    columns = list(dict.fromkeys([*DOCUMENT, *PAGE_KEY, "capture_id", "captured_at", "status"]))
    labelled = parse_and_label(read_captures(spark, tables_dir).select(*columns, "body"), common_only=True)
    labelled = distinct_captures(labelled.select(*columns, "status_label")).checkpoint()  # without the bodies
    ok, listing = F.col("status_label") == "ok", F.col("kind").isin(*LISTING_KINDS)
    accepted = labelled.where(ok & listing).select(*[F.col(k).alias(f"_{k}") for k in PAGE_KEY]).distinct()
    same_page = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in PAGE_KEY])
    counted = labelled.where(ok | ~listing).unionByName(
        labelled.where(~ok & listing).join(accepted, same_page, "left_anti"))

    order = F.struct("captured_at", "capture_id")
    latest = counted.groupBy(*DOCUMENT).agg(
        F.max_by(F.struct("status_label", "status", F.col("captured_at").alias("last_at")), order).alias("last"),
        F.max(F.when(ok, order)).alias("last_ok"))
    failing = latest.where("last.status_label != 'ok'").withColumnsRenamed({k: f"_{k}" for k in DOCUMENT})
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in DOCUMENT])
    failures = counted.where(~ok).join(failing, same).where(F.col("last_ok").isNull() | (order > F.col("last_ok")))
    return failures.groupBy(*DOCUMENT, "last", "last_ok").agg(
        F.count(F.lit(1)).alias("failures"), F.min("captured_at").alias("failed_since")
    ).select(*DOCUMENT, "last.status_label", "last.status", "failures", "failed_since", "last.last_at",
             F.col("last_ok.captured_at").alias("last_ok_at"))


def review_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected reviews and product pages by reason and capture day, next to all records of the day."""
    day = F.to_date("captured_at").alias("day")
    records = product_pages(read_captures(spark, tables_dir)).select(day, F.lit("product").alias("kind"), "reject_reason") \
        .unionByName(review_candidates(spark, tables_dir).select(day, F.lit("review").alias("kind"), "reject_reason"))
    counts = records.groupBy("day", "kind", "reject_reason").agg(F.count(F.lit(1)).alias("rejected"))
    total = F.sum("rejected").over(Window.partitionBy("day", "kind"))  # one row per reason
    return counts.withColumn("total", total).where(F.col("reject_reason").isNotNull())


# -- DuckDB statements of the results ----------------------------------------------

REFETCH_WORKLIST_SQL = listing_flow_sql() + """
, counted AS (
  SELECT l.* FROM labelled l
  WHERE l.status_label = 'ok' OR l.kind NOT IN ('listing_json', 'listing_html') OR NOT EXISTS (
    SELECT 1 FROM accepted a WHERE a.run_id IS NOT DISTINCT FROM l.run_id AND a.category_id IS NOT DISTINCT FROM l.category_id
      AND a.product_set IS NOT DISTINCT FROM l.product_set AND a.page_index IS NOT DISTINCT FROM l.page_index)),
ranked AS (
  SELECT *, count(*) FILTER (WHERE status_label = 'ok') OVER later AS ok_later,
    row_number() OVER (PARTITION BY kind, url, option_name, chart_range ORDER BY captured_at DESC, capture_id DESC) AS back
  FROM counted
  WINDOW later AS (PARTITION BY kind, url, option_name, chart_range ORDER BY captured_at DESC, capture_id DESC
                   ROWS UNBOUNDED PRECEDING))
SELECT kind, url, option_name, chart_range, max(status_label) FILTER (WHERE back = 1), max(status) FILTER (WHERE back = 1),
  count(*) FILTER (WHERE ok_later = 0), min(captured_at) FILTER (WHERE ok_later = 0), max(captured_at) FILTER (WHERE back = 1),
  max(captured_at) FILTER (WHERE status_label = 'ok')
FROM ranked GROUP BY ALL HAVING count(*) FILTER (WHERE back = 1 AND status_label <> 'ok') > 0"""
