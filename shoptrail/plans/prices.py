"""Price jobs: chart points, price histories, gap filling and weekly summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import prices as PR
from shoptrail.plans.common import ok_pages
from shoptrail.sources.tables import read_captures, read_table

CHART_COLUMNS = ["capture_id", "kind", "body", "captured_at", "product_url", "chart_range", "tooltips"]


def chart_points(spark: SparkSession, tables_dir: str, year_rule: str = "latest") -> DataFrame:
    """Dated, priced points of every ok-status chart capture, with the page's product name."""
    charts = ok_pages(read_captures(spark, tables_dir), "chart", CHART_COLUMNS)
    return PR.chart_points(charts.withColumn("name", charts["page.float_name"]), year_rule)


def price_points(spark: SparkSession, tables_dir: str, year_rule: str = "latest") -> DataFrame:
    """Every chart point dated from the chart's two axis ticks, with its price.

    ``year_rule`` chooses how ticks without a year are placed (see
    :func:`shoptrail.operators.prices.chart_points`).
    """
    return chart_points(spark, tables_dir, year_rule).select(
        "capture_id", "product_url", "name", "chart_range", "j", "date", "price"
    )


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product page, the sorted distinct history of dated lowest prices."""
    return PR.history(chart_points(spark, tables_dir))


def price_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored product's daily lowest price over its span, gaps carried forward."""
    return PR.gap_fill(read_table(spark, tables_dir, "lowest_price_info"))


def weekly_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest prices of each stored product summarised by ISO week."""
    return PR.weekly_summary(read_table(spark, tables_dir, "lowest_price_info"))


# -- DuckDB statements of the results ----------------------------------------------

PRICE_GAP_FILL_SQL = """
WITH d AS (SELECT id, date, min(lowest_price) AS p FROM lowest_price_info GROUP BY ALL),
s AS (SELECT id, date, p, lead(date) OVER (PARTITION BY id ORDER BY date) AS nd FROM d)
SELECT id, CAST(s.date + CAST(g.k AS INTEGER) AS DATE) AS date, p AS lowest_price, g.k > 0 AS imputed
FROM s, LATERAL (SELECT unnest(range(0, coalesce(s.nd - s.date, 1))) AS k) g"""

WEEKLY_PRICE_SUMMARY_SQL = """
SELECT id, CAST(isoyear(date) AS INTEGER) AS iso_year, CAST(weekofyear(date) AS INTEGER) AS iso_week,
  min(lowest_price) AS min_price, max(lowest_price) AS max_price,
  CAST(count(DISTINCT date) AS INTEGER) AS days, min(date) AS first_date, max(date) AS last_date
FROM lowest_price_info GROUP BY ALL"""
