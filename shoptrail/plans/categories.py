"""Category jobs: the work list, finished flags and category-menu discovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators import categories as C
from shoptrail.operators import listings as L
from shoptrail.operators.html_stage import parse_pages
from shoptrail.session import checkpoint_root, work_dir
from shoptrail.sources.sinks import write_table
from shoptrail.sources.tables import distinct_captures, read_captures, read_table


def category_worklist(spark: SparkSession, tables_dir: str, product_set: str = "model") -> DataFrame:
    """Categories of one product set still to crawl, with their request parameters."""
    return C.worklist(read_table(spark, tables_dir, "categories"), product_set)


def finished_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(category_id, product_set) pairs whose listing run accepted at least one page."""
    return L.finished_pairs(L.labelled_listings(read_captures(spark, tables_dir)))


def mark_categories_done(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The work list with ``is_done = 1`` for every finished category and product set.

    The updated list is written to ``out_dir`` (a new folder below the
    checkpoint root by default) and returned as read back from there.
    """
    categories = read_table(spark, tables_dir, "categories")
    updated = C.mark_done(categories, finished_runs(spark, tables_dir))
    path = write_table(updated, out_dir or work_dir(spark, "categories"))
    return spark.read.schema(categories.schema).parquet(path)


def _category_leaves(spark: SparkSession, tables_dir: str) -> DataFrame:
    captures = read_captures(spark, tables_dir)
    pages = captures.where((F.col("kind") == "category") & (F.col("status") == 200)).select(
        "capture_id", "kind", "body", "run_id", "path", "url", "captured_at"
    )
    parsed = distinct_captures(parse_pages(pages)).select(
        "capture_id", "run_id", "path", "url", "captured_at",
        F.struct(F.col("page.label").alias("label"), F.col("page.is_leaf").alias("is_leaf")).alias("page"),
    )
    # The leaf check joins the pages with themselves; parse them once.
    checkpoint_root(spark)
    return C.leaves(parsed.checkpoint())


def category_leaves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf categories at depths 1 to 3 of the captured category menus."""
    return _category_leaves(spark, tables_dir).select(
        "capture_id", "run_id", "path", "label", "clean_label", "url"
    )


def category_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One page URL per cleaned leaf-category label."""
    return C.label_urls(_category_leaves(spark, tables_dir))


# -- DuckDB statements of the results ----------------------------------------------

CATEGORY_WORKLIST_SQL = """
SELECT id, 'model' AS product_set, min(ctg_name_eng) AS ctg_name_eng, min(ctg_fullname) AS ctg_fullname,
  min(ctg_param1) AS ctg_param1, min(ctg_param2) AS ctg_param2
FROM categories WHERE product_set = 'model' AND is_done = 0 GROUP BY id"""


def _mark_categories_done_sql() -> str:
    from shoptrail.plans.listings import listing_flow_sql

    return listing_flow_sql() + """
, fin AS (SELECT DISTINCT category_id, product_set FROM accepted)
SELECT c.id, c.product_set,
  CAST(CASE WHEN f.category_id IS NOT NULL THEN 1 ELSE c.is_done END AS INTEGER) AS is_done,
  c.ctg_name_eng, c.ctg_fullname, c.ctg_param1, c.ctg_param2
FROM categories c LEFT JOIN fin f ON c.id = f.category_id AND c.product_set = f.product_set"""


MARK_CATEGORIES_DONE_SQL = _mark_categories_done_sql()
