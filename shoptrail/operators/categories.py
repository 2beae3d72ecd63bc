"""Category work list, finished-run flags and category-menu leaves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import strip_digits, trim_space

def category_names(categories: DataFrame) -> DataFrame:
    """One (id, product_set) row with its name and full name, smallest value on conflicts."""
    return categories.groupBy("id", "product_set").agg(
        F.min("ctg_name_eng").alias("category"), F.min("ctg_fullname").alias("ctg_fullname")
    )


def worklist(categories: DataFrame, product_set: str = "model") -> DataFrame:
    """Categories of ``product_set`` still to crawl, one row per id.

    Rows repeated with different values collapse to each column's smallest value
    (NULL only when all are NULL); values are kept as stored, untrimmed.
    """
    todo = categories.where((F.col("product_set") == product_set) & (F.col("is_done") == 0))
    return todo.groupBy("id").agg(
        F.lit(product_set).alias("product_set"),
        *[F.min(c).alias(c) for c in ("ctg_name_eng", "ctg_fullname", "ctg_param1", "ctg_param2")],
    )


def mark_done(categories: DataFrame, finished: DataFrame) -> DataFrame:
    """Set ``is_done = 1`` for every (id, product_set) in ``finished``.

    ``finished`` has columns ``category_id`` and ``product_set``.  Both must match,
    so finishing one product set leaves the same id's other set untouched.
    Every stored row is kept, repeated rows included.
    """
    done = finished.select(
        F.col("category_id").alias("_id"), F.col("product_set").alias("_set")
    ).distinct().withColumn("_hit", F.lit(True))
    joined = categories.join(
        done, (categories["id"] == done["_id"]) & (categories["product_set"] == done["_set"]), "left"
    )
    return joined.select(
        "id", "product_set",
        F.when(F.col("_hit"), F.lit(1)).otherwise(F.col("is_done")).cast("int").alias("is_done"),
        "ctg_name_eng", "ctg_fullname", "ctg_param1", "ctg_param2",
    )


def leaves(pages: DataFrame) -> DataFrame:
    """Leaf category pages at depth 1 to 3 that no shallower leaf of the run covers.

    ``pages`` are parsed category captures.  A leaf below another leaf of the
    same run (its path extends the other's path) is dropped: the walk never
    descends past a leaf.  Prefixes are matched with an equi-join on the
    truncated path, one join per shallower depth, so no run-wide pairing occurs.
    """
    base = pages.where(F.col("page.is_leaf") & F.size("path").between(1, 3)).select(
        "capture_id", "run_id", "path", "url", "captured_at",
        trim_space(F.col("page.label")).alias("label"),
    )
    leaf_paths = base.select(F.col("run_id").alias("_run"), F.col("path").alias("_path")).distinct()
    covered = None
    for k in (1, 2):
        hit = base.where(F.size("path") > k).join(
            leaf_paths,
            (F.col("run_id").eqNullSafe(F.col("_run"))) & (F.slice("path", 1, k) == F.col("_path")),
            "left_semi",
        ).select("capture_id")
        covered = hit if covered is None else covered.unionByName(hit)
    kept = base.join(covered, "capture_id", "left_anti")
    return kept.withColumn("clean_label", strip_digits("label"))


def label_urls(leaf_rows: DataFrame) -> DataFrame:
    """One URL per cleaned label: the leaf whose path comes last in depth-first order.

    Arrays compare element by element with a prefix before its extensions, which
    is depth-first order; ties go to the latest ``(captured_at, capture_id)``.
    """
    order = F.struct("path", "captured_at", "capture_id")
    return leaf_rows.groupBy("clean_label").agg(F.max_by("url", order).alias("url"))
