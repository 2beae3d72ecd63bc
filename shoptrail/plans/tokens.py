"""Request-token jobs: the most recent token and a reproducible random token."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.sources.tables import read_table


def latest_record(df: DataFrame, ts: str, tiebreak: str) -> DataFrame:
    """The row with the greatest ``ts`` (NULLs last), smallest ``tiebreak`` on ties.

    ``orderBy(...).limit(1)`` plans as a top-1 per partition, never a full sort.
    """
    return df.orderBy(F.col(ts).desc_nulls_last(), F.col(tiebreak).asc_nulls_last()).limit(1)


def latest_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently updated request token."""
    return latest_record(read_table(spark, tables_dir, "request_tokens"), "updated_at", "sbth")


def random_token(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """One token chosen uniformly at random, the same one for the same seed.

    Each stored row draws a hash of the seed and its values.  Repeated rows are
    numbered, so each copy draws for itself; files and partitions play no part.
    """
    rows = read_table(spark, tables_dir, "request_tokens").groupBy("sbth", "updated_at").count()
    copies = rows.select("sbth", "updated_at", F.explode(F.sequence(F.lit(1), "count")).alias("copy"))
    # Timestamps without a zone are hashed as text, NULL apart from every text.
    draw = F.xxhash64(F.lit(seed), "sbth", F.coalesce(F.col("updated_at").cast("string"), F.lit("")), "copy")
    return copies.orderBy(draw, "sbth", "updated_at").limit(1).select("sbth", "updated_at")


# -- DuckDB statements of the results ----------------------------------------------

LATEST_TOKEN_SQL = """
SELECT sbth, updated_at FROM request_tokens ORDER BY updated_at DESC NULLS LAST, sbth LIMIT 1"""
