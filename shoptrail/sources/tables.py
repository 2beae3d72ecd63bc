"""Reading captures and the stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail import schemas
from shoptrail.session import accept_repeated_keys


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of one Parquet dataset per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a known table with its declared schema (never an inferred one)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def read_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    accept_repeated_keys(spark)
    return read_table(spark, tables_dir, "captures")


def distinct_captures(df: DataFrame) -> DataFrame:
    """One row per capture_id.

    Repeated deliveries are byte-identical copies, so any copy may stand for the
    others.  Callers apply this after pruning columns (ideally after the HTML
    stage has shrunk each body to a few fields) so the shuffle stays small.
    """
    return df.dropDuplicates(["capture_id"])
