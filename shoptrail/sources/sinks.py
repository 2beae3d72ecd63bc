"""Parquet sinks: partitioned snapshots and versioned table outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def _clustered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Group rows by their output partition before a partitioned write.

    The rebalance hint lets adaptive execution coalesce small output
    partitions and split a very large one (a hot category and day), so each
    folder gets a few well-sized files instead of one file per task.
    """
    return df.hint("rebalance", *partition_by)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a fresh Parquet table at ``path`` and return the path."""
    if partition_by:
        _clustered(df, partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    return path


def write_snapshot(df: DataFrame, path: str, partition_by: list[str]) -> str:
    """Write into a partitioned table, replacing only the partitions ``df`` holds.

    Dynamic partition overwrite: a rerun for one category and day replaces that
    partition and leaves every other day of the week, and every other category,
    intact.
    """
    (
        _clustered(df, partition_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return path
