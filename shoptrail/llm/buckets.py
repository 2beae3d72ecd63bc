"""Sharing the texts of a table out to tasks, and moving no more of them than needed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BYTES = 64 << 20
# Up to so many keys are sent to all executors; more are joined by a shuffle.
BROADCAST_KEYS = 1 << 20


def bucket_count(docs: DataFrame, size: int = BUCKET_BYTES) -> int:
    """One bucket per ``size`` bytes of text, and at least as many as the session has shuffle partitions."""
    total = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // size))


def pick_rows(rows: DataFrame, wanted: DataFrame, keys: list[str], limit: int = BROADCAST_KEYS) -> DataFrame:
    """One row of ``rows`` for each row of ``wanted``, joined on ``keys``.

    ``wanted`` has each key once, with the number of its rows in ``copies``.  If it is
    small enough for every executor, only texts of repeated rows are shuffled, to drop
    the copies; otherwise all are, once.
    """
    wanted = wanted.checkpoint()
    if wanted.count() > limit:
        return rows.join(wanted, keys).dropDuplicates(keys).drop("copies")
    single = rows.join(F.broadcast(wanted.where("copies = 1")), keys)
    repeated = rows.join(F.broadcast(wanted.where("copies > 1")), keys).dropDuplicates(keys)
    return single.unionByName(repeated).drop("copies")
