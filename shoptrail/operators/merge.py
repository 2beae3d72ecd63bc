"""Merging captured batches into stored tables without a transactional store.

* ``insert_ignore``: a batch row is added only when no stored row has its key;
  among batch rows with one key the first in an explicit order wins.
* ``upsert_by_name``: a captured name's latest record replaces the stored row
  as a whole, keeping the stored id; new names get fresh ids.

Winners are always chosen with ``min_by`` / ``max_by`` over an explicit order,
never by ``dropDuplicates`` or ``first``, so results do not depend on how rows
are partitioned.  Keys compare NULL-safely.  Both merges are idempotent:
merging the same batch again adds nothing and changes nothing.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_POSITIVE = 0x7FFFFFFFFFFFFFFF


def _null_safe(a: DataFrame, b: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = a[k].eqNullSafe(b[k])
        cond = c if cond is None else cond & c
    return cond


def first_per_key(batch: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row that comes first by ``order`` (partial-aggregated)."""
    values = [c for c in batch.columns if c not in keys]
    won = batch.groupBy(*keys).agg(
        F.min_by(F.struct(*values), F.struct(*[F.col(c) for c in order])).alias("_w")
    )
    return won.select(*keys, "_w.*")


def insert_ignore(target: DataFrame, batch: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``target`` plus the first batch row of every key ``target`` does not hold.

    ``batch`` may carry extra ordering columns; the result has ``target``'s columns.
    """
    first = first_per_key(batch, keys, order)
    stored = target.select(*keys).distinct()
    new = first.join(stored, _null_safe(first, stored, keys), "left_anti")
    return target.unionByName(new.select(*target.columns))


def _hash_id(name: Column, salt: int) -> Column:
    return F.xxhash64(name, F.lit(salt)).bitwiseAND(F.lit(_POSITIVE))


def assign_new_ids(names: DataFrame, taken_ids: DataFrame) -> DataFrame:
    """``(name, id)`` for new names: a 63-bit hash of the name, unique by construction.

    Ids are stable (the same name always tries the same ids first), so a rerun
    assigns the same ids without coordination.  Hashes that collide with a
    stored id or with each other are re-drawn with the next salt; the check is
    a join against the stored ids, and the loop ends after the first round in
    practice.
    """
    pending = names.select("name").distinct()
    taken = taken_ids.select("id")
    assigned = None
    for salt in count():
        cand = pending.withColumn("id", _hash_id(F.col("name"), salt))
        shared = cand.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("id")
        clash = cand.join(taken, "id", "left_semi").unionByName(cand.join(shared, "id", "left_semi"))
        good = cand.join(clash.select("name"), "name", "left_anti")
        assigned = good if assigned is None else assigned.unionByName(good)
        if clash.isEmpty():
            return assigned
        taken = taken.unionByName(good.select("id"))
        pending = clash.select("name").distinct()


def upsert_by_name(target: DataFrame, records: DataFrame, order: list[str],
                   taken_ids: DataFrame | None = None) -> DataFrame:
    """Upsert ``records`` into ``target`` keyed by exact ``name``.

    Per name the latest record by ``order`` wins as a whole row (defaults
    included).  A stored name keeps its id and takes every other column from
    the winner; new names get ids from :func:`assign_new_ids`, unique against
    ``taken_ids`` (``target``'s ids by default); stored names not captured stay
    as they are.
    """
    cols = [c for c in target.columns if c != "id"]
    latest = records.groupBy("name").agg(
        F.max_by(F.struct(*[c for c in cols if c != "name"]), F.struct(*[F.col(c) for c in order])).alias("_w")
    ).select("name", "_w.*")
    stored_ids = target.select("id", F.col("name").alias("_name"))
    matched = latest.join(stored_ids, latest["name"].eqNullSafe(stored_ids["_name"]), "inner").select(
        "id", *cols
    )
    fresh = latest.join(stored_ids.select("_name"), latest["name"].eqNullSafe(F.col("_name")), "left_anti")
    taken = target.select("id") if taken_ids is None else taken_ids.select("id")
    ids = assign_new_ids(fresh.select("name"), taken).select(F.col("name").alias("_new_name"), F.col("id"))
    added = fresh.join(ids, F.col("name").eqNullSafe(F.col("_new_name"))).select("id", *cols)
    untouched = target.join(latest.select(F.col("name").alias("_n")),
                            target["name"].eqNullSafe(F.col("_n")), "left_anti")
    return untouched.unionByName(matched).unionByName(added).select(*target.columns)
