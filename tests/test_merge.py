"""Upsert and insert-ignore semantics on small rows, NULL keys included."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from shoptrail.operators import merge as M


def test_insert_ignore_matches_null_keys_and_keeps_first(spark):
    target = spark.createDataFrame([(1, None, "stored")], "id long, k string, v string")
    batch = spark.createDataFrame(
        [(1, None, "late", datetime(2024, 1, 2), 5), (2, "a", "second", datetime(2024, 1, 2), 1),
         (2, "a", "first", datetime(2024, 1, 1), 9), (2, "a", "same-time", datetime(2024, 1, 1), 10)],
        "id long, k string, v string, captured_at timestamp_ntz, capture_id long",
    )
    got = sorted(tuple(r) for r in M.insert_ignore(target, batch, ["id", "k"], ["captured_at", "capture_id"]).collect())
    assert got == [(1, None, "stored"), (2, "a", "first")]
    # merging the same batch into the result again adds nothing
    again = M.insert_ignore(M.insert_ignore(target, batch, ["id", "k"], ["captured_at", "capture_id"]), batch,
                            ["id", "k"], ["captured_at", "capture_id"])
    assert sorted(tuple(r) for r in again.collect()) == got


def test_upsert_replaces_whole_row_keeps_id_and_gives_new_names_fresh_ids(spark):
    target = spark.createDataFrame([(7, "kettle", "A", 10)], "id long, name string, brand string, price long")
    records = spark.createDataFrame(
        [("kettle", None, 12, datetime(2024, 1, 1), 1), ("kettle", "", 11, datetime(2024, 1, 2), 2),
         ("cup", "B", 3, datetime(2024, 1, 1), 3), ("bowl", "C", 4, datetime(2024, 1, 1), 4)],
        "name string, brand string, price long, captured_at timestamp_ntz, capture_id long",
    )
    out = {r["name"]: r for r in M.upsert_by_name(target, records, ["captured_at", "capture_id"]).collect()}
    assert (out["kettle"]["id"], out["kettle"]["brand"], out["kettle"]["price"]) == (7, "", 11)
    ids = [r["id"] for r in out.values()]
    assert len(set(ids)) == 3 and all(i is not None and i >= 0 for i in ids)


def test_new_ids_are_stable_and_avoid_taken_ids(spark):
    names = spark.createDataFrame([("cup",), ("bowl",)], "name string")
    first = {r["name"]: r["id"] for r in M.assign_new_ids(names, spark.createDataFrame([], "id long")).collect()}
    taken = spark.createDataFrame([(first["cup"],)], "id long")
    second = {r["name"]: r["id"] for r in M.assign_new_ids(names, taken).collect()}
    assert second["bowl"] == first["bowl"] and second["cup"] != first["cup"]
    assert second["cup"] not in (first["cup"], second["bowl"])


def test_first_per_key_uses_order_not_position(spark):
    rows = spark.createDataFrame([("k", 3, "c"), ("k", 1, "a"), ("k", 2, "b")], "k string, o int, v string")
    shuffled = rows.repartition(3, F.rand(7))
    got = M.first_per_key(shuffled, ["k"], ["o"]).collect()
    assert [(r["k"], r["v"]) for r in got] == [("k", "a")]
