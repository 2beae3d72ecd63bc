"""The stages of the corpus pipeline on a small invented corpus."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline(spark, scratch):
    rng = random.Random(6)
    words = lambda n: " ".join("".join(rng.choices(["ka", "to", "mi", "ru", "se"], k=3)) for _ in range(n))
    passage, item = words(60), words(12)
    texts = {i: words(120) for i in range(40)}
    texts |= {40: texts[3], 41: texts[4] + " end", 42: f"{words(50)}\n{passage}", 43: f"{passage}\n{words(50)}",
              44: f"{words(40)} {item} {words(40)}", 45: "12 34", 46: None, 47: ""}
    rows = [(i, t, "aa" if i % 2 else None, "s", len(t or "")) for i, t in texts.items()] + [(None, words(80), "aa", None, None)]
    spark.createDataFrame([*rows, rows[0]], COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(found) == {*range(40), 42, 43, None}
    assert found[42]["text"] == texts[42]
    assert found[43]["text"] == texts[43].split("\n")[1]
    assert found[43]["n_chars"] == len(found[43]["text"]) and found[43]["ids"]


def test_stages_keep_the_columns_of_documents(spark, scratch):
    docs = spark.createDataFrame([], COLUMNS)
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, scratch)
        assert result.dtypes == docs.dtypes and result.count() == 0


def test_near_duplicates_by_runs_of_five_words(spark, scratch):
    """Two changed words in a hundred: 0.81 of the 5-word runs are shared, but only 0.88 of the 3-word runs."""
    words = [f"w{i}" for i in range(100)]
    edited = [f"new{i}" if i in (30, 70) else w for i, w in enumerate(words)]
    other = [f"new{i}" if i in (30, 50, 70) else w for i, w in enumerate(words)]
    rows = [(i, " ".join(text), "aa", "s", 1) for i, text in enumerate([words, edited])]
    distinct = lambda rows: {r["doc_id"] for r in corpus_pipeline.distinct_documents(
        spark, spark.createDataFrame(rows, COLUMNS), scratch).collect()}
    assert distinct(rows) == {0}
    assert distinct([rows[0], (2, " ".join(other), "aa", "s", 1)]) == {0, 2}


def test_one_near_duplicate_without_id_stays(spark, scratch):
    words = [f"w{i}" for i in range(100)]
    rows = [(None, " ".join([*words, f"end{i}"]), "aa", "s", 1) for i in range(3)] + [(None, "something else entirely here", "aa", "s", 1)]
    docs = spark.createDataFrame([*rows, rows[0]], COLUMNS)
    kept = [r["text"] for r in corpus_pipeline.distinct_documents(spark, docs, scratch).collect()]
    assert len(kept) == 2 and rows[3][1] in kept
