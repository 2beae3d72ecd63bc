"""From raw documents to token ids, in five stages.

1. Documents without a recognizable language go.
2. Of each class of near duplicates, the document with the smallest id stays.
3. Passages that occur in an earlier document, or earlier in the same one, are
   cut out; documents made of nothing else go.
4. Documents that hold passages of the benchmark go.
5. The rest is encoded with a SentencePiece model.

Each stage reads what the one before has written.  Missing ids, texts and
labels are allowed in every stage: rows without text have no language and go in
stage 1, and repeated rows become one in stage 2.  An empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.buckets import pick_rows
from shoptrail.llm.decontamination import find_benchmark_passages
from shoptrail.llm.language_id import UNKNOWN, fit_language_model, identify_language
from shoptrail.llm.ngram_join import ngram_components
from shoptrail.llm.sentencepiece_codec import MODEL, encode_and_decode
from shoptrail.llm.substring_dedup import remove_repeated_passages
from shoptrail.session import work_dir
from shoptrail.sources.tables import table_path

# Below this probability no language is taken as recognized.
MIN_LANGUAGE_SCORE = 0.4
# Near duplicates share this percentage of their runs of so many words.
NEAR_WORDS, NEAR_PERCENT = 5, 80


def recognized_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is recognized, by a model learned from their labels."""
    found = identify_language(docs, fit_language_model(docs))
    kept = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return kept.select("row.*", "text").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    classes = ngram_components(docs, size=NEAR_WORDS, percent=NEAR_PERCENT)
    # Rows are told apart by id and text.
    key = F.xxhash64("doc_id", "twin").alias("key")
    first = classes.where("is_first").groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
    keyed = docs.withColumn("twin", F.xxhash64("text")).select(F.struct(*docs.columns).alias("document"), key)
    return pick_rows(keyed, first, ["key"]).select("document.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that occur earlier; their white space stays."""
    cut = remove_repeated_passages(docs, layout=True)
    kept = cut.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    texts = kept.select("row.*", F.col("kept_text").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    whole = docs.select(F.struct(*docs.columns).alias("whole"), "text")
    return find_benchmark_passages(whole, items).where("n_hit = 0").select("row.whole.*")


def encoded_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as token ids, with the text that they decode to."""
    encoded = encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    return encoded.select("row.*", F.col("decoded").alias("text"), "ids")


STAGES = [
    ("language identification", recognized_languages),
    ("near-duplicate removal", distinct_documents),
    ("repeated passage removal", without_repeated_passages),
    ("benchmark decontamination", uncontaminated_documents),
    ("tokenization", encoded_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, folder = spark.read.parquet(table_path(tables_dir, "documents")), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
