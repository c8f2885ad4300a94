"""From raw documents to token sequences for training a language model.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, folder)``:
``docs`` is what the stage before it kept, ``folder`` holds the other tables.
All but the last return documents with their columns unchanged. ``run`` writes
each stage's result to the shared checkpoint folder and reads it again, so a
lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm import bpe, contamination, language, quality, simhash
from citeweave.session import new_output_dir, table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model scores below one half."""
    model = quality.train(docs, spark.read.parquet(table_path(folder, "labels")))
    return docs.where(quality.quality_of(F.col("text"), model) >= 0.5)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are not convincingly in any language of the corpus."""
    return docs.where(language.language_of(F.col("text"), language.train(docs))["accepted"])


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    items = contamination.split_items(spark.read.parquet(table_path(folder, "benchmark")))
    return contamination.drop_leaks(docs, items, need_answer=False)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, checked by decoding them again."""
    return bpe.encode(docs, bpe.default_tokenizer())


STAGES = [
    ("quality", keep_good_texts),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_copy),
    ("benchmark items", drop_benchmark_items),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        path = new_output_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
