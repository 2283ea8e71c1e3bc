"""Prepares a document corpus for training, one filtering stage after the other.

Each stage reads what the stage before it kept and returns whole documents; the
last one returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricemart.llm import bpe, decontaminate, exact_dedup, language_id, near_dedup
from pricemart.llm.jobs import default_ranks
from pricemart.plans.workdir import run_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language the classifier rejects, such as those without letters."""
    return language_id.drop_rejected(docs, language_id.train(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group with identical text."""
    return exact_dedup.drop_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs, run_dir(spark, "near-duplicates"))


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids and the text that they decode to."""
    ranks = default_ranks()
    return bpe.decode_documents(bpe.encode_documents(docs, ranks), ranks)


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("test items", without_test_items),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each stage's result is a Parquet table in shared storage."""
    root = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
