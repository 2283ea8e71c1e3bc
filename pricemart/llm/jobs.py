"""One runnable job per operator: ``job(spark, data_dir) -> DataFrame`` over the whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.llm import bpe, decontaminate, divergence, exact_dedup, infilling, katz, language_id, near_dedup, privacy, sharding, similarity_join, warc
from pricemart.plans.workdir import run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for every group of identical texts: the one with the largest id."""
    return exact_dedup.duplicate_groups(_table(spark, data_dir, "documents"), keep="largest")


def default_ranks() -> bytes:
    """The multilingual byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes every document, decodes it again and returns the digests of both."""
    ranks = default_ranks()
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    both = bpe.decode_documents(bpe.encode_documents(docs, ranks), ranks)
    return both.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places every document in one of 24 shards of nearly equal bytes."""
    placed = sharding.shard_documents(_table(spark, data_dir, "documents"), run_dir(spark, "shards"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return decontaminate.find_test_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from a model that never saw a quarter of them."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", (F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2).alias("held_out")
    )
    model = language_id.train(docs.where("not held_out"))
    return language_id.predict(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score", "rejected")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document and how many other texts it is linked to."""
    return near_dedup.near_duplicate_classes(_table(spark, data_dir, "documents"), run_dir(spark, "near-duplicates"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and revealing terms in every document, counted and digested."""
    found = privacy.find_disclosures(_table(spark, data_dir, "documents"), run_dir(spark, "personal-data"))
    kinds = F.array(*[F.lit(k) for k in privacy.KINDS])
    known = F.filter("spans", lambda s: s.kind < privacy.KINDS.index("term"))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s.kind + 1), s.start.cast("string"), s.end.cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == privacy.KINDS.index(kind))).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in privacy.KINDS[:-1]]
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every page, each distinct payload once, and describes the records read back."""
    records = warc.archive_pages(_table(spark, data_dir, "pages"), run_dir(spark, "archives"))
    page = lambda uri: F.substring_index(uri, ":", -1).cast("long")
    digest = F.when(F.col("record_type") == "response", warc.base32_sha1(F.col("payload")))
    return records.select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(digest, F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-probability of every document under a model of nine tenths of them."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "text", (F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(10)) == 0).alias("held_out")
    )
    return katz.score_documents(docs, run_dir(spark, "language-model"))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves the middle of most documents to their end and puts the texts together again."""
    docs = infilling.fill_in_middle(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def source_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return divergence.audit_sources(_table(spark, data_dir, "documents"), run_dir(spark, "source-gaps"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group that every document belongs to through texts that share four fifths of their shingles."""
    return similarity_join.linked_components(_table(spark, data_dir, "documents"), run_dir(spark, "similarity-join"))
