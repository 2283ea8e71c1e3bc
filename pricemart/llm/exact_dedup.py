"""Exact duplicates: documents with identical text.

Texts are grouped by a 128-bit content hash and, inside a hash group, by
their bytes, so two texts that merely share a hash never count as copies.
Copies within one input split are combined before the shuffle; a text repeated
in a third of all rows therefore reaches its group as one row per split.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def content_hash(text: Column) -> Column:
    """128 bits of the text as one binary value."""
    return F.unhex(F.md5(text))


def duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: str = "smallest",
    hashed: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep`` chooses whether the smallest or the largest id of a group stays.
    A null text counts as empty, so nulls and empty texts form one group.  Rows
    with a null id form groups too but are never preferred over rows with one.
    An empty table gives an empty result; other columns are ignored.
    """
    chosen = {"smallest": F.min, "largest": F.max}[keep]
    rows = docs.select(
        F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    groups = (
        rows.groupBy(hashed(F.col("text")).alias("content"), "text")
        .agg(chosen("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("content", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    members = rows.select(
        "doc_id", hashed(F.col("text")).alias("content"), F.sha2("text", 256).alias("text_sha256")
    )
    return members.join(groups, ["content", "text_sha256"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest"
) -> DataFrame:
    """The documents without their surplus copies, all columns unchanged.

    Only rows that are dropped are joined back, by id and content, so a corpus
    with few copies moves few of them.  Rows with a null id all stay, as do rows
    that repeat the kept row's id.
    """
    surplus = (
        duplicate_groups(docs, id_column, text_column, keep)
        .where(~F.col("kept") & F.col("doc_id").isNotNull())
        .select(F.col("doc_id").alias("_surplus_id"), F.col("text_sha256").alias("_surplus_text"))
    )
    text = F.sha2(F.coalesce(docs[text_column], F.lit("")), 256)
    same = (docs[id_column] == surplus["_surplus_id"]) & (text == surplus["_surplus_text"])
    return docs.join(surplus, same, "left_anti")
