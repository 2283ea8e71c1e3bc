"""Finds and removes personal data, and the terms that give it away.

E-mail, IP, card and phone numbers are found by their form.  They are the
protected entities.  A term that stands near one entity far more often than in
the rest of the corpus reveals it even after the entity itself is gone.  How much
it reveals is the pointwise mutual information of term and entity, as a share of
the entity's own information: 0 for unrelated terms, 1 for a term that appears
only with the entity.  Terms above one threshold are generalised, above a higher
one removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.llm.shingles import chunks, word_hashes

KINDS = ("email", "ip", "card", "phone", "term")
#: Share of an entity's information that a term may reveal before it is generalised, or removed.
GENERALISE = 0.75
REMOVE = 0.9
#: Different surroundings in which a term must stand near an entity; copies of a text count once.
SUPPORT = 3
#: Characters on either side of an entity whose words are looked at.
REACH = 100

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_WORD = re.compile(r"[0-9A-Za-z\u0080-\U0010ffff]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of ``local@domain``, found from each @ so that long runs without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's place in KINDS, end) of all personal data of a known form, in code points, sorted."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if 12 <= m.end() - m.start() <= 40:
            digits = _NOT_DIGIT.sub("", m[0])
            if 12 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _nearby_words(text: str, start: int, end: int, taken: list[tuple[int, int, int]]) -> list[tuple[str, int, int]]:
    """Whole words within REACH characters that are no part of personal data themselves."""
    low, high = max(0, start - REACH), min(len(text), end + REACH)
    words = []
    for m in _WORD.finditer(text, low, high):
        a, b = m.span()
        cut = (a == low and low and text[low - 1].isalnum()) or (b == high and high < len(text) and text[high].isalnum())
        if not cut and all(b <= s or a >= e for s, _, e in taken):
            words.append((m[0], a, b))
    return words


_FOUND = (
    "spans array<struct<start:int,kind:int,end:int>>, "
    "mentions array<struct<entity:string,surroundings:bigint,words:array<struct<term:bigint,start:int,end:int>>>>"
)


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
    word = pa.struct([("term", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])
    mention = pa.struct([("entity", pa.string()), ("surroundings", pa.int64()), ("words", pa.list_(word))])
    for batch in chunks(batches, "text"):
        all_spans, all_mentions = [], []
        for text in batch.column("text").to_pylist():
            spans = personal_spans(text or "")
            mentions = []
            first = last = 0
            for start, kind, end in spans:
                while spans[first][2] <= start - REACH:
                    first += 1
                while last < len(spans) and spans[last][0] < end + REACH:
                    last += 1
                words = _nearby_words(text, start, end, spans[first:last])
                hashes = word_hashes(pa.array([w for w, _, _ in words], pa.string()))[0].astype(np.int64).tolist()
                value = text[start:end].lower() if kind < 2 else _NOT_DIGIT.sub("", text[start:end])
                mentions.append((f"{KINDS[kind]}:{value}", hash(tuple(hashes)), [(h, a, b) for h, (_, a, b) in zip(hashes, words)]))
            all_spans.append(spans)
            all_mentions.append(mentions)
        as_structs = lambda rows, names: [[dict(zip(names, x)) for x in row] for row in rows]
        mentions = [[{"entity": e, "surroundings": s, "words": [dict(zip(("term", "start", "end"), w)) for w in ws]} for e, s, ws in m] for m in all_mentions]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(as_structs(all_spans, ("start", "kind", "end")), pa.list_(span)),
                pa.array(mentions, pa.list_(mention)),
            ],
            names=["doc_id", "spans", "mentions"],
        )


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a batch's texts each word occurs."""
    for batch in batches:
        parts = []
        for part in chunks(iter([batch]), "text"):
            words, at = word_hashes(part.column("text"))
            parts += [np.unique(words[a:b]) for a, b in zip(at, at[1:])]
        terms, n = np.unique(np.concatenate(parts) if parts else np.empty(0, np.uint64), return_counts=True)
        yield pa.RecordBatch.from_pydict({"term": terms.astype(np.int64), "n_docs": n})


def find_disclosures(docs: DataFrame, root: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and its ``spans`` (start, kind, end, removed), sorted.

    ``kind`` is the place in KINDS and offsets are code points, end exclusive.
    ``removed`` tells terms to be removed from those to be generalised.  A null or
    empty text has no spans.  Repeated rows and null ids each give a row of their
    own; an empty table gives none.  ``root`` is a new folder on shared storage.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(_found, f"doc_id {id_type}, {_FOUND}").withColumn("row", F.monotonically_increasing_id())
    found.write.parquet(f"{root}/found")
    found = spark.read.parquet(f"{root}/found")

    total = max(2, found.count())
    mentions = found.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    entities = (
        mentions.groupBy("entity").agg(F.count_distinct("surroundings").alias("n_entity")).where(F.col("n_entity") >= SUPPORT)
    )
    words = mentions.select("row", "entity", "surroundings", F.explode("words").alias("w")).select("row", "entity", "surroundings", "w.*")
    together = (
        words.groupBy("entity", "term").agg(F.count_distinct("surroundings").alias("n_both")).where(F.col("n_both") >= SUPPORT)
    )
    frequencies = (
        rows.select("text").mapInArrow(_document_frequencies, "term bigint, n_docs bigint").groupBy("term").agg(F.sum("n_docs").alias("n_term"))
    )
    shared = F.log(F.col("n_both") * total / (F.greatest("n_term", "n_both") * F.col("n_entity")))
    revealing = (
        together.join(entities, "entity")
        .join(frequencies, "term")
        .withColumn("disclosure", shared / F.log(F.lit(total) / F.least("n_entity", F.lit(total - 1))))
        .where(F.col("disclosure") >= GENERALISE)
        .select("entity", "term", (F.col("disclosure") >= REMOVE).alias("removed"))
    )
    terms = (
        words.join(revealing, ["entity", "term"])
        .groupBy("row", "start", "end")
        .agg(F.max("removed").alias("removed"))
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", F.lit(KINDS.index("term")).alias("kind"), "end", "removed")).alias("terms"))
    )
    form = F.transform("spans", lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end"), F.lit(True).alias("removed")))
    return (
        found.select("row", "doc_id", form.alias("spans"))
        .join(terms, "row", "left")
        .select("doc_id", F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", "terms"))).alias("spans"))
    )


def sanitise(docs: DataFrame, disclosures: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with its text sanitised; the ids must be unique.

    Personal data becomes its kind in brackets.  A revealing term is removed, or
    generalised to ``[number]``, ``[name]`` (capitalised) or ``[word]``.
    """
    spans = disclosures.where(F.size("spans") > 0).select(F.col("doc_id").alias("_id"), F.col("spans").alias("_spans"))
    joined = docs.join(spans, docs[id_column] == spans["_id"], "left").drop("_id")
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    text = F.col(text_column)

    def replaced(state, span):
        word = F.substring(text, span.start + 1, span.end - span.start)
        general = F.when(word.rlike(r"^\d+$"), "[number]").when(word.rlike(r"^\p{Lu}"), "[name]").otherwise("[word]")
        new = F.when(span.kind < KINDS.index("term"), F.element_at(names, span.kind + 1)).when(span.removed, "").otherwise(general)
        before = F.substring(text, state.at + 1, F.greatest(span.start - state.at, F.lit(0)))
        inside = span.start < state.at  # overlaps what was replaced already
        return F.struct(
            F.greatest(state.at, span.end).alias("at"),
            F.when(inside, state.done).otherwise(F.concat(state.done, before, new)).alias("done"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    finish = lambda state: F.concat(state.done, F.substring(text, state.at + 1, F.length(text)))
    clean = F.when(F.col("_spans").isNull() | text.isNull(), text).otherwise(F.aggregate("_spans", start, replaced, finish))
    return joined.withColumn(text_column, clean).select(*docs.columns)
