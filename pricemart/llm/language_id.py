"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its hashed byte trigrams and
4-grams, followed by a linear softmax.  Embeddings and weights are trained
together by stochastic gradient descent on a bounded sample of labelled texts.
Part of that sample calibrates the confidence (one temperature) and the rejection: a
text is in none of the languages if its subwords are much rarer in the language
predicted than those of any calibration text of its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricemart.llm.shingles import chunks

#: Hash buckets of subwords, and numbers in each embedding.
BUCKETS = 1 << 14
DIMENSIONS = 16
#: Labelled texts per language that a model is fitted on, on average.
SAMPLE_PER_LANGUAGE = 1000
#: With so many calibration texts, a rejected text deviates twice as far as the strangest of them; with more, less.
MARGIN_TEXTS = 200
UNKNOWN = "und"

_SPREAD = [np.uint32(x) for x in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)]
_SHIFT = np.uint32(32 - BUCKETS.bit_length() + 1)


def _subwords(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all byte 3- and 4-grams of the texts, and where each text's begin and end.

    Every ASCII byte that is no letter counts as a space.  Texts are framed by
    spaces, so each has at least one n-gram; those between two texts belong to none.
    """
    framed = pc.binary_join_element_wise(" ", pc.utf8_lower(pc.fill_null(text, "")), "   ", "")
    sizes = pc.binary_length(framed).to_numpy(zero_copy_only=False).astype(np.int64)
    data = _PLAIN[np.frombuffer(b"".join(framed.cast(pa.binary()).to_pylist()), np.uint8)]
    at = np.concatenate([[0], np.cumsum(sizes)])
    data = np.concatenate([data, np.zeros(3, np.uint32)])
    n = at[-1]
    three = data[:n] * _SPREAD[0] + data[1 : n + 1] * _SPREAD[1] + data[2 : n + 2] * _SPREAD[2]
    four = three * _SPREAD[3] + data[3 : n + 3] * _SPREAD[0]
    out = np.empty((n, 2), np.uint32)
    out[:, 0] = (three ^ (three >> np.uint32(15))) * _SPREAD[1] >> _SHIFT
    out[:, 1] = (four ^ (four >> np.uint32(15))) * _SPREAD[2] >> _SHIFT
    return out.reshape(-1), at[:-1] * 2, (at[1:] - 3) * 2


_PLAIN = np.array([32 if b < 65 or 91 <= b < 97 or 123 <= b < 128 else b for b in range(256)], np.uint32)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # embeddings times weights: one row per bucket, one column per language
    bias: np.ndarray
    temperature: float
    familiar: np.ndarray  # log frequency of each bucket in each language, less the language's usual average
    spread: tuple[float, float]  # variance of a text's average: one part for any text, one over its subwords
    bound: float  # a text that deviates further is in none of the languages

    def strangeness(self, averages: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """How far the average familiarity of texts lies below the usual one, in standard deviations."""
        return -averages / np.sqrt(self.spread[0] + self.spread[1] / np.maximum(sizes, 1))

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """One row per text: the calibrated probability of each language, and whether it is in none of them."""
        buckets, start, end = _subwords(texts)
        cuts = np.stack([start, end], axis=1).reshape(-1)
        average = lambda table: np.stack([np.add.reduceat(c[buckets], cuts)[::2] for c in table.T.copy()], axis=1) / (end - start)[:, None]
        sure = _softmax((average(self.scores) + self.bias) / self.temperature)
        own = average(self.familiar)[np.arange(len(sure)), sure.argmax(axis=1)]
        return sure, self.strangeness(own, end - start) > self.bound


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def sample_labelled(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """About ``per_language`` rows of each language, chosen by a hash of the id; fewer only if there are fewer."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(per_language / n)) for k, n in counts.items()], F.lit(0.0))
    return labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < share * (1 << 20))


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's subword counts: at most BUCKETS pairs however long the text is."""
    for batch in chunks(batches, "text"):
        buckets, start, end = _subwords(batch.column("text"))
        found = [np.unique(buckets[a:b], return_counts=True) for a, b in zip(start, end)]
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": batch.column("doc_id"),
                "lang": batch.column("lang"),
                "buckets": pa.array([x.astype(np.int16) for x, _ in found], pa.list_(pa.int16())),
                "shares": pa.array([(n / n.sum()).astype(np.float32) for _, n in found], pa.list_(pa.float32())),
                "size": pa.array(end - start),
            }
        )


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, epochs: int = 6, seed: int = 7) -> LanguageModel | None:
    """Fits a model on a bounded sample of rows with ``doc_id``, ``text`` and ``lang``; None if no row is labelled."""
    profiles = (
        sample_labelled(docs, per_language)
        .select(F.col("doc_id").cast("string"), "lang", "text")
        .mapInArrow(_profiles, "doc_id string, lang string, buckets array<smallint>, shares array<float>, size bigint")
        .toArrow()
        .sort_by([("lang", "ascending"), ("doc_id", "ascending")])  # rows arrive in any order
        .combine_chunks()
    )
    if not len(profiles):
        return None
    names = np.array(profiles["lang"].to_pylist(), dtype=object)
    languages = sorted(set(names))
    label = np.searchsorted(np.array(languages, dtype=object), names)
    lists = profiles["buckets"].chunk(0)
    at, buckets = lists.offsets.to_numpy(), lists.values.to_numpy()
    shares = profiles["shares"].chunk(0).values.to_numpy()
    random = np.random.default_rng(seed)
    order = random.permutation(len(names))

    def dense(rows: np.ndarray) -> np.ndarray:
        out = np.zeros((len(rows), BUCKETS), np.float32)
        for k, i in enumerate(rows):
            out[k, buckets[at[i] : at[i + 1]]] = shares[at[i] : at[i + 1]]
        return out

    held = order[: len(order) // 5]
    used = order[len(held) :]
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = random.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        rate = 1 - epoch / epochs
        for k in range(0, len(used), 32):
            rows = used[k : k + 32]
            x = dense(rows)
            hidden = x @ embeddings
            error = _softmax(hidden @ weights + bias)
            error[np.arange(len(rows)), label[rows]] -= 1
            error /= len(rows)
            back = error @ weights.T
            weights -= rate * (hidden.T @ error)
            bias -= rate * 0.1 * error.sum(axis=0)
            touched = np.flatnonzero(x.any(axis=0))
            embeddings[touched] -= rate * 20 * (x[:, touched].T @ back)
    scores = embeddings @ weights
    frequent = np.full((BUCKETS, len(languages)), 1e-3)
    for k in range(0, len(used), 256):
        rows = used[k : k + 256]
        np.add.at(frequent.T, label[rows], dense(rows))
    familiar = np.log(frequent / frequent.sum(axis=0))
    model = LanguageModel(languages, scores, bias, 1.0, familiar.astype(np.float32), (1.0, 1.0), np.inf)
    if len(held):
        judged = [(x @ scores + bias, x @ model.familiar) for x in (dense(held[k : k + 256]) for k in range(0, len(held), 256))]
        raw, familiar = map(np.concatenate, zip(*judged))
        truth = label[held]
        loss = lambda t: -np.log(_softmax(raw / t)[np.arange(len(held)), truth] + 1e-9).mean()
        model.temperature = float(min(np.geomspace(0.1, 10, 41), key=loss))
        average = familiar[np.arange(len(held)), truth]
        usual = np.array([np.median(average[truth == k]) if (truth == k).any() else average.mean() for k in range(len(languages))])
        model.familiar -= usual.astype(np.float32)
        average, size = average - usual[truth], profiles["size"].to_numpy()[held]
        long = size >= np.median(size)
        always = float(np.median(average[long] ** 2)) + 1e-6
        model.spread = always, float(np.median(average[~long] ** 2 * size[~long])) if not long.all() else 1.0
        model.bound = (1 + MARGIN_TEXTS / len(held)) * float(model.strangeness(average, size).max())
    return model


def predict(docs: DataFrame, model: LanguageModel | None, text_column: str = "text") -> DataFrame:
    """``docs`` without the text, with ``lang_pred``, ``score`` (its probability) and ``rejected`` added.

    A null text, a text without any letter, and every text when there is no
    model get ``und`` with score 0.  Without a model only those without letters are rejected.  Existing columns of these
    names are replaced.  An empty table gives an empty result.
    """
    added = ["lang_pred", "score", "rejected"]
    others = [c for c in docs.columns if c not in (text_column, *added)]
    rows = docs.select(*others, docs[text_column].alias("text"))
    schema = T.StructType(
        [
            *rows.schema.fields[:-1],
            T.StructField("lang_pred", T.StringType(), False),
            T.StructField("score", T.DoubleType(), False),
            T.StructField("rejected", T.BooleanType(), False),
        ]
    )
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in chunks(batches, "text"):
            text = batch.column(batch.num_columns - 1)
            known = pc.fill_null(pc.match_substring_regex(text, r"\pL"), False).to_numpy(zero_copy_only=False)
            lettered = known.copy()
            best, score, strange = np.zeros(len(batch), int), np.zeros(len(batch)), np.zeros(len(batch), bool)
            names = np.array([*(model.languages if model else []), UNKNOWN], dtype=object)
            if model and len(batch):
                sure, strange = model.judge(text)
                best, score = sure.argmax(axis=1), sure.max(axis=1).astype(float)
            known &= model is not None
            best = np.where(known, best, len(names) - 1)
            score = np.where(known, np.clip(score, 0, 1), 0.0)
            columns = [pa.array(names[best], pa.string()), pa.array(score), pa.array(~lettered | strange)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=schema.names)

    return rows.mapInArrow(predicted, schema)


def drop_rejected(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The documents whose language the model recognises, all columns unchanged."""
    columns = [F.col(c).alias(f"_{i}") for i, c in enumerate(docs.columns)]
    judged = predict(docs.select(*columns, docs["text"].alias("text")), model).where("not rejected")
    return judged.select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(docs.columns)])
