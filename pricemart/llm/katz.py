"""A Katz backoff language model over pairs of words, held in partitioned tables.

A pair seen in training has its Good-Turing discounted relative frequency.  An
unseen pair backs off to the single word's probability, times a weight that makes
the probabilities after each word sum to one.

Documents are packed into blocks.  A block asks for the corpus count of each of its
distinct words and pairs once, however often they occur in it; the questions are
dealt out by key range, and each range is counted by one task.  So neither the
vocabulary nor the pairs have to fit into one process, and a frequent word costs
one question per block.  Words and pairs are 64-bit hashes.

Questions and answers reach their task sorted, so it holds one key range or one
block at a time, however many it has to deal with.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.llm.shingles import chunks, mixed, word_hashes

#: Added to every word's count, so that unknown words have a probability.
ADDED = 0.1
#: Pairs with counts up to this one have a Good-Turing discount.
DISCOUNTED = 5
#: Text bytes in a block, and tokens of the corpus for each key range.
BLOCK_BYTES = 1 << 22
RANGE_TOKENS = 1 << 20

#: Blocks that one task scores.
TASK_BLOCKS = 4
#: A block is a row of several megabytes.  By default Parquet gathers a hundred rows before it looks at their size.
_LARGE_ROWS = {"parquet.block.size": str(1 << 24), "parquet.page.size.row.check.min": "1"}
#: With this setting, Spark removes a query's shuffle files when the query ends.
_DROP_SHUFFLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Stands before and after every text, in place of a word's hash.
BOUNDARY = 2
_NOT_SPACE = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])
_ONE = np.uint64(1)


def _list(values: pa.Array | np.ndarray) -> pa.Array:
    """A list column of one row."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _packed_numbers(values: np.ndarray) -> bytes:
    """64-bit integers compressed with their highest bytes together, which are mostly zero."""
    return pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _numbers(packed: bytes) -> np.ndarray:
    plain = pa.input_stream(pa.py_buffer(packed), compression="zstd").read()
    return np.ascontiguousarray(np.frombuffer(plain, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as the small differences between neighbours."""
    return _packed_numbers(np.diff(keys, prepend=np.uint64(0)))


def _keys(packed: bytes) -> np.ndarray:
    return np.cumsum(_numbers(packed).view(np.uint64), dtype=np.uint64)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents: their tokens as positions in the block's vocabulary, and where each text ends."""
    for batch in chunks(batches, "text", BLOCK_BYTES):
        if not len(batch):
            continue
        words, at = word_hashes(batch.column("text"), _NOT_SPACE, pc.ascii_lower)
        vocabulary, tokens = np.unique(np.insert(words, at[1:], BOUNDARY), return_inverse=True)
        columns = [
            _list(batch.column("doc_id")),
            _list(batch.column("held_out")),
            _list(pa.array((at[1:] + np.arange(1, len(at))).astype(np.int32))),
            pa.array([_packed_keys(vocabulary)], pa.binary()),
            pa.array([_packed_numbers(tokens.astype(np.int64))], pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "held_out", "ends", "vocabulary", "tokens"])


class _Block:
    """One packed block and the keys of its words and pairs."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        value = lambda name: batch.column(name)[row].values
        self.doc_id, self.held_out = value("doc_id"), value("held_out")
        self.ends = value("ends").to_numpy()
        self.sizes = np.diff(self.ends, prepend=0)
        self.vocabulary = _keys(batch.column("vocabulary")[row].as_py())
        self.tokens = _numbers(batch.column("tokens")[row].as_py())
        # Every text ends with a boundary, which is also what stands before the next text.
        self.before = np.roll(self.tokens, 1)
        n = len(self.vocabulary)
        pairs, self.pair = np.unique(self.before * n + self.tokens, return_inverse=True)
        self.first, self.second = pairs // n, pairs % n
        both = mixed(self.vocabulary[self.first] * np.uint64(0x9E3779B97F4A7C15) + self.vocabulary[self.second])
        keys = np.concatenate([self.vocabulary & ~_ONE, both | _ONE])  # the last bit tells pairs from words
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def training_counts(self) -> np.ndarray:
        """How often each key occurs in the block's training texts."""
        used = np.repeat(~pc.fill_null(self.held_out, False).to_numpy(zero_copy_only=False), self.sizes)
        words = np.bincount(self.tokens[used], minlength=len(self.vocabulary))
        return np.concatenate([words, np.bincount(self.pair[used], minlength=len(self.first))])[self.order]


def _answers(key_range: int, asked: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
    """Answers all questions of one key range: twice the corpus count of each key, plus one in the first block that asks.

    The first answer also carries the range's ``totals``: training tokens,
    distinct words, and how many pairs occur once, twice and so on.
    """
    blocks, packed, packed_counts = zip(*asked)
    keys = [_keys(k) for k in packed]
    ends = np.cumsum([len(k) for k in keys])
    keys = np.concatenate(keys)
    counts = np.concatenate([_numbers(c) for c in packed_counts])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    sums = np.add.reduceat(counts[order], np.flatnonzero(new))
    answers = np.empty(len(keys), np.int64)
    answers[order] = 2 * sums[np.cumsum(new) - 1] + new
    is_pair = (keys[new] & _ONE).astype(bool)
    words = sums[~is_pair]
    often = np.bincount(np.minimum(sums[is_pair], DISCOUNTED + 2), minlength=DISCOUNTED + 2)[1 : DISCOUNTED + 2]
    totals = [[int(words.sum()), int((words > 0).sum()), *often.tolist()]] + [None] * (len(ends) - 1)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(blocks, pa.int64()),
            pa.array(np.full(len(ends), key_range)),
            pa.array([_packed_numbers(a) for a in np.split(answers, ends[:-1])], pa.binary()),
            pa.array(totals, pa.list_(pa.int64())),
        ],
        names=["block", "key_range", "answers", "totals"],
    )


def _count_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answers the blocks' questions, which come sorted by key range."""
    names = ("key_range", "block", "keys", "counts")
    questions = (row for batch in batches for row in zip(*[batch.column(n).to_pylist() for n in names]))
    for key_range, asked in groupby(questions, itemgetter(0)):
        yield _answers(key_range, [row[1:] for row in asked])


def corpus_counts(blocks: DataFrame) -> DataFrame:
    """For each block and key range, the corpus counts of the block's words and pairs in key order."""
    tokens = blocks.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
    n_ranges = tokens // RANGE_TOKENS + 1
    width = np.uint64((1 << 64) // n_ranges + 1 if n_ranges > 1 else (1 << 64) - 1)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = _Block(batch, row)
                ranges = (block.keys // width).astype(np.int64)
                at = np.flatnonzero(np.diff(ranges, prepend=-1, append=-1))
                counts = block.training_counts()
                yield pa.RecordBatch.from_pydict(
                    {
                        "key_range": ranges[at[:-1]],
                        "block": np.repeat(batch.column("block")[row].as_py(), len(at) - 1),
                        "keys": [_packed_keys(block.keys[a:b]) for a, b in zip(at, at[1:])],
                        "counts": [_packed_numbers(counts[a:b]) for a, b in zip(at, at[1:])],
                    }
                )

    asked = blocks.mapInArrow(ask, "key_range long, block long, keys binary, counts binary")
    return asked.repartition(n_ranges, "key_range").sortWithinPartitions("key_range").mapInArrow(
        _count_ranges, "block long, key_range long, answers binary, totals array<bigint>"
    )


def discounts(frequencies: list[int]) -> np.ndarray:
    """What remains of the counts 0, 1, 2 and so on, from how many pairs occur once, twice and so on.

    Where the corpus is too small for a Good-Turing factor between 0 and 1, half
    an occurrence is taken off instead.
    """
    n = [0, *frequencies]
    up_to = len(frequencies) - 1
    rest = (up_to + 1) * n[up_to + 1] / n[1] if n[1] else 1.0
    kept = [0.0]
    for r in range(1, up_to + 1):
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest) if n[r] and rest < 1 else 0.0
        kept.append(r * factor if 0 < factor < 1 else r - 0.5)
    return np.array(kept)


def _answered_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, _Block, np.ndarray]]:
    """Each block's number, the block, and the answers to its keys; its row comes before those of its answers."""
    number = block = None
    parts = []

    def answered() -> tuple[int, _Block, np.ndarray]:
        answers = np.empty(len(block.keys), np.int64)
        answers[block.order] = np.concatenate(parts)
        return number, block, answers

    for batch in batches:
        for row, part in enumerate(batch.column("answers").to_pylist()):
            if part is not None:
                parts.append(_numbers(part))
                continue
            if block:
                yield answered()
            number, block, parts = batch.column("block")[row].as_py(), _Block(batch, row), []
    if block:
        yield answered()


def _score_blocks(answered: DataFrame, train_tokens: int, train_words: int, kept_counts: np.ndarray) -> DataFrame:
    """One row per block: its documents' scores without backoff weights, its share of the weights, and who needs which weight."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block, answers in _answered_blocks(batches):
            counts, owned = answers >> 1, (answers & 1).astype(bool)
            n = len(block.vocabulary)
            words, pairs = counts[:n], counts[n:]
            alone = (words + ADDED) / (train_tokens + ADDED * (train_words + 1))
            # A tenth of an occurrence off the large counts leaves something for unseen pairs after every word.
            kept = np.where(pairs <= DISCOUNTED, kept_counts[np.minimum(pairs, DISCOUNTED)], pairs - ADDED)
            seen = pairs > 0
            log_p = np.log10(np.where(seen, kept / np.maximum(words[block.first], 1), alone[block.second]))

            starts = block.ends - block.sizes
            per_text = lambda values: pa.array(np.add.reduceat(values[: block.ends[-1]], starts))
            docs = pa.StructArray.from_arrays(
                [
                    block.doc_id,
                    block.held_out,
                    pa.array(block.sizes.astype(np.int64)),
                    per_text((words > 0)[block.tokens].astype(np.int64)),
                    per_text(np.log10(alone)[block.tokens]),
                    per_text(log_p[block.pair]),
                ],
                names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"],
            )

            own = seen & owned[n:]  # each pair of the corpus is added up in one block only
            total = lambda values: np.bincount(block.first[own], values[own], minlength=n)
            some = np.unique(block.first[own])
            names = pa.array(block.vocabulary.view(np.int64))
            contexts = pa.StructArray.from_arrays(
                [names.take(pa.array(some)), pa.array(words[some]), pa.array(total(kept)[some]), pa.array(total(alone[block.second])[some])],
                names=["word", "c", "kept", "covered"],
            )

            back = np.flatnonzero(~seen[block.pair] & (words[block.before] > 0))
            back = back[np.argsort(block.before[back], kind="stable")]
            after, at = np.unique(block.before[back], return_index=True)
            texts = pa.array(np.searchsorted(block.ends, back, side="right").astype(np.int32))
            unseen = pa.StructArray.from_arrays(
                [names.take(pa.array(after)), pa.ListArray.from_arrays(pa.array(np.append(at, len(back)), pa.int32()), texts)],
                names=["word", "texts"],
            )
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), _list(docs), _list(contexts), _list(unseen)],
                names=["block", "docs", "contexts", "unseen"],
            )

    id_type = answered.schema["doc_id"].dataType.elementType.simpleString()
    return answered.mapInArrow(
        scored,
        f"block long, docs array<struct<doc_id:{id_type},held_out:boolean,n_tokens:bigint,n_known:bigint,base_score:double,score:double>>,"
        " contexts array<struct<word:bigint,c:bigint,kept:double,covered:double>>, unseen array<struct<word:bigint,texts:array<int>>>",
    )


def _written(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """The rows, stored.  What was shuffled for them is as large as the texts and goes at once, not when Spark next collects garbage."""
    before = spark.conf.get(_DROP_SHUFFLED, None)
    spark.conf.set(_DROP_SHUFFLED, "true")
    try:
        rows.write.options(**_LARGE_ROWS).parquet(path)
    finally:
        spark.conf.unset(_DROP_SHUFFLED) if before is None else spark.conf.set(_DROP_SHUFFLED, before)
    return spark.read.parquet(path)


def score_documents(docs: DataFrame, root: str) -> DataFrame:
    """Scores every document with a model of those that are not ``held_out``.

    ``docs`` has ``doc_id``, ``text`` and ``held_out`` (null: false).  One row per
    row of ``docs``, repeated ones too: ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` and
    ``score``: the log10 probability of the text under single words and under the
    model.  A null or empty text is one boundary.  Other columns are ignored; an
    empty table gives an empty result.  ``root`` is a new folder on shared storage
    for the model's tables: ``counts`` by key range, ``weights`` by word.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    packed = docs.select("doc_id", "text", "held_out").mapInArrow(
        _pack, f"doc_id array<{id_type}>, held_out array<boolean>, ends array<int>, vocabulary binary, tokens binary"
    )
    blocks = _written(spark, packed.withColumn("block", F.monotonically_increasing_id()), f"{root}/blocks")
    counts = _written(spark, corpus_counts(blocks), f"{root}/counts")
    totals = counts.agg(*[F.coalesce(F.sum(F.get("totals", F.lit(i))), F.lit(0)) for i in range(DISCOUNTED + 3)]).first()
    train_tokens, train_words, *frequencies = totals

    answers = counts.select("block", "key_range", "answers")
    answered = blocks.withColumn("key_range", F.lit(-1).cast("long")).unionByName(answers, allowMissingColumns=True)
    answered = answered.repartition(blocks.count() // TASK_BLOCKS + 1, "block").sortWithinPartitions("block", "key_range")
    scored = _written(spark, _score_blocks(answered, train_tokens, train_words, discounts(frequencies)), f"{root}/scores")

    contexts = scored.select(F.inline("contexts")).groupBy("word")
    contexts = contexts.agg(F.max("c").alias("c"), F.sum("kept").alias("kept"), F.sum("covered").alias("covered"))
    weight = F.log10((1 - F.col("kept") / F.col("c")) / (1 - F.col("covered")))
    weights = _written(spark, contexts.select("word", weight.alias("weight")), f"{root}/weights")
    backed_off = (
        scored.select("block", F.inline("unseen"))
        .join(weights, "word")
        .select("block", F.explode("texts").alias("row"), "weight")
        .groupBy("block", "row")
        .agg(F.sum("weight").alias("weight"))
    )
    return (
        scored.select("block", F.posexplode("docs").alias("row", "doc"))
        .join(backed_off, ["block", "row"], "left")
        .select(
            "doc.doc_id",
            "doc.held_out",
            "doc.n_tokens",
            "doc.n_known",
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            "doc.base_score",
            (F.col("doc.score") + F.coalesce("weight", F.lit(0.0))).alias("score"),
        )
    )
