"""Near duplicates: documents that share most of their five-word shingles.

Every document is a weighted set of shingles: its count in the document times an
inverse document frequency.  Improved consistent weighted sampling draws values
that two documents share with a probability equal to their weighted Jaccard
similarity; a few such values form a band, and documents that agree in a band
are compared exactly.

No bucket is compared pair by pair.  Documents with equal shingles are one
member.  Each member is compared with its bucket's hub, the member whose buckets
are largest altogether: among edited copies, that is the text they came from.
Where some members are unlike their hub, all of them meet again by fresh samples
of what they hold beyond it.  A template that thousands of texts have in common is
in the hub as well, so only the closer copies among them share such a sample.
Groups that still hold unlike members agree in one more sample each time, so the
comparisons stay in proportion to the members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.llm.components import connected_components
from pricemart.llm.shingles import chunks, mixed, shingle_hashes, word_hashes

SIMILARITY = 0.8
#: 12 bands of 3 samples miss a pair of similarity 0.8 once in 5,000.
BANDS = 12
ROWS = 3
#: Counters of document frequency.  Shingles share counters, which adds about
#: (shingles per document / counters) of the corpus to each frequency at any corpus size.
COUNTERS = 1 << 18
#: Frequencies below this share of the documents count alike, so the list of weights is bounded.
RARE = 0.01
#: Samples of what a text holds beyond its hub.  Copies of similarity 0.85 among texts of 0.75 share
#: a quarter of that, and all samples miss such a pair once in 10,000.
SAMPLES = 32

_random = np.random.default_rng(5)
_DRAWS = 1 << 16
_SCALE = _random.gamma(2, 1, _DRAWS).astype(np.float32)
_LOG_C = np.log(_random.gamma(2, 1, _DRAWS)).astype(np.float32)
_OFFSET = _random.random(_DRAWS).astype(np.float32)
_FACTORS = _random.integers(1 << 62, size=BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FRESH = _random.integers(1 << 62, size=SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP_ROWS = 1 << 13  # shingles sampled at once


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def _shingle_sets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct shingles, sorted, and how often each occurs."""
    shingles, at = shingle_hashes(*word_hashes(texts))
    for a, b in zip(at, at[1:]):
        own = np.sort(shingles[a:b])
        new = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]])) if len(own) else np.empty(0, int)
        yield own[new], np.diff(np.append(new, len(own)))


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """The weight of every counter's shingles, from all documents: 1 for those in every document up to 2 for rare ones.

    The narrow range keeps a large group of near copies together: their common
    shingles are frequent because of the group itself.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in chunks(batches, "text"):
            sets = [_counter(own) for own, _ in _shingle_sets(batch.column("text"))]
            counts += np.bincount(np.concatenate(sets), minlength=COUNTERS) if sets else 0
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"counter": seen, "n": counts[seen]})

    total = max(1, docs.count())
    counts = docs.select("text").mapInArrow(counted, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    frequent = counts.where(F.col("n") > RARE * total).toArrow()
    weights = np.full(COUNTERS, 2.0, np.float32)
    weights[frequent["counter"].to_numpy()] = 1 + np.log(frequent["n"].to_numpy() / total) / np.log(RARE)
    return weights


def _bands(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The band values of one weighted set."""
    best = np.full(len(_FACTORS), np.inf, np.float32)
    chosen = np.zeros(len(_FACTORS), np.uint64)
    for k in range(0, len(shingles), _STEP_ROWS):
        part = shingles[k : k + _STEP_ROWS]
        log_weight = np.log(weights[k : k + _STEP_ROWS]).astype(np.float32)[:, None]
        draw = ((part[:, None] * _FACTORS) >> np.uint64(48)).astype(np.int64)
        scale, offset = _SCALE[draw], _OFFSET[draw]
        level = np.floor(log_weight / scale + offset)
        log_a = _LOG_C[draw] - scale * (level - offset + 1)
        first = log_a.argmin(axis=0)
        column = np.arange(len(_FACTORS))
        value = log_a[first, column]
        better = value < best
        best[better] = value[better]
        sample = part[first] + mixed(level[first, column].astype(np.int64).astype(np.uint64))
        chosen[better] = sample[better]
    rows = chosen.reshape(BANDS, ROWS)
    band = np.arange(BANDS, dtype=np.uint64)
    for r in range(ROWS):
        band = mixed(band + rows[:, r])
    return band.astype(np.int64)


def signatures(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id``, a 128-bit ``content`` of the weighted set (null without words) and the ``bands``."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            contents, bands = [], []
            for own, counts in _shingle_sets(batch.column("text")):
                if not len(own):
                    contents.append(None)
                    bands.append(None)
                    continue
                pair = mixed(own + mixed(counts.astype(np.uint64)))
                contents.append(pair.sum(dtype=np.uint64).tobytes() + mixed(pair).sum(dtype=np.uint64).tobytes())
                bands.append(_bands(own, shared.value[_counter(own)] * counts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(contents, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "content", "bands"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(signed, f"doc_id {id_type}, content binary, bands array<bigint>")


def _minima(shingles: np.ndarray) -> np.ndarray:
    """One sample by each factor of ``_FRESH``: the smallest hash, without its highest bits, which are mostly zero."""
    best = np.full(SAMPLES, np.iinfo(np.uint64).max)
    for k in range(0, len(shingles), _STEP_ROWS):
        best = np.minimum(best, mixed(shingles[k : k + _STEP_ROWS, None] * _FRESH).min(axis=0))
    return best.astype(np.uint32).view(np.int32)


def _compared(pairs: DataFrame, weights: np.ndarray, threshold: float) -> DataFrame:
    """The pairs of member ``a`` and hub ``b`` (with ``text_a``, ``text_b``), their ``similarity`` and the member's ``samples``.

    The similarity is the weighted Jaccard similarity, or the plain one where that
    is higher: edits that hit rare words alone must not part two copies.

    The first SAMPLES samples are of the shingles that the hub lacks.  Two parts of
    a longer hub may have none of those, so an unlike member that is shorter than
    its hub has its bands as further samples.  Missing ones are null.
    """
    shared = pairs.sparkSession.sparkContext.broadcast(weights)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text_a"):
            hubs: dict[int, tuple[np.ndarray, np.ndarray]] = {}
            found, samples = [], []
            for row, (own, counts) in enumerate(_shingle_sets(batch.column("text_a"))):
                hub = batch.column("b")[row].as_py()
                if hub not in hubs:
                    hubs = {hub: next(_shingle_sets(batch.column("text_b").slice(row, 1)))}
                other, other_counts = hubs[hub]
                common, i, j = np.intersect1d(own, other, assume_unique=True, return_indices=True)
                weight = shared.value[_counter(common)]
                both = float((weight * np.minimum(counts[i], other_counts[j])).sum())
                total = float((shared.value[_counter(own)] * counts).sum() + (shared.value[_counter(other)] * other_counts).sum())
                plain = len(common) / (len(own) + len(other) - len(common))
                found.append(max(both / (total - both), plain))
                beyond = np.delete(own, i)
                own_samples = [None] * (SAMPLES + BANDS)
                if len(beyond):
                    own_samples[:SAMPLES] = _minima(beyond).tolist()
                if found[-1] < threshold and len(own) < len(other):
                    own_samples[SAMPLES:] = (_bands(own, shared.value[_counter(own)] * counts) >> 32).tolist()
                samples.append(own_samples)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(found, pa.float64()), pa.array(samples, pa.list_(pa.int32()))],
                names=["a", "b", "similarity", "samples"],
            )

    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(compared, f"a {kind}, b {kind}, similarity double, samples array<int>")


def _written(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.parquet(path)


def near_duplicate_links(docs: DataFrame, members: DataFrame, weights: np.ndarray, root: str, threshold: float) -> DataFrame:
    """Links between ``members`` (``doc_id``, ``bands``) whose texts are alike: ``a``, ``b``, ``similarity``."""
    spark = docs.sparkSession
    buckets = members.select("doc_id", F.posexplode("bands").alias("band", "value"))
    buckets = buckets.select("doc_id", F.xxhash64("band", "value").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = _written(spark, buckets.join(sizes, "bucket"), f"{root}/buckets")
    central = _written(spark, shared.groupBy("doc_id").agg(F.sum("size").alias("weight")), f"{root}/central")
    # Only these texts are ever compared; picked out once, no step moves the whole corpus again.
    texts = _written(spark, docs.select("doc_id", "text").join(central.select("doc_id"), "doc_id", "left_semi"), f"{root}/texts")

    def compare(groups: DataFrame, step: int) -> tuple[DataFrame, DataFrame]:
        """Every member of a ``bucket`` with its hub ``b``, and the compared pairs."""
        hubs = groups.join(central, "doc_id").groupBy("bucket").agg(F.max_by("doc_id", F.struct("weight", "doc_id")).alias("b"), F.count("*").alias("size"))
        met = groups.join(hubs.where("size > 1").drop("size"), "bucket").where("doc_id <> b").withColumnRenamed("doc_id", "a")
        pairs = _written(spark, met.select("a", "b").distinct(), f"{root}/pairs-{step}")
        with_texts = (
            pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        )
        return met, _written(spark, _compared(with_texts, weights, threshold), f"{root}/compared-{step}")

    unlike = F.max(F.col("similarity") < threshold)
    _, first = compare(shared.select("doc_id", "bucket"), 0)
    links = first.select("a", "b", "similarity")
    # Members that are all like their hub are linked through it already.
    mixed_hubs = first.groupBy("b").agg(F.count("*").alias("n"), unlike.alias("unlike")).where("n > 1 and unlike").select("b")
    again = first.join(mixed_hubs, "b").select(F.col("a").alias("doc_id"), F.col("b").alias("first_hub"), F.posexplode("samples").alias("place", "sample"))
    left = again.where("sample is not null").select("doc_id", "first_hub", "place", F.xxhash64("first_hub", "place", "sample").alias("bucket"))
    several = left.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    left = _written(spark, left.join(several, "bucket"), f"{root}/left-1")
    samples = first.select(F.col("a").alias("doc_id"), F.col("b").alias("first_hub"), "samples")
    for step in range(1, SAMPLES):
        if left.isEmpty():
            break
        met, compared = compare(left, step)
        links = links.unionAll(compared.select("a", "b", "similarity"))
        met = met.join(compared.select("a", "b", "similarity"), ["a", "b"])
        open_buckets = met.groupBy("bucket").agg(F.count("*").alias("n"), unlike.alias("unlike")).where("n > 1 and unlike").select("bucket")
        another = F.when(F.col("place") < SAMPLES, F.pmod(F.col("place") + step, F.lit(SAMPLES))).otherwise(
            SAMPLES + F.pmod(F.col("place") + step - SAMPLES, F.lit(BANDS))
        )
        finer = met.join(open_buckets, "bucket").withColumnRenamed("a", "doc_id").join(samples, ["doc_id", "first_hub"])
        finer = finer.select("doc_id", "first_hub", "place", F.xxhash64("bucket", F.get("samples", another)).alias("bucket"))
        left = _written(spark, finer, f"{root}/left-{step + 1}")
    near = links.where(F.col("similarity") >= threshold)
    return near.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.max("similarity").alias("similarity"))


def near_duplicate_classes(
    docs: DataFrame, root: str, threshold: float = SIMILARITY, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (the class's smallest id) and ``n_links`` of its distinct text.

    Documents linked directly or through others share a class.  Texts with equal
    shingles are one text; null, empty and wordless texts stand alone.  Rows with
    a null id are left out.  An empty table gives an empty result.  ``root`` is a
    new folder on shared storage for the steps' tables.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).where("doc_id is not null")
    weights = shingle_weights(rows)
    signed = _written(spark, signatures(rows, weights), f"{root}/signatures")
    worded = signed.where("content is not null")
    members = worded.groupBy("content").agg(F.min("doc_id").alias("member"), F.min_by("bands", "doc_id").alias("bands"))
    members = _written(spark, members, f"{root}/members")
    links = near_duplicate_links(rows, members.select(F.col("member").alias("doc_id"), "bands"), weights, root, threshold)
    classes = connected_components(links.select("a", "b"), f"{root}/components")
    degrees = (
        links.select(F.explode(F.array("a", "b")).alias("member")).groupBy("member").agg(F.count("*").alias("n_links"))
    )
    found = (
        members.select("content", "member")
        .join(classes.select(F.col("node").alias("member"), "component"), "member", "left")
        .join(degrees, "member", "left")
        .select("content", F.coalesce("component", "member").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )
    alone = signed.where("content is null").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return worded.select("doc_id", "content").join(found, "content").select("doc_id", "class_id", "n_links").unionAll(alone)


def drop_near_duplicates(docs: DataFrame, root: str, threshold: float = SIMILARITY, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each class, the one with the smallest id, all columns unchanged; rows with a null id stay."""
    surplus = near_duplicate_classes(docs, root, threshold, id_column, text_column).where("doc_id <> class_id")
    surplus = surplus.select(F.col("doc_id").alias("_surplus_id"))
    return docs.join(surplus, docs[id_column] == surplus["_surplus_id"], "left_anti")
