"""Documents that share at least four fifths of their five-word shingles, found without loss.

The overlaps of all documents are the product of the document by n-gram incidence
matrix with its transpose.  Only blocks of it that can hold a link are taken:

1. Two linked documents share one of their rarest n-grams: a fifth of each set is enough
   to find them all.  Each such n-gram is a column with few rows.
2. The rows of a column are multiplied with one central row first, exactly.  Copies of
   one text become one component that way, however many there are.
3. Rows of a column that are still in different components are multiplied with each
   other in square blocks, over n-grams hashed to ``BITS`` columns.  That bounds the overlap
   from above; pairs whose sizes ask for more are discarded, and the rest are counted
   exactly.

The shingles are 64-bit hashes, so two different ones are taken for one with a chance of
about 1 in 10**19.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.llm.components import connected_components
from pricemart.llm.shingles import chunks, mixed, shingle_hashes, word_hashes

#: Counters of how many documents hold a shingle.
COUNTERS = 1 << 18
#: Columns to which the n-grams of a row are hashed for the bound; longer rows have up to twice as many as fit their size.
BITS = 1024
#: Up to so many pairs (16 MB) their ids are broadcast to pick out the texts; more are joined by a shuffle.
BROADCAST_PAIRS = 1_000_000
#: Rows on each side of a block.
BLOCK = 2000

_WORD_BYTE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, sorted."""
    shingles, at = shingle_hashes(*word_hashes(texts, _WORD_BYTE, pc.ascii_lower))
    for a, b in zip(at, at[1:]):
        own = np.sort(shingles[a:b])
        yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def _odd_counts(spread: np.ndarray) -> bytes:
    """One bit per hashed column: whether an odd number of n-grams falls there."""
    width = BITS
    while 2 * width < len(spread):
        width *= 2
    odd = np.bincount((spread % np.uint64(width)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _folded(bits: bytes, size: int) -> np.ndarray:
    """The same bits for fewer columns, in ``size`` bytes."""
    return np.bitwise_xor.reduce(np.frombuffer(bits, np.uint64).reshape(-1, size // 8), axis=0)


def frequent_counters(docs: DataFrame) -> np.ndarray:
    """For every counter, the documents that hold its shingles, where they stand out in a task; 0 otherwise.

    Only the order of a document's shingles depends on this, not which links are found.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in chunks(batches, "text"):
            counts += np.bincount(_counter(np.concatenate([*_sets(batch.column("text")), np.empty(0, np.uint64)])), minlength=COUNTERS)
        high = np.flatnonzero(counts > 2 * counts.mean() + 8)
        yield pa.RecordBatch.from_pydict({"counter": high, "n": counts[high]})

    found = docs.select("text").mapInArrow(counted, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(COUNTERS, np.int64)
    out[found["counter"].to_numpy()] = found["n"].to_numpy()
    return out


def incidence(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, a 128-bit ``content`` of the set, its ``rarest`` shingles and its ``bits``."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent_counters(docs))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            sizes, contents, rarest, bits = [], [], [], []
            for own in _sets(batch.column("text")):
                spread = mixed(own)
                sizes.append(len(own))
                contents.append(own.sum(dtype=np.uint64).tobytes() + spread.sum(dtype=np.uint64).tobytes() if len(own) else None)
                order = np.lexsort((spread, shared.value[_counter(own)]))[: len(own) // 5 + 1]
                rarest.append(own[order].view(np.int64))
                bits.append(_odd_counts(spread))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()), pa.array(rarest, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
                names=["doc_id", "n_shingles", "content", "rarest", "bits"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(rows, f"doc_id {kind}, n_shingles long, content binary, rarest array<bigint>, bits binary")


def _possible(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` that their sizes and hashed counts allow to be linked, as for blocks but with all columns."""
    sizes = members.select("doc_id", "n_shingles", "bits")
    alike = 9 * F.least("size_a", "size_b") >= 4 * (F.col("size_a") + F.col("size_b"))
    near = pairs.join(sizes.select("doc_id", "n_shingles").toDF("a", "size_a"), "a").join(sizes.toDF("b", "size_b", "bits_b"), "b").where(alike)
    near = near.join(sizes.select("doc_id", "bits").toDF("a", "bits_a"), "a")

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outside = []
            for one, two in zip(batch.column("bits_a").to_pylist(), batch.column("bits_b").to_pylist()):
                width = min(len(one), len(two))
                outside.append(int(np.bitwise_count(_folded(one, width) ^ _folded(two, width)).sum()))
            both = pc.add(batch.column("size_a"), batch.column("size_b")).to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array(9 * np.array(outside, np.int64) <= both))

    kind = pairs.schema["a"].dataType.simpleString()
    return near.select("a", "b", "size_a", "size_b", "bits_a", "bits_b").mapInArrow(possible, f"a {kind}, b {kind}")


def _linked(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose common shingles are at least four fifths of all that they hold."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = docs.select("doc_id", "text").join(F.broadcast(ids) if pairs.count() <= BROADCAST_PAIRS else ids, "doc_id", "left_semi")
    # The texts of ``b``, which may be in many pairs, come first: that join deals out rows without any text.
    whole = pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a").select("a", "b", "text_a", "text_b")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, np.ndarray] = {}
        for batch in chunks(chunks(batches, "text_a"), "text_b"):
            good = []
            for row, (own, b) in enumerate(zip(_sets(batch.column("text_a")), batch.column("b").to_pylist())):
                if b not in known:
                    if len(known) >= 64:
                        known.clear()
                    known[b] = next(_sets(batch.column("text_b").slice(row, 1)))
                other = known[b]
                at = np.searchsorted(other, own)
                common = int((other[np.minimum(at, len(other) - 1)] == own).sum())
                good.append(5 * common >= 4 * (len(own) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    return whole.mapInArrow(linked, f"a {kind}, b {kind}")


def _open_pairs(columns: DataFrame) -> DataFrame:
    """Pairs of rows of one column (``shingle``) in different components whose sizes allow a link.

    A link leaves at most a ninth of both sizes' sum outside the common part.  The
    product of the rows' odd hashed counts gives the least that is outside.
    """
    kind = columns.schema["doc_id"].dataType
    sides = F.ceil(F.col("rows") / BLOCK).cast("int")
    side = F.pmod(F.xxhash64("doc_id"), F.col("sides")).cast("int")
    cells = columns.withColumn("sides", sides).withColumn("side", side).select(
        "shingle", "side", F.explode(F.sequence(F.lit(0), F.col("sides") - 1)).alias("other"), "doc_id", "component", "n_shingles", "bits"
    )
    cells = cells.select("shingle", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"), "side", "doc_id", "component", "n_shingles", "bits")
    keys = ["shingle", "low", "high"]

    def product(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for (_, low, high), cell in groupby(rows, lambda row: row[:3]):
            _, _, _, side, ids, component, size, bits = zip(*cell)
            side, size = np.array(side), np.array(size)
            component = np.unique(component, return_inverse=True)[1]
            odd = np.unpackbits(np.concatenate([_folded(own, BITS // 8) for own in bits]).view(np.uint8)).reshape(len(ids), BITS).astype(np.float32)
            i, j = np.flatnonzero(side == low), np.flatnonzero(side == high)
            outside = odd[i].sum(1)[:, None] + odd[j].sum(1) - 2 * (odd[i] @ odd[j].T)
            both = size[i][:, None] + size[j]
            fits = (9 * outside <= both) & (9 * np.minimum(size[i][:, None], size[j]) >= 4 * both) & (component[i][:, None] != component[j])
            x, y = np.nonzero(fits & (i[:, None] < j) if low == high else fits)
            names = pa.array(ids)
            yield pa.RecordBatch.from_arrays([names.take(pa.array(i[x])), names.take(pa.array(j[y]))], names=["a", "b"])

    found = cells.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(product, f"a {kind.simpleString()}, b {kind.simpleString()}")
    return found.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def linked_components(docs: DataFrame, root: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links reach.

    Words are parted by white space, and only A to Z are lower-cased.  A text of fewer
    than five words is one shingle.  Null, empty and blank texts have no shingle and no link.
    Documents with equal sets are linked.  Rows with a null id are left out.  Repeated rows
    stay; texts that share an id share their links too.  An empty table gives an empty result.  ``root`` is a new folder on shared storage.
    """
    spark = docs.sparkSession

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).where("doc_id is not null")
    signed = written(incidence(rows), "incidence")
    members = signed.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.min_by(F.struct("rarest", "n_shingles", "bits"), "doc_id").alias("own"))
    members = written(members.select("content", "doc_id", "own.*"), "members")

    entries = members.select("doc_id", F.explode("rarest").alias("shingle"))
    several = entries.groupBy("shingle").agg(F.count("*").alias("rows")).where("rows > 1")
    columns = written(entries.join(several, "shingle"), "columns")
    central = columns.groupBy("doc_id").agg(F.sum("rows").alias("weight"))
    weighted = columns.join(central, "doc_id")
    hubs = weighted.groupBy("shingle").agg(F.max_by("doc_id", F.struct("weight", "doc_id")).alias("b"))
    columns = written(columns.join(hubs, "shingle").where("doc_id <> b"), "rows")
    pairs = written(_possible(columns.select(F.col("doc_id").alias("a"), "b").distinct(), members), "pairs-with-centres")
    links = written(_linked(pairs, rows), "links-to-centres")

    found = connected_components(links, f"{root}/components").withColumnRenamed("node", "doc_id")
    placed = columns.where("rows > 2").join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    unlike = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("shingle")
    left = placed.join(unlike, "shingle").join(members.select("doc_id", "n_shingles", "bits"), "doc_id")
    pairs = written(_possible(_open_pairs(left), members), "pairs-of-rows")
    more = written(_linked(pairs, rows), "links-between-rows")

    found = connected_components(links.unionAll(more), f"{root}/all-components")
    classes = members.select("content", "doc_id").join(found, members["doc_id"] == found["node"], "left")
    classes = classes.select("content", F.coalesce("component", "doc_id").alias("component_id"))
    out = signed.select("doc_id", "n_shingles", "content").join(classes, "content", "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
