"""Finds short test items inside documents of any length.

Test items are grouped by size.  For each group, documents are cut into
overlapping windows about twice the group's largest item, so an item always
lies whole in some window and makes up a fair share of it.  A window whose
MinHash signature agrees with an item's in one place is a candidate; the share
of the item's shingles that the document really holds decides.  The shortest items
would be lost in any window: all their shingles are looked up instead, and an item
too short for a shingle is looked up as a run of whole words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.llm.shingles import SHINGLE_WORDS, chunks, shingle_hashes, word_hashes

CONTAINMENT = 0.8
#: Hash functions of a signature.  An item fills at least a quarter of its window, so a whole copy is missed at most once in 10,000.
HASHES = 32
#: Items of up to so many shingles are looked up by each shingle; each size group above is twice as large.
SMALLEST = 16
#: Test items searched in one pass; more items take more passes over the documents.
ITEMS_PER_PASS = 20_000
_FILTER_BITS = 22

_FACTORS = np.random.default_rng(11).integers(1 << 62, size=HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _hashed(shingles: np.ndarray, k: int) -> np.ndarray:
    return ((shingles * _FACTORS[k]) >> np.uint64(32)).astype(np.uint32)


class ItemIndex:
    """Signatures and shingles of up to ``ITEMS_PER_PASS`` test items, by size group."""

    def __init__(self, ids: list, texts: list[str]):
        words, at = word_hashes(pa.array(texts, pa.string()))
        sizes = np.minimum(np.diff(at), SHINGLE_WORDS)
        shingles, at = shingle_hashes(words, at)
        self.ids = ids
        self.words = sizes
        self.shingles = [np.unique(shingles[a:b]) for a, b in zip(at, at[1:])]
        groups: dict[int, list[int]] = {}
        for i, item in enumerate(self.shingles):
            if len(item):
                length = int(at[i + 1] - at[i])
                groups.setdefault(max(0, (length - 1) // SMALLEST).bit_length(), []).append(i)
        short: dict[int, list[int]] = {}
        for i in groups.pop(0, []):
            short.setdefault(int(sizes[i]), []).append(i)
        self.short = {size: self._sorted_runs(items) for size, items in short.items()}
        self.groups = {g: self._signatures(items) for g, items in sorted(groups.items())}

    def _sorted_runs(self, items: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """All shingles of the items, sorted, and the item of each."""
        runs = np.concatenate([self.shingles[i] for i in items])
        order = np.argsort(runs, kind="stable")
        return runs[order], np.repeat(items, [len(self.shingles[i]) for i in items])[order]

    def _signatures(self, items: list[int]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each hash function: the items' sorted minima, the items in that order, and a bitmap of the minima."""
        out = []
        for k in range(HASHES):
            minima = np.array([_hashed(self.shingles[i], k).min() for i in items], np.uint32)
            order = np.argsort(minima, kind="stable")
            present = np.zeros(1 << (_FILTER_BITS - 3), np.uint8)
            low = minima & np.uint32((1 << _FILTER_BITS) - 1)
            np.bitwise_or.at(present, low >> np.uint32(3), np.uint8(1) << (low & np.uint32(7)).astype(np.uint8))
            out.append((minima[order], np.array(items)[order], present))
        return out


def _candidates(index: ItemIndex, shingles: np.ndarray, at: np.ndarray) -> set[tuple[int, int]]:
    """Pairs of text and item that agree in one signature place."""
    sizes = np.diff(at)
    found: set[tuple[int, int]] = set()
    # Blocks of SMALLEST shingles; a text's last block may be shorter.
    blocks = -(-sizes // SMALLEST)
    first = np.concatenate([[0], np.cumsum(blocks)])
    begin = np.repeat(at[:-1] - first[:-1] * SMALLEST, blocks) + np.arange(first[-1]) * SMALLEST
    owner = np.repeat(np.arange(len(sizes)), blocks)
    if not len(begin):
        return found
    for k in range(HASHES):
        minima, level, text, starts = np.minimum.reduceat(_hashed(shingles, k), begin), 0, owner, first
        for group, signatures in index.groups.items():
            while level < group:  # join pairs of blocks inside each text
                counts = -(-np.diff(starts) // 2)
                joined = np.concatenate([[0], np.cumsum(counts)])
                pairs = np.repeat(starts[:-1] - joined[:-1] * 2, counts) + np.arange(joined[-1]) * 2
                minima, text, starts, level = np.minimum.reduceat(minima, pairs), text[pairs], joined, level + 1
            window = minima.copy()  # each block with the next one of its text
            same = text[1:] == text[:-1]
            window[:-1][same] = np.minimum(minima[:-1][same], minima[1:][same])
            values, items, present = signatures[k]
            low = window & np.uint32((1 << _FILTER_BITS) - 1)
            maybe = np.flatnonzero(present[low >> np.uint32(3)] >> (low & np.uint32(7)).astype(np.uint8) & 1)
            left, right = (np.searchsorted(values, window[maybe], side) for side in ("left", "right"))
            for w, a, b in zip(text[maybe], left, right):
                found.update((int(w), int(i)) for i in items[a:b])
    return found


def _short_candidates(index: ItemIndex, words: np.ndarray, at: np.ndarray) -> set[tuple[int, int]]:
    """Pairs of text and short item that have a shingle, or the item's whole run of fewer words, in common."""
    found: set[tuple[int, int]] = set()
    for size, (values, items) in index.short.items():
        runs, starts = shingle_hashes(words, at, size)
        left = np.searchsorted(values, runs)
        hits = np.flatnonzero(values[np.minimum(left, len(values) - 1)] == runs)
        right = np.searchsorted(values, runs[hits], "right")
        text = np.searchsorted(starts, hits, "right") - 1
        for t, a, b in set(zip(text.tolist(), left[hits].tolist(), right.tolist())):
            found.update((t, int(i)) for i in items[a:b])
    return found


def _search(docs: DataFrame, ids: list, texts: list[str], item_type: str, threshold: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(ItemIndex(ids, texts))

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in chunks(batches, "text"):
            words, at = word_hashes(batch.column("text"))
            short = _short_candidates(index, words, at)
            shingles, at = shingle_hashes(words, at)
            rows = []
            own = (None, None)
            for text, item in sorted(_candidates(index, shingles, at) | short):
                if index.words[item] < SHINGLE_WORDS:  # found as a whole
                    rows.append((text, index.ids[item], 1.0))
                    continue
                if own[0] != text:
                    own = (text, np.unique(shingles[at[text] : at[text + 1]]))
                wanted = index.shingles[item]
                place = np.minimum(np.searchsorted(own[1], wanted), len(own[1]) - 1)
                share = float((own[1][place] == wanted).mean())
                if share >= threshold:
                    rows.append((text, index.ids[item], share))
            if rows:
                where, items, shares = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(where)), pa.array(items, kind), pa.array(shares)],
                    names=["doc_id", "item_id", "containment"],
                )

    kind = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[item_type]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(matches, f"doc_id {id_type}, item_id {item_type}, containment double")


def find_test_items(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = CONTAINMENT,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    per_pass: int = ITEMS_PER_PASS,
) -> DataFrame:
    """One row per document and test item it holds: ``doc_id``, ``item_id`` and ``containment``.

    An item is held if at least ``threshold`` of its distinct five-word shingles
    occur in the document; one of fewer words is held if they stand there in a row.  Null, empty and wordless texts match nothing.
    Repeated rows repeat their matches.  Empty tables give an empty result.  Items
    are searched in blocks of ``per_pass``, so only a block is ever broadcast.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kept = items.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text")).where("text is not null")
    item_type = kept.schema["item_id"].dataType.simpleString()
    blocks = max(1, -(-kept.count() // per_pass))
    found = None
    for block in range(blocks):
        part = kept if blocks == 1 else kept.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        held = part.distinct().orderBy("item_id", "text").collect()
        one = _search(rows, [r["item_id"] for r in held], [r["text"] for r in held], item_type, threshold)
        found = one if found is None else found.unionAll(one)
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, threshold: float = CONTAINMENT, id_column: str = "doc_id") -> DataFrame:
    """The documents that hold no test item, all columns unchanged; rows with a null id stay."""
    held = find_test_items(docs, items, threshold, id_column).select(F.col("doc_id").alias("_held_id")).distinct()
    return docs.join(held, docs[id_column] == held["_held_id"], "left_anti")
