"""Hashed words and word shingles of whole Arrow text columns.

A word is a run of letters, digits or non-ASCII characters after lower-casing;
everything else separates words.  Words and shingles are 64-bit hashes, worked
out for a whole column at once instead of word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
#: Longer words are hashed in pieces, which bounds the tables below.
LONGEST_WORD = 1 << 14
_SEGMENT = 1 << 17
#: Text bytes handled at once; a longer single text is handled alone.
_CHUNK_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POW = _powers(_BASE, _SEGMENT + LONGEST_WORD)
_INVERSE_POW = _powers(pow(_BASE, -1, 1 << 64), _SEGMENT + LONGEST_WORD)
_STEPS = np.array([pow(0xD6E8FEB86659FD93, k + 1, 1 << 64) for k in range(64)], dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value evenly over the 64-bit range."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its texts in them."""
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def word_hashes(
    texts: pa.Array, word_byte: np.ndarray = _WORD_BYTE, lowered: Callable[[pa.Array], pa.Array] = pc.utf8_lower
) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts in order, and the offsets of each text's words; null is empty.

    ``word_byte`` tells for each byte whether it belongs to a word.
    """
    data, at = text_bytes(lowered(pc.fill_null(texts, "")))
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(at), np.int64)
    inside = word_byte[data]
    edge = np.empty(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[0] = edge[-1] = True
    edge[at] = True
    cuts = np.flatnonzero(edge)
    words = inside[cuts[:-1]]
    start, end = cuts[:-1][words], cuts[1:][words]
    whole, first = start, None
    if len(start) and (end - start).max() > LONGEST_WORD:
        pieces = -(-(end - start) // LONGEST_WORD)
        first = np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = np.repeat(start, pieces) + (np.arange(len(first)) - first) * LONGEST_WORD
        end = np.minimum(np.repeat(end, pieces), start + LONGEST_WORD)
    out = np.empty(len(start), np.uint64)
    k = 0
    while k < len(start):
        low = start[k]
        stop = max(k + 1, int(np.searchsorted(start, low + _SEGMENT)))
        high = end[stop - 1]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * _POW[: high - low], out=sums[1:])
        s, e = start[k:stop] - low, end[k:stop] - low
        out[k:stop] = (sums[e] - sums[s]) * _INVERSE_POW[s]
        k = stop
    if first is not None:  # one hash from the pieces of each word
        begin = np.unique(first)
        out = np.add.reduceat(np.where(np.arange(len(out)) == first, out, mixed(out) * _POW[np.arange(len(out)) - first]), begin)
    return mixed(out), np.searchsorted(whole, at)


def shingle_hashes(words: np.ndarray, at: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words and each text's offsets; a shorter text has one shingle of all its words."""
    counts = np.diff(at)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(made)])
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(words), np.uint64)
    for k in range(size):
        total += padded[k : k + len(words)] * _STEPS[k]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        total[at[i]] = (words[at[i] : at[i + 1]] * _STEPS[: counts[i]]).sum(dtype=np.uint64)
    kept = np.repeat(at[:-1] - offsets[:-1], made) + np.arange(offsets[-1])
    return mixed(total[kept]), offsets


def chunks(batches: Iterator[pa.RecordBatch], column: str, size: int = _CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``size`` text bytes at most; a longer single text is a slice of its own."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            before = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, before + size)))
            yield batch.slice(start, stop - start)
            start = stop
