"""Byte-level BPE encoding and decoding of whole documents.

A text is split by a pattern and every piece is encoded on its own.  An
Aho-Corasick automaton finds the longest vocabulary entry at a position (bytes
are mapped to Latin-1 characters for it).  The encoder walks the piece from
longest entry to longest entry and steps back, to a shorter one, when two
neighbours could not both have survived the merges.  Every prefix has exactly one valid encoding, so no
position is tried twice and the time is linear in the piece's length.  Whether
two entries may stand side by side is remembered per pair.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Finds a space inside white space or at its end, where it belongs to the piece before it.
_INNER_SPACE = re.compile(r" (?=\s|\Z)(?<=\s )").search
#: Pieces and pairs that one worker remembers; the memory is emptied when full.
REMEMBERED = 200_000


class _Memo(dict):
    """Remembers the results of a function, up to a fixed count."""

    def __init__(self, function):
        super().__init__()
        self._function = function

    def __missing__(self, key):
        value = self._function(key)
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = value
        return value


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _token_ranks(rank_lines: bytes) -> dict[bytes, int]:
    pairs = (line.split() for line in rank_lines.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class TokenBytes:
    """The bytes of every token id: all that decoding needs."""

    def __init__(self, rank_lines: bytes):
        by_rank = {rank: token for token, rank in _token_ranks(rank_lines).items()}
        self._entries = pa.array([by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.large_binary())

    def decode_column(self, ids: pa.Array, sizes: np.ndarray) -> pa.Array:
        """The bytes of several texts, whose ids follow each other; ``sizes`` counts each text's ids."""
        _, offsets, data = self._entries.take(ids).buffers()
        ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        at = np.frombuffer(offsets, np.int64)[ends].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(at), data])


class BytePairCodec:
    """Encodes with the ranks of a ``.tiktoken`` file's content."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = _token_ranks(rank_lines)
        self.token_bytes = {rank: token for token, rank in self.ranks.items()}
        self._split = regex.compile(pattern).findall
        if missing := [b for b in range(256) if bytes([b]) not in self.ranks]:
            raise ValueError(f"the vocabulary lacks the single bytes {missing}")
        self._automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self._automaton.add_word(token.decode("latin-1"), rank)
        self._automaton.make_automaton()
        self._longest_from = self._automaton.iter_long
        self._shorter = {rank: self._next_prefix(token) for token, rank in self.ranks.items()}
        self._words = _Memo(self._encode_word)
        self._pieces = _Memo(self._encode_piece)
        self._halves = _Memo(self._halves_of)
        self._neighbours = _Memo(self._may_follow)

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.packed(text), np.int32).tolist()

    def packed(self, text: str) -> bytes:
        """The token ids as 32-bit integers."""
        if "\0" in text or _INNER_SPACE(text):
            return self._encode_word(text)
        # Every other space after a character begins a piece, so the text can be looked up word by word.
        return b"".join(map(self._words.__getitem__, text.replace(" ", "\0 ").split("\0")))

    def _encode_word(self, word: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, self._split(word)))

    def merged(self, data: bytes, below: int | None = None) -> list[bytes]:
        """Plain BPE: joins the lowest-ranked neighbours, leftmost first, until no rank (``below`` a given one) is left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        none = len(self.ranks) if below is None else below
        joined = [self.ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
        while joined and (rank := min(joined)) < none:
            i = joined.index(rank)
            parts[i] += parts.pop(i + 1)
            del joined[i]
            if i < len(joined):
                joined[i] = self.ranks.get(parts[i] + parts[i + 1], none)
            if i:
                joined[i - 1] = self.ranks.get(parts[i - 1] + parts[i], none)
        return parts

    def _halves_of(self, token: int) -> tuple[int, ...] | None:
        """The two entries whose merge makes this one; None for single bytes, empty if no merge makes it."""
        data = self.token_bytes[token]
        if len(data) == 1:
            return None
        parts = self.merged(data, token)
        return tuple(self.ranks[part] for part in parts) if len(parts) == 2 else ()

    def _may_follow(self, pair: tuple[int, int]) -> bool:
        """Whether plain BPE leaves the two entries apart.

        Takes back the merges on both sides of their border, latest first.  At no
        time may a merge across the border have been due before the next one taken.
        """
        a, b = pair
        due = len(self.ranks)
        while True:
            if self.ranks.get(self.token_bytes[a] + self.token_bytes[b], due) < due:
                return False
            left, right = self._halves[a], self._halves[b]
            if left == () or right == ():
                return False
            if left and (a > b or not right):
                due, a = a, left[1]
            elif right:  # of equal merges the leftmost goes first, here the one across the border
                due, b = b + 1, right[0]
            else:
                return True

    def _next_prefix(self, token: bytes) -> int | None:
        """The longest entry that is a shorter prefix of this one."""
        return next((self.ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), None)

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode("utf-8")
        if data in self.ranks:
            return _packed([self.ranks[data]])
        text, size = data.decode("latin-1"), len(data)
        token_bytes, shorter, neighbours = self.token_bytes, self._shorter, self._neighbours
        path: list[int] = []
        dead = set()
        at = 0
        while at < size:
            for end, token in self._longest_from(text, at):
                if path and not neighbours[path[-1], token] or end + 1 in dead:
                    break
                path.append(token)
                at = end + 1
            else:
                break
            while True:  # the longest entry does not fit here: take a shorter one or give the previous entry up
                token = shorter[token]
                if token is None:
                    dead.add(at)
                    token = path.pop()
                    at -= len(token_bytes[token])
                elif at + len(token_bytes[token]) not in dead and (not path or neighbours[path[-1], token]):
                    path.append(token)
                    at += len(token_bytes[token])
                    break
        return _packed(path)


@lru_cache(maxsize=2)
def _codec(rank_lines: bytes) -> BytePairCodec:
    return BytePairCodec(rank_lines)


@lru_cache(maxsize=2)
def _token_bytes(rank_lines: bytes) -> TokenBytes:
    return TokenBytes(rank_lines)


def read_ranks(path: str) -> bytes:
    """The content of a rank file (under a megabyte), read where the job is planned."""
    with open(path, "rb") as f:
        return f.read()


#: Token ids or text bytes gathered before a batch is handed on.
_BATCH = 1_000_000


def encode_documents(docs: DataFrame, rank_lines: bytes, text_column: str = "text") -> DataFrame:
    """``docs`` with the text replaced by ``tokens``, its token ids in order.

    A null or empty text has no tokens.  A column already named ``tokens`` is
    replaced.  An empty table gives an empty result.
    """
    others = [c for c in docs.columns if c not in (text_column, "tokens")]
    rows = docs.select(*others, docs[text_column].alias("tokens"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("tokens", T.ArrayType(T.IntegerType(), False), False)])
    ranks = docs.sparkSession.sparkContext.broadcast(rank_lines)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            start, ids, at = 0, [], [0]
            for i, text in enumerate(texts):
                ids.append(codec.packed(text.as_py() or ""))
                at.append(at[-1] + len(ids[-1]) // 4)
                if at[-1] >= _BATCH or i + 1 == len(texts):
                    tokens = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                    part = batch.slice(start, i + 1 - start)
                    yield pa.RecordBatch.from_arrays([*part.columns[:-1], tokens], names=schema.names)
                    start, ids, at = i + 1, [], [0]

    return rows.mapInArrow(encoded, schema)


def decode_documents(encoded: DataFrame, rank_lines: bytes) -> DataFrame:
    """``encoded`` with a binary column ``decoded`` added: the bytes that ``tokens`` stand for."""
    others = encoded.drop("decoded")
    schema = T.StructType([*others.schema.fields, T.StructField("decoded", T.BinaryType(), False)])
    ranks = encoded.sparkSession.sparkContext.broadcast(rank_lines)
    at = others.columns.index("tokens")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _token_bytes(ranks.value)
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch.column(at)), 0).to_numpy()
            ends, start = np.cumsum(sizes, dtype=np.int64), 0
            while start < len(batch):
                before = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, before + _BATCH, "right")))
                part = batch.slice(start, stop - start)
                texts = table.decode_column(part.column(at).flatten(), sizes[start:stop])
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=schema.names)
                start = stop

    return others.mapInArrow(decoded, schema)
