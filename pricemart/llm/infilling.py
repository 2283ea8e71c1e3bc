"""Fill-in-the-middle training texts: a text's middle part moves to its end.

Both cuts fall between units of the text.  The bytes of many texts are held as a
wavelet matrix over character classes.  It tells how often each class occurs before
any position, so the units and the code points up to a position are sums of such
ranks, and a cut is found by bisection on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricemart.llm.shingles import chunks, text_bytes

#: Classes of bytes: later bytes of a character, letters after a letter, first letters, other characters.
TAIL, INNER, FIRST, OTHER = range(4)
_LEVELS = 2  # bits of a class
#: Which classes begin a unit.  A word is a run of the letters A to Z; every other character is a unit of its own.
WORDS = (FIRST, OTHER)
CHARACTERS = (INNER, FIRST, OTHER)

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class WaveletMatrix:
    """Rank queries over a sequence of small numbers: how many of each lie before a position."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in reversed(range(_LEVELS)):
            bits = (symbols >> level & 1).astype(bool)
            packed = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self._levels.append((packed, before, len(bits) - int(before[-1])))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    @staticmethod
    def _ones(packed: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def rank(self, symbol: int, at: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each position of ``at``."""
        low = np.zeros(1, np.int64)
        for level, (packed, before, zeros) in enumerate(self._levels):
            ones_low, ones = self._ones(packed, before, low), self._ones(packed, before, at)
            if symbol >> (_LEVELS - 1 - level) & 1:
                low, at = zeros + ones_low, zeros + ones
            else:
                low, at = low - ones_low, at - ones
        return at - low

    def count(self, symbols: tuple[int, ...], at: np.ndarray) -> np.ndarray:
        return sum(self.rank(symbol, at) for symbol in symbols)

    def select(self, symbols: tuple[int, ...], number: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The last position from ``low`` to ``high`` with at most ``number`` of ``symbols`` before it."""
        low, high = low.copy(), high.copy()
        while (open_ := low < high).any():
            middle = low + (high - low + 1) // 2
            fits = self.count(symbols, middle) <= number
            low = np.where(open_ & fits, middle, low)
            high = np.where(open_ & ~fits, middle - 1, high)
        return low


def _classes(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The class of each byte; ``at`` are the places where a text begins."""
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    after_letter = np.concatenate([[False], letter[:-1]])
    after_letter[at[at < len(data)]] = False
    return np.where(letter, np.where(after_letter, INNER, FIRST), np.where(data & 0xC0 == 0x80, TAIL, OTHER)).astype(np.uint8)


def _cut(texts: pa.Array, one: np.ndarray, two: np.ndarray, units: tuple[int, ...]) -> list[np.ndarray]:
    """Per text: its units, both cuts in bytes, and the code points of prefix and middle."""
    data, at = text_bytes(texts)
    start, end = at[:-1], at[1:]
    matrix = WaveletMatrix(_classes(data, start))
    base = matrix.count(units, start)
    n = matrix.count(units, end) - base
    first, second = one % (n + 1), two % (n + 1)
    cuts = [matrix.select(units, base + k, start, end) for k in (np.minimum(first, second), np.maximum(first, second))]
    chars = [matrix.count(CHARACTERS, p) for p in (start, *cuts)]
    return [n, cuts[0] - start, cuts[1] - start, chars[1] - chars[0], chars[2] - chars[1]]


def _draw(seed: int, id_column: str, place: int) -> Column:
    """A number below 2**32 from the seed and the id; null ids draw like an empty one."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    return F.conv(F.substring(F.sha2(text, 256), 8 * place + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    percent: int = 90,
    suffix_first_percent: int = 20,
    units: tuple[int, ...] = WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``docs`` with their text rearranged in ``output``; all other columns stay.

    New columns, replacing any of the same name: ``n_units``, ``form``,
    ``prefix_chars``, ``middle_chars``, ``output``.  The cuts and the form depend on
    seed and id only, so repeated rows come out alike.  ``percent`` of the texts are
    rearranged: form ``psm`` puts the suffix before the middle, and
    ``suffix_first_percent`` of them have form ``spm``, in which it is first of all.
    The others keep form ``plain`` and their text, as do empty texts and texts that
    hold one of the three marks; they have no character counts.  A null text is empty.
    Cuts fall between ``units``, words or characters.  An empty table gives an empty result.
    """
    new = ("n_units", "form", "prefix_chars", "middle_chars", "output")
    others = [c for c in docs.columns if c != text_column and c not in new]
    text = F.coalesce(docs[text_column], F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (text == "") | marked | (_draw(seed, id_column, 2) % 100 >= percent)
    form = F.when(plain, "plain").when(_draw(seed, id_column, 3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = docs.select(
        F.struct(*[docs[c] for c in others]).alias("row") if others else F.lit(True).alias("row"),
        text.alias("text"),
        form.alias("form"),
        _draw(seed, id_column, 0).alias("one"),
        _draw(seed, id_column, 1).alias("two"),
    )
    schema = T.StructType(
        [rows.schema["row"]]
        + [T.StructField(n, t) for n, t in zip(new, (T.LongType(), T.StringType(), T.LongType(), T.LongType(), T.StringType()))]
    )

    def rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            texts, forms = batch.column("text"), batch.column("form")
            n, low, high, prefix, middle = _cut(texts, *(batch.column(c).to_numpy() for c in ("one", "two")), units)
            out = []
            for value, kind, a, b in zip(texts.cast(pa.large_binary()), forms.to_pylist(), low.tolist(), high.tolist()):
                whole = value.as_py()
                parts = PREFIX.encode() + whole[:a], SUFFIX.encode() + whole[b:], MIDDLE.encode() + whole[a:b]
                out.append(whole if kind == "plain" else b"".join(parts if kind == "psm" else (parts[1], parts[0], parts[2])))
            none = pc.equal(forms, "plain").to_numpy(zero_copy_only=False)
            columns = [pa.array(n), forms, pa.array(prefix, mask=none), pa.array(middle, mask=none), pa.array(out, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], names=schema.names)

    return rows.mapInArrow(rearranged, schema).select(*([F.col("row.*")] if others else []), *new)


def restored_text(output: Column, form: Column) -> Column:
    """The original text, from an output and its form alone."""
    after = lambda mark: F.substring_index(output, mark, -1)
    prefix = F.when(form == "psm", F.substring_index(after(PREFIX), SUFFIX, 1)).otherwise(F.substring_index(after(PREFIX), MIDDLE, 1))
    suffix = F.when(form == "psm", F.substring_index(after(SUFFIX), MIDDLE, 1)).otherwise(F.substring_index(after(SUFFIX), PREFIX, 1))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, after(MIDDLE), suffix))
