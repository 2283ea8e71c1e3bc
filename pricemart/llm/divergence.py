"""How far the sources of each language differ in the words they use.

Word counts come from single-pass in-memory indexing: a task counts the words of its
texts until its memory is full, hands on a run of postings sorted by term, and begins
anew.  The runs of one hash shard are merged by a heap into the terms' frequencies.

Two sources differ by a sum over all terms of the language, most of which neither of
them may hold.  So the sum starts from the value that all terms would have if unseen,
and only the terms that occur correct it.  All arithmetic is in whole numbers.
"""

from __future__ import annotations

import heapq
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricemart.llm.shingles import chunks, text_bytes

#: Probabilities are whole numbers of this part.
PARTS = 1_000_000_000
#: Words that a task holds before it hands on a run.
RUN_WORDS = 3_000_000
#: Sources whose pairs a task sums up at once.
SOURCES = 1024

#: Letters A to Z in lower case and every byte of other alphabets; all else separates terms.
_TERM_BYTES = np.array([b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 0 for b in range(256)], np.uint8)

#: Row of a run: one language's terms of one shard.  ``sizes`` counts each term's sources and ``documents`` its documents.
_RUNS = "lang string, shard int, terms array<binary>, documents array<bigint>, sizes array<bigint>, sources array<string>, counts array<bigint>"
_FREQUENCIES = "lang string, term string, total bigint, postings array<struct<source: string, n: bigint>>"
_PAIRS = "lang string, source string, item string, value bigint"


def _terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms in order, and how many each text has."""
    data, at = text_bytes(texts)
    data = _TERM_BYTES[data]
    inside = np.concatenate([[False], data > 0, [False]])
    edge = inside[1:] != inside[:-1]
    edge[at] = True
    cuts = np.flatnonzero(edge)
    begins = inside[1:][cuts]
    start, end = cuts[begins], cuts[np.flatnonzero(begins) + 1]
    offsets = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int32)
    terms = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data[data > 0])])
    return terms, np.diff(np.searchsorted(start, at))


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where the rows of sorted keys change."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def _lists(values: pa.Array, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), values)


def _run(words: list[pa.Array], sizes: list[np.ndarray], groups: list[tuple[str, str]], shards: int) -> pa.RecordBatch:
    """The counts of all ``words``; ``sizes`` and ``groups`` (language and source) are those of each text."""
    encoded = pa.chunked_array(words, pa.binary()).combine_chunks().dictionary_encode()
    term, vocabulary = encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
    rank = np.empty(len(vocabulary), np.int64)
    by_term = pc.array_sort_indices(vocabulary).to_numpy()
    rank[by_term] = np.arange(len(rank))
    vocabulary = vocabulary.take(pa.array(by_term))
    names = sorted(set(groups))
    langs = sorted({lang for lang, _ in names})
    place = {name: k for k, name in enumerate(names)}
    group = np.fromiter(map(place.__getitem__, groups), np.int64, len(groups))
    lang = np.array([langs.index(name) for name, _ in names])
    size = np.concatenate(sizes)

    width = max(1, len(rank))
    posting, count = np.unique(np.repeat(group, size) * width + rank[term], return_counts=True)
    in_text = np.sort(np.repeat(np.arange(len(size)), size) * width + rank[term])
    in_text = in_text[_starts(in_text)]
    held, documents = np.unique(lang[group[in_text // width]] * width + in_text % width, return_counts=True)

    source, term = np.divmod(posting, width)
    shard = np.fromiter((zlib.crc32(t) % shards for t in vocabulary.to_pylist()), np.int64, len(vocabulary))
    order = np.lexsort((source, term, shard[term], lang[source]))
    source, term, count = source[order], term[order], count[order]
    own_lang, own_shard = lang[source], shard[term]
    of_term = _starts(own_lang, term)
    of_row = _starts(own_lang[of_term], own_shard[of_term])
    first = of_term[of_row]
    documents = documents[np.searchsorted(held, own_lang[of_term] * width + term[of_term])]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(langs, pa.string()).take(pa.array(own_lang[first])),
            pa.array(own_shard[first], pa.int32()),
            _lists(vocabulary.take(pa.array(term[of_term])), of_row),
            _lists(pa.array(documents), of_row),
            _lists(pa.array(np.diff(np.append(of_term, len(term)))), of_row),
            _lists(pa.array([name for _, name in names], pa.string()).take(pa.array(source)), first),
            _lists(pa.array(count), first),
        ],
        names=["lang", "shard", "terms", "documents", "sizes", "sources", "counts"],
    )


def sorted_runs(docs: DataFrame, shards: int) -> DataFrame:
    """Runs of the term counts of ``lang``, ``source`` and ``text``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, sizes, groups, held = [], [], [], 0
        for batch in chunks(batches, "text"):
            terms, size = _terms(batch.column("text"))
            words.append(terms)
            sizes.append(size)
            groups += zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
            held += len(terms)
            if held > RUN_WORDS:
                yield _run(words, sizes, groups, shards)
                words, sizes, groups, held = [], [], [], 0
        if held:
            yield _run(words, sizes, groups, shards)

    return docs.select("lang", "source", "text").mapInArrow(counted, _RUNS)


def _merged(lang: str, runs: list[tuple], min_documents: int) -> pa.RecordBatch:
    """The terms of one shard in at least ``min_documents`` documents, with their sources."""
    columns = list(zip(*runs))
    terms, documents, sizes = ([c.values for c in column] for column in columns[:3])
    before = np.cumsum([0] + [len(c.values) for c in columns[3]])
    first = [before[k] + np.cumsum(size.to_numpy()) - size.to_numpy() for k, size in enumerate(sizes)]
    rows = (zip(t.to_pylist(), d.to_pylist(), f.tolist(), s.to_pylist()) for t, d, f, s in zip(terms, documents, first, sizes))
    kept, number, start, size = [], [], [], []
    for term, own in groupby(heapq.merge(*rows), itemgetter(0)):
        _, held, at, long = zip(*own)
        if sum(held) >= min_documents:
            number += [len(kept)] * len(at)
            kept.append(term)
            start += at
            size += long

    size = np.array(size, np.int64)
    places = np.repeat(np.array(start, np.int64) - np.cumsum(size) + size, size) + np.arange(size.sum())
    sources = pa.concat_arrays([c.values for c in columns[3]]).take(pa.array(places)).dictionary_encode()
    counts = np.concatenate([c.values.to_numpy() for c in columns[4]])[places]
    number, source = np.repeat(np.array(number, np.int64), size), sources.indices.to_numpy()
    order = np.lexsort((source, number))
    number, source, counts = number[order], source[order], counts[order]
    posting = _starts(number, source)
    counts = np.add.reduceat(counts, posting) if len(posting) else counts
    of_term = _starts(number[posting])
    postings = pa.StructArray.from_arrays([sources.dictionary.take(pa.array(source[posting])), pa.array(counts)], names=["source", "n"])
    totals = np.add.reduceat(counts, of_term) if len(of_term) else counts
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(kept), pa.string()), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(totals), _lists(postings, of_term)],
        names=["lang", "term", "total", "postings"],
    )


def term_frequencies(runs: DataFrame, min_documents: int) -> DataFrame:
    """Each term's count in every source, for the terms in at least ``min_documents`` documents of their language."""

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for (lang, _), shard in groupby(rows, lambda row: (row[0].as_py(), row[1].as_py())):
            yield _merged(lang, [row[2:] for row in shard], min_documents)

    return runs.repartition("lang", "shard").sortWithinPartitions("lang", "shard").mapInArrow(merged, _FREQUENCIES)


def _share(count: str | int, words: str, terms: str = "terms") -> Column:
    """A term's smoothed share of all words, never 0."""
    return F.expr(f"1 + CAST({PARTS} AS DECIMAL(20, 0)) * ({count} + 2) DIV greatest({words} + 2 * {terms}, 1)")


def _gap(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) DIV ({p} + {q})")


def _shared_term_corrections(scored: DataFrame) -> DataFrame:
    """For the terms that both sources of a pair hold: their gap, less what each source's own correction assumes."""
    lists = scored.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "share", "unseen")).alias("own")).where("size(own) > 1")

    def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p[:, None] - q) ** 2 // (p[:, None] + q)

    def pairs(lang: str, rows: list[str], columns: list[str], sums: np.ndarray) -> pa.RecordBatch:
        i, j = np.nonzero(sums)
        take = lambda names, at: pa.array(names, pa.string()).take(pa.array(at))
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(i), pa.string()), take(rows, i), take(columns, j), pa.array(sums[i, j])], names=["lang", "source", "item", "value"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: dict[str, dict[str, int]] = defaultdict(dict)
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, own in zip(batch.column(0).to_pylist(), batch.column(1)):
                names, share, unseen = (own.values.field(k) for k in range(3))
                names, share, unseen = names.to_pylist(), share.to_numpy(), unseen.to_numpy()
                for k in range(0, len(names), SOURCES):
                    part = slice(k, k + SOURCES)
                    value = gap(share[part], share) - gap(share[part], unseen) - gap(unseen[part], share) + gap(unseen[part], unseen)
                    if len(names) > SOURCES:
                        yield pairs(lang, names[part], names, value)
                        continue
                    at = places[lang]
                    if len(at) + len(names) > 2 * SOURCES:
                        yield pairs(lang, list(at), list(at), sums.pop(lang)[: len(at), : len(at)])
                        at.clear()
                    place = np.array([at.setdefault(name, len(at)) for name in names])
                    if lang not in sums or len(at) > len(sums[lang]):
                        larger = np.zeros((2 * len(at), 2 * len(at)), np.int64)
                        if lang in sums:
                            larger[: len(sums[lang]), : len(sums[lang])] = sums[lang]
                        sums[lang] = larger
                    sums[lang][np.ix_(place, place)] += value
        for lang, at in places.items():
            if at:
                yield pairs(lang, list(at), list(at), sums[lang][: len(at), : len(at)])

    return lists.select("lang", "own").mapInArrow(summed, _PAIRS)


def audit_sources(docs: DataFrame, root: str, min_documents: int = 10, top: int = 10) -> DataFrame:
    """How each source of a language differs from its other sources and from the whole language.

    ``docs`` has ``text``, ``lang`` and ``source``; null counts as empty.  Returns
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, largest
    value first, ties by item).  In part ``pair`` the item is another source and the value
    sums the gaps of all terms that at least ``min_documents`` documents of the language
    hold.  In part ``term`` the items are the ``top`` terms that the source uses more
    than its language does.  A source without such terms has gaps of 0; a language with one source has no
    pairs; an empty table gives an empty result.  Repeated rows count as often as they
    stand there.  ``root`` is a new folder on shared storage.
    """
    spark = docs.sparkSession
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    term_frequencies(sorted_runs(rows, shards), min_documents).write.parquet(f"{root}/frequencies")
    frequencies = spark.read.parquet(f"{root}/frequencies")
    postings = frequencies.select("lang", "term", "total", F.inline("postings"))

    words = postings.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    languages = frequencies.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_words"))
    groups = rows.select("lang", "source").distinct().join(words, ["lang", "source"], "left").join(languages, "lang", "left")
    groups.fillna(0, ["words", "terms", "lang_words"]).withColumn("unseen", _share(0, "words")).write.parquet(f"{root}/groups")
    groups = spark.read.parquet(f"{root}/groups")

    scored = postings.join(groups, ["lang", "source"]).withColumn("share", _share("n", "words"))
    terms = scored.withColumn("usual", _share("total", "lang_words")).where("share > usual")
    terms = terms.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _gap("share", "usual").alias("value"))

    others = groups.select("lang", F.col("source").alias("item"), F.col("unseen").alias("item_unseen"))
    unseen = groups.join(others, "lang").select("lang", "source", "item", F.coalesce(F.col("terms") * _gap("unseen", "item_unseen"), F.lit(0)).alias("value"))
    # Equal shares have equal gaps, so each is compared once.
    shares = scored.groupBy("lang", "source", "share", "unseen").agg(F.count("*").alias("terms"))
    seen = shares.join(others, "lang").select("lang", "source", "item", (F.col("terms") * (_gap("share", "item_unseen") - _gap("unseen", "item_unseen"))).alias("value"))
    swapped = seen.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    gaps = unseen.unionAll(seen).unionAll(swapped).unionAll(_shared_term_corrections(scored)).where("source <> item")
    gaps = gaps.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    gaps = gaps.select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order)
    return gaps.withColumn("rank", rank).unionAll(terms.withColumn("rank", rank).where(F.col("rank") <= top))
