"""Corpus operators against brute force on small rows that are made up for these tests."""

import base64
import gzip
import hashlib
import os
import random
import re
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import functions as F

from pricemart.llm import bpe, decontaminate, exact_dedup, jobs, katz, language_id, near_dedup, privacy, sharding, tool_calls, warc
from pricemart.llm.components import connected_components
from pricemart.llm.shingles import word_hashes

SCHEMA = "doc_id long, text string, lang string, tokens string"
ODD = [(None, "lost id", None, "x"), (900, None, "en", None), (901, "", None, "y"), (902, "!?", "en", None)]


def sentence(seed: int, words: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefgh") for _ in range(4)) for _ in range(words))


def edited(text: str, seed: int, edits: int = 1) -> str:
    words, pick = text.split(), random.Random(seed)
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_equal_texts_form_groups_even_if_hashes_collide(spark):
    rows = [(1, "aa", None, None), (2, "bb", None, None), (3, "aa", None, None), (4, "aa", None, None), *ODD]
    docs = spark.createDataFrame(rows, SCHEMA)
    weak = lambda text: F.length(text)  # every text of one length collides
    for hashed in (exact_dedup.content_hash, weak):
        found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.duplicate_groups(docs, keep="largest", hashed=hashed).collect()}
        assert found[1] == found[3] == (4, 3, False) and found[4] == (4, 3, True)
        assert found[2] == (2, 1, True) and found[900] == (901, 2, False)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 2, 900, 902, None}
    assert exact_dedup.duplicate_groups(docs.limit(0)).count() == 0


def test_tokens_equal_the_public_library_and_decode_back(spark, ranks):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    codec, pick = bpe.BytePairCodec(ranks), random.Random(3)
    for _ in range(3000):
        text = "".join(pick.choice("aabethin ß中؀'sllre  \n\t01!\0\x85") for _ in range(pick.randrange(40)))
        assert codec.encode(text) == own.encode_ordinary(text)
    assert codec.encode("a" * 30000) == own.encode_ordinary("a" * 30000)
    docs = spark.createDataFrame([(1, "Hello  there", "en", "old"), *ODD], SCHEMA)
    back = bpe.decode_documents(bpe.encode_documents(docs, ranks), ranks).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in back} == {r[0]: r[1] or "" for r in [(1, "Hello  there"), *ODD]}


def test_a_space_inside_white_space_stays_in_its_piece():
    folder = os.environ["TOKENIZER_DIR"]
    codec = bpe.BytePairCodec(bpe.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken")))
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    pick = random.Random(4)
    made = ("".join(pick.choice("  \n\t\xa0\u3000ab") for _ in range(pick.randrange(12))) for _ in range(3000))
    for text in ["one\xa0 \xa0 two", "end\n ", "a  b", *made]:
        assert codec.encode(text) == own.encode_ordinary(text)


def test_near_copies_share_a_class(spark, scratch):
    base = sentence(1, 150)
    rows = [(10, base), *[(k, edited(base, k)) for k in range(11, 31)], (50, sentence(2)), (51, sentence(3)), (52, base.upper() + "!")]
    docs = spark.createDataFrame([(*r, None, None) for r in rows] + ODD, SCHEMA)
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs, scratch).collect()}
    assert {found[k] for k in [*range(10, 31), 52]} == {10}
    assert all(found[k] == k for k in (50, 51, 900, 901, 902)) and None not in found


def test_near_copies_are_found_among_texts_of_one_template(spark, scratch):
    # Every text is 75 % like the others; each even one has a copy that is about 85 % like it.
    template, rows = sentence(7, 258), []
    for k in range(0, 240, 2):
        text = f"{template} {sentence(1000 + k, 42)}"
        rows += [(k, text), (k + 1, f"{text.rsplit(' ', 24)[0]} {sentence(2000 + k, 24)}")]
    docs = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs, scratch).collect()}
    assert found == {k: k - k % 2 for k in range(240)}


def test_samples_agree_as_often_as_sets_are_alike():
    pick = np.random.default_rng(1)
    agree, expected = [], []
    for _ in range(60):
        a = np.sort(pick.integers(1 << 63, size=200).astype(np.uint64))
        b = np.sort(np.concatenate([a[:170], pick.integers(1 << 63, size=30).astype(np.uint64)]))
        ones = np.ones(200, np.float32)
        agree.append((near_dedup._bands(a, ones) == near_dedup._bands(b, ones)).mean())
        expected.append((170 / 230) ** near_dedup.ROWS)
    assert abs(np.mean(agree) - np.mean(expected)) < 0.06


def test_components_of_chains_and_circles(spark, scratch):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    found = {(r.node, r.component) for r in connected_components(spark.createDataFrame(links, "a long, b long"), scratch).collect()}
    assert found == {(k, 1) for k in range(1, 41)} | {(k, 100) for k in (100, 101, 102)}


def test_items_are_found_inside_long_documents(spark):
    items = [(1, sentence(100, 12)), (2, sentence(101, 70)), (3, sentence(102, 3)), (4, None)]
    long = sentence(5, 20000).split()
    held = " ".join(long[:9000] + items[0][1].upper().split() + long[9000:15000] + items[1][1].split() + long[15000:])
    rows = [(1, held), (2, " ".join(long)), (3, "so " + items[2][1]), (4, items[2][1]), (5, edited(items[1][1], 9))]
    docs = spark.createDataFrame([(*r, None, None) for r in rows] + ODD, SCHEMA)
    table = spark.createDataFrame(items, "item_id long, text string")
    for per_pass in (1, 1000):
        found = {(r.doc_id, r.item_id) for r in decontaminate.find_test_items(docs, table, per_pass=per_pass).collect()}
        assert found == {(1, 1), (1, 2), (3, 3), (4, 3), (5, 2)}
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, table).collect()} == {2, 900, 901, 902, None}
    assert decontaminate.find_test_items(docs, table.limit(0)).count() == 0


def test_the_shortest_items_are_found_inside_longer_documents(spark):
    items = [(k, sentence(3000 + k, 1 + k % 9 if k % 9 else 3)) for k in range(90)]
    rows = [(k, f"{sentence(k, 70)} {text} {sentence(k + 500, 70)}", None, None) for k, text in items]
    found = decontaminate.find_test_items(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(k, k) for k in range(90)}


def test_language_is_predicted_for_unseen_texts(spark):
    # Two invented languages with different letters.
    word = lambda pick, letters: "".join(pick.choice(letters) for _ in range(5))
    text = lambda k: " ".join(word(random.Random(100 * k + i), "abcde" if k % 2 else "vwxyz") for i in range(12))
    rows = [(k, text(k), "aa" if k % 2 else "zz", None) for k in range(200)]
    model = language_id.train(spark.createDataFrame(rows[:150], SCHEMA))
    found = {r.doc_id: r for r in language_id.predict(spark.createDataFrame(rows[150:] + ODD, SCHEMA), model).collect()}
    assert all(found[k].lang_pred == ("aa" if k % 2 else "zz") and not found[k].rejected for k in range(150, 200))
    assert all(found[k].lang_pred == "und" and found[k].rejected for k in (900, 901, 902))
    assert language_id.train(spark.createDataFrame([], SCHEMA)) is None


def test_texts_in_a_language_that_was_not_learned_are_rejected(spark):
    # Invented languages; the third one has no labels to learn from.
    letters = ("abcdefg", "hijklmn", "opqrstu")
    word = lambda pick, k: "".join(pick.choice(letters[k % 3]) for _ in range(5))
    text = lambda k: " ".join(word(random.Random(1000 * k + i), k) for i in range(40))
    rows = [(k, text(k), ("aa", "bb", None)[k % 3], None) for k in range(1800)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r.doc_id for r in language_id.drop_rejected(docs, language_id.train(docs)).collect()}
    assert kept == {k for k in range(1800) if k % 3 < 2}
    # Nothing can be judged without any label: only texts without letters go.
    unlabelled = spark.createDataFrame([(k, t, None, None) for k, t, _, _ in rows[:20] + ODD if k], SCHEMA)
    assert {r.doc_id for r in language_id.drop_rejected(unlabelled, language_id.train(unlabelled)).collect()} == set(range(1, 20))


def test_personal_data_and_the_terms_that_reveal_it(spark, scratch):
    # Invented people and addresses.
    rows = [(k, f"{sentence(k, 6)} Zorblax wrote from zor@mail.example to {sentence(k + 99, 6)}", None, None) for k in range(8)]
    rows += [(k, sentence(k, 30), None, None) for k in range(20, 120)] + ODD
    docs = spark.createDataFrame(rows, SCHEMA)
    found = privacy.find_disclosures(docs, scratch)
    spans = {r.doc_id: [rows[r.doc_id][1][s.start : s.end] for s in r.spans] for r in found.where("doc_id < 8").collect()}
    assert all("zor@mail.example" in s and "Zorblax" in s for s in spans.values()) and len(spans) == 8
    assert found.where("doc_id >= 20 and size(spans) > 0").count() == 0 and found.count() == len(rows)
    clean = privacy.sanitise(docs.where("doc_id is not null"), found)
    assert clean.columns == docs.columns and clean.where("text like '%Zorblax%' or text like '%@%'").count() == 0
    assert clean.where("text like '%[email]%'").count() == 8


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # Made up for this test: two addresses, no IP address, a card number that passes its check, and a phone number.
    text = "ann@mail.example or bo@mail.example, 4111 1111 1111 1111, +1 (555) 010-9999"
    spark.createDataFrame([(1, text), (2, "10.0.0.1"), (3, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in rows] == [(2, 0, 1, 1), (0, 1, 0, 0), (0, 0, 0, 0)]
    assert rows[1].spans == "ip:0:8"


def test_shards_have_equal_bytes_and_rebalance_with_few_moves(spark, scratch):
    rows = [(k, "copy" if k % 3 == 0 else sentence(k, 5 + k % 40), None, None) for k in range(3000)] + ODD
    placed = sharding.shard_documents(spark.createDataFrame(rows, SCHEMA), scratch, 6).toPandas()
    loads = placed.groupby("shard")["size"].sum()
    assert len(placed) == len(rows) and loads.max() - loads.min() < 0.05 * loads.mean()
    for _, shard in placed.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    pick = random.Random(1)
    slots = {s: pick.randrange(50, 150) for s in range(sharding.SLOTS)}
    before = sharding.place_slots(slots, 6)
    after = sharding.place_slots(slots, 7, before)
    assert sum(a != b for a, b in zip(before, after)) < sharding.SLOTS / 5
    assert all(b == 6 for a, b in zip(before, after) if a != b)


def test_archives_keep_each_payload_once_and_skip_others(spark, scratch):
    rows = [(1, "u:1", "same"), (2, "u:2", "same"), (3, "u:3", "über"), (4, None, None), (5, "u:5", "")]
    records = warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch)
    found = {int(r.record_id.removeprefix("urn:page:")): r for r in records.collect()}
    assert {k: r.record_type for k, r in found.items()} == {1: "response", 2: "revisit", 3: "response", 4: "response", 5: "revisit"}
    assert found[2].refers_to == "urn:page:1" and found[5].refers_to == "urn:page:4" and bytes(found[3].payload).decode() == "über"
    digest = base64.b32encode(hashlib.sha1(b"same").digest()).decode()
    assert found[1].payload_digest == found[2].payload_digest == f"sha1:{digest}"
    assert {r.record_id for r in records.where("record_type = 'revisit'").collect()} == {"urn:page:2", "urn:page:5"}


def test_archives_keep_every_payload_of_a_repeated_page(spark, scratch):
    rows = [(1, "u", "A"), (5, "u", "A"), (5, "u", "B"), (5, "u", "B")]
    records = warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch)
    found = sorted((r.record_id[-1], r.record_type, r.payload and bytes(r.payload).decode()) for r in records.collect())
    assert found == [("1", "response", "A"), ("5", "response", "B"), ("5", "response", "B"), ("5", "revisit", None)]
    empty = warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/empty")
    assert empty.count() == 0


def test_archives_of_other_writers_are_read(spark, tmp_path):
    # Made-up records in the form that crawlers write.
    def record(kind: str, content_type: str, block: bytes, uri: str = "http://a.example/") -> bytes:
        head = f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <urn:uuid:{kind}>\r\nWARC-Target-URI: {uri}\r\nContent-Type: {content_type}\r\n"
        return head.encode() + f"Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"

    body = gzip.compress(b"<p>hello</p>")
    http = b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked\r\n\r\n" + b"%x\r\n%s\r\n0\r\n\r\n" % (len(body), body)
    parts = [record("warcinfo", "application/warc-fields", b"software: x\r\n"), record("response", "application/http; msgtype=response", http)]
    (tmp_path / "a.warc").write_bytes(b"".join(parts))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, parts)))
    warc.register(spark)
    records = spark.read.format("warc").load(f"file://{tmp_path}")
    found = sorted((r.record_type, r.record_id, bytes(r.payload), r.payload_bytes) for r in records.collect())
    assert found == 2 * [("response", "urn:uuid:response", b"<p>hello</p>", 12)] + 2 * [("warcinfo", "urn:uuid:warcinfo", b"software: x\r\n", 13)]
    assert records.where("record_type = 'response'").count() == 2


def test_personal_data_in_a_long_text_takes_linear_time(spark, scratch):
    # Invented addresses.
    text = " ".join(f"user{k}@mail{k % 7}.example" for k in range(60_000))
    found = privacy.find_disclosures(spark.createDataFrame([(1, text)], "doc_id long, text string"), scratch).first()
    assert len(found.spans) == 60_000


def test_equal_texts_share_a_shard_unless_they_outweigh_it(spark, scratch):
    rows = [(k, sentence(k, 20), None, None) for k in range(2000)]
    size = sum(len(t) + sharding.RECORD_BYTES for _, t, _, _ in rows) // 6
    rows += [(5000 + k, "half " * 200, None, None) for k in range(size // 2 // 1008)]
    placed = sharding.shard_documents(spark.createDataFrame(rows, SCHEMA), scratch, 6)
    assert placed.where("doc_id >= 5000").select("shard").distinct().count() == 1
    # One more shard: the next version of the map moves few slots and keeps positions gapless.
    before = {r.doc_id: r.shard for r in placed.collect()}
    moved = sharding.rebalance(placed, scratch, 7).toPandas()
    loads = moved.groupby("shard")["size"].sum()
    assert set(moved.map_version) == {2} and len(loads) == 7 and loads.max() < 1.1 * loads.mean()
    assert sum(before[d] != s for d, s in zip(moved.doc_id, moved.shard)) < len(rows) / 4
    assert all(sorted(shard.slot) == list(range(len(shard))) for _, shard in moved.groupby("shard"))


def test_tool_calls_are_linked_ordered_and_validated(spark, scratch):
    # Invented calls; the arguments are deliberately faulty in places.
    calls = [(1, f"c{k}", f"c{k - 1}", "add", '{"b": 2, "a": 1}') for k in range(12)]
    calls += [(2, "x", "y", "add", '{"a":1}'), (2, "y", "x", "add", '{"a":1}'), (2, "z", None, "add", '{"a":"1"}')]
    calls += [(2, "w", None, "add", "{cut"), (2, "v", None, "sub", "{}"), (2, "t", None, "add", '{"a":1,"q":1}'), (2, "s", None, "add", '{"a":1}')]
    calls += [(3, "list", None, "add", '{"a":[1,2]}'), (3, "object", None, "add", '{"a":{"b":1}}'), (3, "part", None, "half", '{"a":1.5}')]
    tools = spark.sql("select 'add' name, array(struct('a' name, 'BIGINT' type, true required), struct('b' name, 'BIGINT' type, false required)) parameters union all select 'half', array(struct('a', 'DOUBLE|DECIMAL', true))")
    made = spark.createDataFrame(calls, "conv_id long, call_id string, after string, name string, arguments string")
    results = made.where("call_id <> 's'").select("conv_id", "call_id", F.lit("3").alias("content"))
    found = {(r.conv_id, r.call_id): r for r in tool_calls.link_tool_calls(made, results, tools, scratch).collect()}
    assert [found[1, f"c{k}"].level for k in range(12)] == list(range(12))
    assert found[1, "c0"].record == '{"arguments":{"a":1,"b":2},"id":"c0","level":0,"name":"add","result":"3"}'
    problems = {k[1]: r.problem for k, r in found.items() if k[0] == 2}
    assert problems["x"] == problems["y"] == "calls wait for each other" and problems["s"] == "no result"
    assert "a" in problems["z"] and "JSON" in problems["w"] and problems["v"] == "unknown tool" and problems["t"] == "unknown argument: q"
    assert "another type" in found[3, "list"].problem and "another type" in found[3, "object"].problem and found[3, "part"].problem is None


def test_model_equals_brute_force_and_sums_to_one(spark, scratch, monkeypatch):
    monkeypatch.setattr(katz, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(katz, "RANGE_TOKENS", 500)
    pick = random.Random(4)
    texts = [" ".join(f"W{int(pick.paretovariate(0.7)) % 90}" for _ in range(pick.randrange(1, 80))) for _ in range(200)]
    texts += ["the cat", "the\tCAT ran", None, "", "the cat", " \n", "never seen"]
    rows = [(k % 204, t, k % 10 == 0 or t == "never seen") for k, t in enumerate(texts)]  # the last ids repeat
    split = lambda text: [None, *re.findall(r"[^ \t-\r]+", (text or "").lower()), None]
    pairs, words = Counter(), Counter()
    for _, text, held_out in rows:
        if not held_out:
            pairs.update(zip(split(text), split(text)[1:]))
            words.update(split(text)[1:])
    n, v = sum(words.values()), len(words)
    alone = lambda w: (words[w] + 0.1) / (n + 0.1 * (v + 1))
    left = katz.discounts([sum(c == r for c in pairs.values()) for r in range(1, 7)])
    kept = {p: left[c] if c <= 5 else c - 0.1 for p, c in pairs.items()}

    def probability(h, w):
        if (h, w) in pairs:
            return kept[h, w] / words[h]
        followers = [b for a, b in pairs if a == h]
        rest = 1 - sum(kept[h, b] for b in followers) / words[h] if followers else 1
        return rest / (1 - sum(map(alone, followers))) * alone(w)

    for h in ("w1", "w40", "the", "unknown", None):
        assert sum(probability(h, w) for w in [*words, "unknown"]) == pytest.approx(1)
    expected = []
    for k, text, held_out in rows:
        tokens = split(text)
        score = sum(np.log10(probability(h, w)) for h, w in zip(tokens, tokens[1:]))
        expected.append((k, held_out, len(tokens) - 1, sum(words[w] > 0 for w in tokens[1:]), n, sum(np.log10(alone(w)) for w in tokens[1:]), score))
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    found = sorted(map(tuple, katz.score_documents(docs, scratch).collect()))
    assert [r[:5] for r in found] == [r[:5] for r in sorted(expected)]
    assert np.allclose([r[5:] for r in found], [r[5:] for r in sorted(expected)])
    assert katz.score_documents(docs.limit(0), scratch + "-empty").count() == 0


def test_key_ranges_are_counted_one_at_a_time():
    keys, counts = katz._packed_keys(np.array([2, 5], np.uint64)), katz._packed_numbers(np.array([3, 1]))
    question = lambda key_range, block: pa.RecordBatch.from_pydict({"key_range": [key_range], "block": [block], "keys": [keys], "counts": [counts]})
    batches = iter([question(0, 7), question(0, 8), question(1, 7), question(2, 7)])
    first = next(katz._count_ranges(batches))  # one range, from two batches
    assert first["block"].to_pylist() == [7, 8] and first["totals"].to_pylist() == [[6, 1, 0, 1, 0, 0, 0, 0], None]
    assert [katz._numbers(a).tolist() for a in first["answers"].to_pylist()] == [[13, 5], [12, 4]]
    assert next(batches)["key_range"].to_pylist() == [2]


def test_large_rows_are_written_in_small_groups(spark, scratch):
    rows = spark.range(40, numPartitions=1).select(F.randstr(F.lit(1_000_000), F.lit(1)).alias("text"))
    katz._written(spark, rows, scratch)
    [file] = Path(scratch.removeprefix("file:")).glob("*.parquet")
    assert pq.ParquetFile(file).num_row_groups >= 2


def test_shuffled_rows_are_dropped_once_written(spark, scratch):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {f for f in files.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}
    rows, before = spark.range(1000).repartition(3, "id"), shuffled()
    written = katz._written(spark, rows, scratch)
    deadline = time.monotonic() + 10  # executors are told to drop them, but not waited for
    while shuffled() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffled() - before and written.count() == 1000
    assert spark.conf.get(katz._DROP_SHUFFLED, None) in (None, "false")


def test_packed_blocks_are_smaller_than_their_texts():
    pick = random.Random(5)
    texts = [" ".join(f"word{int(pick.paretovariate(0.7)) % 5000}" for _ in range(200)) for _ in range(500)]
    docs = pa.RecordBatch.from_pydict({"doc_id": range(500), "text": texts, "held_out": [False] * 500})
    [block] = katz._pack(iter([docs]))
    assert block.nbytes < 2 * 500 * 201  # bytes a token
    words, _ = word_hashes(docs["text"])
    read = katz._Block(block, 0)
    assert np.array_equal(read.vocabulary[read.tokens][read.tokens != np.searchsorted(read.vocabulary, katz.BOUNDARY)], words)


def test_word_hashes_of_long_and_split_words():
    words, at = word_hashes(pa.array(["x" * 100_000 + " y", "y", None, "x" * 100_000]))
    assert at.tolist() == [0, 2, 3, 3, 4] and words[0] == words[3] and words[1] == words[2]
