"""The audit of sources against plain counting.  All texts are made up."""

import random
import re
from collections import Counter, defaultdict

from pricemart.llm import divergence
from pricemart.plans.workdir import run_dir

SCHEMA = "doc_id long, text string, lang string, source string, rank int"


def expected(rows, min_documents, top):
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
        groups.add((lang, source))
    out = set()
    for lang, source in groups:
        kept = [t for t, n in documents[lang].items() if n >= min_documents]
        whole = sum((counts[g] for g in groups if g[0] == lang), Counter())

        def shares(counter):
            n = sum(counter[t] for t in kept)
            return {t: 1 + 10**9 * (counter[t] + 2) // (n + 2 * len(kept)) for t in kept}

        gap = lambda p, q: (p - q) ** 2 // (p + q)
        own, usual = shares(counts[lang, source]), shares(whole)
        pairs = []
        for other in groups:
            if other[0] == lang and other[1] != source:
                theirs = shares(counts[other])
                pairs.append((-sum(gap(own[t], theirs[t]) for t in kept), other[1].encode(), other[1]))
        more = [(-gap(own[t], usual[t]), t.encode(), t) for t in kept if counts[lang, source][t] and own[t] > usual[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(more)[:top])):
            out |= {(lang, source, part, item, -value, k + 1) for k, (value, _, item) in enumerate(found)}
    return out


def test_values_and_ranks_equal_plain_counting(spark, monkeypatch):
    pick = random.Random(8)
    vocabulary = ["über", "Zoë", "naïve", "中文", *("w" + "abcdefghij"[k % 10] * (1 + k // 10) for k in range(60))]
    rows = []
    for k in range(400):
        source = "hot" if k % 3 == 0 else f"s{pick.randrange(6)}"
        length = pick.randrange(30)
        text = " -7_".join(vocabulary[min(int(pick.expovariate(0.08)), 63)].upper() if pick.random() < 0.2 else pick.choice(vocabulary) for _ in range(length))
        rows.append((k, text, pick.choice(["en", "de", None]), source, k))
    rows += [(900, None, "en", None, 0), (901, "", "fr", "alone", 0), (902, "12 34", "fr", "other", 0), (903, "rare", "fr", "other", 0), rows[5], rows[5]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for words, sources in ((3_000_000, 1024), (50, 2)):  # one run a task, then many runs and blocks of pairs
        monkeypatch.setattr(divergence, "RUN_WORDS", words)
        monkeypatch.setattr(divergence, "SOURCES", sources)
        found = divergence.audit_sources(docs, run_dir(spark, "test"), min_documents=5, top=4)
        assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
        assert {tuple(r) for r in found.collect()} == expected(rows, 5, 4)
    assert divergence.audit_sources(docs.limit(0), run_dir(spark, "test")).count() == 0
