"""Links between documents against the comparison of all pairs.  All texts are made up."""

import random
import re

from pricemart.llm import similarity_join
from pricemart.plans.workdir import run_dir


def expected(rows):
    sets = []
    for _, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    component = [doc_id for doc_id, _ in rows]
    links = [
        (i, j)
        for i in range(len(rows))
        for j in range(i)
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
    ]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            low = min(component[i], component[j])
            changed |= component[i] != component[j]
            component[i] = component[j] = low
    return sorted((doc_id, len(own), low) for (doc_id, _), own, low in zip(rows, sets, component))


def made_texts(pick):
    """Unlike texts, families of edited copies of one text, chains of edits, and a line that many share."""
    word = lambda: "".join(pick.choice("abcdeÄ中") for _ in range(4))
    line = [word() for _ in range(12)]
    texts = []
    for family in range(25):
        base = [word() for _ in range(pick.choice([3, 8, 40, 90, 200]))]
        base[3:3] = line if family % 3 else []
        for _ in range(pick.choice([1, 4, 30])):
            copy = list(base)
            for _ in range(pick.randrange(1 + len(base) // 35)):
                copy[pick.randrange(len(copy))] = word()
            texts.append("\t".join(copy) if pick.random() < 0.3 else " \n".join(copy).upper())
            if pick.random() < 0.2:
                base = copy
    return texts


def test_components_equal_those_of_all_pairs(spark, monkeypatch):
    pick = random.Random(2)
    made = made_texts(pick)
    texts = [*made, None, "", " \r\n", "one", "ONE", "one two", *made[:5], "a b c d e " * 3000]
    ids = pick.sample(range(5000), len(texts))
    rows = list(zip(ids, texts))
    docs = spark.createDataFrame([(*r, "x") for r in rows] + [(None, "one", "y")], "doc_id long, text string, component_id string").repartition(6)
    for block in (2000, 5):
        monkeypatch.setattr(similarity_join, "BLOCK", block)
        found = similarity_join.linked_components(docs, run_dir(spark, "test"))
        assert found.columns == ["doc_id", "n_shingles", "component_id"]
        assert sorted(map(tuple, found.collect())) == expected(rows)
    assert similarity_join.linked_components(docs.limit(0), run_dir(spark, "test")).count() == 0


def test_hashed_products_find_links_that_no_centre_has(spark):
    """Without comparisons to centres, the blocks alone find every link."""
    pick = random.Random(6)
    rows = list(enumerate(made_texts(pick)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    signed = similarity_join.incidence(docs).selectExpr("*", "doc_id AS component", "7L AS shingle", f"{len(rows)}L AS rows")
    links = {(r.a, r.b) for r in similarity_join._linked(similarity_join._open_pairs(signed), docs).collect()}
    linked = {i for pair in links for i in pair}
    components = [low for _, _, low in expected(rows)]
    assert len(links) > 100 and linked == {k for k, low in enumerate(components) if components.count(low) > 1}
