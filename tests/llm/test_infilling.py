"""Fill-in-the-middle texts against a version that cuts lists of tokens.  All texts are made up."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from pricemart.llm import infilling


def expected(doc_id, text):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    n = len(tokens)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    parts = ["".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", len(parts[0]), len(parts[1]), f"<S>{parts[2]}<P>{parts[0]}<M>{parts[1]}"
    return n, "psm", len(parts[0]), len(parts[1]), f"<P>{parts[0]}<S>{parts[2]}<M>{parts[1]}"


def test_cuts_equal_those_of_token_lists_and_texts_come_back(spark):
    pick = random.Random(4)
    made = ["".join(pick.choice("abZ z9.\nß中😀<S>@[`{") for _ in range(pick.randrange(90))) for _ in range(400)]
    texts = [None, "", "a", "中", "x<P>y", "<<S", "long " * 500_000, *made]
    rows = [(k, text, "own", k) for k, text in enumerate(texts)] + [(None, "lost id", "own", 1), (3, "中", "own", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, row int").repartition(3)
    out = infilling.fill_in_middle(docs)
    assert out.columns == ["doc_id", "row", "n_units", "form", "prefix_chars", "middle_chars", "output"]
    by_id = {r[0]: r[1] for r in rows}
    found = out.withColumn("again", infilling.restored_text(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows)
    for r in found:
        assert tuple(r)[2:7] == expected(r.doc_id, by_id[r.doc_id])
        assert r.again == (by_id[r.doc_id] or "")
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


def test_cuts_between_characters(spark):
    docs = spark.createDataFrame([(k, "wörter") for k in range(50)], "doc_id long, text string")
    rows = infilling.fill_in_middle(docs, percent=100, units=infilling.CHARACTERS).collect()
    assert {r.n_units for r in rows} == {6} and {r.prefix_chars for r in rows} == set(range(7))
