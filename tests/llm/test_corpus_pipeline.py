"""The whole pipeline on a small corpus that is made up for this test."""

import random

import corpus_pipeline
from pricemart.plans.workdir import run_dir


def text(seed: int, words: int = 80) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefgh") for _ in range(4)) for _ in range(words))


def test_each_stage_drops_what_it_should_and_nothing_else(spark):
    near = text(1).split()
    near[40] = "edited"
    item = text(99, 20)
    texts = {1: text(1), 2: text(2), 3: text(2), 4: " ".join(near), 5: f"{text(5)} {item} {text(6)}", 6: text(7), 7: None, 8: "", 9: "12 !?"}
    rows = [(k, t, None, "s", 0, "kept") for k, t in texts.items()]
    data = run_dir(spark, "corpus-test")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, tokens string")
    docs.write.parquet(f"{data}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{data}/benchmark.parquet")
    out = corpus_pipeline.run(spark, data).collect()
    kept = {r.doc_id: r for r in out}
    assert len(out) == len(kept) == 3 and 6 in kept and len({1, 4} & set(kept)) == 1 and len({2, 3} & set(kept)) == 1
    assert all(bytes(r.decoded).decode() == texts[r.doc_id] for r in out)

    empty = run_dir(spark, "corpus-test")
    docs.limit(0).write.parquet(f"{empty}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{empty}/benchmark.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
