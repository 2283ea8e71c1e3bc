"""Small rows, made up for these tests, that earlier broke loads and checks."""

import pytest
from pyspark.sql import functions as F

from pricemart.functions.json import is_integer_text, json_array_size
from pricemart.operators.analytics import category_tree
from pricemart.operators.diagnostics import stage_shape_errors
from pricemart.operators.fact import build_fact, rejected_from_marked
from pricemart.schemas import RAW_STAGE, STORED_TABLES


def _fact(spark, periods):
    rows = spark.createDataFrame([(p,) for p in periods], "month_id int")
    return rows.select(*[F.col("month_id") if f.name == "month_id" else F.lit(None).cast(f.dataType).alias(f.name) for f in STORED_TABLES["fact"]])


def test_arrays_and_integers_are_judged_whole(spark):
    texts = ["[1]", " [1, 2] \n", "[1] Service error", "[]", "{}", "[1", None]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    assert [r[0] for r in rows.orderBy("k").select(json_array_size("t")).collect()] == [1, 2, None, 0, None, None, None]
    ids = spark.createDataFrame([("7",), ("12345678901234567890",), ("x",)], "t string")
    assert [r[0] for r in ids.select(is_integer_text("t")).collect()] == [True, False, False]


def test_a_list_without_objects_has_no_category(spark):
    row = [{"month_id": 202101, "city_id": 1, "aggregate_id": 63, "json_data": "[1]"}]
    stage = spark.createDataFrame([{f.name: row[0].get(f.name) for f in RAW_STAGE}], RAW_STAGE)
    assert [r.reason for r in stage_shape_errors(stage).collect()] == ["no_category"]


def test_a_bracket_after_the_array_is_text_after_it(spark):
    texts = ["[1]]", "[[1]]", "[[1] ]", "[1] ]"]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    assert [r[0] for r in rows.orderBy("k").select(json_array_size("t")).collect()] == [None, 1, 1, None]


GOOD = '{"classificacoes": [{"categoria": {"7": "a"}}], "series": [{"serie": {"202101": "1.5"}}]}'
INCOMPLETE = {
    "no classification": '{"series": [{"serie": {"202101": "1.5"}}]}',
    "no category": '{"classificacoes": [{"categoria": {}}], "series": [{"serie": {"202101": "1.5"}}]}',
    "no series": '{"classificacoes": [{"categoria": {"8": "b"}}], "series": []}',
    "no value entry": '{"classificacoes": [{"categoria": {"8": "b"}}], "series": [{"serie": {}}]}',
}


@pytest.mark.parametrize("fault", INCOMPLETE)
def test_an_incomplete_result_rejects_its_whole_period(spark, fault):
    null_value = GOOD.replace('"1.5"', "null").replace('"7"', '"9"')
    rows = [(202101, 1, 63, f"[{GOOD}]"), (202101, 2, 63, f"[{GOOD}, {INCOMPLETE[fault]}]"), (202102, 1, 63, f"[{GOOD}, {null_value}]")]
    names = ("month_id", "city_id", "aggregate_id", "json_data")
    stage = spark.createDataFrame([{**{f.name: None for f in RAW_STAGE}, **dict(zip(names, r))} for r in rows], RAW_STAGE)
    built = build_fact(stage)
    assert [(r.month_id, r.city_id, r.category_id) for r in built.fact.collect()] == [(202102, 1, 7)]
    assert [r.month_id for r in rejected_from_marked(built.marked).collect()] == [202101]
    # Reading one area still judges the period by all of them.
    assert {r.month_id for r in build_fact(stage, cities=spark.createDataFrame([(1,)], "city_id long")).fact.collect()} == {202102}


def test_a_category_without_code_has_no_parent(spark):
    rows = [(1, None, "All", 0), (2, 1, "Food", 1), (3, None, "Lost", 1)]
    tree = category_tree(spark.createDataFrame(rows, "category_id long, category_code int, category_name string, level int"))
    assert {r.category_id: r.parent_id for r in tree.collect()} == {1: None, 2: 1, 3: None}
