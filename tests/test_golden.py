"""Edge cases on small rows built here (the values are made up for the tests)."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pricemart.functions.text import percent_label
from pricemart.operators import series
from pricemart.operators.fact import build_fact
from pricemart.operators.stage import current_stage_rows
from pricemart.schemas import  RAW_STAGE, RELEASE_FEEDS
from pricemart.sources.feeds import classify_landings, current_landings, reject_landings

UTC = dt.timezone.utc


def result(cat, label, serie):
    series_list = [{"serie": s} for s in serie]
    return {"classificacoes": [{"id": "415", "categoria": {cat: label}}], "series": series_list}


# A response for period 202012 and area 3501: a duplicated category, missing
# values, a second series and a stray period key.
RESPONSE = [
    {"id": "63", "variavel": "monthly", "unidade": "%", "resultados": [
        result("1000", "Índice Geral", [{"202012": "1.10"}]),
        result("1001", "1.Food", [{"202012": "-0.20"}]),
        result("1001", "1.Food", [{"202012": "-0.30"}]),
        result("1101", "101.Misc. goods", [{"202012": "..."}]),
    ]},
    {"id": "69", "variavel": "year to date", "unidade": "%", "resultados": [
        result("1000", "Índice Geral", [{"202012": "4.25"}, {"202012": "99"}]),
        result("1001", "1.Food", [{"202012": "-"}]),
    ]},
    {"id": "2265", "variavel": "12 months", "unidade": "%", "resultados": [
        result("1000", "Índice Geral", [{"202012": "4.25"}]),
        result("1001", "1.Food", [{"202012": "..."}]),
    ]},
    {"id": "66", "variavel": "weight", "unidade": "%", "resultados": [
        result("1000", "Índice Geral", [{"202012": "100.0000"}]),
        result("1001", "1.Food", [{"199901": "21.1234"}]),
    ]},
]


def feed(feed_id, month_id, city_id, body, status=200, at=dt.datetime(2021, 1, 10, 12, tzinfo=UTC)):
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return (feed_id, month_id, city_id, f"https://x.invalid/{month_id}/{city_id}", status, at, text)


def test_response_to_fact_rows(spark):
    feeds = spark.createDataFrame([feed(1, 202012, 3501, RESPONSE)], RELEASE_FEEDS)
    stage = current_stage_rows(feeds, F.lit(dt.datetime(2021, 2, 1))).rows
    assert stage.count() == 4
    fact = build_fact(stage).fact.orderBy("category_id").collect()
    assert [tuple(r) for r in fact] == [
        (202012, dt.date(2020, 12, 1), 3501, 1000, Decimal("1.100000"), Decimal("4.250000"), Decimal("4.250000"), Decimal("100.000000")),
        (202012, dt.date(2020, 12, 1), 3501, 1001, Decimal("-0.250000"), None, None, Decimal("21.123400")),
    ]


def test_bad_json_rejects_the_whole_period(spark):
    good = feed(1, 202012, 3501, RESPONSE)
    other = feed(2, 202011, 3501, RESPONSE)
    feeds = spark.createDataFrame([good, other], RELEASE_FEEDS)
    stage = current_stage_rows(feeds, F.lit(dt.datetime(2021, 2, 1))).rows
    t = dt.datetime(2021, 2, 1)
    # Made-up broken rows for the test: cut-off JSON and an object instead of an array.
    broken = spark.createDataFrame(
        [(202012, 9999, 63, "monthly", '[{"classificacoes": [', "u", t, t),
         (202012, 9998, 66, "weight", '{"not": "an array"}', "u", t, t)],
        RAW_STAGE,
    )
    for bad in (broken.limit(1), broken.where("city_id = 9998")):
        built = build_fact(stage.unionByName(bad))
        assert {r.month_id for r in built.fact.collect()} == {202011}
        assert [r.month_id for r in built.rejected.collect()] == [202012]


def test_empty_results_reject_and_unknown_variable_is_ignored(spark):
    body = RESPONSE + [{"id": "9031", "variavel": "extra", "unidade": "%", "resultados": []}]
    feeds = spark.createDataFrame([feed(1, 202012, 3501, body)], RELEASE_FEEDS)
    stage = current_stage_rows(feeds, F.lit(dt.datetime(2021, 2, 1))).rows
    assert stage.count() == 5
    assert build_fact(stage).fact.count() == 2
    emptied = [dict(v, resultados=[]) if v["id"] == "66" else v for v in RESPONSE]
    feeds = spark.createDataFrame([feed(1, 202012, 3501, emptied)], RELEASE_FEEDS)
    stage = current_stage_rows(feeds, F.lit(dt.datetime(2021, 2, 1))).rows
    assert build_fact(stage).fact.count() == 0


def test_current_landing_and_reject_reasons(spark):
    t0 = dt.datetime(2021, 1, 10, tzinfo=UTC)
    # Made-up landings for the test, including error pages and a cut-off body.
    rows = [
        feed(1, 202012, 3501, RESPONSE, at=t0),
        feed(2, 202012, 3501, RESPONSE, at=t0 + dt.timedelta(days=3)),
        feed(3, 202012, 3501, RESPONSE, at=t0 + dt.timedelta(days=3)),  # same time: larger id wins
        feed(3, 202012, 3501, RESPONSE, at=t0 + dt.timedelta(days=3)),  # a copy of feed 3
        feed(4, 202012, 3501, "[]", at=t0 + dt.timedelta(days=9)),
        feed(5, 202012, 3501, "<html>oops</html>", status=500, at=t0 + dt.timedelta(days=9)),
        feed(6, 202012, 3501, None, at=t0 + dt.timedelta(days=9)),
        feed(7, 202012, 3501, json.dumps(RESPONSE)[:500], at=t0 + dt.timedelta(days=9)),
        feed(8, 202012, 3501, '{"erro": 1}', at=t0 + dt.timedelta(days=9)),
    ]
    feeds = spark.createDataFrame(rows, RELEASE_FEEDS)
    cur = current_landings(classify_landings(feeds)).collect()
    assert [(r.feed_id, r.landings, r.usable) for r in cur] == [(3, 8, 3)]
    reasons = {r.feed_id: r.reason for r in reject_landings(feeds).collect()}
    assert reasons == {4: "empty", 5: "status", 6: "no_body", 7: "bad_json", 8: "bad_json"}


def area_feed(feed_id, at, entries, status=200):
    body = None if entries is None else json.dumps([{"id": i, "nome": n, "nivel": {"id": "A7"}} for i, n in entries])
    return (feed_id, at, "https://x.invalid/areas", status, body)


def forty_month_fact(spark):
    rows = []
    for i in range(40):
        y, m = divmod(i, 12)
        rows.append((2020 + y, m + 1, Decimal(i) / 10))
    df = spark.createDataFrame(rows, "y int, m int, v decimal(18,6)")
    return df.select(
        (F.col("y") * 100 + F.col("m")).alias("month_id"),
        F.make_date("y", "m", F.lit(1)).alias("month_date"),
        F.lit(7).cast("bigint").alias("city_id"),
        F.lit(1000).cast("bigint").alias("category_id"),
        F.col("v").alias("twelve_month_variation"),
    )


def test_marks_and_bands_of_forty_points(spark):
    fact = forty_month_fact(spark)
    marks = [r.pos for r in series.series_marks(fact).orderBy("pos").collect()]
    assert marks == [0, 6, 12, 18, 24, 30, 36, 39]
    bands = {r.band: r.n for r in series.series_bands(fact).groupBy("band").agg(F.count("*").alias("n")).collect()}
    assert bands == {0: 13, 1: 13, 2: 13, 3: 4}


@pytest.mark.parametrize(
    "value,label", [(4.25, "4.2%"), (4.35, "4.3%"), (12.0, "12.0%"), (-0.04, "-0.0%"), (12345.67, "12345.7%")]
)
def test_percent_labels(spark, value, label):
    df = spark.createDataFrame([(Decimal(str(value)),)], "v decimal(18,6)")
    assert df.select(percent_label("v")).first()[0] == label


def test_many_copies_of_one_landing_collapse_before_the_shuffle(spark):
    hot = [feed(1, 202012, 3501, RESPONSE)] * 500  # one landing re-delivered 500 times
    other = [feed(2, 202011, 3502, RESPONSE)]
    feeds = spark.createDataFrame(hot + other, RELEASE_FEEDS).repartition(8)
    rows = current_stage_rows(feeds, F.lit(dt.datetime(2021, 2, 1))).rows
    keys = [(r.month_id, r.city_id, r.aggregate_id) for r in rows.collect()]
    assert len(keys) == len(set(keys)) == 8
    plan = rows._jdf.queryExecution().executedPlan().toString()
    exchange = plan.index("Exchange hashpartitioning(month_id")
    assert "partial_first(body" in plan[exchange:]
