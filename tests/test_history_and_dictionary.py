"""Fact history and data dictionary against plain Python.  Landings are made up for the test."""

import datetime as dt
import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricemart import jobs
from pricemart.operators import history
from pricemart.operators.fact import fact_of
from pricemart.operators.stage import current_stage_rows
from pricemart.schemas import FACT_MEASURES, RELEASE_FEEDS
from tests.conftest import folder
from tests.helpers import rows_of

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def body(values, variable="63"):
    result = lambda c, v: {"classificacoes": [{"categoria": {c: "x"}}] if c else [], "series": [{"serie": {"202101": v}}]}
    return json.dumps([{"id": variable, "variavel": "v", "unidade": "%", "resultados": [result(c, v) for c, v in values]}])


def test_versions_of_hand_written_landings(spark):
    bodies = [
        body([("1", "5"), ("2", "7")]),
        body([("1", "5.0"), ("2", "8")]),  # category 1 goes on
        "[",  # unusable
        body([("1", "9"), ("", "9")]),  # a result without category: ignored
        body([("1", "5")]),  # category 2 is gone
        body([("1", "5"), ("2", "8")]),  # and comes back with its old value
        body([("1", "5")], "999"),  # none of the used variables: no fact rows
    ]
    rows = [(k, 202101, 1, "u", 200, START + dt.timedelta(days=k), b) for k, b in enumerate(bodies)]
    feeds = spark.createDataFrame(list(reversed(rows)) + rows[:2], RELEASE_FEEDS)
    found = history.fact_versions(feeds, history.landing_facts(feeds)).collect()
    day = lambda k: None if k is None else (START + dt.timedelta(days=k)).timestamp()
    at = lambda t: None if t is None else t.timestamp()
    assert {(r.category_id, r.feed_id, r.month_variation, at(r.valid_from), at(r.valid_to)) for r in found} == {
        (1, 0, Decimal(5), day(0), day(6)),
        (2, 0, Decimal(7), day(0), day(1)),
        (2, 1, Decimal(8), day(1), day(4)),
        (2, 5, Decimal(8), day(5), day(6)),
    }


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_the_fact_known_at_any_time_is_that_of_the_landings_known_then(spark, name):
    data_dir = folder(name)
    feeds = jobs.Inputs(spark, data_dir).release_feeds
    versions = jobs.fact_history(spark, data_dir).cache()
    assert versions.count() == versions.select("feed_id", "category_id").distinct().count() > 0
    times = sorted(r[0] for r in versions.select("valid_from").distinct().collect())
    bad = {r.feed_id for r in history.landing_facts(feeds).where("bad").select("feed_id").distinct().collect()}
    for moment in random.Random(1).sample(times, min(3, len(times))):
        known = feeds.where((F.col("fetched_at") <= F.lit(moment)) & ~F.col("feed_id").isin(*bad, -1))
        expected = fact_of(current_stage_rows(known, F.lit(None)).unclustered)
        columns = ["month_id", "city_id", "category_id", *FACT_MEASURES]
        assert rows_of(history.known_at(versions, F.lit(moment)).select(columns)) == rows_of(expected.select(columns))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_column_counts_equal_sets_of_values(spark, name):
    data_dir = folder(name)
    found = {(r.table_name, r.column_name): r for r in jobs.data_dictionary(spark, data_dir).collect()}
    tables = jobs.Inputs(spark, data_dir)
    for table in (*jobs.STORED, "fact"):
        df = getattr(tables, table)
        rows = df.collect()
        for k, column in enumerate(df.columns):
            r, values = found.pop((table, column)), [row[k] for row in rows]
            assert (r.row_count, r.null_count) == (len(values), values.count(None))
            assert r.distinct_count == len({v for v in values if v is not None})
            assert r.comment.strip() and r.data_type == df.schema[k].dataType.simpleString()
    assert not found
