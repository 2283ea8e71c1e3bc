"""Writing jobs: period replacement, idempotence, backfill equivalence and failures."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pricemart.operators.fact import fact_of
from pricemart.sources.tables import period_scan, read_table
from tests.helpers import rows_of

STORED = ("areas", "category_dim", "calendar_days", "raw_stage")


def inputs(spark, data_dir):
    return [read_table(spark, data_dir, t) for t in ("release_feeds", "area_feeds", "metadata_feeds")]


def test_fact_of_whole_stage_equals_fact_of_each_period(spark, data_dir):
    stage = read_table(spark, data_dir, "raw_stage")
    whole = fact_of(stage)
    periods = [r.month_id for r in stage.select("month_id").distinct().collect()][:3]
    for p in periods:
        assert rows_of(whole.where(F.col("month_id") == p)) == rows_of(fact_of(stage.where(F.col("month_id") == p)))


def test_single_pass_rejection_equals_side_scan(spark, data_dir, small_dir):
    from pricemart.operators.fact import build_fact, finish_fact, rejected_from_marked

    for path in (data_dir, small_dir):
        built = build_fact(read_table(spark, path, "raw_stage"))
        found = rejected_from_marked(built.marked)
        assert rows_of(found) == rows_of(built.rejected)
        assert rows_of(finish_fact(built.marked, found)) == rows_of(built.fact)
