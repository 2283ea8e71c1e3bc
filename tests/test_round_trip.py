"""Nesting fact rows into release bodies and loading them back is exact."""

import datetime as dt

from pyspark.sql import functions as F

from pricemart.operators.fact import fact_of
from pricemart.operators.stage import current_stage_rows
from pricemart.schemas import MEASURE_BY_VARIABLE
from pricemart.sources.tables import read_table
from tests.helpers import rows_of


def nest_into_bodies(fact):
    """One landing per (month_id, city_id) whose body publishes the fact's values."""
    cells = fact.select(
        "month_id",
        "city_id",
        "category_id",
        F.explode(
            F.array(*[
                F.struct(F.lit(v).alias("aggregate_id"), F.col(m).cast("string").alias("value_text"))
                for v, m in MEASURE_BY_VARIABLE.items()
            ])
        ).alias("c"),
    )
    result = F.struct(
        F.array(F.struct(F.create_map(F.col("category_id").cast("string"), F.lit("label")).alias("categoria"))).alias("classificacoes"),
        F.array(
            F.struct(F.create_map(F.col("month_id").cast("string"), F.coalesce("c.value_text", F.lit("..."))).alias("serie"))
        ).alias("series"),
    )
    variables = cells.groupBy("month_id", "city_id", F.col("c.aggregate_id").alias("aggregate_id")).agg(
        F.collect_list(result).alias("resultados")
    )
    variable = F.struct(
        F.col("aggregate_id").cast("string").alias("id"),
        F.lit("v").alias("variavel"),
        F.lit("%").alias("unidade"),
        "resultados",
    )
    bodies = variables.groupBy("month_id", "city_id").agg(F.to_json(F.collect_list(variable)).alias("body"))
    return bodies.select(
        F.xxhash64("month_id", "city_id").alias("feed_id"),
        "month_id",
        "city_id",
        F.lit("https://x.invalid/replay").alias("api_url"),
        F.lit(200).alias("http_status"),
        F.lit(dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)).cast("timestamp").alias("fetched_at"),
        "body",
    )


def test_fact_survives_nesting_and_loading(spark, data_dir):
    fact = fact_of(read_table(spark, data_dir, "raw_stage"))
    feeds = nest_into_bodies(fact)
    stage = current_stage_rows(feeds, F.lit(dt.datetime(2030, 1, 2))).rows
    assert rows_of(fact_of(stage)) == rows_of(fact)
