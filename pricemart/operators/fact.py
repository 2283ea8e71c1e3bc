"""From staged JSON to the monthly fact table.

Each staged row holds one variable's results for one period and area.  A
result names its category by the first key of the first classification and
carries its value as the first value of the first series.  The fact has one
row per (month_id, city_id, category_id) and one column per used variable,
the average of that variable's numeric values rounded half up to six places.

A period is rejected whole when any used row's JSON does not parse as an
array or is empty, or when one of its results has no integer category or no
value entry; a rejected period produces no fact rows.
"""

from __future__ import annotations

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricemart.functions.dates import period_date
from pricemart.functions.json import (
    has_result_value,
    integer_or_null,
    json_array_size,
    lenient_number,
    result_category_text,
    result_value_text,
)
from pricemart.schemas import FACT_MEASURES, MEASURE_BY_VARIABLE, MEASURE_TYPE, RESULTS, USED_VARIABLES


class FactBuild(NamedTuple):
    fact: DataFrame
    rejected: DataFrame  # month_id, reason
    marked: DataFrame  # every aggregated group with its ``bad`` flag (from any of its results), before rejection


def used_stage(stage: DataFrame, periods: DataFrame | None = None) -> DataFrame:
    """Stage rows of the four used variables, optionally restricted to a period list.

    The period restriction is a semi join against a small broadcast period
    table; callers that hold the list on the driver filter the scan with a
    literal IN list instead, which prunes a partitioned stage statically.
    """
    used = stage.where(F.col("aggregate_id").isin(*USED_VARIABLES) & F.col("month_id").isNotNull())
    if periods is not None:
        used = used.join(F.broadcast(periods.select("month_id").distinct()), "month_id", "left_semi")
    return used


REASON = "unusable_results"
ROW_KEYS = ("month_id", "city_id", "aggregate_id")


def parse_results(stage: DataFrame, keys: tuple[str, ...] = ROW_KEYS) -> DataFrame:
    """Parse each staged row's JSON once, before any explode.

    Adds ``results`` (the parsed array, NULL when unusable) and ``bad`` (the
    text is not a complete, non-empty JSON array).  ``from_json`` with an
    array schema would wrap a bare object into one element, so the text must
    also open with '['.  Only rows that ``from_json`` cannot read (cut-off
    text, or an array of non-objects) get the array-length check, so a good
    row is read once.
    """
    parsed = F.from_json("json_data", RESULTS)
    opens_array = F.coalesce(F.col("json_data").rlike(r"^\s*\["), F.lit(False))
    with_parsed = stage.select(*keys, "json_data", F.when(opens_array, parsed).alias("results"))
    bad = F.when(
        F.col("results").isNull(), F.coalesce(json_array_size("json_data") <= 0, F.lit(True))
    ).otherwise(F.size("results") == 0)
    return with_parsed.select(*keys, bad.alias("bad"), "results")


def stage_results(stage: DataFrame, keys: tuple[str, ...] = ROW_KEYS) -> DataFrame:
    """One row per result of each staged row; a row whose JSON is bad gives a
    single row with NULL result and ``bad`` set.

    Columns: month_id, city_id, aggregate_id, bad, category_text, value_text,
    has_value (whether there is a value entry, be it NULL).
    """
    exploded = parse_results(stage, keys).select(
        *keys, "bad", F.explode_outer("results").alias("r")
    )
    return exploded.select(
        *keys,
        "bad",
        result_category_text(F.col("r")).alias("category_text"),
        result_value_text(F.col("r")).alias("value_text"),
        has_result_value(F.col("r")).alias("has_value"),
    )


def unusable() -> Column:
    """Whether a row of :func:`result_values` rejects its period."""
    return F.col("bad") | F.col("category_id").isNull() | ~F.col("has_value")


def rejected_periods(stage: DataFrame) -> DataFrame:
    """Periods holding a used row that cannot be read whole."""
    return result_values(stage).where(unusable()).groupBy("month_id").agg(
        F.lit(REASON).alias("reason"), F.max("aggregate_id").alias("groups")
    )


def result_values(stage: DataFrame, keys: tuple[str, ...] = ROW_KEYS) -> DataFrame:
    """:func:`stage_results` with ``category_id`` (bigint) and ``value`` (decimal)."""
    return stage_results(stage, keys).select(
        *keys,
        "bad",
        integer_or_null("category_text").alias("category_id"),
        lenient_number("value_text").alias("value"),
        "value_text",
        "has_value",
    )


def measure_averages() -> list:
    """One rounded average per fact measure, conditional on the variable id.

    Conditional aggregation pivots in a single shuffle, where ``pivot`` would
    need two.  NULL values are skipped, so a column with no numeric value is
    NULL.
    """
    cols = []
    for variable, measure in MEASURE_BY_VARIABLE.items():
        avg = F.avg(F.when(F.col("aggregate_id") == variable, F.col("value")))
        cols.append(F.round(avg, 6).cast(MEASURE_TYPE).alias(measure))
    return cols


def build_fact(
    stage: DataFrame, periods: DataFrame | None = None, cities: DataFrame | None = None
) -> FactBuild:
    """Explode, extract and pivot the stage into fact rows.

    Identical repeated stage rows need no dedup: they repeat every value the
    same number of times, which leaves each average unchanged.  ``cities``
    (a ``city_id`` column) limits the parse to those areas' rows; rejection
    still looks at every area of a period, as a bad row anywhere rejects it.
    """
    used = used_stage(stage, periods)
    parsed = used if cities is None else used.join(cities.select("city_id").distinct(), "city_id", "left_semi")
    values = result_values(parsed)
    keys = ["month_id", "city_id", "category_id"]
    marked = values.groupBy(*keys).agg(F.max(unusable()).alias("bad"), *measure_averages())
    rejected = rejected_from_marked(marked) if cities is None else rejected_periods(used)
    return FactBuild(finish_fact(marked, rejected), rejected, marked)


def rejected_from_marked(marked: DataFrame) -> DataFrame:
    """Rejected periods from :attr:`FactBuild.marked`.

    ``groups`` takes in every measure, so a lazy fact needs the same columns here
    and for its rows: Spark then shuffles, and reads the JSON, once for both.
    """
    return marked.where("bad").groupBy("month_id").agg(
        F.lit(REASON).alias("reason"), F.max(F.hash(*FACT_MEASURES)).alias("groups")
    )


def finish_fact(marked: DataFrame, rejected: DataFrame) -> DataFrame:
    """Fact rows from the marked groups: drop groups of bad rows (among them those
    without a category), groups without any value, and every rejected period.
    Rejected periods are bounded by the number of months, so they are
    broadcast."""
    any_value = reduce(operator.or_, [F.col(m).isNotNull() for m in FACT_MEASURES])
    return (
        marked.where(~F.col("bad") & any_value)
        .join(F.broadcast(rejected.where("groups IS NOT NULL").select("month_id")), "month_id", "left_anti")
        .select(
            "month_id",
            period_date("month_id").alias("month_date"),
            "city_id",
            "category_id",
            *FACT_MEASURES,
        )
    )


def fact_of(stage: DataFrame, periods: DataFrame | None = None, cities: DataFrame | None = None) -> DataFrame:
    return build_fact(stage, periods, cities).fact
