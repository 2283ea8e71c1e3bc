"""Every version of every fact row, so the fact can be read as it was known at any time."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricemart.operators.fact import measure_averages, result_values, unusable
from pricemart.schemas import FACT_MEASURES, USED_VARIABLES
from pricemart.sources.feeds import classify_landings, rejection_reason, response_variables

LANDING = ("month_id", "city_id", "feed_id")


def landing_facts(feeds: DataFrame) -> DataFrame:
    """The fact rows that each usable landing gives by itself, with ``bad`` where a result cannot be used.

    Bodies are parsed where they lie; copies of a landing leave its averages unchanged.
    """
    usable = feeds.where(rejection_reason().isNull())
    variables = response_variables(usable, validated=True).where(F.col("aggregate_id").isin(*USED_VARIABLES))
    values = result_values(variables, (*LANDING, "aggregate_id"))
    return values.groupBy(*LANDING, "category_id").agg(F.max(unusable()).alias("bad"), *measure_averages())


def fact_versions(feeds: DataFrame, facts: DataFrame) -> DataFrame:
    """Runs of equal values in successive landings of a period and area, as versions with their validity.

    ``facts`` are the :func:`landing_facts` of ``feeds``, stored, as they are read twice.
    A landing with an unusable result is skipped.  One that lacks a category ends that
    category's version.  ``valid_to`` is NULL for the versions in force.
    """
    usable = classify_landings(feeds).where("usable").dropDuplicates(["feed_id"]).select(*LANDING, "fetched_at")
    usable = usable.join(facts.where("bad").select("feed_id").distinct(), "feed_id", "left_anti")
    fetched = Window.partitionBy("month_id", "city_id").orderBy("fetched_at", "feed_id")
    order = usable.select(
        "feed_id", F.row_number().over(fetched).alias("place"), "fetched_at", F.lead("fetched_at").over(fetched).alias("next_at")
    )
    any_value = reduce(operator.or_, [F.col(m).isNotNull() for m in FACT_MEASURES])
    rows = facts.where(~F.col("bad") & any_value).join(order, "feed_id").withColumn("values", F.struct(*FACT_MEASURES))
    series = Window.partitionBy("month_id", "city_id", "category_id").orderBy("place")
    goes_on = (F.lag("place").over(series) == F.col("place") - 1) & F.lag("values").over(series).eqNullSafe(F.col("values"))
    rows = rows.withColumn("begins", F.when(goes_on, 0).otherwise(1)).withColumn("version", F.sum("begins").over(series))
    versions = rows.groupBy("month_id", "city_id", "category_id", "version").agg(
        F.min_by(F.struct("feed_id", "values", "fetched_at"), "place").alias("first"), F.max_by("next_at", "place").alias("valid_to")
    )
    return versions.select(
        "month_id",
        "city_id",
        "category_id",
        "first.feed_id",
        "first.values.*",
        F.col("first.fetched_at").alias("valid_from"),
        "valid_to",
    )


def known_at(versions: DataFrame, moment: Column) -> DataFrame:
    """The fact as it was known at a moment."""
    return versions.where((F.col("valid_from") <= moment) & F.coalesce(F.col("valid_to") > moment, F.lit(True)))
