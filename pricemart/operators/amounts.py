"""Money under the index: amounts in the prices of another month, and the inflation of single households."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.functions.dates import period_index, period_of


def restate_amounts(
    amounts: DataFrame, fact: DataFrame, categories: DataFrame, city_id: int, base_month: int
) -> DataFrame:
    """Amounts of different months in the prices of ``base_month``.

    ``amounts`` has ``date`` and ``amount``; its other columns are kept.  The area's
    general index moves an amount month by month; ``months_missing`` counts the
    months on the way without a change above -100, which leave it as it is.  A row
    without a date gets no month, amount or count.

    The index is one short list of months.  It is combined once per month that
    occurs, so a row only looks up its factor.
    """
    general = categories.where("level = 0").agg(F.min("category_id").alias("category_id"))
    change = F.struct(period_index("month_id").alias("at"), (1 + F.col("month_variation").cast("double") / 100).alias("factor"))
    index = (
        fact.where((F.col("city_id") == city_id) & (F.col("month_variation") > -100))
        .join(F.broadcast(general), "category_id", "left_semi")
        .agg(F.array_sort(F.collect_list(change)).alias("changes"))
    )
    base = period_index(F.lit(base_month))
    month = period_index("month_id")
    low, high = F.least(month, base), F.greatest(month, base)
    between = F.filter("changes", lambda c: (c.at > low) & (c.at <= high))
    product = F.aggregate("between", F.lit(1.0), lambda total, c: total * c.factor)
    dated = amounts.withColumn("month_id", period_of("date"))
    factors = (
        dated.select("month_id").where("month_id IS NOT NULL").distinct()
        .select("month_id", index.scalar().alias("changes"))
        .select("month_id", between.alias("between"), (high - low).alias("steps"))
        .select(
            "month_id",
            product.alias("factor"),
            (F.col("steps") - F.size("between")).alias("months_missing"),
        )
    )
    return (
        dated.join(F.broadcast(factors), "month_id", "left")  # one row per calendar month
        .withColumn(
            "real_amount",
            F.when(F.col("month_id") > base_month, F.col("amount") / F.col("factor")).otherwise(F.col("amount") * F.col("factor")),
        )
        .drop("date", "amount", "factor")
    )


def household_inflation(
    spending: DataFrame, fact: DataFrame, categories: DataFrame, city_id: int, month_id: int
) -> DataFrame:
    """The 12-month inflation of every household, from what it spends on each level-1 group.

    ``spending`` has ``household``, ``group_code`` and ``amount``.  ``covered`` is the
    percentage of the spending that lies in groups with a published rate; the others
    do not count in ``inflation``, which is NULL if no group has a rate.
    """
    groups = categories.where("level = 1").groupBy(F.col("category_code").alias("group_code")).agg(F.min("category_id").alias("category_id"))
    rates = (
        fact.where((F.col("city_id") == city_id) & (F.col("month_id") == month_id) & F.col("twelve_month_variation").isNotNull())
        .join(groups, "category_id")
        .select("group_code", F.col("twelve_month_variation").cast("double").alias("rate"))
    )
    covered = F.sum(F.when(F.col("rate").isNotNull(), F.col("amount")))
    return (
        spending.join(F.broadcast(rates), "group_code", "left")  # at most one row per group of the basket
        .groupBy("household")
        .agg(
            (F.sum(F.col("amount") * F.col("rate")) / covered).alias("inflation"),
            (F.coalesce(covered, F.lit(0.0)) / F.sum("amount") * 100).alias("covered"),
        )
    )
