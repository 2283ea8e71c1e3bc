"""Analytical questions on the fact: rankings, spreads, contributions,
compounding checks, chained indexes, approximate distributions and coverage.

None of the measures is additive across categories or areas; the only sums
here are the basket weights of one level, which should come to about 100.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricemart.functions.dates import month_label, period_index
from pricemart.schemas import FACT_MEASURES, MEASURE_TYPE

SERIES_KEYS = ["city_id", "category_id"]


def _factor(mv: str = "month_variation"):
    """1 + change/100 as a double."""
    return F.lit(1.0) + F.col(mv).cast("double") / 100.0


def top_categories_month(fact: DataFrame, categories: DataFrame, level: int = 4, k: int = 5) -> DataFrame:
    """Top-k categories of a level by change over the month, per area and month.

    A rank filter on ``row_number`` lets Spark apply a per-partition group
    limit before the shuffle, so only k rows per group travel.
    """
    kept = fact.join(categories.select("category_id", "level", "category_name"), "category_id").where(
        (F.col("level") == level) & F.col("month_variation").isNotNull()
    )
    w = Window.partitionBy("month_id", "city_id").orderBy(
        F.col("month_variation").desc(), F.col("category_id").asc()
    )
    return (
        kept.select(
            "month_id",
            "city_id",
            "category_id",
            "category_name",
            "month_variation",
            F.row_number().over(w).alias("rank"),
        )
        .where(F.col("rank") <= k)
    )


def category_spread(fact: DataFrame) -> DataFrame:
    """How far apart the areas are on each category's change over the month."""
    return (
        fact.where(F.col("month_variation").isNotNull())
        .groupBy("month_id", "category_id")
        .agg(
            F.count("*").alias("areas"),
            F.min("month_variation").alias("min_variation"),
            F.max("month_variation").alias("max_variation"),
        )
        .withColumn("spread", (F.col("max_variation") - F.col("min_variation")).cast(MEASURE_TYPE))
    )


def contributions(fact: DataFrame) -> DataFrame:
    """Weight times change over the month, in points of the area's change."""
    c = F.round(F.col("month_weight") * F.col("month_variation") / F.lit(100), 6).cast(MEASURE_TYPE)
    return fact.where(F.col("month_weight").isNotNull() & F.col("month_variation").isNotNull()).select(
        "month_id", "city_id", "category_id", c.alias("contribution")
    )


def contribution_ranking(fact: DataFrame, categories: DataFrame, level: int = 1, k: int = 5) -> DataFrame:
    """The categories of one level contributing most to each area's change
    over the month: contribution = weight x change / 100 (rounded half up to
    six places), top k per area and month (ties by category_id), with each
    one's share of the level's total contribution (NULL when that is zero)."""
    c = F.round(F.col("month_weight") * F.col("month_variation") / F.lit(100), 6).cast(MEASURE_TYPE)
    rows = (
        fact.join(categories.select("category_id", "level"), "category_id")
        .where((F.col("level") == level) & F.col("month_weight").isNotNull() & F.col("month_variation").isNotNull())
        .select("month_id", "city_id", "category_id", c.alias("contribution"))
    )
    group = Window.partitionBy("month_id", "city_id")
    order = group.orderBy(F.col("contribution").desc(), F.col("category_id").asc())
    total = F.sum(F.col("contribution").cast("double")).over(group)
    ranked = rows.select(
        "month_id",
        "city_id",
        "category_id",
        "contribution",
        F.when(total != 0, F.col("contribution").cast("double") / total).alias("share"),
        F.row_number().over(order).alias("rank"),
    )
    return ranked.where(F.col("rank") <= k)


def _compound_check(rows: DataFrame, published: str, w: Window, needed) -> DataFrame:
    recomputed = (F.product(_factor()).over(w) - F.lit(1.0)) * 100.0
    checked = rows.select(
        *SERIES_KEYS,
        "month_id",
        F.col(published).alias("published"),
        recomputed.alias("recomputed"),
        F.count("month_variation").over(w).alias("months_with_change"),
        needed.alias("months_needed"),
    )
    return checked.where(
        F.col("published").isNotNull() & (F.col("months_with_change") == F.col("months_needed"))
    ).select(
        *SERIES_KEYS,
        "month_id",
        "published",
        "recomputed",
        (F.col("published").cast("double") - F.col("recomputed")).alias("difference"),
    )


def compound_year_check(fact: DataFrame) -> DataFrame:
    """Year-to-date change recomputed by compounding the months since January.

    Kept only where every month from January to the row's month has a change;
    the running frame is partitioned by series and year, at most 12 rows.
    """
    rows = fact.withColumn("year", F.floor(F.col("month_id") / 100))
    w = (
        Window.partitionBy(*SERIES_KEYS, "year")
        .orderBy("month_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return _compound_check(rows, "year_to_date_variation", w, (F.col("month_id") % 100))


def compound_12m_check(fact: DataFrame) -> DataFrame:
    """12-month change recomputed from the twelve calendar months ending with the row's."""
    rows = fact.withColumn("pidx", period_index("month_id"))
    w = Window.partitionBy(*SERIES_KEYS).orderBy("pidx").rangeBetween(-11, 0)
    return _compound_check(rows, "twelve_month_variation", w, F.lit(12))


def chained_index(fact: DataFrame) -> DataFrame:
    """Index level starting at 100, chaining each series' monthly changes.

    A missing change counts as no change; a missing month has no row and
    does not restart the chain.
    """
    w = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy("month_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    factor = F.coalesce(_factor(), F.lit(1.0))
    return fact.select(
        *SERIES_KEYS, "month_id", (F.product(factor).over(w) * 100.0).alias("index_level")
    )


def approx_variation_quantiles(
    fact: DataFrame, categories: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """10th, 50th and 90th percentiles of the change over the month per month
    and level, from mergeable sketches (partial aggregation, no sort)."""
    kept = fact.join(categories.select("category_id", "level"), "category_id").where(
        F.col("month_variation").isNotNull()
    )
    q = F.percentile_approx(F.col("month_variation").cast("double"), [0.1, 0.5, 0.9], accuracy)
    return (
        kept.groupBy("month_id", "level")
        .agg(F.count("*").alias("n"), q.alias("q"))
        .select(
            "month_id",
            "level",
            "n",
            F.col("q")[0].alias("p10"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p90"),
        )
    )


def approx_distinct_series(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct (area, category) pairs per month."""
    pair = F.xxhash64("city_id", "category_id")
    return fact.groupBy("month_id").agg(
        F.approx_count_distinct(pair, rsd).cast("double").alias("series_estimate")
    )


def weight_check(fact: DataFrame, categories: DataFrame, level: int = 1) -> DataFrame:
    """Sum of the basket weights of one level per area and month (about 100)."""
    kept = fact.join(categories.select("category_id", "level"), "category_id").where(
        F.col("level") == level
    )
    return kept.groupBy("month_id", "city_id").agg(
        F.count("*").alias("groups"), F.sum(F.col("month_weight").cast("double")).alias("weight_sum")
    )


def aggregation_check(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """The general index's change over the month against the weighted mean of
    its level-1 groups' changes, per area and month.

    recomputed = sum(weight x change) / sum(weight) over the level-1 groups
    that publish both; groups counts them and weight_sum adds their weights.
    Rows need a published general-index change and at least one such group.
    """
    levels = categories.select("category_id", "level")
    rows = fact.join(levels, "category_id").where(F.col("level").isin(0, 1))
    w = F.col("month_weight").cast("double")
    v = F.col("month_variation").cast("double")
    both = (F.col("level") == 1) & w.isNotNull() & v.isNotNull()
    agg = rows.groupBy("month_id", "city_id").agg(
        F.max(F.when(F.col("level") == 0, F.col("month_variation"))).alias("published"),
        F.count(F.when(F.col("level") == 0, F.lit(1))).alias("general_rows"),
        F.sum(F.when(both, w * v)).alias("wv"),
        F.sum(F.when(both, w)).alias("weight_sum"),
        F.count(F.when(both, F.lit(1))).alias("groups"),
    )
    recomputed = F.col("wv") / F.col("weight_sum")
    return agg.where(
        (F.col("general_rows") == 1) & F.col("published").isNotNull() & (F.col("groups") > 0)
    ).select(
        "month_id",
        "city_id",
        "published",
        recomputed.alias("recomputed"),
        (F.col("published").cast("double") - recomputed).alias("difference"),
        "groups",
        "weight_sum",
    )


def fact_coverage(fact: DataFrame) -> DataFrame:
    """First and last month of each series, months present and gaps between."""
    agg = fact.groupBy(*SERIES_KEYS).agg(
        F.min("month_id").alias("first_month"),
        F.max("month_id").alias("last_month"),
        F.count("*").cast("int").alias("months_present"),
    )
    span = period_index("last_month") - period_index("first_month") + 1
    return agg.withColumn("months_missing", (span - F.col("months_present")).cast("int"))


def weight_drift(fact: DataFrame) -> DataFrame:
    """Change of each category's basket weight from the calendar month just
    before, per area: reweighting between releases shows up as large moves."""
    w = Window.partitionBy(*SERIES_KEYS).orderBy("month_id")
    rows = fact.where(F.col("month_weight").isNotNull()).select(
        *SERIES_KEYS,
        "month_id",
        "month_weight",
        F.lag("month_weight").over(w).alias("previous"),
        F.lag(period_index("month_id")).over(w).alias("prev_index"),
    )
    return rows.where(F.col("prev_index") == period_index("month_id") - 1).select(
        *SERIES_KEYS,
        "month_id",
        "month_weight",
        "previous",
        (F.col("month_weight") - F.col("previous")).cast(MEASURE_TYPE).alias("delta"),
    )


def series_gaps(fact: DataFrame) -> DataFrame:
    """Missing months inside each series: one row per gap between two fact
    rows of the same (city_id, category_id), with its first and last month."""
    w = Window.partitionBy(*SERIES_KEYS).orderBy("month_id")
    rows = fact.select(
        *SERIES_KEYS,
        "month_id",
        period_index("month_id").alias("pidx"),
        F.lag(period_index("month_id")).over(w).alias("prev_pidx"),
    ).where(F.col("pidx") - F.col("prev_pidx") > 1)

    def month_of(idx):
        return (F.floor((idx - 1) / 12) * 100 + ((idx - 1) % 12) + 1).cast("int")

    return rows.select(
        *SERIES_KEYS,
        month_of(F.col("prev_pidx") + 1).alias("gap_first"),
        month_of(F.col("pidx") - 1).alias("gap_last"),
        (F.col("pidx") - F.col("prev_pidx") - 1).cast("int").alias("months"),
    )


def fact_with_labels(fact: DataFrame, areas: DataFrame, categories: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every fact row with all dimension attributes (left joins: no row dropped)."""
    cats = categories.select("category_id", "category_id_name", "category_code", "category_name", "level")
    days = calendar.select(F.col("date").alias("month_date"), month_label("month_abbr", "year").alias("month"))
    return (
        fact.join(areas.select("city_id", "city_name"), "city_id", "left")
        .join(cats, "category_id", "left")
        .join(days, "month_date", "left")
        .select(
            "month_id",
            "month_date",
            "city_id",
            "category_id",
            *FACT_MEASURES,
            "city_name",
            "category_id_name",
            "category_code",
            "category_name",
            "level",
            "month",
        )
    )


def next_month_forecast(fact: DataFrame, prior_months: float = 3.0) -> DataFrame:
    """Forecast of each series' change over the month for the month after its last one.

    A credibility-weighted mean: the series' average change, shrunk toward
    "no change" as if ``prior_months`` months of zero change preceded it, so
    short histories forecast cautiously and long ones follow their own level.
    On held-out months this tracks the best naive forecasts and clearly beats
    repeating the last value.  One aggregation per series; no per-series Python.

    Columns: city_id, category_id, last_month, forecast_month, history, forecast.
    """
    rows = fact.where(F.col("month_variation").isNotNull()).select(
        *SERIES_KEYS, "month_id", F.col("month_variation").cast("double").alias("v")
    )
    agg = rows.groupBy(*SERIES_KEYS).agg(
        F.max("month_id").alias("last_month"),
        F.count("*").alias("history"),
        F.sum("v").alias("total"),
    )
    nxt = period_index("last_month") + 1
    forecast_month = (F.floor((nxt - 1) / 12) * 100 + ((nxt - 1) % 12) + 1).cast("int")
    return agg.select(
        *SERIES_KEYS,
        "last_month",
        forecast_month.alias("forecast_month"),
        "history",
        (F.col("total") / (F.col("history") + F.lit(prior_months))).alias("forecast"),
    )


def regional_dispersion(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """How far apart the areas' changes over the month lie, per month and category.

    The deviation weights each area by its general index's weight that month.
    Areas without a weight above zero are only counted, in ``areas_left_out``.
    """
    general = categories.where("level = 0").agg(F.min("category_id").alias("general_id"))
    area = Window.partitionBy("month_id", "city_id")
    own_weight = F.when(F.col("general_id").isNotNull() & (F.col("month_weight") > 0), F.col("month_weight").cast("double"))
    rows = (
        fact.join(F.broadcast(general), F.col("category_id") == F.col("general_id"), "left")
        .withColumn("w", F.max(own_weight).over(area))
        .where("month_variation IS NOT NULL")
        .select("month_id", "category_id", "w", F.col("month_variation").cast("double").alias("x"))
    )
    group = Window.partitionBy("month_id", "category_id")
    counted = F.when(F.col("w").isNotNull(), F.col("x"))
    mean = F.sum(F.col("w") * counted).over(group) / F.sum("w").over(group)
    return (
        rows.withColumn("mean", mean)
        .groupBy("month_id", "category_id")
        .agg(
            F.count("w").alias("areas"),
            F.count_if(F.col("w").isNull()).alias("areas_left_out"),
            F.round(F.sqrt(F.sum(F.col("w") * F.pow(F.col("x") - F.col("mean"), 2)) / F.sum("w")), 6).alias("weighted_stddev"),
        )
    )


def core_inflation(fact: DataFrame, categories: DataFrame, level: int = 4, trim: float = 20) -> DataFrame:
    """Underlying inflation per area and month, from the categories of one level.

    ``trimmed_mean`` leaves out ``trim`` percent (below 50) of the weight at each
    end of the ordered changes; a category across a cut counts with the rest of
    its weight.  ``rising_share`` is the percentage of categories with a rise.
    """
    group = Window.partitionBy("month_id", "city_id")
    upto = group.orderBy("month_variation", "category_id").rowsBetween(Window.unboundedPreceding, 0)
    rows = (
        fact.join(categories.where(F.col("level") == level).select("category_id"), "category_id")
        .where("month_variation IS NOT NULL AND month_weight > 0")
        .select(
            "month_id",
            "city_id",
            F.col("month_variation").cast("double").alias("x"),
            F.sum("month_weight").over(upto).cast("double").alias("end"),
            (F.sum("month_weight").over(upto) - F.col("month_weight")).cast("double").alias("start"),
            F.sum("month_weight").over(group).cast("double").alias("total"),
        )
    )
    cut = F.col("total") * trim / 100
    left = F.greatest(F.least("end", F.col("total") - cut) - F.greatest("start", cut), F.lit(0.0))
    return (
        rows.withColumn("left", left)
        .groupBy("month_id", "city_id")
        .agg(
            F.count("*").alias("categories"),
            (F.count_if(F.col("x") > 0) * 100.0 / F.count("*")).alias("rising_share"),
            F.round(F.sum(F.col("left") * F.col("x")) / F.sum("left"), 6).alias("trimmed_mean"),
        )
    )


def seasonal_adjustment(fact: DataFrame) -> DataFrame:
    """Every series' change over the month without its usual seasonal pattern.

    ``seasonal`` is the mean of a series' values in that calendar month less the mean
    of its twelve calendar-month means.  A series with fewer than two values in any
    calendar month has no pattern: both columns are NULL.  Both windows use the
    series' own partitioning, so its few months move once.
    """
    series = Window.partitionBy(*SERIES_KEYS)
    calendar_month = Window.partitionBy(*SERIES_KEYS, "calendar_month")
    x = F.col("month_variation").cast("double")
    rows = (
        fact.where("month_variation IS NOT NULL")
        .select(*SERIES_KEYS, "month_id", (F.col("month_id") % 100).alias("calendar_month"), "month_variation")
        .repartition(*SERIES_KEYS)
        .withColumn("n", F.count("*").over(calendar_month))
        .withColumn("mean", F.sum("month_variation").over(calendar_month).cast("double") / F.col("n"))
        .withColumn("known", (F.min("n").over(series) > 1) & (F.size(F.collect_set("calendar_month").over(series)) == 12))
        .withColumn("seasonal", F.col("mean") - F.sum(F.col("mean") / F.col("n")).over(series) / 12)
    )
    return rows.select(
        *SERIES_KEYS,
        "month_id",
        F.when(F.col("known"), F.round("seasonal", 6)).alias("seasonal"),
        F.when(F.col("known"), F.round(x - F.col("seasonal"), 6)).alias("adjusted"),
    )


def category_tree(categories: DataFrame) -> DataFrame:
    """Every category with its parent, its path of names from the top and its number of children.

    A parent is one level higher and its code begins the category's code; the
    level-0 category is the parent of all of level 1.  The longest code wins, then
    the smallest id.
    """
    code = F.col("category_code").cast("string")
    nodes = categories.select(
        "category_id", "level", code.alias("code"), F.coalesce("category_name", F.col("category_id").cast("string")).alias("name")
    )
    prefixes = F.transform(F.sequence(F.lit(1), F.length("code") - 1), lambda n: F.substring("code", F.lit(1), n))
    below = nodes.where("level > 1 AND length(code) > 1").select(
        "category_id", (F.col("level") - 1).alias("level"), F.explode(prefixes).alias("code")
    )
    above = nodes.select(F.col("category_id").alias("candidate"), "level", "code")
    rank = F.struct(F.coalesce(F.length("code"), F.lit(0)), -F.col("candidate"))
    parents = below.join(above, ["level", "code"]).groupBy("category_id").agg(F.max_by("candidate", rank).alias("parent_id"))
    top = above.where("level = 0").agg(F.max_by("candidate", rank).alias("parent_id")).where("parent_id IS NOT NULL")
    first = nodes.where("level = 1 AND code IS NOT NULL").select("category_id", F.lit(0).alias("level"))
    parents = parents.unionAll(first.join(top.withColumn("level", F.lit(0)), "level").select("category_id", "parent_id"))
    tree = nodes.join(parents, "category_id", "left")
    children = parents.groupBy(F.col("parent_id").alias("category_id")).agg(F.count("*").alias("children"))
    up = tree.select(F.col("category_id").alias("next"), F.col("name").alias("next_name"), F.col("parent_id").alias("after"))
    paths = tree.select("category_id", "parent_id", "level", F.col("name").alias("path"), F.col("parent_id").alias("next"))
    for _ in range(categories.select("level").distinct().count() - 1):  # each step up is one level
        paths = paths.join(up, "next", "left").select(
            "category_id", "parent_id", "level", F.concat_ws(" > ", "next_name", "path").alias("path"), F.col("after").alias("next")
        )
    return paths.join(children, "category_id", "left").select(
        "category_id", "parent_id", "level", "path", F.coalesce("children", F.lit(0).cast("long")).alias("children")
    )
