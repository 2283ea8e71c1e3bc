"""Time series of the fact: star joins, positions, marks, bands and latest points.

A series is the fact rows of one (city_id, category_id), read in month_date
order.  Positions count the rows of the series that carry the measure, so a
missing month does not advance them.  Every window is partitioned by the
series key, which spreads any hot area over its many categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricemart.functions.dates import month_label, period_index
from pricemart.functions.text import percent_label
from pricemart.schemas import FACT_MEASURES

SERIES_KEYS = ["city_id", "category_id"]


def _check_measure(measure: str) -> str:
    if measure not in FACT_MEASURES:
        raise ValueError(f"measure must be one of {FACT_MEASURES}, got {measure!r}")
    return measure


def series_window() -> Window:
    return Window.partitionBy(*SERIES_KEYS).orderBy("month_date")


def labelled_fact(fact: DataFrame, categories: DataFrame, areas: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact rows inner-joined to all three dimensions (a month whose first day
    is not in the calendar drops out), with ``level``, ``city_name`` and the
    'Dec/2020'-style ``month`` label attached.

    The dimensions are small and arrive pre-filtered when the caller filters
    on their columns; Catalyst pushes those predicates below the joins.
    """
    cats = categories.select("category_id", "level")
    cities = areas.select("city_id", "city_name")
    days = calendar.select(
        F.col("date").alias("month_date"), month_label("month_abbr", "year").alias("month")
    )
    return fact.join(cats, "category_id").join(cities, "city_id").join(days, "month_date")


def level_series(
    fact: DataFrame,
    categories: DataFrame,
    areas: DataFrame,
    calendar: DataFrame,
    level: int = 0,
    measure: str = "twelve_month_variation",
    area_name: str | None = None,
) -> DataFrame:
    """Every series of one level (optionally of one area, by exact stored name)
    with month labels and 0-based positions."""
    m = _check_measure(measure)
    kept = labelled_fact(fact, categories, areas, calendar).where(
        (F.col("level") == level) & F.col(m).isNotNull()
    )
    if area_name is not None:
        kept = kept.where(F.col("city_name") == area_name)
    return kept.select(
        "city_id",
        "city_name",
        "category_id",
        "month_date",
        "month",
        F.col(m).alias("value"),
        (F.row_number().over(series_window()) - 1).alias("pos"),
    )


def index_series(
    fact: DataFrame,
    categories: DataFrame,
    areas: DataFrame,
    calendar: DataFrame,
    area_name: str = "Capital Serrana",
    level: int = 0,
    measure: str = "twelve_month_variation",
) -> DataFrame:
    """One area's series of a level, as the chart reads it: (month, value) in date order."""
    s = level_series(fact, categories, areas, calendar, level, measure, area_name)
    return s.select("month", "value", "month_date", "city_id", "category_id", "pos")


def register_table_function(spark: SparkSession) -> None:
    """Makes :func:`index_series` a SQL table function over the views ``fact``, ``areas``, ``category_dim`` and ``calendar_days``:

    ``SELECT * FROM index_series('Capital Serrana', 0, 'twelve_month_variation') ORDER BY month_date``

    Both arguments after the area may be left out.  An unknown measure has no rows.
    """
    value = " ".join(f"WHEN '{m}' THEN f.{m}" for m in FACT_MEASURES)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION index_series(
            area_name STRING, wanted_level INT DEFAULT 0, measure STRING DEFAULT 'twelve_month_variation'
        )
        RETURNS TABLE (month STRING, value DECIMAL(18, 6), month_date DATE, city_id BIGINT, category_id BIGINT, pos INT)
        RETURN
        SELECT month, value, month_date, city_id, category_id,
               row_number() OVER (PARTITION BY city_id, category_id ORDER BY month_date) - 1
        FROM (
            SELECT concat(d.month_abbr, '/', d.year) AS month, CASE index_series.measure {value} END AS value,
                   f.month_date, f.city_id, f.category_id
            FROM fact f
            JOIN category_dim c ON c.category_id = f.category_id
            JOIN areas a ON a.city_id = f.city_id
            JOIN calendar_days d ON d.date = f.month_date
            WHERE c.level = index_series.wanted_level AND a.city_name = index_series.area_name
        )
        WHERE value IS NOT NULL
    """)


def series_points(fact: DataFrame, measure: str = "twelve_month_variation") -> DataFrame:
    """Rows carrying the measure with their position and an ``is_last`` flag."""
    m = _check_measure(measure)
    w = series_window()
    return fact.where(F.col(m).isNotNull()).select(
        "city_id",
        "category_id",
        "month_date",
        (F.row_number().over(w) - 1).alias("pos"),
        F.col(m).alias("value"),
        F.lead("month_date").over(w).isNull().alias("is_last"),
    )


def series_marks(fact: DataFrame, measure: str = "twelve_month_variation", step: int = 6) -> DataFrame:
    """Every ``step``-th point and the last point of each series (once if both)."""
    return series_points(fact, measure).where((F.col("pos") % step == 0) | F.col("is_last"))


def mark_labels(fact: DataFrame, measure: str = "twelve_month_variation") -> DataFrame:
    return series_marks(fact, measure).withColumn("label", percent_label("value"))


def series_bands(fact: DataFrame, measure: str = "twelve_month_variation", width: int = 12, bands: int = 4) -> DataFrame:
    """Position bands sharing their end points: band b holds positions
    b*width to (b+1)*width, the last band runs to the end.  A shared end point
    appears in both bands; computed per row, with no join."""
    pos = F.col("pos")
    last_band = bands - 1
    own = F.least(F.floor(pos / width).cast("int"), F.lit(last_band))
    shared = F.when(
        (pos > 0) & (pos % width == 0) & (pos <= last_band * width), (pos / width).cast("int") - 1
    )
    pts = series_points(fact, measure)
    return pts.select(
        "city_id",
        "category_id",
        F.explode(F.filter(F.array(own, shared), lambda b: b.isNotNull())).alias("band"),
        "pos",
        "month_date",
        "value",
    )


def latest_point(fact: DataFrame, measure: str = "twelve_month_variation") -> DataFrame:
    """Latest month carrying the measure per series, its value and the point count."""
    m = _check_measure(measure)
    latest = F.max(F.struct("month_date", F.col(m).alias("value")))
    return (
        fact.where(F.col(m).isNotNull())
        .groupBy(*SERIES_KEYS)
        .agg(latest.alias("l"), F.count("*").alias("points"))
        .select(*SERIES_KEYS, "l.month_date", "l.value", "points")
    )


def latest_by_area(fact: DataFrame, categories: DataFrame, areas: DataFrame, calendar: DataFrame) -> DataFrame:
    """Latest 12-month change of each area's general index, with its label."""
    kept = labelled_fact(fact, categories, areas, calendar).where(
        (F.col("level") == 0) & F.col("twelve_month_variation").isNotNull()
    )
    latest = F.max(F.struct("month_date", "month", F.col("twelve_month_variation").alias("value")))
    return (
        kept.groupBy("city_id", "category_id", "city_name")
        .agg(latest.alias("l"))
        .select("city_id", "category_id", "city_name", "l.month_date", "l.month", "l.value")
    )


def area_comparison(fact: DataFrame, categories: DataFrame, areas: DataFrame) -> DataFrame:
    """Areas ranked by their general index's change over the month, per month
    (ties share a rank: 1, 1, 3).

    The rank of a value is one plus the number of larger values that month,
    so it is computed on a per-month histogram of distinct values (small,
    aggregated map-side) and joined back; the rows themselves are never
    gathered into one task per month.
    """
    kept = (
        fact.join(categories.select("category_id", "level"), "category_id")
        .join(areas.select("city_id", "city_name"), "city_id")
        .where((F.col("level") == 0) & F.col("month_variation").isNotNull())
    )
    counts = kept.groupBy("month_id", "month_variation").agg(F.count("*").alias("n"))
    larger = (
        Window.partitionBy("month_id")
        .orderBy(F.col("month_variation").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = counts.select(
        "month_id",
        "month_variation",
        (F.coalesce(F.sum("n").over(larger), F.lit(0)) + 1).cast("int").alias("rank_in_month"),
    )
    return kept.join(ranks, ["month_id", "month_variation"]).select(
        "month_id", "city_id", "category_id", "city_name", "month_variation", "rank_in_month"
    )


def twelve_month_delta(fact: DataFrame) -> DataFrame:
    """Change of the 12-month variation from the calendar month just before."""
    w = Window.partitionBy(*SERIES_KEYS).orderBy("month_id")
    rows = fact.where(F.col("twelve_month_variation").isNotNull()).select(
        *SERIES_KEYS,
        "month_id",
        "twelve_month_variation",
        F.lag("twelve_month_variation").over(w).alias("previous"),
        F.lag(period_index("month_id")).over(w).alias("prev_index"),
    )
    return rows.where(F.col("prev_index") == period_index("month_id") - 1).select(
        *SERIES_KEYS,
        "month_id",
        "twelve_month_variation",
        "previous",
        (F.col("twelve_month_variation") - F.col("previous")).cast("decimal(18,6)").alias("delta"),
    )


def annual_inflation(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Each year's change per area: the general index's year-to-date change in December."""
    return (
        fact.join(categories.select("category_id", "level"), "category_id")
        .where(
            (F.col("level") == 0)
            & (F.col("month_id") % 100 == 12)
            & F.col("year_to_date_variation").isNotNull()
        )
        .select(
            "city_id",
            "category_id",
            F.floor(F.col("month_id") / 100).cast("int").alias("year"),
            F.col("year_to_date_variation").alias("value"),
        )
    )
