"""Period and calendar expressions.

Periods are YYYYMM integers.  Landing times are instants (``timestamp``); all
day and wall-time arithmetic goes through epoch microseconds so the session
time zone can never move a day or a month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_date(month_id: str | Column) -> Column:
    """First day of a YYYYMM period."""
    p = _col(month_id)
    return F.make_date(F.floor(p / 100).cast("int"), (p % 100).cast("int"), F.lit(1))


def period_year(month_id: str | Column) -> Column:
    return F.floor(_col(month_id) / 100).cast("int")


def period_of(d: str | Column) -> Column:
    """Date or timestamp to its YYYYMM period; that of an instant is its month in UTC.

    The type is known when the query is planned, so only one branch remains.
    """
    c = _col(d)
    day = F.when(F.typeof(c) == "timestamp", utc_day(c.cast("timestamp"))).otherwise(c.cast("date"))
    return (F.year(day) * 100 + F.month(day)).cast("int")


def period_index(month_id: str | Column) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    p = _col(month_id)
    return (F.floor(p / 100) * 12 + p % 100).cast("int")


def month_label(month_abbr: str | Column, year: str | Column) -> Column:
    """Labels such as 'Dec/2020'; NULL when either part is missing."""
    return F.concat(_col(month_abbr), F.lit("/"), _col(year).cast("string"))


def month_name(d: str | Column) -> Column:
    """English month name of a date."""
    return F.date_format(_col(d), "MMMM")


def utc_wall_time(ts: str | Column) -> Column:
    """An instant as its UTC wall-clock time, typed timestamp_ntz."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), epoch)


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def days_after_period(ts: str | Column, month_id: str | Column) -> Column:
    """Days, with fractions, from 00:00 UTC on the first day after the period to ``ts``."""
    next_month = F.add_months(period_date(month_id), 1)
    start_micros = F.unix_date(next_month).cast("long") * MICROS_PER_DAY
    return (F.unix_micros(_col(ts)) - start_micros).cast("double") / float(MICROS_PER_DAY)


def days_in_year(year: str | Column) -> Column:
    y = _col(year)
    return (F.datediff(F.make_date(y + 1, F.lit(1), F.lit(1)), F.make_date(y, F.lit(1), F.lit(1)))).cast(
        "int"
    )


def period_list(first: int, last: int) -> Column:
    """Array of the YYYYMM periods from ``first`` to ``last`` inclusive."""
    months = F.sequence(
        period_date(F.lit(first)), period_date(F.lit(last)), F.expr("INTERVAL 1 MONTH")
    )
    return F.transform(months, lambda d: period_of(d))


def wall_time_of_micros(micros: int) -> Column:
    """A UTC wall time (timestamp_ntz) literal from epoch microseconds."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.lit(int(micros)), epoch)


def latest_micros(df: DataFrame, column: str) -> int | None:
    """Epoch microseconds of the latest instant in ``column`` (one small aggregate)."""
    return df.agg(F.max(F.unix_micros(column))).first()[0]


def period_range(spark: SparkSession, first: int, last: int) -> DataFrame:
    """One row per YYYYMM period from ``first`` to ``last`` inclusive (column month_id)."""
    months = F.sequence(
        period_date(F.lit(first)), period_date(F.lit(last)), F.expr("INTERVAL 1 MONTH")
    )
    return spark.range(1).select(F.explode(months).alias("d")).select(
        period_of("d").alias("month_id")
    )


def periods_frame(spark: SparkSession, periods: list[int]) -> DataFrame:
    """A period list as a one-column DataFrame (month_id int)."""
    return spark.createDataFrame([(int(p),) for p in periods], "month_id int")
