"""The reasons found before a load are those for which the load then rejects months."""

from pyspark.sql import functions as F
from pricemart.functions.dates import period_of


def test_month_of_an_instant_is_its_month_in_utc(spark):
    late = spark.sql("SELECT timestamp_micros(1706745600000000) AS t, DATE'2024-02-01' AS d, TIMESTAMP_NTZ'2024-02-01 00:00:00' AS n")
    assert tuple(late.select(*[period_of(F.col(c)) for c in "tdn"]).first()) == (202402, 202402, 202402)
