"""The series as a SQL table function over registered tables."""

import pytest

from pricemart import jobs
from pricemart.operators import series
from tests.helpers import rows_of


@pytest.mark.parametrize(
    ("arguments", "level", "measure"),
    [("", 0, "twelve_month_variation"), (", 1, 'month_variation'", 1, "month_variation"), (", 4, 'month_weight'", 4, "month_weight")],
)
def test_table_function_equals_the_series(spark, small_dir, arguments, level, measure):
    t = jobs.Inputs(spark, small_dir)
    for name in ("fact", "areas", "category_dim", "calendar_days"):
        getattr(t, name).createOrReplaceTempView(name)
    series.register_table_function(spark)
    found = spark.sql(f"SELECT * FROM index_series('Capital Serrana'{arguments})")
    expected = series.index_series(t.fact, t.category_dim, t.areas, t.calendar_days, "Capital Serrana", level, measure)
    assert found.columns == expected.columns
    rows = rows_of(found)
    assert rows and rows == rows_of(expected)
