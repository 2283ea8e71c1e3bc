"""Display text for chart labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_label(value: str | Column) -> Column:
    """'4.2%'-style label: one decimal of the value's exact binary double,
    rounded half to even, no grouping separator ('-0.0%' for small negatives)."""
    v = F.col(value) if isinstance(value, str) else value
    one_decimal = F.call_function("format_number", v.cast("double"), F.lit("0.0"))
    return F.concat(one_decimal, F.lit("%"))
