"""Spark jobs for a monthly consumer price index published as nested JSON.

The package lands HTTP bodies, keeps a replayable raw stage, maintains the
area, category and calendar dimensions, pivots the published variables into
a monthly fact table and answers star-schema and time-series questions on
it.  Every transform is a function from DataFrames to DataFrames; the jobs in
:mod:`pricemart.jobs` wire them to stored tables.
"""

from pricemart.schemas import FACT_MEASURES, MEASURE_BY_VARIABLE, USED_VARIABLES

__all__ = ["FACT_MEASURES", "MEASURE_BY_VARIABLE", "USED_VARIABLES"]
