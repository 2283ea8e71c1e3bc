"""A description of every stored column: meaning, type, reference, and how filled and varied it is."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricemart.schemas import REFERENCES


def _value(field: T.StructField) -> Column:
    """A column's value for counting different ones: long texts travel as 256-bit digests."""
    return F.sha2(field.name, 256) if isinstance(field.dataType, T.StringType) else F.col(field.name)


def describe_columns(name: str, table: DataFrame, schema: T.StructType) -> DataFrame:
    """One row per column of ``schema``, counted in one pass over the table; repeated rows count."""
    counts = [F.count("*").alias("row_count")]
    for i, field in enumerate(schema):
        counts += [F.count(field.name).alias(f"filled_{i}"), F.count_distinct(_value(field)).alias(f"different_{i}")]
    columns = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.metadata["comment"]).alias("comment"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(REFERENCES.get((name, field.name))).cast("string").alias("refers_to"),
            F.col("row_count"),
            (F.col("row_count") - F.col(f"filled_{i}")).alias("null_count"),
            F.col(f"different_{i}").alias("distinct_count"),
        )
        for i, field in enumerate(schema)
    ]
    return table.agg(*counts).select(F.inline(F.array(*columns)))


def data_dictionary(tables: dict[str, tuple[DataFrame, T.StructType]]) -> DataFrame:
    """The columns of all tables, each given with the schema stored with it."""
    return reduce(DataFrame.unionByName, [describe_columns(name, *table) for name, table in tables.items()])
