"""Reading a relational query result into a partitioned DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str,
    num_partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``query`` in ``num_partitions`` parallel range scans.

    The bounds come from a MIN/MAX query that the database answers itself;
    rows outside them are still read by the first and last partitions.
    """
    props = dict(properties or {})
    sub = f"({query}) q"
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({partition_column}) lo, MAX({partition_column}) hi FROM {sub}) b", properties=props
    ).first()
    lo, hi = (bounds[0], bounds[1]) if bounds is not None else (None, None)
    if lo is None:
        return spark.read.jdbc(url, sub, properties=props)
    return spark.read.jdbc(
        url,
        sub,
        column=partition_column,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=num_partitions,
        properties=props,
    )
