"""Stored tables as Parquet: one ``<name>.parquet`` file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricemart.schemas import STORED_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table; the declared columns are selected so later
    projections prune the scan."""
    df = spark.read.parquet(table_path(data_dir, name))
    return as_stored(df, STORED_TABLES[name]) if name in STORED_TABLES else df


def as_stored(df: DataFrame, schema: StructType) -> DataFrame:
    """The declared columns with their types and comments."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema])


def period_scan(stage: DataFrame, periods: list[int]) -> DataFrame:
    """Stored stage rows of the listed periods, all columns, repeats kept.

    A literal IN list on the partition column prunes partitions of a
    partitioned stage and is pushed to the Parquet reader otherwise.
    """
    from pyspark.sql import functions as F

    if not periods:
        return stage.limit(0)
    return stage.where(F.col("month_id").isin([int(p) for p in periods]))


def stream_table(spark: SparkSession, data_dir: str, name: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A landed table read as a stream of its files.

    A table stored as a folder streams that folder; a table stored as one
    file streams the data folder filtered to that file name.  A batch takes
    all new files unless ``files_per_batch`` limits it.
    """
    path = table_path(data_dir, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)

