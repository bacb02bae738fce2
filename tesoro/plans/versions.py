"""Tables that grow by whole loads or are replaced at once, with readers never seeing half of either.

A table is a folder with a folder ``base=<n>`` for each time it was replaced, and in it one folder
``load=<n>`` for what it began with and for each load added since. Spark marks a load's folder as complete
when its write has ended, and only complete ones count: the table is the newest base whose first load is
complete, with all its complete loads. What a failed run leaves behind is never read, and older bases stay
until someone removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tesoro.sources import fs


def _numbers(spark: SparkSession, folder: str, kind: str) -> list[int]:
    names = [name.partition("=") for name in fs.list_dirs(spark, folder)]
    return sorted(int(number) for own, _, number in names if own == kind and number.isdigit())


def _complete(spark: SparkSession, base: str) -> list[int]:
    return [k for k in _numbers(spark, base, "load") if fs.exists(spark, f"{base}/load={k}/_SUCCESS")]


def current_base(spark: SparkSession, table: str) -> str | None:
    """The folder of the table's present contents; None before the first complete write."""
    for number in reversed(_numbers(spark, table, "base")):
        if _complete(spark, f"{table}/base={number}")[:1] == [0]:
            return f"{table}/base={number}"
    return None


def replace(rows: DataFrame, table: str, partition_by: str) -> None:
    """Makes ``rows``, which may be read from the table itself, its whole contents."""
    number = max(_numbers(rows.sparkSession, table, "base"), default=-1) + 1
    rows.write.mode("error").partitionBy(partition_by).parquet(f"{table}/base={number}/load=0")


def add(rows: DataFrame, table: str, partition_by: str) -> None:
    base = current_base(rows.sparkSession, table)
    if base is None:
        return replace(rows, table, partition_by)
    number = _numbers(rows.sparkSession, base, "load")[-1] + 1
    rows.write.mode("error").partitionBy(partition_by).parquet(f"{base}/load={number}")


def read(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The table's present rows; none before the first complete write."""
    base = current_base(spark, table)
    if base is None:
        return spark.createDataFrame([], schema)
    loads = [f"{base}/load={k}" for k in _complete(spark, base)]
    return spark.read.schema(schema).option("basePath", table).parquet(*loads).select(*schema.fieldNames())
