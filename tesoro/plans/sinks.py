"""Writing and reading the tables the jobs produce.

The fact table is Parquet partitioned by year, so the spending query prunes
whole years and files stay sorted by place within a year. Reads give an
explicit schema, so partition values like ``2016`` and codes like ``01`` keep
their declared types instead of being inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tesoro.schemas import FACT_SCHEMA, PAGE_ERROR_COLUMNS

# Fact rows as written by the loaders: the page and row they came from, the load, the 15 columns.
LOADED_FACT_SCHEMA = T.StructType(
    [T.StructField("page_id", T.LongType()), T.StructField("row_no", T.IntegerType()),
     T.StructField("load_id", T.StringType())]
    + [f for f in FACT_SCHEMA.fields if f.name != "anio"]
    + [T.StructField("anio", T.ShortType())]
)

PAGE_ERROR_SCHEMA = T.StructType([
    T.StructField("level", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("page_id", T.LongType()), T.StructField("ubigeo", T.StringType()),
    T.StructField("gasto", T.StringType()), T.StructField("ap", T.StringType()),
    T.StructField("anio", T.ShortType()), T.StructField("reason", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
])

AUDIT_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("ubigeo", T.StringType()),
    T.StructField("url", T.StringType()), T.StructField("n_rows", T.LongType()),
    T.StructField("loaded_at", T.StringType()),
])


def append_facts(facts: DataFrame, target: str, load_id: str) -> None:
    """Appends fact rows (page_id, row_no, 15 columns) to the year-partitioned fact table.

    Rows are brought together by year, but a large year is split over several tasks.
    """
    rows = facts.withColumn("load_id", F.lit(load_id)).select(*LOADED_FACT_SCHEMA.fieldNames())
    rows.hint("rebalance", "anio").sortWithinPartitions("anio", "ubigeo").write.mode("append") \
        .partitionBy("anio").parquet(target)


def read_facts(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(LOADED_FACT_SCHEMA).parquet(target)


def append_errors(errors: DataFrame, target: str) -> None:
    errors.select(*PAGE_ERROR_COLUMNS).write.mode("append").parquet(target)


def read_errors(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(PAGE_ERROR_SCHEMA).parquet(target)


def append_audit(audit: DataFrame, target: str) -> None:
    audit.select(*AUDIT_SCHEMA.fieldNames()).write.mode("append").parquet(target)


def read_audit(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(AUDIT_SCHEMA).parquet(target)


def write_jdbc(facts: DataFrame, url: str, table: str, properties: dict | None = None,
               batch_size: int = 10_000) -> None:
    """Appends fact rows to a database table through JDBC, in batches per task."""
    writer = facts.write.mode("append").format("jdbc").option("url", url).option("dbtable", table) \
        .option("batchsize", str(batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
