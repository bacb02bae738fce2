"""Reading the stored tables a job works on.

Every table is one Parquet dataset named after the table inside a folder the
caller supplies. Reads are lazy, so Catalyst prunes columns and pushes filters
down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table ``name`` of ``folder`` as a lazy DataFrame."""
    return spark.read.parquet(table_path(folder, name))


def spread_small_scan(df: DataFrame) -> DataFrame:
    """A table scanned in fewer splits than there are cores, spread round-robin over all cores.

    Page parsing is CPU-bound; a small table stored as one file would otherwise
    be parsed by one task. A large table already arrives in many splits and is
    returned unchanged, so its bodies are not shuffled. Only a plain file scan
    is inspected here, which runs nothing.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def report_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored report pages; a table smaller than one split per core is spread over all cores."""
    return spread_small_scan(read_table(spark, folder, "report_pages"))


def budget_facts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "budget_facts")


def places(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "places")


def regional_mapping(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "regional_mapping")


def directory_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "directory_files")


def extract_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "extract_files")


def csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "csv_exports")


def published_extracts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "published_extracts")
