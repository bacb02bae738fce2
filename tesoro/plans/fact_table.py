"""Keeping one fact table up to date with the stored report pages.

``extend`` appends what the pages give, behind the rows the table already has, as the loaders always did.
``refresh`` replaces each report's lines by those of its newest usable page. Both read the pages once for all
levels and leave the table as it was if they fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tesoro.operators.facts import latest_facts_per_grain
from tesoro.operators.joins import checked_broadcast
from tesoro.operators.loads import facts_of
from tesoro.plans import sinks, versions
from tesoro.plans.ingest import LoadResult
from tesoro.schemas import FACT_COLUMNS, FACT_SCHEMA

#: Stored rows: their id and, if they came from a page, its id and the row there.
STORED_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("page_id", T.LongType()), T.StructField("row_no", T.IntegerType()), *FACT_SCHEMA.fields])
#: What one report page holds.
SLICE = ["nivel_gobierno", "ubigeo", "tipo_gasto", "acti_proy", "anio"]


def read(spark: SparkSession, table: str) -> DataFrame:
    return versions.read(spark, table, STORED_SCHEMA)


def _by_year(rows: DataFrame) -> DataFrame:
    """Rows brought together by year, a large one split over several tasks."""
    return rows.select(*STORED_SCHEMA.fieldNames()).hint("rebalance", "anio").sortWithinPartitions("anio", "ubigeo")


def start(facts: DataFrame, table: str) -> None:
    """Fills a table that has no rows yet with those of a fact table that knows no pages."""
    if versions.current_base(facts.sparkSession, table) is None:
        rows = facts.select("id", F.lit(None).cast("bigint").alias("page_id"), F.lit(None).cast("int").alias("row_no"), *FACT_COLUMNS)
        versions.replace(_by_year(rows), table, "anio")


def _append(rows: DataFrame, order: list[str], table: str) -> None:
    """Adds rows with ids greater than those there, rising in ``order``."""
    last = read(rows.sparkSession, table).agg(F.max("id")).first()[0]
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order, *SLICE)
    numbered = dealt.withColumn("id", F.monotonically_increasing_id() + F.lit(0 if last is None else last + 1))
    versions.add(_by_year(numbered), table, "anio")


def same_slice(left: DataFrame, right: DataFrame) -> F.Column:
    """Whether rows belong to the same report, nulls being equal."""
    same = F.lit(True)
    for c in SLICE:
        same = same & left[c].eqNullSafe(right[c])
    return same


def lacking(facts: DataFrame, exported: DataFrame, written: DataFrame) -> DataFrame:
    """The exported lines of reports of which ``facts`` has no row, each report's from the newest file with it.

    ``written`` has the time of each file; of files of the same time the greatest name counts.
    """
    reports = exported.select("file_name", *SLICE).distinct().join(written, "file_name")
    newest = reports.groupBy(*SLICE).agg(F.max_by("file_name", F.struct("written_at", "file_name")).alias("_file"))
    known = facts.select(*SLICE).distinct()
    wanted = newest.join(known, same_slice(newest, known), "left_anti")
    return exported.join(wanted, (exported["file_name"] == wanted["_file"]) & same_slice(exported, wanted), "left_semi")


def restore(rows: DataFrame, table: str) -> None:
    """Appends exported lines (``file_name``, ``record_no`` and the fact columns) to ``table``."""
    _append(rows.withColumns({"page_id": F.lit(None).cast("bigint"), "row_no": F.lit(None).cast("int")}), ["file_name", "record_no"], table)


def extend(result: LoadResult, table: str, errors: str) -> None:
    """Appends all rows of the result's accepted pages to ``table`` and what gave none to ``errors``.

    New ids are greater than those there and rise with fetch time, page and row: the rows are dealt
    into ranges in that order, and an id is the number of the range and the place in it. Ids have gaps.
    """
    done = result.parsed()
    _append(facts_of(done.loads, keep=("fetched_at",)), ["fetched_at", "page_id", "row_no"], table)
    sinks.append_errors(done.errors, errors)


def newest_usable(loads: DataFrame) -> DataFrame:
    """The loads of each address's newest page that gives facts."""
    usable = loads.where((F.col("status") == "ok") & (F.size("rows") > 0))
    newest = usable.groupBy("url").agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    return usable.join(newest, ["url", "page_id"], "left_semi")


def refreshed(facts: DataFrame, loads: DataFrame) -> DataFrame:
    """The lines of every slice: those of its newest usable page, or else its newest ones in ``facts``.

    Lines from pages have ``page_id`` and ``row_no``, the others keep their ``id``.
    """
    fresh = facts_of(newest_usable(loads)).withColumn("id", F.lit(None).cast("bigint"))
    # a slice is a request, so there are no more of them than places, years and reports
    renewed = checked_broadcast(fresh.select(*(F.col(c).alias(f"_{c}") for c in SLICE)).distinct())
    same = F.lit(True)
    for c in SLICE:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    kept = facts.join(renewed, same, "left_anti")
    from_pages = kept.where(F.col("id").isNull())
    loaded = latest_facts_per_grain(kept.where(F.col("id").isNotNull())).withColumns(
        {"page_id": F.lit(None).cast("bigint"), "row_no": F.lit(None).cast("int")})
    names = STORED_SCHEMA.fieldNames()
    return fresh.select(*names).unionByName(loaded.select(*names)).unionByName(from_pages.select(*names))


def refresh(result: LoadResult, table: str) -> None:
    """Replaces the table by its ``refreshed`` lines."""
    done = result.parsed()
    versions.replace(_by_year(refreshed(read(done.loads.sparkSession, table), done.loads)), table, "anio")
