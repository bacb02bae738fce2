"""Spending lines of past years and of the open year side by side.

Past years live in the fact table and the open year in the published extract files. ``history_records``
gives the former in the records of the latter; ``combined_spending_lines`` puts both into one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesoro.operators.facts import latest_facts_per_grain
from tesoro.operators.joins import checked_broadcast
from tesoro.operators.ordering import number_within
from tesoro.plans.publish import level_of_path
from tesoro.schemas import EXTRACT_FIELDS
from tesoro.sources.files import extract_records, place_of_path

AMOUNTS = ("pim", "devengado", "girado")


def history_records(facts: DataFrame, years: tuple[int, int]) -> DataFrame:
    """The current fact lines of a range of years as extract records, numbered within each ``ubigeo``.

    Newest year first, then by scope, code, level and classification as text.
    """
    lines = latest_facts_per_grain(facts, AMOUNTS).where(F.col("anio").between(*years) & F.col("ubigeo").isNotNull())
    records = lines.select(
        "ubigeo", F.col("anio").cast("string").alias("a"), F.col("nivel_gobierno").alias("g"), F.col("tipo_gasto").alias("op"),
        F.col("codigo").alias("c"), *[F.col(name).cast("double").alias(to) for name, to in zip(AMOUNTS, "pdi")], F.col("acti_proy").alias("t"))
    fine = [F.col(name).asc_nulls_first() for name in ("c", "g", "op")]
    numbered = number_within(records, ["ubigeo"], ["a", "t"], fine, "position", [F.col("a").desc(), F.col("t").asc_nulls_first()])
    return numbered.select("ubigeo", "position", *EXTRACT_FIELDS)


def live_lines(published: DataFrame, mapping: DataFrame, year: int) -> DataFrame:
    """The records of one year in every file's newest readable version as spending lines.

    Of records with the same keys the last counts. Files of regions without a place code are left out.
    """
    read = published.select("file_path", "published_at", "publish_id", extract_records(F.col("body")).alias("records"))
    readable = F.when(F.col("records").isNotNull(), F.struct("published_at", "publish_id"))
    newest = read.groupBy("file_path").agg(F.max_by("records", readable).alias("records"))
    codes = checked_broadcast(mapping.select(F.col("pliego").cast("string").alias("place"), F.col("ubigeo").alias("_mapped")).dropna().distinct())
    is_region = F.coalesce(level_of_path(F.col("file_path")) == "region", F.lit(False))
    files = newest.withColumn("place", place_of_path(F.col("file_path"))).join(codes, "place", "left") \
        .withColumn("ubigeo", F.when(is_region, F.col("_mapped")).otherwise(F.col("place"))).where(F.col("ubigeo").isNotNull())
    rows = files.select("file_path", "ubigeo", F.posexplode("records").alias("_k", "r")).where(F.col("r.a") == str(year))
    last = rows.groupBy(
        F.col("r.g").alias("nivel_gobierno"), "ubigeo", F.col("r.op").alias("tipo_gasto"), F.col("r.t").alias("acti_proy"),
        F.col("r.c").alias("codigo"), "file_path").agg(F.max_by("r", "_k").alias("r"))
    return last.select("nivel_gobierno", "ubigeo", "tipo_gasto", "acti_proy", F.lit(year).cast("smallint").alias("anio"), "codigo", "file_path",
                       *[F.col(f"r.{field}").alias(name) for name, field in zip(AMOUNTS, "pdi")])


def combined_spending_lines(facts: DataFrame, published: DataFrame, mapping: DataFrame, year: int) -> DataFrame:
    """Fact lines up to the open ``year``, with the live files' lines in place of the table's where they have a report."""
    live = live_lines(published, mapping, year)
    table = latest_facts_per_grain(facts, AMOUNTS).where(F.col("anio") <= year).select(
        "nivel_gobierno", "ubigeo", "tipo_gasto", "acti_proy", "anio", "codigo", F.lit(None).cast("string").alias("file_path"),
        *[F.col(name).cast("double").alias(name) for name in AMOUNTS])
    keys = ["nivel_gobierno", "ubigeo", "tipo_gasto", "acti_proy", "anio"]
    held = live.select(*keys).distinct()
    same = F.lit(True)
    for name in keys:
        same = same & table[name].eqNullSafe(held[name])
    return table.join(held, same, "left_anti").unionByName(live)


# Reference SQL (DuckDB dialect) for ``history_records`` of 2016-2023.
HISTORY_RECORDS_SQL = """
WITH l AS (
  SELECT * FROM budget_facts WHERE anio BETWEEN 2016 AND 2023 AND ubigeo IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY nivel_gobierno, ubigeo, tipo_gasto, acti_proy, codigo, anio ORDER BY id DESC) = 1
)
SELECT ubigeo, CAST(row_number() OVER (PARTITION BY ubigeo ORDER BY anio DESC, acti_proy NULLS FIRST, codigo NULLS FIRST,
         nivel_gobierno NULLS FIRST, tipo_gasto NULLS FIRST) - 1 AS INTEGER) AS position,
       CAST(anio AS VARCHAR) AS a, nivel_gobierno AS g, tipo_gasto AS op, codigo AS c,
       CAST(pim AS DOUBLE) AS p, CAST(devengado AS DOUBLE) AS d, CAST(girado AS DOUBLE) AS i, acti_proy AS t
FROM l
"""
