"""Views of the loaded fact table: de-duplication, current versions and data quality.

The fact table has no key. Reruns append exact copies and reloads of the open
year append later amounts for the same grain, so most analyses start from
``latest_facts_per_grain``. Every operator here is a declarative aggregate or
window that Catalyst plans with map-side partial aggregation, so a hot place
is pre-aggregated in every task before its rows meet in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tesoro.functions.html import strip_space
from tesoro.operators.joins import checked_broadcast
from tesoro.schemas import AMOUNT_COLUMNS, GRAIN_COLUMNS, STORED_FACT_COLUMNS

DATA_COLUMNS = [c for c in STORED_FACT_COLUMNS if c != "id"]


def count_facts(facts: DataFrame) -> DataFrame:
    """All rows of the fact table, copies and rows with nulls included."""
    return facts.agg(F.count(F.lit(1)).alias("total"))


def dedup_facts(facts: DataFrame) -> DataFrame:
    """One row per distinct combination of the 15 data columns, with its copy count and smallest id."""
    agg = facts.groupBy(*DATA_COLUMNS).agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies")
    )
    return agg.select("first_id", "copies", *DATA_COLUMNS)


def latest_facts_per_grain(facts: DataFrame, values: tuple[str, ...] | None = None) -> DataFrame:
    """The most recently loaded row (greatest id) of each grain; null grain values form their own group.

    With ``values`` only these columns are read and returned beside the grain.
    """
    if values is not None:
        agg = facts.groupBy(*GRAIN_COLUMNS).agg(F.max_by(F.struct(*values), F.col("id")).alias("_row"))
        return agg.select(*GRAIN_COLUMNS, "_row.*")
    others = [c for c in STORED_FACT_COLUMNS if c not in GRAIN_COLUMNS]
    agg = facts.groupBy(*GRAIN_COLUMNS).agg(
        F.max_by(F.struct(*others), F.col("id")).alias("_row")
    )
    return agg.select(*[F.col(f"_row.{c}") if c in others else F.col(c) for c in STORED_FACT_COLUMNS])


def duplicate_load_report(facts: DataFrame) -> DataFrame:
    """Per place and year: rows, distinct rows, distinct grains, exact copies and superseded versions."""
    place_year = ["nivel_gobierno", "ubigeo", "anio"]
    distinct_rows = facts.groupBy(*DATA_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    grains = distinct_rows.groupBy(*GRAIN_COLUMNS).agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_d")
    )
    agg = grains.groupBy(*place_year).agg(
        F.sum("_n").alias("n_rows"), F.sum("_d").alias("n_distinct"), F.count(F.lit(1)).alias("n_grains")
    )
    return agg.select(
        *place_year, "n_rows", "n_distinct", "n_grains",
        (F.col("n_rows") - F.col("n_distinct")).alias("exact_copies"),
        (F.col("n_distinct") - F.col("n_grains")).alias("superseded"),
    )


# Rules of a valid fact row, tested in this order; the first broken one names the row.
def quality_reason() -> F.Column:
    c = F.col
    key_null = F.lit(False)
    for name in GRAIN_COLUMNS:
        key_null = key_null | c(name).isNull()
    amount_null = F.lit(False)
    for name in AMOUNT_COLUMNS:
        amount_null = amount_null | c(name).isNull()
    code_ok = ((c("tipo_gasto") == "c") & c("codigo").rlike(r"^[0-9]{4}\z")) | (
        (c("tipo_gasto") == "f") & c("codigo").rlike(r"^[0-9]{2}\z")
    )
    return (
        F.when(key_null, F.lit("null_key"))
        .when(~c("nivel_gobierno").isin("R", "M"), F.lit("bad_level"))
        .when(~c("ubigeo").rlike(r"^([0-9]{2}|[0-9]{4}|[0-9]{6})\z"), F.lit("bad_ubigeo"))
        .when(~c("tipo_gasto").isin("c", "f"), F.lit("bad_type"))
        .when(~c("acti_proy").isin("1", "2", "3"), F.lit("bad_scope"))
        .when(~code_ok, F.lit("bad_code"))
        .when(amount_null, F.lit("null_amount"))
        .when(c("avance").isNull(), F.lit("null_progress"))
    )


def fact_quality_quarantine(facts: DataFrame) -> DataFrame:
    """Every fact row's id with the first quality rule it breaks, null when valid."""
    return facts.select("id", quality_reason().alias("reason"))


def quarantined_rows(facts: DataFrame) -> DataFrame:
    """The rows that break a quality rule, whole, with their reason: the quarantine table."""
    return facts.withColumn("reason", quality_reason()).where(F.col("reason").isNotNull())


def progress_check(facts: DataFrame) -> DataFrame:
    """Rows whose printed progress differs from 100 * devengado / pim by more than rounding, 0.05.

    Compared in whole numbers, so a difference of exactly 0.05 is rounding.
    """
    gap = F.abs((F.col("avance") * 10).cast("decimal(5,0)") * F.col("pim").cast("decimal(19,0)") - F.lit(1000).cast("decimal(4,0)") * F.col("devengado").cast("decimal(19,0)"))
    computed = F.lit(100.0) * F.col("devengado").cast("double") / F.col("pim").cast("double")
    rows = facts.where(
        F.col("avance").isNotNull() & F.col("pim").isNotNull() & F.col("devengado").isNotNull()
        & (F.col("pim") > 0) & (2 * gap > F.col("pim"))
    ).select("id", "avance", computed.alias("computed"))
    return rows.withColumn("diff", F.col("avance").cast("double") - F.col("computed"))


def orphan_fact_places(facts: DataFrame, places: DataFrame, mapping: DataFrame) -> DataFrame:
    """Fact places unknown for their level: R must be a mapped regional code, M a listed place."""
    known = mapping.select(F.lit("R").alias("nivel_gobierno"), "ubigeo").unionByName(
        places.where(F.col("level").isin("province", "district")).select(
            F.lit("M").alias("nivel_gobierno"), "ubigeo"
        )
    ).where(F.col("ubigeo").isNotNull()).distinct()
    counts = facts.groupBy("nivel_gobierno", "ubigeo").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(checked_broadcast(known), ["nivel_gobierno", "ubigeo"], "left_anti")


def normalized_text(text: F.Column) -> F.Column:
    """Description text without outer whitespace, upper-cased (Unicode aware, accents kept)."""
    return F.upper(strip_space(text))


def code_catalog(facts: DataFrame) -> DataFrame:
    """One description per code: the most common exact spelling, ties to the smaller string."""
    spellings = facts.where(
        F.col("tipo_gasto").isNotNull() & F.col("codigo").isNotNull() & F.col("descri").isNotNull()
    ).groupBy("tipo_gasto", "codigo", "descri").agg(F.count(F.lit(1)).alias("_n"))
    return spellings.groupBy("tipo_gasto", "codigo").agg(
        F.min_by("descri", F.struct(-F.col("_n"), F.col("descri"))).alias("descri"),
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_variants"),
        F.count_distinct(normalized_text(F.col("descri"))).alias("n_normalized"),
    )


def description_variants(facts: DataFrame) -> DataFrame:
    """Every spelling of codes that have at least two distinct descriptions."""
    spellings = facts.where(F.col("descri").isNotNull()).groupBy(
        "tipo_gasto", "codigo", "descri"
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    per_code = Window.partitionBy("tipo_gasto", "codigo")
    return spellings.withColumn("_k", F.count(F.lit(1)).over(per_code)).where("_k >= 2").select(
        "tipo_gasto", "codigo", "descri", normalized_text(F.col("descri")).alias("normalized"), "n_rows"
    )


SLICES = [t + a for t in ("c", "f") for a in ("1", "2", "3")]


def slice_completeness(facts: DataFrame) -> DataFrame:
    """Per place and year, which of the six classification-scope slices have facts."""
    valid = F.col("tipo_gasto").isin("c", "f") & F.col("acti_proy").isin("1", "2", "3")
    present = facts.where(
        F.col("nivel_gobierno").isNotNull() & F.col("ubigeo").isNotNull() & F.col("anio").isNotNull()
    ).groupBy("nivel_gobierno", "ubigeo", "anio").agg(
        F.collect_set(F.when(valid, F.concat("tipo_gasto", "acti_proy"))).alias("_have")
    )
    all_slices = F.array(*[F.lit(s) for s in SLICES])
    return present.select(
        "nivel_gobierno", "ubigeo", "anio",
        F.size("_have").cast("int").alias("n_slices"),
        F.array_sort(F.array_except(all_slices, F.col("_have"))).alias("missing"),
        (F.size("_have") == 6).alias("complete"),
    )


# --- Reference SQL (DuckDB dialect) stating what the queries above return -----------------------

_DATA_COLS_SQL = ", ".join(DATA_COLUMNS)
_GRAIN_SQL = ", ".join(GRAIN_COLUMNS)
# Unicode whitespace as Java's (?U)\s sees it, written for the RE2 engine.
_WS = r"[\s\p{Z}\x{000B}\x{0085}]"

COUNT_FACTS_SQL = "SELECT count(*) AS total FROM budget_facts"

DEDUP_FACTS_SQL = f"""
SELECT min(id) AS first_id, count(*) AS copies, {_DATA_COLS_SQL}
FROM budget_facts GROUP BY {_DATA_COLS_SQL}
"""

LATEST_FACTS_PER_GRAIN_SQL = f"""
SELECT {", ".join(STORED_FACT_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY {_GRAIN_SQL} ORDER BY id DESC) AS rn FROM budget_facts
) WHERE rn = 1
"""

DUPLICATE_LOAD_REPORT_SQL = f"""
WITH d AS (SELECT {_DATA_COLS_SQL}, count(*) AS c FROM budget_facts GROUP BY {_DATA_COLS_SQL}),
g AS (SELECT {_GRAIN_SQL}, sum(c) AS n, count(*) AS k FROM d GROUP BY {_GRAIN_SQL})
SELECT nivel_gobierno, ubigeo, anio, CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(k) AS BIGINT) AS n_distinct,
       count(*) AS n_grains, CAST(sum(n) - sum(k) AS BIGINT) AS exact_copies,
       CAST(sum(k) - count(*) AS BIGINT) AS superseded
FROM g GROUP BY nivel_gobierno, ubigeo, anio
"""

FACT_QUALITY_QUARANTINE_SQL = """
SELECT id, CASE
  WHEN nivel_gobierno IS NULL OR ubigeo IS NULL OR tipo_gasto IS NULL OR acti_proy IS NULL
       OR anio IS NULL OR codigo IS NULL THEN 'null_key'
  WHEN nivel_gobierno NOT IN ('R', 'M') THEN 'bad_level'
  WHEN NOT regexp_full_match(ubigeo, '[0-9]{2}|[0-9]{4}|[0-9]{6}') THEN 'bad_ubigeo'
  WHEN tipo_gasto NOT IN ('c', 'f') THEN 'bad_type'
  WHEN acti_proy NOT IN ('1', '2', '3') THEN 'bad_scope'
  WHEN NOT ((tipo_gasto = 'c' AND regexp_full_match(codigo, '[0-9]{4}'))
            OR (tipo_gasto = 'f' AND regexp_full_match(codigo, '[0-9]{2}'))) THEN 'bad_code'
  WHEN pia IS NULL OR pim IS NULL OR certi IS NULL OR comp_anua IS NULL OR eje_aten_comp_men IS NULL
       OR devengado IS NULL OR girado IS NULL THEN 'null_amount'
  WHEN avance IS NULL THEN 'null_progress'
END AS reason
FROM budget_facts
"""

PROGRESS_CHECK_SQL = """
SELECT id, avance, 100.0 * CAST(devengado AS DOUBLE) / CAST(pim AS DOUBLE) AS computed,
       CAST(avance AS DOUBLE) - 100.0 * CAST(devengado AS DOUBLE) / CAST(pim AS DOUBLE) AS diff
FROM budget_facts
WHERE avance IS NOT NULL AND pim IS NOT NULL AND devengado IS NOT NULL AND pim > 0
  AND 2 * abs(CAST(avance * 10 AS HUGEINT) * pim - 1000 * CAST(devengado AS HUGEINT)) > pim
"""

ORPHAN_FACT_PLACES_SQL = """
WITH known AS (
  SELECT 'R' AS nivel_gobierno, ubigeo FROM regional_mapping
  UNION SELECT 'M', ubigeo FROM places WHERE level IN ('province', 'district') AND ubigeo IS NOT NULL
)
SELECT f.nivel_gobierno, f.ubigeo, count(*) AS n_rows FROM budget_facts f
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.nivel_gobierno = f.nivel_gobierno AND k.ubigeo = f.ubigeo)
GROUP BY f.nivel_gobierno, f.ubigeo
"""

CODE_CATALOG_SQL = f"""
WITH s AS (
  SELECT tipo_gasto, codigo, descri, count(*) AS n FROM budget_facts
  WHERE tipo_gasto IS NOT NULL AND codigo IS NOT NULL AND descri IS NOT NULL
  GROUP BY tipo_gasto, codigo, descri
), r AS (
  SELECT *, row_number() OVER (PARTITION BY tipo_gasto, codigo ORDER BY n DESC, descri ASC) AS rn FROM s
)
SELECT tipo_gasto, codigo, max(CASE WHEN rn = 1 THEN descri END) AS descri, CAST(sum(n) AS BIGINT) AS n_rows,
       count(*) AS n_variants,
       count(DISTINCT upper(regexp_replace(descri, '^{_WS}+|{_WS}+$', '', 'g'))) AS n_normalized
FROM r GROUP BY tipo_gasto, codigo
"""

DESCRIPTION_VARIANTS_SQL = f"""
WITH s AS (
  SELECT tipo_gasto, codigo, descri, count(*) AS n_rows FROM budget_facts WHERE descri IS NOT NULL
  GROUP BY tipo_gasto, codigo, descri
)
SELECT tipo_gasto, codigo, descri, upper(regexp_replace(descri, '^{_WS}+|{_WS}+$', '', 'g')) AS normalized, n_rows
FROM (SELECT *, count(*) OVER (PARTITION BY tipo_gasto, codigo) AS k FROM s) WHERE k >= 2
"""

SLICE_COMPLETENESS_SQL = """
WITH have AS (
  SELECT nivel_gobierno, ubigeo, anio,
         list(DISTINCT tipo_gasto || acti_proy) FILTER (
           WHERE tipo_gasto IN ('c', 'f') AND acti_proy IN ('1', '2', '3')) AS h
  FROM budget_facts
  WHERE nivel_gobierno IS NOT NULL AND ubigeo IS NOT NULL AND anio IS NOT NULL
  GROUP BY nivel_gobierno, ubigeo, anio
)
SELECT nivel_gobierno, ubigeo, anio, CAST(len(coalesce(h, [])) AS INTEGER) AS n_slices,
       list_sort(list_filter(['c1', 'c2', 'c3', 'f1', 'f2', 'f3'], lambda x: NOT list_contains(coalesce(h, []), x))) AS missing,
       len(coalesce(h, [])) = 6 AS complete
FROM have
"""
