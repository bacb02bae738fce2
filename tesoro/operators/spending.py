"""Spending analyses over the current version of each fact line.

Fact rows overlap by design: scope ``1`` holds scopes ``2`` and ``3``, and the
category (``c``) and function (``f``) classifications describe the same money.
Totals therefore take one classification and one scope (``c``, ``1``) so each
amount is counted once. Windows here partition by place-year or code-year
groups whose size is bounded by the number of codes or places, never by the
number of loads, because ``latest_facts_per_grain`` collapses reloads first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tesoro.operators.facts import latest_facts_per_grain
from tesoro.schemas import GRAIN_COLUMNS

PLACE_YEAR = ["nivel_gobierno", "ubigeo", "anio"]


def _z(name: str) -> F.Column:
    return F.coalesce(F.col(name), F.lit(0))


def _rate(num: str, den: str) -> F.Column:
    return F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den).cast("double"))


def spending_totals_by_level_year(facts: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Budget, accrued and paid per level, place and year, from category lines of scope 1."""
    latest = latest if latest is not None else latest_facts_per_grain(facts, ("pia", "pim", "devengado", "girado"))
    lines = latest.where((F.col("tipo_gasto") == "c") & (F.col("acti_proy") == "1"))
    for name in GRAIN_COLUMNS:
        lines = lines.where(F.col(name).isNotNull())
    return lines.groupBy(*PLACE_YEAR).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(_z("pia")).alias("pia"),
        F.sum(_z("pim")).alias("pim"),
        F.sum(_z("devengado")).alias("devengado"),
        F.sum(_z("girado")).alias("girado"),
    )


def execution_rate_by_place_year(facts: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Share of the modified budget accrued and paid per place and year (null when pim is 0)."""
    totals = totals if totals is not None else spending_totals_by_level_year(facts)
    return totals.select(
        *PLACE_YEAR, "pim", "devengado",
        _rate("devengado", "pim").alias("exec_rate"),
        _rate("girado", "pim").alias("paid_rate"),
    )


def district_rates(facts: DataFrame) -> DataFrame:
    """Execution rates of municipal districts (6-digit places) with a defined rate."""
    rates = execution_rate_by_place_year(facts)
    return rates.where(
        (F.col("nivel_gobierno") == "M") & F.col("ubigeo").rlike("^[0-9]{6}$") & F.col("exec_rate").isNotNull()
    )


def top_codes_per_place_year(facts: DataFrame, k: int = 5) -> DataFrame:
    """The k largest lines by accrued amount per place, classification and year (scope 1).

    The rank filter lets Catalyst cut each group to k rows before the shuffle.
    """
    lines = latest_facts_per_grain(facts, ("pim", "devengado")).where(F.col("acti_proy") == "1")
    order = Window.partitionBy("nivel_gobierno", "ubigeo", "tipo_gasto", "anio").orderBy(
        F.col("devengado").desc_nulls_last(), F.col("codigo").asc_nulls_first()
    )
    ranked = lines.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(
        "nivel_gobierno", "ubigeo", "tipo_gasto", "anio", F.col("rank").cast("int"),
        "codigo", "devengado", "pim",
    )


def year_over_year_change(facts: DataFrame) -> DataFrame:
    """Each line's budget and accrued change against the same line exactly one year earlier."""
    lines = latest_facts_per_grain(facts, ("pim", "devengado")).where(F.col("anio").isNotNull())
    line = Window.partitionBy("nivel_gobierno", "ubigeo", "tipo_gasto", "acti_proy", "codigo").orderBy("anio")
    prev_is_adjacent = F.lag("anio").over(line) == F.col("anio") - 1
    out = lines.select(
        "nivel_gobierno", "ubigeo", "tipo_gasto", "acti_proy", "codigo", "anio", "pim", "devengado",
        F.when(prev_is_adjacent, F.lag("pim").over(line)).alias("prev_pim"),
        F.when(prev_is_adjacent, F.lag("devengado").over(line)).alias("prev_dev"),
    )
    return out.select(
        "nivel_gobierno", "ubigeo", "tipo_gasto", "acti_proy", "codigo", "anio",
        "pim", "prev_pim", (F.col("pim") - F.col("prev_pim")).alias("pim_change"),
        "devengado", "prev_dev", (F.col("devengado") - F.col("prev_dev")).alias("dev_change"),
    )


def district_rank_in_province(facts: DataFrame) -> DataFrame:
    """Districts ranked within their province by execution rate per year (ties share a rank)."""
    rates = district_rates(facts).withColumn("prov", F.substring("ubigeo", 1, 4))
    group = Window.partitionBy("prov", "anio")
    return rates.select(
        "prov", "anio", "ubigeo", "exec_rate",
        F.rank().over(group.orderBy(F.col("exec_rate").desc())).cast("int").alias("rank"),
        F.count(F.lit(1)).over(group).alias("n_districts"),
    )


def spending_cube(facts: DataFrame) -> DataFrame:
    """Accrued totals over every subset of (level, year, classification), scope 1 lines."""
    lines = latest_facts_per_grain(facts, ("pim", "devengado")).where(
        (F.col("acti_proy") == "1") & F.col("nivel_gobierno").isNotNull()
        & F.col("anio").isNotNull() & F.col("tipo_gasto").isNotNull()
    )
    return lines.cube("nivel_gobierno", "anio", "tipo_gasto").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(_z("pim")).alias("pim"),
        F.sum(_z("devengado")).alias("devengado"),
    )


def function_share(facts: DataFrame) -> DataFrame:
    """Each function's share of its place-year's accrued spending (scope 1 function lines)."""
    lines = latest_facts_per_grain(facts, ("devengado",)).where(
        (F.col("tipo_gasto") == "f") & (F.col("acti_proy") == "1") & F.col("devengado").isNotNull()
    )
    total = F.sum("devengado").over(Window.partitionBy(*PLACE_YEAR))
    return lines.select(
        *PLACE_YEAR, "codigo", "devengado",
        F.when(total != 0, F.col("devengado").cast("double") / total.cast("double")).alias("share"),
    )


def scope_reconciliation(facts: DataFrame) -> DataFrame:
    """Per line with a scope-1 row: its amounts against the sum of its project and activity rows."""
    lines = latest_facts_per_grain(facts, ("pim", "devengado"))
    is_all = F.col("acti_proy") == "1"
    is_part = F.col("acti_proy").isin("2", "3")
    agg = lines.groupBy("nivel_gobierno", "ubigeo", "tipo_gasto", "anio", "codigo").agg(
        F.max(is_all).alias("_has_all"),
        F.max(F.when(is_all, F.col("pim"))).alias("pim_all"),
        F.sum(F.when(is_part, _z("pim")).otherwise(0)).alias("pim_parts"),
        F.max(F.when(is_all, F.col("devengado"))).alias("dev_all"),
        F.sum(F.when(is_part, _z("devengado")).otherwise(0)).alias("dev_parts"),
    )
    return agg.where("_has_all").select(
        "nivel_gobierno", "ubigeo", "tipo_gasto", "anio", "codigo", "pim_all", "pim_parts", "dev_all", "dev_parts",
        (F.col("pim_all").eqNullSafe(F.col("pim_parts")) & F.col("dev_all").eqNullSafe(F.col("dev_parts"))).alias("ok"),
    )


def classification_reconciliation(facts: DataFrame) -> DataFrame:
    """Per place, year and scope: category totals against function totals."""
    lines = latest_facts_per_grain(facts, ("pim", "devengado")).where(F.col("tipo_gasto").isin("c", "f"))

    def side(tipo: str, name: str) -> F.Column:
        return F.sum(F.when(F.col("tipo_gasto") == tipo, _z(name)).otherwise(0))

    agg = lines.groupBy("nivel_gobierno", "ubigeo", "anio", "acti_proy").agg(
        side("c", "pim").alias("pim_c"), side("f", "pim").alias("pim_f"),
        side("c", "devengado").alias("dev_c"), side("f", "devengado").alias("dev_f"),
    )
    return agg.withColumn(
        "ok", (F.col("pim_c") == F.col("pim_f")) & (F.col("dev_c") == F.col("dev_f"))
    )


def district_province_reconciliation(facts: DataFrame) -> DataFrame:
    """Per province and year: the province's own totals beside the sum over its districts."""
    totals = spending_totals_by_level_year(facts).where(F.col("nivel_gobierno") == "M")
    is_prov = F.col("ubigeo").rlike("^[0-9]{4}$")
    is_dist = F.col("ubigeo").rlike("^[0-9]{6}$")
    agg = totals.where(is_prov | is_dist).groupBy(
        F.substring("ubigeo", 1, 4).alias("prov"), "anio"
    ).agg(
        F.max(F.when(is_prov, F.col("pim"))).alias("prov_pim"),
        F.sum(F.when(is_dist, F.col("pim"))).alias("dist_pim"),
        F.max(F.when(is_prov, F.col("devengado"))).alias("prov_dev"),
        F.sum(F.when(is_dist, F.col("devengado"))).alias("dist_dev"),
        F.count(F.when(is_dist, F.lit(1))).alias("n_districts"),
    )
    return agg.select("prov", "anio", "prov_pim", "dist_pim", "prov_dev", "dist_dev", "n_districts")


def place_spending_trend(facts: DataFrame) -> DataFrame:
    """Accrued amount of every scope-1 line beside that of the year before, with codes that appear or vanish.

    A code appears if its place has lines in the year before, but not this one, and vanishes if that holds
    for the year after. Both are null if the place has no lines at all in that year.
    """
    place = ["nivel_gobierno", "ubigeo", "tipo_gasto"]
    lines = latest_facts_per_grain(facts, ("devengado",)).where((F.col("acti_proy") == "1") & F.col("anio").isNotNull())

    def beside(keys: list[str], years: int):
        # a place's lines are bounded by codes and years
        return Window.partitionBy(*keys).orderBy(F.col("anio").cast("int")).rangeBetween(years, years)

    def lacking(years: int) -> F.Column:
        return F.when(F.count(F.lit(1)).over(beside(place, years)) > 0, F.count(F.lit(1)).over(beside([*place, "codigo"], years)) == 0)

    before = F.first("devengado").over(beside([*place, "codigo"], -1))
    growth = (F.col("devengado").cast("double") - F.col("prev_devengado")) / F.col("prev_devengado")
    return lines.select(*place, "codigo", "anio", "devengado", before.alias("prev_devengado"), lacking(-1).alias("appears"), lacking(1).alias("vanishes")).select(
        *place, "codigo", "anio", "devengado", "prev_devengado", F.when(F.col("prev_devengado") != 0, growth).alias("growth"), "appears", "vanishes")


def outlier_lines(facts: DataFrame, min_lines: int = 20, threshold: float = 5.0) -> DataFrame:
    """Municipal scope-1 lines whose log budget is far from the median of the same code and year.

    Score is (x - median) / MAD with x = ln(pim), over groups of at least
    ``min_lines`` lines; lines beyond ``threshold`` MADs are returned. A group
    is one code in one year, bounded by the number of places.
    """
    lines = latest_facts_per_grain(facts, ("pim",)).where(
        (F.col("acti_proy") == "1") & (F.col("nivel_gobierno") == "M") & (F.col("pim") > 0)
    ).select("ubigeo", "tipo_gasto", "codigo", "anio", "pim", F.ln(F.col("pim").cast("double")).alias("x"))
    group = Window.partitionBy("tipo_gasto", "codigo", "anio")
    lines = lines.withColumn("_n", F.count(F.lit(1)).over(group)).where(F.col("_n") >= min_lines)
    lines = lines.withColumn("_med", F.percentile(F.col("x"), 0.5).over(group))
    lines = lines.withColumn("_dev", F.abs(F.col("x") - F.col("_med")))
    lines = lines.withColumn("_mad", F.percentile(F.col("_dev"), 0.5).over(group))
    flagged = lines.where((F.col("_mad") > 0) & (F.col("_dev") > threshold * F.col("_mad")))
    return flagged.select(
        "ubigeo", "tipo_gasto", "codigo", "anio", "pim",
        ((F.col("x") - F.col("_med")) / F.col("_mad")).alias("score"),
    )


def approx_distinct_grains(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an HyperLogLog++ estimate of distinct lines per year and level, in one aggregate."""
    return facts.groupBy("anio", "nivel_gobierno").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(F.struct("ubigeo", "tipo_gasto", "acti_proy", "codigo"), rsd).alias("approx_grains"),
    )


DECILES = [round(i / 10, 1) for i in range(1, 10)]


def approx_execution_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of district execution rates per year (Greenwald-Khanna sketches)."""
    rates = district_rates(facts)
    agg = rates.groupBy("anio").agg(
        F.percentile_approx("exec_rate", DECILES, accuracy).alias("_values"),
        F.count(F.lit(1)).alias("n_places"),
    )
    qs = F.array(*[F.lit(q) for q in DECILES])
    zipped = agg.select("anio", "n_places", F.arrays_zip(qs.alias("q"), F.col("_values").alias("value")).alias("_z"))
    return zipped.select("anio", F.inline("_z"), "n_places").select("anio", "q", "value", "n_places")


def approx_top_spenders(facts: DataFrame, share: float = 0.015) -> DataFrame:
    """Places whose accrued spending exceeds ``share`` of their year's total.

    Totals per place and year come from a partial (map-side) aggregate, so the
    result is exact; the year's total joins back through a window over at
    most one row per place.
    """
    totals = spending_totals_by_level_year(facts)
    year_total = F.sum("devengado").over(Window.partitionBy("anio"))
    heavy = totals.withColumn("_total", year_total).where(
        F.col("devengado").cast("double") > F.lit(share) * F.col("_total").cast("double")
    )
    return heavy.select("anio", "nivel_gobierno", "ubigeo", F.col("devengado").alias("approx_dev"))


# --- Reference SQL (DuckDB dialect) stating what the queries above return -----------------------

_LATEST = """latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY nivel_gobierno, ubigeo, tipo_gasto, acti_proy, anio, codigo ORDER BY id DESC) AS rn
    FROM budget_facts) WHERE rn = 1
)"""

_TOTALS = _LATEST + """, totals AS (
  SELECT nivel_gobierno, ubigeo, anio, count(*) AS n_lines,
         CAST(sum(coalesce(pia, 0)) AS BIGINT) AS pia, CAST(sum(coalesce(pim, 0)) AS BIGINT) AS pim,
         CAST(sum(coalesce(devengado, 0)) AS BIGINT) AS devengado, CAST(sum(coalesce(girado, 0)) AS BIGINT) AS girado
  FROM latest
  WHERE tipo_gasto = 'c' AND acti_proy = '1' AND nivel_gobierno IS NOT NULL AND ubigeo IS NOT NULL
    AND anio IS NOT NULL AND codigo IS NOT NULL
  GROUP BY nivel_gobierno, ubigeo, anio
)"""

_RATES = _TOTALS + """, rates AS (
  SELECT nivel_gobierno, ubigeo, anio, pim, devengado,
         CASE WHEN pim <> 0 THEN CAST(devengado AS DOUBLE) / CAST(pim AS DOUBLE) END AS exec_rate,
         CASE WHEN pim <> 0 THEN CAST(girado AS DOUBLE) / CAST(pim AS DOUBLE) END AS paid_rate
  FROM totals
)"""

SPENDING_TOTALS_BY_LEVEL_YEAR_SQL = "WITH " + _TOTALS + " SELECT * FROM totals"

EXECUTION_RATE_BY_PLACE_YEAR_SQL = "WITH " + _RATES + " SELECT * FROM rates"

TOP_CODES_PER_PLACE_YEAR_SQL = "WITH " + _LATEST + """
SELECT nivel_gobierno, ubigeo, tipo_gasto, anio, CAST(rank AS INTEGER) AS rank, codigo, devengado, pim FROM (
  SELECT *, row_number() OVER (PARTITION BY nivel_gobierno, ubigeo, tipo_gasto, anio
                               ORDER BY devengado DESC NULLS LAST, codigo ASC NULLS FIRST) AS rank
  FROM latest WHERE acti_proy = '1') WHERE rank <= 5
"""

YEAR_OVER_YEAR_CHANGE_SQL = "WITH " + _LATEST + """
SELECT l.nivel_gobierno, l.ubigeo, l.tipo_gasto, l.acti_proy, l.codigo, l.anio,
       l.pim, p.pim AS prev_pim, l.pim - p.pim AS pim_change,
       l.devengado, p.devengado AS prev_dev, l.devengado - p.devengado AS dev_change
FROM latest l LEFT JOIN latest p
  ON p.nivel_gobierno IS NOT DISTINCT FROM l.nivel_gobierno AND p.ubigeo IS NOT DISTINCT FROM l.ubigeo
 AND p.tipo_gasto IS NOT DISTINCT FROM l.tipo_gasto AND p.acti_proy IS NOT DISTINCT FROM l.acti_proy
 AND p.codigo IS NOT DISTINCT FROM l.codigo AND p.anio = l.anio - 1
WHERE l.anio IS NOT NULL
"""

DISTRICT_RANK_IN_PROVINCE_SQL = "WITH " + _RATES + """
SELECT substr(ubigeo, 1, 4) AS prov, anio, ubigeo, exec_rate,
       CAST(rank() OVER (PARTITION BY substr(ubigeo, 1, 4), anio ORDER BY exec_rate DESC) AS INTEGER) AS rank,
       count(*) OVER (PARTITION BY substr(ubigeo, 1, 4), anio) AS n_districts
FROM rates
WHERE nivel_gobierno = 'M' AND regexp_full_match(ubigeo, '[0-9]{6}') AND exec_rate IS NOT NULL
"""

SPENDING_CUBE_SQL = "WITH " + _LATEST + """
SELECT nivel_gobierno, anio, tipo_gasto,
       CAST(grouping(nivel_gobierno, anio, tipo_gasto) AS INTEGER) AS grouping_id,
       count(*) AS n_rows, CAST(sum(coalesce(pim, 0)) AS BIGINT) AS pim,
       CAST(sum(coalesce(devengado, 0)) AS BIGINT) AS devengado
FROM latest
WHERE acti_proy = '1' AND nivel_gobierno IS NOT NULL AND anio IS NOT NULL AND tipo_gasto IS NOT NULL
GROUP BY CUBE (nivel_gobierno, anio, tipo_gasto)
"""

FUNCTION_SHARE_SQL = "WITH " + _LATEST + """
SELECT nivel_gobierno, ubigeo, anio, codigo, devengado,
       CASE WHEN sum(devengado) OVER w <> 0
            THEN CAST(devengado AS DOUBLE) / CAST(sum(devengado) OVER w AS DOUBLE) END AS share
FROM latest
WHERE tipo_gasto = 'f' AND acti_proy = '1' AND devengado IS NOT NULL
WINDOW w AS (PARTITION BY nivel_gobierno, ubigeo, anio)
"""

SCOPE_RECONCILIATION_SQL = "WITH " + _LATEST + """
SELECT nivel_gobierno, ubigeo, tipo_gasto, anio, codigo,
       max(CASE WHEN acti_proy = '1' THEN pim END) AS pim_all,
       CAST(sum(CASE WHEN acti_proy IN ('2', '3') THEN coalesce(pim, 0) ELSE 0 END) AS BIGINT) AS pim_parts,
       max(CASE WHEN acti_proy = '1' THEN devengado END) AS dev_all,
       CAST(sum(CASE WHEN acti_proy IN ('2', '3') THEN coalesce(devengado, 0) ELSE 0 END) AS BIGINT) AS dev_parts,
       (max(CASE WHEN acti_proy = '1' THEN pim END) IS NOT DISTINCT FROM
          CAST(sum(CASE WHEN acti_proy IN ('2', '3') THEN coalesce(pim, 0) ELSE 0 END) AS BIGINT))
       AND (max(CASE WHEN acti_proy = '1' THEN devengado END) IS NOT DISTINCT FROM
          CAST(sum(CASE WHEN acti_proy IN ('2', '3') THEN coalesce(devengado, 0) ELSE 0 END) AS BIGINT)) AS ok
FROM latest
GROUP BY nivel_gobierno, ubigeo, tipo_gasto, anio, codigo
HAVING bool_or(acti_proy = '1')
"""

CLASSIFICATION_RECONCILIATION_SQL = "WITH " + _LATEST + """
SELECT nivel_gobierno, ubigeo, anio, acti_proy,
       CAST(sum(CASE WHEN tipo_gasto = 'c' THEN coalesce(pim, 0) ELSE 0 END) AS BIGINT) AS pim_c,
       CAST(sum(CASE WHEN tipo_gasto = 'f' THEN coalesce(pim, 0) ELSE 0 END) AS BIGINT) AS pim_f,
       CAST(sum(CASE WHEN tipo_gasto = 'c' THEN coalesce(devengado, 0) ELSE 0 END) AS BIGINT) AS dev_c,
       CAST(sum(CASE WHEN tipo_gasto = 'f' THEN coalesce(devengado, 0) ELSE 0 END) AS BIGINT) AS dev_f,
       sum(CASE WHEN tipo_gasto = 'c' THEN coalesce(pim, 0) ELSE 0 END)
         = sum(CASE WHEN tipo_gasto = 'f' THEN coalesce(pim, 0) ELSE 0 END)
       AND sum(CASE WHEN tipo_gasto = 'c' THEN coalesce(devengado, 0) ELSE 0 END)
         = sum(CASE WHEN tipo_gasto = 'f' THEN coalesce(devengado, 0) ELSE 0 END) AS ok
FROM latest WHERE tipo_gasto IN ('c', 'f')
GROUP BY nivel_gobierno, ubigeo, anio, acti_proy
"""

DISTRICT_PROVINCE_RECONCILIATION_SQL = "WITH " + _TOTALS + """
SELECT substr(ubigeo, 1, 4) AS prov, anio,
       max(CASE WHEN regexp_full_match(ubigeo, '[0-9]{4}') THEN pim END) AS prov_pim,
       CAST(sum(CASE WHEN regexp_full_match(ubigeo, '[0-9]{6}') THEN pim END) AS BIGINT) AS dist_pim,
       max(CASE WHEN regexp_full_match(ubigeo, '[0-9]{4}') THEN devengado END) AS prov_dev,
       CAST(sum(CASE WHEN regexp_full_match(ubigeo, '[0-9]{6}') THEN devengado END) AS BIGINT) AS dist_dev,
       count(CASE WHEN regexp_full_match(ubigeo, '[0-9]{6}') THEN 1 END) AS n_districts
FROM totals
WHERE nivel_gobierno = 'M' AND (regexp_full_match(ubigeo, '[0-9]{4}') OR regexp_full_match(ubigeo, '[0-9]{6}'))
GROUP BY substr(ubigeo, 1, 4), anio
"""

OUTLIER_LINES_SQL = "WITH " + _LATEST + """, lines AS (
  SELECT ubigeo, tipo_gasto, codigo, anio, pim, ln(CAST(pim AS DOUBLE)) AS x,
         count(*) OVER (PARTITION BY tipo_gasto, codigo, anio) AS n
  FROM latest WHERE acti_proy = '1' AND nivel_gobierno = 'M' AND pim > 0
), med AS (
  SELECT *, median(x) OVER (PARTITION BY tipo_gasto, codigo, anio) AS m FROM lines WHERE n >= 20
), mad AS (
  SELECT *, median(abs(x - m)) OVER (PARTITION BY tipo_gasto, codigo, anio) AS d FROM med
)
SELECT ubigeo, tipo_gasto, codigo, anio, pim, (x - m) / d AS score
FROM mad WHERE d > 0 AND abs(x - m) > 5 * d
"""

# Reference SQL (DuckDB dialect) for ``place_spending_trend``.
PLACE_SPENDING_TREND_SQL = """
WITH l AS (
  SELECT * FROM budget_facts WHERE acti_proy = '1' AND anio IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY nivel_gobierno, ubigeo, tipo_gasto, codigo, anio ORDER BY id DESC) = 1
),
y AS (SELECT DISTINCT nivel_gobierno, ubigeo, tipo_gasto, anio FROM l)
SELECT l.nivel_gobierno, l.ubigeo, l.tipo_gasto, l.codigo, l.anio, l.devengado, b.devengado AS prev_devengado,
       CASE WHEN b.devengado <> 0 THEN (l.devengado - b.devengado) / CAST(b.devengado AS DOUBLE) END AS growth,
       CASE WHEN yb.anio IS NOT NULL THEN b.id IS NULL END AS appears,
       CASE WHEN ya.anio IS NOT NULL THEN a.id IS NULL END AS vanishes
FROM l
LEFT JOIN l b ON b.anio = l.anio - 1 AND b.nivel_gobierno IS NOT DISTINCT FROM l.nivel_gobierno AND b.ubigeo IS NOT DISTINCT FROM l.ubigeo
  AND b.tipo_gasto IS NOT DISTINCT FROM l.tipo_gasto AND b.codigo IS NOT DISTINCT FROM l.codigo
LEFT JOIN l a ON a.anio = l.anio + 1 AND a.nivel_gobierno IS NOT DISTINCT FROM l.nivel_gobierno AND a.ubigeo IS NOT DISTINCT FROM l.ubigeo
  AND a.tipo_gasto IS NOT DISTINCT FROM l.tipo_gasto AND a.codigo IS NOT DISTINCT FROM l.codigo
LEFT JOIN y yb ON yb.anio = l.anio - 1 AND yb.nivel_gobierno IS NOT DISTINCT FROM l.nivel_gobierno AND yb.ubigeo IS NOT DISTINCT FROM l.ubigeo
  AND yb.tipo_gasto IS NOT DISTINCT FROM l.tipo_gasto
LEFT JOIN y ya ON ya.anio = l.anio + 1 AND ya.nivel_gobierno IS NOT DISTINCT FROM l.nivel_gobierno AND ya.ubigeo IS NOT DISTINCT FROM l.ubigeo
  AND ya.tipo_gasto IS NOT DISTINCT FROM l.tipo_gasto
"""
