"""The spending-lines query, as a DataFrame function and as a SQL table function.

``budget_execution`` returns the lines of one place and classification over an
inclusive year range: year, level, code, description, scope as an integer,
modified budget, accrued and paid, distinct over those eight columns and
ordered newest year first. The level is not filtered, so the capital's code,
which is both a regional government and a province, returns both levels.

Facts are stored partitioned by year, so the year range prunes partitions and
the place and classification filters are pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_YEARS = (2016, 2023)

RESULT_COLUMNS = ["ano_eje", "tipo_gobierno", "code", "descr", "tip_act_proy", "pim", "dev", "gir"]

TABLE_FUNCTION = "budget_execution_lines"


def budget_execution(facts: DataFrame, ubigeo: str | None, tipo_gasto: str | None,
                     years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """Distinct spending lines of one place and classification, newest year first.

    A null place or classification gives no rows, as an SQL equality with null does.
    """
    first, last = years
    rows = facts.where(
        F.col("anio").between(first, last)
        & (F.col("ubigeo") == F.lit(ubigeo).cast("string"))
        & (F.col("tipo_gasto") == F.lit(tipo_gasto).cast("string"))
    )
    lines = rows.select(
        F.col("anio").cast("smallint").alias("ano_eje"),
        F.col("nivel_gobierno").alias("tipo_gobierno"),
        F.col("codigo").alias("code"),
        F.col("descri").alias("descr"),
        F.col("acti_proy").try_cast("int").alias("tip_act_proy"),
        F.col("pim"),
        F.col("devengado").alias("dev"),
        F.col("girado").alias("gir"),
    ).distinct()
    return lines.orderBy(F.col("ano_eje").desc())


def register_budget_execution_function(spark: SparkSession, facts_view: str,
                                       name: str = TABLE_FUNCTION,
                                       years: tuple[int, int] = DEFAULT_YEARS) -> str:
    """Register ``name(codigo_ubigeo, cp)`` as a temporary SQL table function over ``facts_view``.

    The function body is plain SQL, so Catalyst inlines it into the calling
    query; it also works under ``LATERAL`` with arguments from another table.
    """
    first, last = years
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(codigo_ubigeo STRING, cp STRING)
        RETURNS TABLE (ano_eje SMALLINT, tipo_gobierno STRING, code STRING, descr STRING,
                       tip_act_proy INT, pim BIGINT, dev BIGINT, gir BIGINT)
        RETURN
          SELECT DISTINCT CAST(anio AS SMALLINT) AS ano_eje, nivel_gobierno AS tipo_gobierno,
                 codigo AS code, descri AS descr, TRY_CAST(acti_proy AS INT) AS tip_act_proy,
                 pim, devengado AS dev, girado AS gir
          FROM {facts_view}
          WHERE anio BETWEEN {int(first)} AND {int(last)}
            AND ubigeo = codigo_ubigeo AND tipo_gasto = cp
          ORDER BY ano_eje DESC
    """)
    return name


def budget_execution_sql(spark: SparkSession, facts: DataFrame, ubigeo: str, tipo_gasto: str,
                         view: str = "budget_facts") -> DataFrame:
    """Calls the registered table function from SQL for one place and classification."""
    facts.createOrReplaceTempView(view)
    name = register_budget_execution_function(spark, view)
    return spark.sql(f"SELECT * FROM {name}(:ubigeo, :tipo) ORDER BY ano_eje DESC",
                     args={"ubigeo": ubigeo, "tipo": tipo_gasto})


# Reference SQL (DuckDB dialect): the lines of the capital province by budget category.
BUDGET_EXECUTION_CAPITAL_SQL = """
SELECT DISTINCT CAST(anio AS SMALLINT) AS ano_eje, nivel_gobierno AS tipo_gobierno, codigo AS code,
       descri AS descr, TRY_CAST(acti_proy AS INTEGER) AS tip_act_proy, pim, devengado AS dev, girado AS gir
FROM budget_facts
WHERE anio BETWEEN 2016 AND 2023 AND ubigeo = '1401' AND tipo_gasto = 'c'
ORDER BY ano_eje DESC
"""
