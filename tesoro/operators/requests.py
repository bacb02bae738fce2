"""Place lists, request grids and matching requests to stored pages.

A request is one report: place x classification x scope x year. Requests are
derived from the place lists (a fixed dimension), so the grid stays small no
matter how many pages are stored, and it is the side that gets broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoro.functions import urls as U
from tesoro.operators.joins import attach_pages, checked_broadcast
from tesoro.schemas import AP_VALUES, GASTO_VALUES

DEFAULT_FACT_YEARS = tuple(range(2016, 2025))
EXTRACT_YEAR = 2025
LEVELS = ("region", "province", "district")


def place_hierarchy(places: DataFrame, mapping: DataFrame) -> DataFrame:
    """Every listed place with its code split into department, province and district parts.

    Regions take their code from the regional mapping (null on a miss); the
    capital's regional government has a 4-digit code and so a province part.
    """
    lookup = checked_broadcast(mapping.select("pliego", F.col("ubigeo").alias("_mapped")))
    joined = places.join(lookup, "pliego", "left")
    ubigeo = F.when(F.col("level") == "region", F.col("_mapped")).otherwise(F.col("ubigeo"))
    with_code = joined.select("level", "pliego", ubigeo.alias("ubigeo"))
    n = F.length("ubigeo")
    return with_code.select(
        "level", "pliego", "ubigeo",
        F.substring("ubigeo", 1, 2).alias("dept"),
        F.when(n >= 4, F.substring("ubigeo", 3, 2)).alias("prov"),
        F.when(n >= 6, F.substring("ubigeo", 5, 2)).alias("dist"),
    )


def report_slices(spark: SparkSession, years) -> DataFrame:
    """gasto x ap x year: the six classification-scope reports of each year."""
    rows = [(g, a, int(y)) for g in GASTO_VALUES for a in AP_VALUES for y in years]
    return spark.createDataFrame(rows, "gasto string, ap string, anio int").withColumn(
        "anio", F.col("anio").cast("smallint")
    )


def request_grid(places: DataFrame, mapping: DataFrame, directory: DataFrame | None,
                 years=None, kind: str = "fact", base: str = U.DEFAULT_BASE,
                 levels=LEVELS) -> DataFrame:
    """Every report request with its address, at each level.

    Districts take their municipality code from ``directory`` (ubigeo,
    entity_code); one without a code is asked as ``7=None`` for facts and has
    no address for extracts. Without ``years``, extracts are asked for the open year
    and facts for all years before it.
    """
    spark = places.sparkSession
    if years is None:
        years = (EXTRACT_YEAR,) if kind == "extract" else DEFAULT_FACT_YEARS
    hierarchy = place_hierarchy(places.where(F.col("level").isin(*levels)), mapping)
    if directory is not None:
        codes = checked_broadcast(directory.select(
            F.col("ubigeo").alias("_d_ubigeo"), F.col("entity_code").alias("_code")))
        hierarchy = hierarchy.join(
            codes, (hierarchy["ubigeo"] == codes["_d_ubigeo"]) & (hierarchy["level"] == "district"), "left"
        ).drop("_d_ubigeo")
    else:
        hierarchy = hierarchy.withColumn("_code", F.lit(None).cast("string"))
    hierarchy = hierarchy.withColumn(
        "entity_code", F.when(F.col("level") == "district", F.col("_code"))
    ).drop("_code")
    grid = hierarchy.crossJoin(F.broadcast(report_slices(spark, years)))
    url = U.report_url(base, F.col("level"), F.col("pliego"), F.col("dept"), F.col("prov"),
                       F.col("entity_code"), F.col("gasto"), F.col("ap"), F.col("anio"), kind)
    return grid.select("level", "pliego", "ubigeo", "entity_code", "gasto", "ap", "anio",
                       url.alias("url"), "dept", "prov")


def grid_columns(grid: DataFrame) -> DataFrame:
    return grid.select("level", "pliego", "ubigeo", "entity_code", "gasto", "ap", "anio", "url")


def page_meta(pages: DataFrame) -> DataFrame:
    """Stored records without bodies: address, id, time and whether the fetch returned a body."""
    return pages.select("url", "page_id", "fetched_at", F.col("html").isNotNull().alias("has_html"))


def match_requests_to_pages(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Requests left-joined to stored records by address; a record stored twice matches once."""
    meta = page_meta(pages)
    fetchable = requests.where(F.col("url").isNotNull())
    joined = attach_pages(fetchable, meta, "left")
    matched = joined.dropDuplicates(["level", "pliego", "ubigeo", "gasto", "ap", "anio", "page_id"])
    no_url = requests.where(F.col("url").isNull())
    out = matched.unionByName(no_url, allowMissingColumns=True)
    return out.select(
        "level", "ubigeo", "gasto", "ap", "anio", "url", "page_id", "fetched_at",
        F.coalesce(F.col("has_html"), F.lit(False)).alias("has_html"),
    )


def missing_reports(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Requests with no stored record that has a body; n_failed counts failed fetches of the address."""
    meta = page_meta(pages)
    fetchable = requests.where(F.col("url").isNotNull())
    urls = checked_broadcast(fetchable.select("url").distinct())
    per_url = meta.join(urls, "url", "left_semi").groupBy("url").agg(
        F.max("has_html").alias("_has_body"),
        F.count_distinct(F.when(~F.col("has_html"), F.col("page_id"))).alias("n_failed"),
    )
    joined = requests.join(per_url, "url", "left")
    missing = joined.where(~F.coalesce(F.col("_has_body"), F.lit(False)))
    return missing.select(
        "level", "ubigeo", "gasto", "ap", "anio", "url",
        F.coalesce(F.col("n_failed"), F.lit(0)).alias("n_failed"),
    )


# Reference SQL (DuckDB dialect) for ``place_hierarchy``.
PLACE_HIERARCHY_SQL = """
WITH p AS (
  SELECT p.level, p.pliego, CASE WHEN p.level = 'region' THEN m.ubigeo ELSE p.ubigeo END AS ubigeo
  FROM places p LEFT JOIN regional_mapping m ON p.pliego = m.pliego
)
SELECT level, pliego, ubigeo, substr(ubigeo, 1, 2) AS dept,
       CASE WHEN length(ubigeo) >= 4 THEN substr(ubigeo, 3, 2) END AS prov,
       CASE WHEN length(ubigeo) >= 6 THEN substr(ubigeo, 5, 2) END AS dist
FROM p
"""
