"""The district -> municipality code directory, built from province listing pages.

A listing page names each municipality of a province with a label like
``DDPPDD-EEEEEE: MUNICIPALIDAD ...``: the district ubigeo before the dash, the
municipality code between the dash and the colon. When several pages list one
district, the last listing wins, ordered by province code and then row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesoro.functions import urls as U
from tesoro.operators.joins import checked_broadcast
from tesoro.operators.pages import distinct_pages, latest_fetch_per_url, parse_pages
from tesoro.operators.requests import place_hierarchy

DEFAULT_DIRECTORY_YEAR = 2025


def directory_pages(pages: DataFrame) -> DataFrame:
    """Listing pages: ``&7=&`` in the address and no classification parameter."""
    url = F.col("url")
    return pages.where(url.contains("&7=&") & U.gasto_of(url).isNull())


def pairs_of(parsed: DataFrame) -> DataFrame:
    """(ubigeo, entity_code) pairs from groups of ten cells; a trailing group of 2+ cells counts."""
    n_groups = F.floor((F.size("cells") + 8) / 10).cast("int")
    labels = F.when(
        n_groups >= 1,
        F.transform(F.sequence(F.lit(0), n_groups - 1), lambda k: F.get(F.col("cells"), k * 10 + 1)),
    ).otherwise(F.array().cast("array<string>"))
    rows = parsed.select("page_id", "url", F.posexplode(labels).alias("row_no", "label"))
    ubigeo = F.regexp_extract("label", r"^(\d+)-", 1)
    code = F.regexp_extract("label", r"-(\d+):", 1)
    return rows.where((ubigeo != "") & (code != "")).select(
        "page_id", F.col("row_no").cast("int").alias("row_no"),
        F.concat(U.param(F.col("url"), "5"), U.param(F.col("url"), "6")).alias("prov"),
        ubigeo.alias("ubigeo"), code.alias("entity_code"),
    )


def directory_pairs(pages: DataFrame) -> DataFrame:
    """Pairs of every distinct listing page: page_id, row_no, prov, ubigeo, entity_code."""
    parsed = distinct_pages(parse_pages(directory_pages(pages)).select("page_id", "url", "cells"))
    return pairs_of(parsed)


def last_listing_wins(pairs: DataFrame) -> DataFrame:
    """One code per district: the pair listed last by province code, then row."""
    return pairs.groupBy("ubigeo").agg(
        F.max_by("entity_code", F.struct("prov", "row_no")).alias("entity_code")
    )


def build_directory(pages: DataFrame, places: DataFrame, mapping: DataFrame,
                    year: int = DEFAULT_DIRECTORY_YEAR, base: str = U.DEFAULT_BASE) -> DataFrame:
    """The directory from the newest fetch of each listed province's listing page."""
    provinces = place_hierarchy(places.where(F.col("level") == "province"), mapping)
    urls = provinces.select(U.directory_url(base, F.col("dept"), F.col("prov"), F.lit(year)).alias("url"))
    wanted = pages.join(checked_broadcast(urls.distinct()), "url", "left_semi")
    newest = latest_fetch_per_url(wanted)
    parsed = parse_pages(newest.select("page_id", "url", "fetched_at", "html"))
    return last_listing_wins(pairs_of(parsed.select("page_id", "url", "cells")))


def directory_conflicts(pages: DataFrame) -> DataFrame:
    """Districts listed with more than one municipality code, with the pages and provinces of each."""
    pairs = directory_pairs(pages)
    per_pair = pairs.groupBy("ubigeo", "entity_code").agg(
        F.count_distinct("page_id").alias("n_pages"),
        F.array_sort(F.collect_set("prov")).alias("provs"),
    )
    n_codes = per_pair.groupBy("ubigeo").agg(F.count(F.lit(1)).alias("_k")).where("_k >= 2")
    return per_pair.join(n_codes.select("ubigeo"), "ubigeo", "left_semi")


def directory_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Added, removed and changed district codes between two directories."""
    o = old.select("ubigeo", F.col("entity_code").alias("old_code"))
    n = new.select("ubigeo", F.col("entity_code").alias("new_code"))
    joined = o.join(n, "ubigeo", "full_outer")
    change = (
        F.when(F.col("old_code").isNull(), F.lit("added"))
        .when(F.col("new_code").isNull(), F.lit("removed"))
        .when(F.col("old_code") != F.col("new_code"), F.lit("changed"))
    )
    return joined.withColumn("change", change).where(F.col("change").isNotNull())


def directory_json(directory: DataFrame) -> DataFrame:
    """The directory as one JSON object text, keys sorted: a single row in column ``value``.

    The object is one file by definition; its size is one entry per district.
    """
    entries = F.array_sort(F.collect_list(F.struct("ubigeo", "entity_code")))
    return directory.agg(F.to_json(F.map_from_entries(entries)).alias("value"))
