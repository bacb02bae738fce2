"""Compact extract records: reading them from pages, merging with published files, ordering.

An extract record is the 8-field summary of one report row: ``a`` year, ``g``
level, ``op`` classification, ``c`` code, ``p`` modified budget, ``d``
accrued, ``i`` paid and ``t`` scope. Published files hold one JSON array of
records per place. Merging adds a new record only when no record with the
same eight values is already kept (null equals null): a changed amount adds a
second record for the same code, so this is not an upsert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tesoro.functions import html as H
from tesoro.functions import urls as U
from tesoro.functions.values import compact_amount
from tesoro.operators.ordering import number_within
from tesoro.operators.pages import distinct_pages, parse_pages
from tesoro.schemas import EXTRACT_FIELDS
from tesoro.sources.files import READ_EXTRACT_JSON_SQL


def extract_scope(url: Column) -> Column:
    """Scope digit of an extract address: 1 without ap, 2 Proyecto, 3 Actividad, 0 otherwise."""
    ap = U.param(url, "ap")
    return (
        F.when(~U.has_param(url, "ap") | (ap == ""), F.lit("1"))
        .when(ap == "Proyecto", F.lit("2"))
        .when(ap == "Actividad", F.lit("3"))
        .otherwise(F.lit("0"))
    )


def with_records(parsed: DataFrame) -> DataFrame:
    """Parsed pages with ``records`` (row_no, c, p, d, i) of their stride rows instead of the cells.

    Null if any p, d or i isn't a number. Only cells 1, 3, 7 and 8 are read, so junk in other cells is harmless.
    """
    url = F.col("url")
    op = U.tipo_gasto(U.gasto_of(url))
    groups = H.stride_groups(F.col("cells"))
    records = F.transform(groups, lambda g, i: F.struct(
        i.alias("row_no"),
        F.when(op == "c", F.substring(F.get(g, 1), 1, 4)).otherwise(F.substring(F.get(g, 1), 1, 2)).alias("c"),
        compact_amount(F.get(g, 3)).alias("p"),
        compact_amount(F.get(g, 7)).alias("d"),
        compact_amount(F.get(g, 8)).alias("i"),
    ))
    typed = parsed.withColumn("_recs", records)
    valid = ~F.exists(F.col("_recs"), lambda r: r["p"].isNull() | r["d"].isNull() | r["i"].isNull())
    # Records of pages with a non-numeric amount are nulled rather than filtered, so the
    # record expressions are not re-evaluated inside a pushed-down filter.
    return typed.withColumn("records", F.when(valid, F.col("_recs"))).drop("_recs", "cells")


def record_rows(pages: DataFrame) -> DataFrame:
    """One row per record of pages that ``with_records`` read, with the eight fields."""
    url = F.col("url")
    op = U.tipo_gasto(U.gasto_of(url))
    rows = pages.select("*", F.explode("records").alias("_r")).drop("records")
    return rows.select(
        *[c for c in rows.columns if c != "_r"],
        F.col("_r.row_no").cast("int").alias("row_no"),
        U.year_of(url).alias("a"),
        F.when(url.contains("1=R"), F.lit("R")).otherwise(F.lit("M")).alias("g"),
        op.alias("op"),
        F.col("_r.c").alias("c"), F.col("_r.p").alias("p"), F.col("_r.d").alias("d"), F.col("_r.i").alias("i"),
        extract_scope(url).alias("t"),
    )


def compact_rows(parsed: DataFrame) -> DataFrame:
    """Compact records of parsed pages, one row each; a page with any non-numeric p, d or i gives none."""
    return record_rows(with_records(parsed))


def extract_pages(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("url").endswith(U.SORT_SUFFIX))


def compact_records(pages: DataFrame) -> DataFrame:
    """Compact records of every distinct extract page that has a Data table."""
    parsed = distinct_pages(parse_pages(extract_pages(pages)).select("page_id", "url", "fetched_at", "has_table", "cells"))
    rows = compact_rows(parsed)
    return rows.select("page_id", "row_no", *EXTRACT_FIELDS)


def url_place(url: Column) -> Column:
    """Place named by an address: pliego (3=), province (5= and 6=) or municipality code (7=)."""
    return (
        F.when(U.has_param(url, "7") & (U.param(url, "7") != ""), U.param(url, "7"))
        .when(U.has_param(url, "3"), U.param(url, "3"))
        .otherwise(F.concat(U.param(url, "5"), U.param(url, "6")))
    )


def slice_order(url: Column) -> Column:
    """0..5: category before function, then scope 1, 2, 3."""
    gasto_rank = F.when(U.gasto_of(url) == "30=", 0).otherwise(1)
    return gasto_rank * 3 + extract_scope(url).cast("int") - 1


def union_slices(pages: DataFrame) -> DataFrame:
    """A place's six current slices (newest fetch of each extract address) concatenated in order.

    Duplicates are kept; ordinal numbers records per place: category before
    function, scope 1, 2, 3, then row.
    """
    from tesoro.operators.pages import latest_fetch_per_url

    latest = latest_fetch_per_url(extract_pages(pages)).where(F.col("html").isNotNull())
    parsed = parse_pages(latest.select("page_id", "url", "fetched_at", "html"))
    rows = compact_rows(parsed)
    rows = rows.withColumn("place", url_place(F.col("url"))).withColumn("_slice", slice_order(F.col("url")))
    numbered = number_within(rows, ["place"], ["_slice", "page_id"], ["row_no"])
    return numbered.select("place", "ordinal", *EXTRACT_FIELDS)


def merge_records(existing: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Existing records in order, then new ones not equal in all eight fields to one already kept.

    ``existing`` has ``keys``, the fields and ``position``; ``new`` has ``keys``,
    the fields and a sortable ``_order``. Returns ``keys``, the fields and a
    0-based ``ordinal`` (existing records first). New records are first reduced
    to their earliest occurrence by a map-side aggregate, then compared with
    the existing ones by a null-safe anti-join.
    """
    first_new = new.groupBy(*keys, *EXTRACT_FIELDS).agg(F.min("_order").alias("_order"))
    cond = None
    for c in keys + EXTRACT_FIELDS:
        term = first_new[c].eqNullSafe(existing[c])
        cond = term if cond is None else cond & term
    added = first_new.join(existing, cond, "left_anti")
    n_existing = existing.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    added = added.withColumn("_fetched", F.col("_order.fetched_at")).withColumn("_page", F.col("_order.page_id"))
    numbered_new = number_within(added, keys, ["_fetched", "_page"], ["_order"], out="_k")
    cond_n = None
    for k in keys:
        term = numbered_new[k].eqNullSafe(n_existing[k])
        cond_n = term if cond_n is None else cond_n & term
    new_part = numbered_new.join(n_existing, cond_n, "left").select(
        *[numbered_new[k] for k in keys], *[numbered_new[f] for f in EXTRACT_FIELDS],
        (F.coalesce(n_existing["_n"], F.lit(0)) + numbered_new["_k"]).cast("int").alias("ordinal"),
    )
    old_part = existing.select(*keys, *EXTRACT_FIELDS, F.col("position").cast("int").alias("ordinal"))
    return old_part.unionByName(new_part)


def sort_records(records: DataFrame, keys: list[str], ordinal: str = "ordinal") -> DataFrame:
    """Stable sort of each group's records by (t, c) as strings, nulls first; adds ``position``."""
    return number_within(records, keys, ["t", "c"], [ordinal], out="position")


def sort_extract(records: DataFrame) -> DataFrame:
    """Records of each extract file re-ordered by (t, c) as strings, keeping file order on ties."""
    out = sort_records(records.withColumnRenamed("position", "_pos"), ["file_path"], "_pos")
    return out.select("file_path", "position", *EXTRACT_FIELDS)


# Reference SQL (DuckDB dialect) for ``sort_extract``.
SORT_EXTRACT_SQL = "WITH recs AS (" + READ_EXTRACT_JSON_SQL + """)
SELECT file_path,
       CAST(row_number() OVER (PARTITION BY file_path ORDER BY t ASC NULLS FIRST, c ASC NULLS FIRST, position) - 1
            AS INTEGER) AS position,
       a, g, op, c, p, d, i, t
FROM recs
"""
