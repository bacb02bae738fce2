"""Operators over the table of stored report pages.

Parsing is narrow: each page's HTML is reduced to its cell list by JVM-side
expressions right after the scan, and the HTML column is dropped before any
shuffle. A page stored twice (same ``page_id``) is the same record twice, so
de-duplication happens on the compact parsed form, never on raw HTML.

Filters on parsed values (has a table, status) are applied after that
de-duplication: the optimizer pushes a filter through a projection by
substituting the projected expressions, which would run the regex parse again
inside the filter, but it does not push filters on aggregated columns below
the aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesoro.functions import html as H
from tesoro.functions import urls as U
from tesoro.functions.values import row_is_strictly_typed

# Statuses of a stored page, in the order they are tested.
PAGE_STATUSES = ["no_page", "no_table", "no_cells", "no_rows", "bad_value", "ok"]


def parse_pages(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per stored record: whether it has a body and a Data table, and the table's cells.

    Output columns: page_id, url, fetched_at, has_html, has_table, cells, plus ``keep``.
    ``cells`` is null when the page has no Data table.
    """
    table = pages.select(
        "page_id", "url", "fetched_at", *keep,
        F.col("html").isNotNull().alias("has_html"),
        H.data_table(F.col("html")).alias("_table"),
    )
    return table.select(
        "page_id", "url", "fetched_at", *keep, "has_html",
        (F.coalesce(F.col("_table"), F.lit("")) != "").alias("has_table"),
        F.when(F.col("_table") != "", H.fragment_cells(F.col("_table"))).alias("cells"),
    )


def parse_page_rows(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per stored record: the Data table's ``tr`` rows, each as its list of unstripped cell texts."""
    table = pages.select(
        "page_id", "url", "fetched_at", *keep,
        F.col("html").isNotNull().alias("has_html"),
        H.data_table(F.col("html")).alias("_table"),
    )
    return table.select(
        "page_id", "url", "fetched_at", *keep, "has_html",
        (F.coalesce(F.col("_table"), F.lit("")) != "").alias("has_table"),
        F.when(
            F.col("_table") != "",
            F.transform(H.table_rows(F.col("_table")), lambda tr: H.fragment_cells(tr, strip=False)),
        ).alias("tr_cells"),
    )


def distinct_pages(parsed: DataFrame) -> DataFrame:
    """One record per page_id; copies of a page are identical, so any one is kept."""
    return parsed.dropDuplicates(["page_id"])


def page_cells(pages: DataFrame) -> DataFrame:
    """page_id and the cells of its first Data table, for every page that has one."""
    parsed = distinct_pages(parse_pages(pages).select("page_id", "has_table", "cells"))
    return parsed.where("has_table").select("page_id", "cells")


def with_stride_groups(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("groups", F.when(F.col("has_table"), H.stride_groups(F.col("cells"))))


def page_rows_stride(pages: DataFrame) -> DataFrame:
    """Each page's cells in consecutive groups of ten (row_no from 0), ignoring row elements."""
    grouped = with_stride_groups(page_cells(pages).withColumn("has_table", F.lit(True)))
    return grouped.select("page_id", F.posexplode("groups").alias("row_no", "cells"))


def page_rows_by_tr(pages: DataFrame) -> DataFrame:
    """Each ``tr`` after the first of each page's Data table, with its first ten cells and a status."""
    parsed = distinct_pages(parse_page_rows(pages).select("page_id", "has_table", "tr_cells")).where("has_table")
    rows = parsed.select("page_id", F.posexplode("tr_cells").alias("row_no", "raw"))
    stripped = F.transform(F.col("raw"), H.strip_space)
    return rows.where("row_no > 0").select(
        "page_id",
        F.col("row_no").cast("int").alias("row_no"),
        F.when(F.size("raw") >= 10, F.slice(stripped, 1, 10)).otherwise(stripped).alias("cells"),
        F.when(F.size("raw") >= 10, F.lit("ok")).otherwise(F.lit("short_row")).alias("status"),
    )


def status_of(parsed: DataFrame) -> DataFrame:
    """Adds kind, groups, n_rows and status to parsed pages (see ``page_status``)."""
    grouped = with_stride_groups(parsed).withColumn("kind", U.page_kind(F.col("url")))
    n_cells = F.size(F.col("cells"))
    status = (
        F.when(~F.col("has_html"), F.lit("no_page"))
        .when(~F.col("has_table"), F.lit("no_table"))
        .when(n_cells == 0, F.lit("no_cells"))
        .when(n_cells < 10, F.lit("no_rows"))
        .when(
            (F.col("kind") != "directory")
            & F.exists(F.col("groups"), lambda g: ~row_is_strictly_typed(g)),
            F.lit("bad_value"),
        )
        .otherwise(F.lit("ok"))
    )
    return grouped.withColumn("status", status).withColumn(
        "n_rows", F.coalesce(F.size("groups"), F.lit(0)).cast("int")
    )


def page_status(pages: DataFrame) -> DataFrame:
    """Every distinct stored page classified as usable (``ok``) or by its first defect.

    kind is directory, extract or fact from the address; status is the first of
    no_page, no_table, no_cells, no_rows, bad_value (fact and extract pages whose
    stride rows fail strict typing) that applies, else ok.
    """
    parsed = status_of(parse_pages(pages))
    return distinct_pages(
        parsed.select("page_id", "url", F.col("fetched_at"), "kind", "status", "n_rows")
    )


def latest_fetch_per_url(pages: DataFrame) -> DataFrame:
    """The newest stored fetch of each address (greatest fetched_at, then page_id), with fetch counts.

    A map-side partial aggregate keeps one candidate per address and task, so
    an address fetched many times does not pile its bodies into one task. Fetches are
    counted apart from the bodies.
    """
    newest = F.max_by(F.struct("page_id", "fetched_at", "html"), F.struct("fetched_at", "page_id"))
    counts = pages.groupBy("url").agg(F.count_distinct("page_id").alias("n_fetches"))
    return pages.groupBy("url").agg(newest.alias("n")).join(counts, "url").select(
        "url", "n.page_id", "n.fetched_at", "n.html", "n_fetches")


def truncated_reports(pages: DataFrame) -> DataFrame:
    """Pages asked with the 400-row page size whose stride row count reached 400."""
    parsed = parse_pages(pages.where(F.col("url").contains("psize=400")))
    grouped = parsed.select(
        "page_id", "url", F.coalesce(F.floor(F.size("cells") / 10), F.lit(0)).cast("int").alias("n_rows")
    )
    return distinct_pages(grouped).where("n_rows >= 400")


def stale_urls(pages: DataFrame, as_of: dt.datetime = dt.datetime(2025, 12, 20),
               max_age: dt.timedelta = dt.timedelta(days=30)) -> DataFrame:
    """Addresses whose newest fetch with a body is older than ``as_of - max_age``, or that never had one."""
    cutoff = F.to_timestamp_ntz(F.lit((as_of - max_age).strftime("%Y-%m-%d %H:%M:%S")))
    per_url = pages.groupBy("url").agg(
        F.max(F.when(F.col("html").isNotNull(), F.col("fetched_at"))).alias("last_ok_at"),
        F.max("fetched_at").alias("last_try_at"),
    )
    return per_url.where(F.col("last_ok_at").isNull() | (F.col("last_ok_at") < cutoff))


def sample_pages_for_audit(pages: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A stratified sample of page_status rows: each page kept with probability ``fraction``.

    The draw is a hash of page_id and seed, so a seed always gives the same
    sample. Every non-empty (kind, status) stratum keeps at least its page with
    the smallest draw.
    """
    status = page_status(pages).withColumn(
        "_u", F.pmod(F.xxhash64(F.col("page_id"), F.lit(seed)), F.lit(2 ** 53)) / float(2 ** 53)
    )
    # One row per stratum: at most 3 kinds x 6 statuses, so broadcasting it is safe.
    first = status.groupBy("kind", "status").agg(F.min_by("page_id", "_u").alias("_first"))
    kept = status.join(F.broadcast(first), ["kind", "status"]).where(
        (F.col("_u") < fraction) | (F.col("page_id") == F.col("_first"))
    )
    return kept.select("page_id", "url", "kind", "status")


# --- Reference SQL (DuckDB dialect) -----------------------------------------------------------

LATEST_FETCH_PER_URL_SQL = """
WITH n AS (SELECT url, count(DISTINCT page_id) AS n_fetches FROM report_pages GROUP BY url),
r AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn FROM report_pages)
SELECT r.url, r.page_id, r.fetched_at, r.html, n.n_fetches FROM r JOIN n ON r.url = n.url WHERE r.rn = 1
"""

STALE_URLS_SQL = """
SELECT url, max(fetched_at) FILTER (WHERE html IS NOT NULL) AS last_ok_at, max(fetched_at) AS last_try_at
FROM report_pages GROUP BY url
HAVING max(fetched_at) FILTER (WHERE html IS NOT NULL) IS NULL
    OR max(fetched_at) FILTER (WHERE html IS NOT NULL) < TIMESTAMP '2025-11-20 00:00:00'
"""
