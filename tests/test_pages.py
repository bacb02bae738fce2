"""Page reading: the Spark jobs agree with a plain html.parser reading on real and odd tables."""

from __future__ import annotations

import duckdb
import pytest

import brute
from tesoro.operators import pages as P


def _pages(folder):
    return duckdb.sql(f"SELECT DISTINCT page_id, url, html FROM '{folder}/report_pages.parquet'").fetchall()


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_page_cells_match_html_parser(spark, request, tables):
    folder = request.getfixturevalue(tables)
    got = {r.page_id: r.cells for r in P.page_cells(spark.read.parquet(f"{folder}/report_pages.parquet")).collect()}
    want = {}
    for pid, _, html in _pages(folder):
        c = brute.cells(html)
        if c is not None:
            want[pid] = c
    assert got == want


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_page_status_matches_rules(spark, request, tables):
    folder = request.getfixturevalue(tables)
    got = {r.page_id: (r.kind, r.status, r.n_rows)
           for r in P.page_status(spark.read.parquet(f"{folder}/report_pages.parquet")).collect()}
    want = {pid: brute.status(url, html) for pid, url, html in _pages(folder)}
    assert got == want


def test_rows_by_tr_match_html_parser(spark, odd):
    got = {(r.page_id, r.row_no): (list(r.cells), r.status)
           for r in P.page_rows_by_tr(spark.read.parquet(f"{odd}/report_pages.parquet")).collect()}
    want = {}
    for pid, _, html in _pages(odd):
        if html is None:
            continue
        rows = brute.tr_rows(html)
        if rows is None:
            continue
        for i, tds in enumerate(rows):
            if i == 0:
                continue
            stripped = [t.strip() for t in tds]
            want[(pid, i)] = (stripped[:10], "ok") if len(tds) >= 10 else (stripped, "short_row")
    assert got == want


# Made-up report pages exercising the table-matching rules.
EDGE_PAGES = [
    (1, "<table class='DataX'><tr><td>a</td></tr></table>", None),
    (2, "<table class=\"data\"><tr><td>a</td></tr></table>", None),
    (3, "<table class=\"x Data\"><tr><td> a </td><td>&Oacute;&amp;&#211;&#xD3;</td></tr></table>"
        "<table class=\"Data\"><tr><td>second</td></tr></table>", ["a", "Ó&ÓÓ"]),
    (4, "<!-- <table class=\"Data\"><tr><td>c</td></tr></table> --><script>var s=\"<table class='Data'>\";</script>"
        "<table class=\"Data\"><tr><th>h</th></tr><tr><td>\n\t&nbsp;x&nbsp;</td><td></td></tr></table>", ["x", ""]),
    (5, "<table class=\"Data\"></table>", []),
    (6, "<TABLE CLASS=\"Data\"><TR><TD>up<br/>per</TD></TR></TABLE>", ["upper"]),
]


def test_table_matching_rules(spark):
    df = spark.createDataFrame([(i, f"u{i}", None, h) for i, h, _ in EDGE_PAGES],
                               "page_id long, url string, fetched_at timestamp_ntz, html string")
    got = {r.page_id: list(r.cells) for r in P.page_cells(df).collect()}
    want = {i: c for i, _, c in EDGE_PAGES if c is not None}
    assert got == want
