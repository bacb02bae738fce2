"""Loading hand-made report pages: typing rules, page rejection, row readings and error reasons.

All places, codes and pages below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tesoro.functions.urls import DEFAULT_BASE
from tesoro.operators.requests import grid_columns, request_grid
from tesoro.plans import ingest

YEARS = (2021,)


def row(label, amounts, progress):
    cells = "".join(f"<td>{a}</td>" for a in amounts)
    return f"<tr><td><input type='radio'/></td><td>{label}</td>{cells}<td>{progress}</td></tr>"


def page(*rows, header=True):
    head = "<tr><th></th><th>Descripci&oacute;n</th></tr>" if header else ""
    return f"<html><body><table class=\"Data\">{head}{''.join(rows)}</table></body></html>"


GOOD = row("0001: NUTRICI&Oacute;N", ["1,000", "1,200", "1,100", "1,050", "&nbsp;", "900", "850"], "75.0")
FIVE_DIGIT = row("12345: X", ["-1,234", "0", "", "1", "2", "3", "4"], "85.25")
FRACTION = row("0002: B", ["12.5", "1", "1", "1", "1", "-2.5", "1"], "1.0")
DASH = row("0003: C", ["-", "1", "1", "1", "1", "1", "1"], "1.0")
TOO_BIG = row("0004: D", ["1", "1", "1", "1", "1", "1", "1"], "999.95")
SHORT = "<tr><td><input/></td><td>0005: E</td>" + "".join("<td>7</td>" for _ in range(7)) + "</tr>"
FUNCTION = row("03: PLANEAMIENTO", ["10", "20", "30", "40", "50", "60", "70"], "10.0")


@pytest.fixture(scope="module")
def dims(spark):
    places = spark.createDataFrame(
        [("region", None, 613), ("region", None, 699), ("province", "1401", None),
         ("district", "140101", None), ("district", "140102", None)],
        "level string, ubigeo string, pliego int")
    mapping = spark.createDataFrame([(613, "1401")], "pliego int, ubigeo string")
    directory = spark.createDataFrame([("140101", "300276")], "ubigeo string, entity_code string")
    grid = grid_columns(request_grid(places, mapping, directory, YEARS, "fact", DEFAULT_BASE)).collect()
    return places, mapping, directory, grid


def url_of(grid, level, gasto, ap, key):
    for r in grid:
        if r.level == level and r.gasto == gasto and r.ap == ap and (r.ubigeo == key or r.pliego == key):
            return r.url
    raise KeyError((level, gasto, ap, key))


def pages_df(spark, rows):
    stamp = dt.datetime(2025, 3, 1, 10, 0)
    return spark.createDataFrame([(pid, url, stamp, html) for pid, url, html in rows],
                                 "page_id long, url string, fetched_at timestamp_ntz, html string")


def test_request_addresses(dims):
    *_, grid = dims
    assert url_of(grid, "region", "30=", "", 613) == (
        f"{DEFAULT_BASE}?_uhc=yes&0=&1=R&2=99&3=613&30=&y=2021&cpage=1&psize=400")
    assert url_of(grid, "province", "8=", "", "1401") == (
        f"{DEFAULT_BASE}?_uhc=yes&0=&1=M&37=M&5=14&6=01&8=&y=2021&ap=&cpage=1&psize=400")
    assert url_of(grid, "district", "30=", "Proyecto", "140101") == (
        f"{DEFAULT_BASE}?_uhc=yes&0=&1=M&37=M&5=14&6=01&7=300276&30=&y=2021&ap=Proyecto&cpage=1&psize=400")
    assert "&7=None&" in url_of(grid, "district", "30=", "", "140102")


def test_provincial_strict_load(spark, dims):
    places, mapping, directory, grid = dims
    p_all = url_of(grid, "province", "30=", "", "1401")
    p_proj = url_of(grid, "province", "30=", "Proyecto", "1401")
    pages = pages_df(spark, [
        (1, p_all, page(GOOD, FIVE_DIGIT)),
        (1, p_all, page(GOOD, FIVE_DIGIT)),          # the same record stored twice
        (2, p_proj, page(GOOD, FRACTION)),           # strict typing rejects the whole page
    ])
    result = ingest.load_level("province", pages, places, mapping, None, YEARS)
    facts = sorted(tuple(r) for r in result.facts.collect())
    assert facts == [
        (1, 0, "0001", "NUTRICIÓN", 1000, 1200, 1100, 1050, 0, 900, 850, Decimal("75.0"), "M", "1401", "c", "1", 2021),
        (1, 1, "1234", " X", -1234, 0, 0, 1, 2, 3, 4, Decimal("85.3"), "M", "1401", "c", "1", 2021),
    ]
    errors = {(r.url, r.page_id, r.reason, r.row_no) for r in result.errors.collect()}
    assert (p_proj, 2, "bad_value", 1) in errors
    reasons = [r.reason for r in result.errors.collect()]
    assert reasons.count("no_page") == 4   # the other four reports of the year have no page


def test_district_rounding_and_missing_code(spark, dims):
    places, mapping, directory, grid = dims
    d_proj = url_of(grid, "district", "30=", "Proyecto", "140101")
    d_act = url_of(grid, "district", "30=", "Actividad", "140101")
    pages = pages_df(spark, [(5, d_proj, page(FRACTION)), (6, d_act, page(DASH))])
    result = ingest.load_level("district", pages, places, mapping, directory, YEARS)
    facts = [tuple(r) for r in result.facts.collect()]
    assert facts == [(5, 0, "0002", "B", 13, 1, 1, 1, 1, -3, 1, Decimal("1.0"), "M", "140101", "c", "2", 2021)]
    errors = [(r.ubigeo, r.reason, r.page_id) for r in result.errors.collect()]
    assert errors.count(("140102", "no_entity_code", None)) == 6
    assert ("140101", "bad_value", 6) in errors
    audit = result.audit(dt.datetime(2025, 3, 1, 9, 5)).collect()
    assert [(a.page_id, a.n_rows, a.loaded_at) for a in audit] == [(5, 1, "01/03/2025 09:05")]


def test_stride_and_tr_readings_differ_on_short_rows(spark, dims):
    places, mapping, directory, grid = dims
    url = url_of(grid, "province", "8=", "", "1401")
    pages = pages_df(spark, [(7, url, page(FUNCTION, SHORT, FUNCTION))])
    stride = ingest.load_level("province", pages, places, mapping, None, YEARS, rows_by="stride")
    by_tr = ingest.load_level("province", pages, places, mapping, None, YEARS, rows_by="tr")
    stride_rows = [(r.row_no, r.codigo) for r in stride.facts.orderBy("row_no").collect()]
    assert stride_rows == [(0, "03"), (1, "00")]         # the short row shifts the next group
    tr_rows = [(r.row_no, r.codigo, r.descri) for r in by_tr.facts.orderBy("row_no").collect()]
    assert tr_rows == [(1, "03", "PLANEAMIENTO"), (3, "03", "PLANEAMIENTO")]
    short = [(r.reason, r.row_no) for r in by_tr.errors.collect() if r.page_id == 7]
    assert short == [("short_row", 2)]


def test_regional_rejections_and_unmapped_pliego(spark, dims):
    places, mapping, directory, grid = dims
    a = url_of(grid, "region", "30=", "", 613)
    b = url_of(grid, "region", "8=", "", 613)
    c = url_of(grid, "region", "30=", "", 699)
    pages = pages_df(spark, [
        (10, a, page(GOOD, DASH)), (11, b, page(TOO_BIG)), (12, c, page(GOOD)),
        (13, url_of(grid, "region", "30=", "Proyecto", 613), "<html>error</html>"),
        (14, url_of(grid, "region", "8=", "Proyecto", 613), page()),
        (15, url_of(grid, "region", "8=", "Actividad", 613), None),
    ])
    result = ingest.load_level("region", pages, places, mapping, None, YEARS)
    facts = [(r.page_id, r.ubigeo, r.nivel_gobierno) for r in result.facts.collect()]
    assert facts == [(12, None, "R")]
    errors = {(r.page_id, r.reason, r.row_no) for r in result.errors.collect() if r.page_id is not None}
    assert errors == {(10, "bad_value", 1), (11, "bad_value", 0), (13, "no_table", None), (14, "no_cells", None)}
    # A failed fetch (null body) leaves its request without a page.
    no_page = {r.url for r in result.errors.collect() if r.reason == "no_page"}
    assert url_of(grid, "region", "8=", "Actividad", 613) in no_page
