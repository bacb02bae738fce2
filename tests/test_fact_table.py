"""The fact table is extended, refreshed and traced through its pages. All pages and facts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from test_loads import DASH, FRACTION, FUNCTION, GOOD, YEARS, dims, page, row, url_of
from tesoro.operators import fetches as FE
from tesoro.operators.facts import latest_facts_per_grain
from tesoro.plans import catalog, fact_table, ingest, query, versions
from tesoro.schemas import AMOUNT_COLUMNS, STORED_FACT_COLUMNS

LATER = row("0001: NUTRICI&Oacute;N", ["1,000", "1,300", "1,100", "1,050", "0", "950", "850"], "80.0")


def stored(spark, rows):
    """Facts as loaded before: id, level, place, report type, scope, year, code, accrued amount."""
    full = [(i, g, u, t, a, y, c, "OLD", 1, 2, 3, 4, 5, d, 7, None) for i, g, u, t, a, y, c, d in rows]
    schema = "id long, nivel_gobierno string, ubigeo string, tipo_gasto string, acti_proy string, anio smallint, codigo string, descri string"
    schema += "".join(f", {c} long" for c in AMOUNT_COLUMNS) + ", avance decimal(4,1)"
    return spark.createDataFrame(full, schema).select(*STORED_FACT_COLUMNS)


def fetched(spark, rows):
    return spark.createDataFrame([(pid, url, dt.datetime(2025, 3, day), html) for pid, url, day, html in rows],
                                 "page_id long, url string, fetched_at timestamp_ntz, html string")


@pytest.fixture
def report(spark, dims):
    places, mapping, directory, grid = dims
    url = {ap: url_of(grid, "province", "30=", ap, "1401") for ap in ("", "Proyecto", "Actividad")}
    district = url_of(grid, "district", "30=", "", "140101")
    pages = fetched(spark, [
        (9, url[""], 1, page(GOOD, FRACTION.replace("12.5", "12").replace("-2.5", "2"))), (5, url[""], 3, page(LATER)), (5, url[""], 3, page(LATER)),
        (7, url[""], 4, page(DASH)), (8, url[""], 5, None), (3, district, 2, page(FRACTION, FRACTION)), (4, url["Proyecto"], 2, page(DASH))])
    facts = stored(spark, [
        (10, "M", "1401", "c", "1", 2021, "0001", 1), (11, "M", "1401", "c", "1", 2021, "0099", 2), (12, "M", "1401", "c", "2", 2021, "0001", 3),
        (13, "M", "1401", "c", "2", 2021, "0001", 4), (14, "R", "1401", "c", "1", 2021, "0001", 5), (15, None, None, None, None, None, None, 6)])
    return facts, ingest.load_levels(("region", "province", "district"), pages, places, mapping, directory, YEARS).parsed()


def test_extending_appends_the_same_rows_again_behind_the_others(spark, report, tmp_path):
    facts, loads = report
    table, errors = str(tmp_path / "facts"), str(tmp_path / "errors")
    fact_table.start(facts, table)
    old = sorted(map(str, fact_table.read(spark, table).collect()))
    lines = []
    for times in (1, 2):
        fact_table.extend(loads, table, errors)
        got = fact_table.read(spark, table)
        new = [(r.page_id, r.row_no) for r in got.where("page_id is not null").orderBy("id").collect()]
        assert new == [(9, 0), (9, 1), (3, 0), (3, 1), (5, 0)] * times
        assert sorted(map(str, got.where("page_id is null").collect())) == old
        assert got.select("id").distinct().count() == got.count() and got.where("page_id is not null").agg(F.min("id")).first()[0] > 15
        lines.append(sorted(map(tuple, query.budget_execution(got, "1401", "c").collect())))
        newest = latest_facts_per_grain(got).where("ubigeo = '1401' and acti_proy = '1' and nivel_gobierno = 'M' and codigo = '0001'")
        assert [r.devengado for r in newest.collect()] == [950]
    assert lines[0] == lines[1]
    reasons = spark.read.parquet(errors).where("page_id is not null").groupBy("page_id", "reason").count().collect()
    assert sorted(map(tuple, reasons)) == [(4, "bad_value", 2), (7, "bad_value", 2)]


def test_refreshing_takes_each_report_from_its_newest_usable_page(spark, report, tmp_path):
    facts, loads = report
    table = str(tmp_path / "facts")
    fact_table.start(facts, table)
    for _ in range(2):
        fact_table.refresh(loads, table)
        got = [(r.id, r.page_id, r.row_no, r.codigo, r.devengado) for r in fact_table.read(spark, table).collect()]
        assert sorted(got, key=str) == sorted([
            (None, 5, 0, "0001", 950), (None, 3, 0, "0002", -3), (None, 3, 1, "0002", -3),  # repeated codes stay, 0099 is gone
            (13, None, None, "0001", 4), (14, None, None, "0001", 5), (15, None, None, None, 6)], key=str)


def test_a_failed_refresh_leaves_the_table_as_it_was(spark, report, tmp_path):
    facts, loads = report
    table = str(tmp_path / "facts")
    fact_table.start(facts, table)
    before = sorted(map(str, fact_table.read(spark, table).collect()))
    broken = loads.loads.withColumn("rows", F.when(F.raise_error(F.lit("lost")).isNull(), F.col("rows")))
    for write in (fact_table.refresh, lambda result, table: fact_table.extend(result, table, str(tmp_path / "errors"))):
        with pytest.raises(Exception, match="lost"):
            write(ingest.LoadResult(loads.requests, broken, kept=True), table)
        assert sorted(map(str, fact_table.read(spark, table).collect())) == before
    versions.replace(fact_table.read(spark, table).limit(1), table, "anio")
    assert fact_table.read(spark, table).count() == 1


def history_by_hand(loads):
    """Versions of all lines, from the facts of each page and the order of the fetches."""
    facts, fetches = defaultdict(list), defaultdict(set)
    for r in loads.facts.orderBy("page_id", "row_no").collect():
        facts[r.page_id].append(r)
    for r in loads.loads.select("url", "fetched_at", "page_id").distinct().collect():
        if r.page_id in facts:
            fetches[r.url].add((r.fetched_at, r.page_id))
    out = []
    for url, own in fetches.items():
        own = sorted(own)
        held = []
        for _, page_id in own:
            held.append({})
            for r in facts[page_id]:
                line = (r.nivel_gobierno, r.ubigeo, r.tipo_gasto, r.acti_proy, r.anio, *(r[c] for c in AMOUNT_COLUMNS), r.avance)
                held[-1].setdefault(r.codigo, line)
        for k, lines in enumerate(held):
            for code, line in lines.items():
                if k and held[k - 1].get(code) == line:
                    continue
                end = next((j for j in range(k, len(held)) if held[j].get(code) != line), None)
                out.append((url, code, own[k][1], own[k][0], own[end][0] if end is not None else None, (len(held) if end is None else end) - k, *line))
    return sorted(out, key=str)


@pytest.mark.parametrize("tables", ["made up", "sf001", "odd"])
def test_line_history(spark, request, report, dims, tables):
    if tables == "made up":
        places, mapping, directory, grid = dims
        url = url_of(grid, "province", "8=", "", "1401")
        other = FUNCTION.replace("10.0", "11.0")
        bodies = [FUNCTION, FUNCTION, other + FUNCTION, None, GOOD, other, FUNCTION, FUNCTION]
        pages = fetched(spark, [(50 - k, url, 1 + k // 2, html and page(html)) for k, html in enumerate(bodies)])
        loads = ingest.load_levels(("province",), pages, places, mapping, directory, YEARS).parsed()
    else:
        loads = catalog._fact_loads(spark, request.getfixturevalue(tables), years=catalog.ALL_YEARS)
    got = sorted(map(tuple, FE.fact_line_history(loads.loads).collect()), key=str)
    assert got and got == history_by_hand(loads)


def test_published_files_are_compared_with_their_pages(spark, dims, tmp_path):
    from tesoro.functions.urls import SORT_SUFFIX
    from tesoro.plans import publish

    places, mapping, directory, _ = dims
    requests = publish.extract_requests(("region", "province", "district"), places, mapping, directory)
    url = {(r.level, r.gasto, r.ap): r.url for r in requests.collect()}
    assert all(u.endswith(SORT_SUFFIX) for u in url.values())
    first, second = url["province", "30=", ""], url["province", "30=", "Proyecto"]
    pages = fetched(spark, [(1, first, 1, page(GOOD)), (2, first, 3, page(LATER)), (3, second, 2, page(GOOD)), (4, first, 9, page(DASH.replace("<td>1</td>", "<td>-</td>"))), (5, first, 9, None)])
    record = {"a": "2025", "g": "M", "op": "c", "c": "0001", "p": 1200, "d": 900.0, "i": 850.0, "t": "1"}
    body = json.dumps([record, record | {"t": "2"}], indent=4)
    files = [(1, "json/provincias/1401.json", 5, "[]"), (3, "json/provincias/1401.json", 6, body), (2, "json/provincias/1401.json", 6, "[]"),
             (4, "json/distritos/140101.json", 1, body[:50]), (5, "other.json", 1, "")]
    published = spark.createDataFrame([(i, p, dt.datetime(2025, 4, day), b) for i, p, day, b in files],
                                      "publish_id long, file_path string, published_at timestamp_ntz, body string")
    got = {r.file_path: tuple(r)[1:] for r in publish.extract_staleness(published, requests, pages).collect()}
    assert got == {"json/provincias/1401.json": (dt.datetime(2025, 3, 2), dt.datetime(2025, 3, 3), 1, True),
                   "json/distritos/140101.json": (None, None, 0, False), "other.json": (None, None, 0, False)}
    lost = publish.extract_staleness(published.where("publish_id < 3"), requests, pages).collect()
    assert [tuple(r)[1:] for r in lost] == [(None, dt.datetime(2025, 3, 3), 3, True)]
