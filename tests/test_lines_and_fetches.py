"""Combined spending lines, restored reports, coverage and fetch lists, against plain Python. All pages are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import re
from collections import defaultdict
from decimal import Decimal

import duckdb

from test_loads import DASH, GOOD, YEARS, dims, page, url_of
from tesoro.plans import catalog, crawl, fact_table, ingest, publish
from tesoro.session import new_run_dir

SLICE = "nivel_gobierno, ubigeo, tipo_gasto, acti_proy, anio"


def stored(folder, sql):
    return duckdb.sql(sql.replace("{}", folder)).fetchall()


def test_live_lines_take_the_place_of_the_tables_open_year(spark, sf001):
    codes = dict(stored(sf001, "SELECT CAST(pliego AS VARCHAR), ubigeo FROM '{}/regional_mapping.parquet'"))
    newest = {}
    for path, body in stored(sf001, "SELECT file_path, body FROM '{}/published_extracts.parquet' ORDER BY published_at, publish_id"):
        try:
            found = json.loads(body)
        except (TypeError, ValueError):
            continue
        if isinstance(found, list):
            newest[path] = found
    live = {}
    for path, found in newest.items():
        place = path.split("/")[-1][:-5]
        ubigeo = codes.get(place) if "/departamentos/" in path else place
        for r in found if ubigeo else []:
            if r["a"] == "2025":
                live[r["g"], ubigeo, r["op"], r["t"], 2025, r["c"], path] = tuple(float(r[k]) for k in "pdi")
    table = {tuple(r[:6]): tuple(map(float, r[6:])) for r in stored(sf001, f"SELECT {SLICE}, codigo, pim, devengado, girado FROM '{{}}/budget_facts.parquet' WHERE anio <= 2025 ORDER BY id")}
    held = {key[:5] for key in live}
    expected = live | {(*key, None): amounts for key, amounts in table.items() if key[:5] not in held}
    got = {tuple(r[:7]): tuple(r[7:]) for r in catalog.combined_spending_lines(spark, sf001).collect()}
    assert got == expected and live and len(held) < len(table)


def loadable(body):
    """The records of an export file as dicts of its fields' positions, or None if one is malformed."""
    header, *records = csv.reader(io.StringIO(body, newline=""), delimiter=";")
    for r in records:
        if len(r) != 15 or any(x and not re.fullmatch("-?[0-9]+", x) for x in r[2:9]):
            return None
        if "nivel_gobierno" not in header and r[10] == "99":
            r[10] = "M"
        if any(len(r[k]) > most for k, most in ((0, 10), (10, 1), (11, 6), (12, 1), (13, 1))):
            return None
        try:
            if r[9] and abs(Decimal(r[9])) >= 1000 or r[14] and abs(int(r[14])) >= 1 << 15:
                return None
        except (ArithmeticError, ValueError):
            return None
    return records


def test_reports_that_the_table_lacks_come_back_from_their_newest_export(spark, sf001, tmp_path):
    known = set(stored(sf001, f"SELECT DISTINCT {SLICE} FROM '{{}}/budget_facts.parquet'"))
    reports = {}
    for name, body in stored(sf001, "SELECT file_name, body FROM '{}/csv_exports.parquet' ORDER BY written_at, file_name"):
        own = defaultdict(list)
        for number, r in enumerate(loadable(body) or [], 1):
            own[(*(x or None for x in r[10:14]), int(r[14]) if r[14] else None)].append((name, number, r[0], int(r[7])))
        reports |= own
    expected = sorted(line for key, lines in reports.items() if key not in known for line in lines)
    target = str(tmp_path / "facts")
    got = catalog.restore_facts_from_exports(spark, sf001, target)
    assert sorted((r.file_name, r.record_no, r.codigo, r.devengado) for r in got.collect()) == expected and expected
    before = stored(sf001, "SELECT count(*), max(id) FROM '{}/budget_facts.parquet'")[0]
    table = fact_table.read(spark, target)
    assert table.count() == before[0] + len(expected) == table.select("id").distinct().count()
    assert table.where(table.id > before[1]).count() == len(expected)
    assert catalog.restore_facts_from_exports(spark, sf001, target).count() == 0


def test_history_files_hold_the_returned_records(spark, sf001):
    out = f"{new_run_dir(spark, 'history-test')}/json"
    got = catalog.publish_history_extracts(spark, sf001, (2019, 2020), out).where("ubigeo = '1401'").orderBy("position").collect()
    text = spark.read.text(f"{out}/ubigeo=1401", wholetext=True).first()[0]
    assert json.loads(text) == [{k: r[k] for k in ("a", "g", "op", "c", "p", "d", "i", "t")} for r in got]
    assert {r.a for r in got} == {"2019", "2020"}


def test_coverage_and_due_addresses(spark, dims):
    places, mapping, directory, grid = dims
    url = {ap: url_of(grid, "province", "30=", ap, "1401") for ap in ("", "Proyecto", "Actividad")}
    extracts = publish.extract_requests(("province",), places, mapping, directory)
    seen, aged = sorted(r.url for r in extracts.collect())[:2]
    fetches = [
        (1, url[""], dt.datetime(2021, 5, 1), page(GOOD)), (2, url[""], dt.datetime(2021, 6, 1), page(DASH)), (3, url[""], dt.datetime(2021, 7, 1), None),
        (4, url["Proyecto"], dt.datetime(2022, 1, 1), page(GOOD)), (5, url["Actividad"], dt.datetime(2022, 1, 1), page(DASH)),
        (6, seen, dt.datetime(2025, 12, 1), page(GOOD)), (7, aged, dt.datetime(2025, 6, 1), page(GOOD)), (7, aged, dt.datetime(2025, 6, 1), page(GOOD))]
    pages = spark.createDataFrame(fetches, "page_id long, url string, fetched_at timestamp_ntz, html string")
    # a place listed twice is asked for once
    loads = ingest.load_levels(("region", "province", "district"), pages, places.union(places), mapping, directory, YEARS).parsed()
    requests = {tuple(r) for r in loads.requests.collect()}
    asked = defaultdict(list)
    for level, _, ubigeo, _, _, _, anio, address in requests:
        asked[level, ubigeo and ubigeo[:2], anio].append(address in (url[""], url["Proyecto"]))
    covered = {(r.level, r.dept, r.anio): (r.n_requests, r.n_covered, r.share) for r in crawl.coverage_by_department(loads).collect()}
    assert covered == {key: (len(x), sum(x), sum(x) / len(x)) for key, x in asked.items()} and sum(map(sum, asked.values())) == 2

    due = crawl.due_addresses(loads, extracts, pages, dt.datetime(2025, 12, 20), dt.timedelta(days=30)).collect()
    addresses = {r[7]: r[2] and r[2][:2] for r in requests if r[7] and "7=None" not in r[7]} | {r.url: r.ubigeo[:2] for r in extracts.collect()}
    last = {url[""]: dt.datetime(2021, 5, 1), aged: dt.datetime(2025, 6, 1)}
    expected = []
    for dept in set(addresses.values()):
        own = sorted((last.get(u, dt.datetime.min), u) for u, d in addresses.items() if d == dept and u not in (seen, url["Proyecto"]))
        expected += [(u, dept, k, last.get(u)) for k, (_, u) in enumerate(own, 1)]
    assert sorted(map(tuple, due), key=str) == sorted(expected, key=str)
