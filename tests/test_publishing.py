"""Directory and extract jobs give the rows that a plain Python reading of the stored tables gives."""

from __future__ import annotations

import json
import re
from collections import defaultdict

import duckdb

import brute
from tesoro.plans import catalog

FOLDERS = {"region": "departamentos", "province": "provincias", "district": "distritos"}


def rows(folder, sql):
    return duckdb.sql(sql.replace("{}", folder)).fetchall()


def extract_place(url, codes):
    """Level and place of an extract address, or None."""
    place = re.search(r"1=R&2=99&3=(\d+)&", url)
    if place:
        return "region", place[1]
    place = re.search(r"5=(\d\d)&6=(\d\d)&(?:7=(\w+)&)?", url)
    if place[3] is None:
        return "province", place[1] + place[2]
    ubigeo = codes.get((place[1] + place[2], place[3]))
    return ubigeo and ("district", ubigeo)


def records_of(url, html):
    """The compact records of an extract page, [] if an amount isn't a number."""
    cells = brute.cells(html) or []
    category = "&30=&" in url
    scope = {None: "1", "Proyecto": "2", "Actividad": "3"}[(re.search(r"&ap=(\w+)", url) or [None, None])[1]]
    out = []
    for k in range(0, len(cells) - 9, 10):
        amounts = []
        for cell in (cells[k + 3], cells[k + 7], cells[k + 8]):
            try:
                amounts.append(float(cell.replace(",", "").strip() or 0))
            except ValueError:
                return []
        out.append(("2025", "R" if "1=R" in url else "M", "c" if category else "f", cells[k + 1][: 4 if category else 2], *amounts, scope))
    return out


def test_published_extracts(spark, sf001):
    known = {(level, str(pliego) if level == "region" else ubigeo) for level, ubigeo, pliego in rows(sf001, "SELECT level, ubigeo, pliego FROM '{}/places.parquet'")}
    directory = json.loads(rows(sf001, "SELECT body FROM '{}/directory_files.parquet' WHERE file_path = 'json/distritos.json'")[0][0])
    codes = {(ubigeo[:4], code): ubigeo for ubigeo, code in directory.items()}
    kept = defaultdict(list)
    for path, body in rows(sf001, "SELECT file_path, body FROM '{}/extract_files.parquet'"):
        level = next(level for level, folder in FOLDERS.items() if f"/{folder}/" in path)
        try:
            found = json.loads(body)
        except ValueError:
            continue
        kept[level, path.split("/")[-1][:-5]] += [tuple(r.get(k) if k not in "pdi" or r.get(k) is None else float(r[k]) for k in ("a", "g", "op", "c", "p", "d", "i", "t")) for r in found]
    fetched = rows(sf001, "SELECT DISTINCT fetched_at, page_id, url, html FROM '{}/report_pages.parquet' WHERE url LIKE '%&y=2025%&of=col2&od=1' AND url NOT LIKE '%&ap=&%' AND html IS NOT NULL")
    for _, _, url, html in sorted(fetched):
        place = extract_place(url, codes)
        if place in known:
            for record in records_of(url, html):
                if record not in kept[place]:
                    kept[place].append(record)
    expected = []
    for (level, place), own in kept.items():
        if (level, place) in known and (level != "district" or directory.get(place)):
            ordered = sorted(own, key=lambda r: (r[7] is not None, r[7] or "", r[3] is not None, r[3] or ""))
            expected += [(place, k, *record) for k, record in enumerate(ordered)]
    got = [tuple(r) for r in catalog.publish_extracts(spark, sf001).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str) and got


def test_built_directory(spark, sf001):
    newest = {}
    for at, page_id, url, html in rows(sf001, "SELECT fetched_at, page_id, url, html FROM '{}/report_pages.parquet' WHERE url LIKE '%&7=&y=2025&%'"):
        newest[url] = max(newest.get(url, (at, page_id, html)), (at, page_id, html), key=lambda x: x[:2])
    listed = {ubigeo for (ubigeo,) in rows(sf001, "SELECT ubigeo FROM '{}/places.parquet' WHERE level = 'province'")}
    expected = {}
    for province, html in sorted((("".join(re.search(r"5=(\d\d)&6=(\d\d)", url).groups()), x[2]) for url, x in newest.items()), key=lambda x: x[0]):
        if province in listed and html is not None:
            for label in (brute.cells(html) or [])[1::10]:
                ubigeo, code = re.search(r"^(\d+)-", label), re.search(r"-(\d+):", label)
                if ubigeo and code:
                    expected[ubigeo[1]] = code[1]
    got = {r.ubigeo: r.entity_code for r in catalog.build_directory(spark, sf001).collect()}
    assert got == expected and got
