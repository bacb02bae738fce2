"""Jobs over stored pages agree with plain Python versions built on the html.parser reading."""

from __future__ import annotations

import re
from collections import defaultdict

import duckdb
import pytest

import brute
from tesoro.operators import directory as D
from tesoro.operators import extracts as X
from tesoro.operators import fetches as FE


def _pages(folder):
    return duckdb.sql(
        f"SELECT DISTINCT page_id, url, fetched_at, html FROM '{folder}/report_pages.parquet'").fetchall()


def _param(url, name):
    m = re.search(r"[?&]" + name + r"=([^&]*)", url)
    return m.group(1) if m else None


def _number(text):
    t = text.replace(",", "").strip() or "0"
    try:
        return float(t)
    except ValueError:
        return None


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_directory_pairs(spark, request, tables):
    folder = request.getfixturevalue(tables)
    want = set()
    for pid, url, _, html in _pages(folder):
        if "&7=&" not in url or re.search(r"[?&](30|8)=(&|$)", url) or html is None:
            continue
        cells = brute.cells(html)
        if cells is None:
            continue
        for k in range(0, len(cells), 10):
            if k + 1 >= len(cells):
                break
            label = cells[k + 1]
            u, c = re.search(r"^(\d+)-", label, re.ASCII), re.search(r"-(\d+):", label, re.ASCII)
            if u and c:
                want.add((pid, k // 10, _param(url, "5") + _param(url, "6"), u.group(1), c.group(1)))
    got = {tuple(r) for r in D.directory_pairs(spark.read.parquet(f"{folder}/report_pages.parquet")).collect()}
    assert got == want


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_compact_records(spark, request, tables):
    folder = request.getfixturevalue(tables)
    want = set()
    for pid, url, _, html in _pages(folder):
        if not url.endswith("&of=col2&od=1") or html is None:
            continue
        cells = brute.cells(html)
        if cells is None:
            continue
        groups = [cells[i:i + 10] for i in range(0, len(cells) - len(cells) % 10, 10)]
        op = "c" if re.search(r"[?&]30=(&|$)", url) else ("f" if re.search(r"[?&]8=(&|$)", url) else None)
        ap = _param(url, "ap")
        t = {None: "1", "": "1", "Proyecto": "2", "Actividad": "3"}.get(ap, "0")
        recs = []
        for n, g in enumerate(groups):
            p, d, i = _number(g[3]), _number(g[7]), _number(g[8])
            recs.append((pid, n, _param(url, "y"), "R" if "1=R" in url else "M", op,
                         g[1][:4] if op == "c" else g[1][:2], p, d, i, t))
        if all(r[6] is not None and r[7] is not None and r[8] is not None for r in recs):
            want.update(recs)
    got = {tuple(r) for r in X.compact_records(spark.read.parquet(f"{folder}/report_pages.parquet")).collect()}
    assert got == want


def _ok_fact_rows(folder, year=None, kinds=("fact",)):
    """Usable pages with their strictly typed (codigo, pim, devengado) rows."""
    out = {}
    for pid, url, fetched_at, html in _pages(folder):
        kind, status, _ = brute.status(url, html)
        if status != "ok" or kind not in kinds or (year and _param(url, "y") != str(year)):
            continue
        cells = brute.cells(html)
        groups = [cells[i:i + 10] for i in range(0, len(cells) - len(cells) % 10, 10)]
        tipo = "c" if re.search(r"[?&]30=(&|$)", url) else "f"
        rows = [(g[1][:4] if tipo == "c" else g[1][:2], int(g[3].replace(",", "").strip() or 0),
                 int(g[7].replace(",", "").strip() or 0)) for g in groups]
        out[pid] = (url, fetched_at, rows)
    return out


def _fetch_numbers(ok):
    by_url = defaultdict(list)
    for pid, (url, fetched_at, _) in ok.items():
        by_url[url].append((fetched_at, pid))
    numbers = {}
    for url, fetches in by_url.items():
        for n, (_, pid) in enumerate(sorted(fetches), start=1):
            numbers[pid] = n
    return numbers


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_execution_curve(spark, request, tables):
    folder = request.getfixturevalue(tables)
    ok = _ok_fact_rows(folder, year=2025)
    numbers = _fetch_numbers(ok)
    want = set()
    for pid, (url, fetched_at, rows) in ok.items():
        pim, dev = sum(r[1] for r in rows), sum(r[2] for r in rows)
        want.add((url, pid, fetched_at, numbers[pid], pim, dev, round(dev / pim, 9) if pim else None))
    got = {(r.url, r.page_id, r.fetched_at, r.fetch_no, r.pim_total, r.dev_total,
            round(r.exec_rate, 9) if r.exec_rate is not None else None)
           for r in FE.execution_curve(spark.read.parquet(f"{folder}/report_pages.parquet")).collect()}
    assert got == want


def test_fetch_changes(spark, sf001, odd):
    for folder in (sf001, odd):
        ok = _ok_fact_rows(folder, kinds=("fact", "extract"))
        numbers = _fetch_numbers(ok)
        by_key = {(ok[pid][0], numbers[pid]): pid for pid in ok}
        want = set()
        for pid, (url, fetched_at, rows) in ok.items():
            prev = by_key.get((url, numbers[pid] - 1))
            if prev is None:
                continue
            first_prev = {}
            for code, pim, dev in ok[prev][2]:
                first_prev.setdefault(code, (pim, dev))
            seen = set()
            for code, pim, dev in rows:
                if code in seen:
                    continue
                seen.add(code)
                if code in first_prev and first_prev[code] != (pim, dev):
                    want.add((url, pid, fetched_at, code, prev, first_prev[code][0], pim, first_prev[code][1], dev))
        got = {tuple(r) for r in FE.fetch_changes(spark.read.parquet(f"{folder}/report_pages.parquet")).collect()}
        assert got == want
