"""Straightforward single-machine versions of the page rules, written with Python's html.parser.

They share no code with the Spark jobs, so agreement between the two is evidence
that the regular-expression reading of tables is right.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser


class _Table(HTMLParser):
    """Collects the first table whose class tokens include ``Data``, ignoring scripts and comments."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found = False
        self.done = False
        self.in_table = False
        self.in_script = 0
        self.rows: list[list[str]] = []   # td texts per tr, unstripped
        self.cells: list[str] = []        # all td texts, unstripped
        self._cell: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "script":
            self.in_script += 1
            return
        if tag == "table" and not self.in_table and not self.found:
            if "Data" in (dict(attrs).get("class") or "").split():
                self.found = True
                self.in_table = True
            return
        if not self.in_table:
            return
        if tag == "tr":
            self.rows.append([])
        elif tag == "td":
            self._cell = []

    def handle_endtag(self, tag):
        if tag == "script":
            self.in_script -= 1
            return
        if self.in_table and tag == "td" and self._cell is not None:
            text = "".join(self._cell)
            self.cells.append(text)
            if self.rows:
                self.rows[-1].append(text)
            self._cell = None
        if self.in_table and tag == "table":
            self.in_table = False
            self.done = True

    def handle_data(self, data):
        if self.in_script:
            return
        if self._cell is not None:
            self._cell.append(data)


def parse(html: str):
    p = _Table()
    p.feed(html)
    p.close()
    return p


def cells(html: str | None):
    """Stripped cell texts of the first Data table, or None without one."""
    if html is None:
        return None
    p = parse(html)
    return [c.strip() for c in p.cells] if p.found else None


def tr_rows(html: str):
    p = parse(html)
    return p.rows if p.found else None


_INT = re.compile(r"^-?[0-9]+$")


def strict_ok(group: list[str]) -> bool:
    from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

    for c in group[2:9]:
        t = c.replace(",", "").strip() or "0"
        if not _INT.match(t):
            return False
    t = group[9].replace(",", "").strip() or "0"
    try:
        v = Decimal(t).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return False
    return abs(v) < Decimal("1000")


def status(url: str, html: str | None) -> tuple[str, str, int]:
    """(kind, status, n_rows) by the page-status rules."""
    if "&7=&" in url and not re.search(r"[?&](30|8)=(&|$)", url):
        kind = "directory"
    elif url.endswith("&of=col2&od=1"):
        kind = "extract"
    else:
        kind = "fact"
    if html is None:
        return kind, "no_page", 0
    cs = cells(html)
    if cs is None:
        return kind, "no_table", 0
    groups = [cs[i:i + 10] for i in range(0, len(cs) - len(cs) % 10, 10)]
    if not cs:
        return kind, "no_cells", 0
    if len(cs) < 10:
        return kind, "no_rows", 0
    if kind != "directory" and not all(strict_ok(g) for g in groups):
        return kind, "bad_value", len(groups)
    return kind, "ok", len(groups)
