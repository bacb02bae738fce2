"""Report addresses: building them from request parameters and reading them back.

An address is
``{base}?_uhc=yes&0=&{place}&{gasto}&y={year}[&ap={ap}]&cpage=1&psize=400[&of=col2&od=1]``
where the place part is ``1=R&2=99&3={pliego}`` for a regional government,
``1=M&37=M&5={dept}&6={prov}`` for a province and that plus ``&7={entity_code}``
for a district. ``gasto`` is the valueless parameter ``30=`` (budget category)
or ``8=`` (function); ``ap`` is empty, ``Proyecto`` or ``Actividad``. Extract
pages add the sort suffix ``&of=col2&od=1`` and omit an empty ``ap``. Directory
pages list a province's municipalities: provincial place, ``&7=``, no gasto.
The address is the join key between requests and stored pages.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Address of the stored report pages' portal, used when a caller gives none.
DEFAULT_BASE = "https://portal.example.org/transparency/Navigate.aspx"

SORT_SUFFIX = "&of=col2&od=1"
PAGE_SUFFIX = "&cpage=1&psize=400"


def param(url: Column, name: str) -> Column:
    """Value of query parameter ``name`` (``''`` when absent or empty)."""
    return F.regexp_extract(url, r"[?&]" + name + r"=([^&]*)", 1)


def has_param(url: Column, name: str) -> Column:
    return url.rlike(r"[?&]" + name + r"=")


def gasto_of(url: Column) -> Column:
    """``30=`` or ``8=`` as written in the address, null when the address has neither."""
    return (
        F.when(url.rlike(r"[?&]30=(&|$)"), F.lit("30="))
        .when(url.rlike(r"[?&]8=(&|$)"), F.lit("8="))
    )


def page_kind(url: Column) -> Column:
    """``directory``, ``extract`` or ``fact`` from the shape of a report address."""
    return (
        F.when(url.contains("&7=&") & gasto_of(url).isNull(), F.lit("directory"))
        .when(url.endswith(SORT_SUFFIX), F.lit("extract"))
        .otherwise(F.lit("fact"))
    )


def year_of(url: Column) -> Column:
    return param(url, "y")


def tipo_gasto(gasto: Column) -> Column:
    """Classification letter of a gasto parameter: ``c`` category, ``f`` function."""
    return F.when(gasto == "30=", F.lit("c")).when(gasto == "8=", F.lit("f"))


def scope_code(ap: Column) -> Column:
    """Scope digit of an ap value: ``1`` all, ``2`` projects, ``3`` activities; null otherwise."""
    return (
        F.when(ap == "", F.lit("1"))
        .when(ap == "Proyecto", F.lit("2"))
        .when(ap == "Actividad", F.lit("3"))
    )


def place_part(level: Column, pliego: Column, dept: Column, prov: Column, entity_code: Column,
               missing_code: str | None) -> Column:
    """The place parameters of an address; a district without a code gets ``missing_code``."""
    regional = F.concat(F.lit("1=R&2=99&3="), pliego.cast("string"))
    provincial = F.concat(F.lit("1=M&37=M&5="), dept, F.lit("&6="), prov)
    code = entity_code if missing_code is None else F.coalesce(entity_code, F.lit(missing_code))
    district = F.concat(provincial, F.lit("&7="), code)
    return (
        F.when(level == "region", regional)
        .when(level == "province", provincial)
        .when(level == "district", district)
    )


def report_url(base: str, level: Column, pliego: Column, dept: Column, prov: Column,
               entity_code: Column, gasto: Column, ap: Column, year: Column, kind: str) -> Column:
    """The address of one report request (kind ``fact`` or ``extract``)."""
    if kind == "fact":
        place = place_part(level, pliego, dept, prov, entity_code, "None")
        send_ap = (level != "region") | (ap != "")
        suffix = F.lit(PAGE_SUFFIX)
    elif kind == "extract":
        place = place_part(level, pliego, dept, prov, entity_code, None)
        send_ap = ap != ""
        suffix = F.lit(PAGE_SUFFIX + SORT_SUFFIX)
    else:
        raise ValueError(f"unknown request kind {kind!r}")
    ap_part = F.when(send_ap, F.concat(F.lit("&ap="), ap)).otherwise(F.lit(""))
    return F.concat(
        F.lit(base + "?_uhc=yes&0=&"), place, F.lit("&"), gasto,
        F.lit("&y="), year.cast("string"), ap_part, suffix,
    )


def directory_url(base: str, dept: Column, prov: Column, year: Column) -> Column:
    """Address of a province's municipality listing page."""
    return F.concat(
        F.lit(base + "?_uhc=yes&0=&1=M&37=M&5="), dept, F.lit("&6="), prov,
        F.lit("&7=&y="), year.cast("string"), F.lit(PAGE_SUFFIX),
    )
