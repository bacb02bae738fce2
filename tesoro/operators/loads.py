"""From stored report pages to typed fact rows, rejected pages and per-page audit counts.

One pass does all the work of a load: requests are broadcast against the page
table, each matched page is parsed and typed inside its own task, and the
result is one compact record per (request, page) holding its status, the
first bad row and the typed rows. Facts, errors and audit counts are then
cheap projections of that record, so a caller that needs all three persists
it once. A page is one transaction: one bad value rejects all its rows, and a
rejected page never affects another.

Row reading comes in two flavours: ``stride`` groups the flat cell list in
tens, ignoring row elements (a 9-cell row shifts every later row); ``tr``
reads row elements, always skips the first, and rejects short rows one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tesoro.functions import html as H
from tesoro.functions import urls as U
from tesoro.functions.values import typed_row
from tesoro.operators.joins import checked_broadcast
from tesoro.operators.pages import parse_page_rows, parse_pages
from tesoro.schemas import AMOUNT_COLUMNS, FACT_COLUMNS, PAGE_ERROR_COLUMNS

REQUEST_COLUMNS = ["level", "pliego", "ubigeo", "entity_code", "gasto", "ap", "anio"]

# Amount typing per level: districts were loaded with rounded numbers, the others strictly.
LEVEL_MODES = {"region": "strict", "province": "strict", "district": "round"}


def fetchable(requests: DataFrame) -> DataFrame:
    """Requests that can have a page: an address, and for districts a municipality code."""
    return requests.where(
        F.col("url").isNotNull() & ((F.col("level") != "district") | F.col("entity_code").isNotNull())
    )


def _mode_for(level: Column, modes: dict[str, str]) -> dict[str, Column]:
    return {mode: level.isin(*[lv for lv, m in modes.items() if m == mode]) for mode in set(modes.values())}


def _typed_rows(rows: Column, tipo: Column, level: Column, modes: dict[str, str], label: str,
                raw: Column | None = None) -> Column:
    """Types every row of an array with the amount mode of the request's level."""
    distinct = sorted(set(modes.values()))
    if len(distinct) == 1:
        return F.transform(rows, lambda g: typed_row(g, tipo, distinct[0], label))
    picks = _mode_for(level, modes)
    out = None
    for mode in distinct:
        typed = F.transform(rows, _row_typer(tipo, mode, label))
        out = F.when(picks[mode], typed) if out is None else out.when(picks[mode], typed)
    return out


def _row_typer(tipo: Column, mode: str, label: str):
    return lambda g: typed_row(g, tipo, mode, label)


def stride_loads(matched: DataFrame, modes: dict[str, str] = LEVEL_MODES) -> DataFrame:
    """Per matched (request, page): status, first bad row and typed rows, reading cells in tens."""
    parsed = parse_pages(matched, keep=tuple(REQUEST_COLUMNS))
    parsed = parsed.dropDuplicates(["page_id", *REQUEST_COLUMNS])
    tipo = U.tipo_gasto(F.col("gasto"))
    groups = H.stride_groups(F.col("cells"))
    typed = _typed_rows(groups, tipo, F.col("level"), modes, "fixed")
    with_rows = parsed.withColumn(
        "rows", F.when(F.col("has_table"), F.transform(typed, lambda t, i: t.withField("row_no", i)))
    )
    first_bad = F.array_position(F.transform(F.col("rows"), lambda t: ~t["ok"]), True)
    n_cells = F.size(F.col("cells"))
    status = (
        F.when(~F.col("has_html"), F.lit("failed_fetch"))
        .when(~F.col("has_table"), F.lit("no_table"))
        .when(n_cells == 0, F.lit("no_cells"))
        .when(n_cells < 10, F.lit("no_rows"))
        .when(first_bad > 0, F.lit("bad_value"))
        .otherwise(F.lit("ok"))
    )
    return with_rows.select(
        "page_id", "url", "fetched_at", *REQUEST_COLUMNS, "rows",
        status.alias("status"),
        F.when(first_bad > 0, (first_bad - 1).cast("int")).alias("bad_row"),
        F.array().cast("array<int>").alias("short_rows"),
    )


def tr_loads(matched: DataFrame, modes: dict[str, str] = LEVEL_MODES) -> DataFrame:
    """Per matched (request, page): status and typed rows, reading ``tr`` elements.

    The first row element is always skipped; a later one with fewer than ten
    cells is rejected alone (listed in ``short_rows``); labels split at ``': '``.
    """
    parsed = parse_page_rows(matched, keep=tuple(REQUEST_COLUMNS))
    parsed = parsed.dropDuplicates(["page_id", *REQUEST_COLUMNS])
    tipo = U.tipo_gasto(F.col("gasto"))
    indexed = F.transform(F.col("tr_cells"), lambda r, i: F.struct(i.alias("row_no"), r.alias("raw")))
    body = F.filter(indexed, lambda x: x["row_no"] > 0)
    parsed = parsed.withColumn("_body", body)
    full = F.filter(F.col("_body"), lambda x: F.size(x["raw"]) >= 10)
    short = F.transform(F.filter(F.col("_body"), lambda x: F.size(x["raw"]) < 10), lambda x: x["row_no"])
    distinct_modes = sorted(set(modes.values()))

    def type_one(x, mode):
        cells = F.transform(F.slice(x["raw"], 1, 10), H.strip_space)
        return typed_row(cells, tipo, mode, "delimited", raw_label=F.get(x["raw"], 1)).withField(
            "row_no", x["row_no"])

    if len(distinct_modes) == 1:
        typed = F.transform(full, lambda x: type_one(x, distinct_modes[0]))
    else:
        picks = _mode_for(F.col("level"), modes)
        typed = None
        for mode in distinct_modes:
            t = F.transform(full, _tr_typer(type_one, mode))
            typed = F.when(picks[mode], t) if typed is None else typed.when(picks[mode], t)
    parsed = parsed.withColumn("rows", F.when(F.col("has_table"), typed))
    bad = F.filter(F.col("rows"), lambda t: ~t["ok"])
    n_cells = F.aggregate(F.col("tr_cells"), F.lit(0), lambda acc, r: acc + F.size(r))
    status = (
        F.when(~F.col("has_html"), F.lit("failed_fetch"))
        .when(~F.col("has_table"), F.lit("no_table"))
        .when(n_cells == 0, F.lit("no_cells"))
        .when(F.size(F.col("rows")) == 0, F.lit("no_rows"))
        .when(F.size(bad) > 0, F.lit("bad_value"))
        .otherwise(F.lit("ok"))
    )
    return parsed.select(
        "page_id", "url", "fetched_at", *REQUEST_COLUMNS, "rows",
        status.alias("status"),
        F.when(F.size(bad) > 0, F.get(bad, 0)["row_no"].cast("int")).alias("bad_row"),
        F.when(F.col("has_table"), short).otherwise(F.array().cast("array<int>")).alias("short_rows"),
    )


def _tr_typer(type_one, mode: str):
    return lambda x: type_one(x, mode)


def page_loads(requests: DataFrame, pages: DataFrame, rows_by: str = "stride",
               modes: dict[str, str] = LEVEL_MODES) -> DataFrame:
    """Stored pages matched to fetchable requests by address, parsed and typed.

    The request grid is broadcast and the page table streams past it, so pages
    never shuffle with their bodies; the only shuffle is the de-duplication of
    page copies, on the compact parsed rows.
    """
    wanted = fetchable(requests).select(*REQUEST_COLUMNS, "url")
    matched = pages.join(checked_broadcast(wanted), "url", "inner")
    if rows_by == "stride":
        return stride_loads(matched, modes)
    if rows_by == "tr":
        return tr_loads(matched, modes)
    raise ValueError(f"unknown row reading {rows_by!r}")


def level_code(level: Column) -> Column:
    return F.when(level == "region", F.lit("R")).otherwise(F.lit("M"))


def facts_of(loads: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows of accepted pages: page_id, row_no and the 15 fact columns, plus ``keep``."""
    # Rows of rejected pages are nulled, not filtered: a filter on the status would be
    # pushed below the typing projection and type every row a second time.
    ok = loads.select(
        "page_id", "level", "ubigeo", "gasto", "ap", "anio", *keep,
        F.explode(F.when(F.col("status") == "ok", F.col("rows"))).alias("r"),
    )
    return ok.select(
        "page_id", F.col("r.row_no").cast("int").alias("row_no"),
        F.col("r.codigo").alias("codigo"), F.col("r.descri").alias("descri"),
        *[F.col(f"r.{c}").alias(c) for c in AMOUNT_COLUMNS],
        F.col("r.avance").alias("avance"),
        level_code(F.col("level")).alias("nivel_gobierno"),
        F.col("ubigeo"),
        U.tipo_gasto(F.col("gasto")).alias("tipo_gasto"),
        U.scope_code(F.col("ap")).alias("acti_proy"),
        F.col("anio").cast("smallint").alias("anio"), *keep,
    )


def page_errors_of(loads: DataFrame) -> DataFrame:
    """One error row per page that gave no facts, and per rejected short row.

    Reasons: no_table, no_cells, no_rows, bad_value (row_no is the first bad row) and short_row
    (row reading by ``tr`` only).
    """
    page_errors = loads.where(F.col("status").isin("no_table", "no_cells", "no_rows", "bad_value")).select(
        "level", "url", "page_id", "ubigeo", "gasto", "ap", "anio",
        F.col("status").alias("reason"), F.col("bad_row").alias("row_no"),
    )
    short_rows = loads.where(F.col("status") != "failed_fetch").select(
        "level", "url", "page_id", "ubigeo", "gasto", "ap", "anio",
        F.explode("short_rows").alias("row_no"),
    ).select("level", "url", "page_id", "ubigeo", "gasto", "ap", "anio",
             F.lit("short_row").alias("reason"), F.col("row_no").cast("int"))
    return page_errors.unionByName(short_rows).select(*PAGE_ERROR_COLUMNS)


def request_errors_of(requests: DataFrame, with_body: DataFrame) -> DataFrame:
    """One error row per request without a page to read.

    ``with_body`` has the ``level`` and ``url`` of requests with a stored body. Reasons: no_entity_code
    (district without a municipality code) and no_page.
    """
    no_code = requests.where((F.col("level") == "district") & F.col("entity_code").isNull()).select(
        "level", "url", F.lit(None).cast("bigint").alias("page_id"), "ubigeo", "gasto", "ap", "anio",
        F.lit("no_entity_code").alias("reason"), F.lit(None).cast("int").alias("row_no"),
    )
    # Fetchable requests always have an address, so (level, url) identifies them without null keys.
    no_page = fetchable(requests).join(with_body.select("level", "url").distinct(), ["level", "url"], "left_anti").select(
        "level", "url", F.lit(None).cast("bigint").alias("page_id"), "ubigeo", "gasto", "ap", "anio",
        F.lit("no_page").alias("reason"), F.lit(None).cast("int").alias("row_no"),
    )
    no_url = requests.where(F.col("url").isNull() & (F.col("level") != "district")).select(
        "level", "url", F.lit(None).cast("bigint").alias("page_id"), "ubigeo", "gasto", "ap", "anio",
        F.lit("no_page").alias("reason"), F.lit(None).cast("int").alias("row_no"),
    )
    return no_code.unionByName(no_page).unionByName(no_url).select(*PAGE_ERROR_COLUMNS)


def errors_of(requests: DataFrame, loads: DataFrame) -> DataFrame:
    """Every request, page and short row that gave no facts, with its reason."""
    return page_errors_of(loads).unionByName(request_errors_of(requests, loads.where(F.col("status") != "failed_fetch")))


def audit_of(loads: DataFrame, loaded_at: Column) -> DataFrame:
    """Rows loaded per accepted page with its place, address and a dd/MM/yyyy HH:mm stamp."""
    ok = loads.where((F.col("status") == "ok") & (F.size("rows") > 0))
    return ok.select(
        "page_id", "ubigeo", "url", F.size("rows").cast("bigint").alias("n_rows"),
        F.date_format(loaded_at, "dd/MM/yyyy HH:mm").alias("loaded_at"),
    )


FACT_OUTPUT_COLUMNS = ["page_id", "row_no", *FACT_COLUMNS]
