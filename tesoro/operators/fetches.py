"""Fetch history of report addresses: how the open year's figures move between fetches.

The open year (2025) is fetched repeatedly and its amounts grow. These
operators order the usable fetches of each address and compare or total them.
Fetches are numbered per address from page metadata only (address, time, id),
in two levels so that a much-refetched address is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tesoro.functions import urls as U
from tesoro.functions.values import typed_row
from tesoro.operators.loads import facts_of
from tesoro.operators.ordering import number_within
from tesoro.operators.pages import distinct_pages, parse_pages, status_of
from tesoro.schemas import AMOUNT_COLUMNS
from tesoro.session import checkpointed

OPEN_YEAR = 2025


def ok_pages_with_rows(pages: DataFrame, kinds=("fact", "extract")) -> DataFrame:
    """Distinct usable pages of the given kinds with their strictly typed stride rows."""
    parsed = distinct_pages(status_of(parse_pages(pages)).select("page_id", "url", "fetched_at", "kind", "status", "groups"))
    parsed = parsed.where((F.col("status") == "ok") & F.col("kind").isin(*kinds))
    tipo = U.tipo_gasto(U.gasto_of(F.col("url")))
    return parsed.select(
        "page_id", "url", "fetched_at", "kind",
        F.transform("groups", lambda g, i: typed_row(g, tipo, "strict", "fixed").withField("row_no", i)).alias("rows"),
    )


def numbered_fetches(ok: DataFrame) -> DataFrame:
    """1-based fetch number of each usable page among the usable fetches of its address.

    Numbered in two levels (fetch day, then time within the day), so an address
    fetched very often is not sorted whole inside one task.
    """
    meta = ok.select("page_id", "url", "fetched_at", F.to_date("fetched_at").alias("_day"))
    numbered = number_within(meta, ["url"], ["_day"], ["fetched_at", "page_id"], out="_k")
    return numbered.select("page_id", (F.col("_k") + 1).cast("int").alias("fetch_no"))


def execution_curve(pages: DataFrame, year: int = OPEN_YEAR) -> DataFrame:
    """Per usable fact page of the open year: budget and accrued totals and the fetch number."""
    candidates = pages.where(U.year_of(F.col("url")) == str(year))
    # Totals and fetch numbers both read the parsed pages: parse once.
    ok = checkpointed(ok_pages_with_rows(candidates, kinds=("fact",)))
    totals = ok.select(
        "page_id", "url", "fetched_at",
        F.aggregate("rows", F.lit(0).cast("bigint"), lambda acc, r: acc + r["pim"]).alias("pim_total"),
        F.aggregate("rows", F.lit(0).cast("bigint"), lambda acc, r: acc + r["devengado"]).alias("dev_total"),
    )
    numbered = totals.join(numbered_fetches(ok), "page_id")
    return numbered.select(
        "url", "page_id", "fetched_at", "fetch_no", "pim_total", "dev_total",
        F.when(F.col("pim_total") != 0,
               F.col("dev_total").cast("double") / F.col("pim_total").cast("double")).alias("exec_rate"),
    )


def fetch_changes(pages: DataFrame) -> DataFrame:
    """Lines whose budget or accrued amount changed since the previous usable fetch of the address."""
    # Line amounts and fetch numbers both read the parsed pages: parse once.
    ok = checkpointed(ok_pages_with_rows(pages))
    fetch_no = numbered_fetches(ok)
    rows = ok.select("page_id", "url", "fetched_at", F.explode("rows").alias("r"))
    first_of_code = rows.groupBy("page_id", "url", "fetched_at", F.col("r.codigo").alias("codigo")).agg(
        F.min_by(F.struct(F.col("r.pim").alias("pim"), F.col("r.devengado").alias("devengado")),
                 F.col("r.row_no")).alias("v")
    )
    lines = first_of_code.join(fetch_no, "page_id")
    cur = lines.select("url", "page_id", "fetched_at", "codigo", "fetch_no",
                       F.col("v.pim").alias("pim"), F.col("v.devengado").alias("devengado"))
    prev = lines.select(
        "url", "codigo", (F.col("fetch_no") + 1).alias("fetch_no"),
        F.col("page_id").alias("prev_page_id"), F.col("v.pim").alias("prev_pim"),
        F.col("v.devengado").alias("prev_dev"),
    )
    joined = cur.join(prev, ["url", "codigo", "fetch_no"])
    changed = joined.where(
        ~F.col("pim").eqNullSafe(F.col("prev_pim")) | ~F.col("devengado").eqNullSafe(F.col("prev_dev"))
    )
    return changed.select("url", "page_id", "fetched_at", "codigo", "prev_page_id", "prev_pim", "pim",
                          "prev_dev", "devengado")


def fact_line_history(loads: DataFrame) -> DataFrame:
    """Versions of every reported line: which amounts held from which fetch of its report to which other.

    ``loads`` are parsed pages of fact requests, read several times here. A version is a longest run of
    consecutive usable fetches of an address that all hold the code with the same amounts and progress; if a
    page repeats a code, its first row counts. ``valid_to`` is the time of the first fetch after the run.
    """
    usable = loads.where((F.col("status") == "ok") & (F.size("rows") > 0))
    fetches = usable.select("url", "page_id", "fetched_at").distinct()
    numbered = fetches.join(numbered_fetches(fetches), "page_id")
    values = [*AMOUNT_COLUMNS, "avance"]
    line = ["url", "codigo", "nivel_gobierno", "ubigeo", "tipo_gasto", "acti_proy", "anio"]
    first_rows = facts_of(usable, keep=("url",)).groupBy("page_id", *line).agg(F.min_by(F.struct(*values), "row_no").alias("v"))
    lines = first_rows.select("page_id", *line, "v.*").join(numbered.drop("url"), "page_id")
    # in a run of consecutive fetches, the fetch number and the number among equal versions rise together
    equal = Window.partitionBy(*line, *values).orderBy("fetch_no")
    runs = lines.withColumn("_run", F.col("fetch_no") - F.row_number().over(equal)).groupBy(*line, *values, "_run").agg(
        F.min_by(F.struct("page_id", "fetched_at"), "fetch_no").alias("from"), F.max("fetch_no").alias("_last"), F.count(F.lit(1)).alias("n_fetches"))
    after = numbered.select("url", (F.col("fetch_no") - 1).alias("_last"), F.col("fetched_at").alias("valid_to"))
    return runs.join(after, ["url", "_last"], "left").select(
        "url", "codigo", F.col("from.page_id").alias("from_page_id"), F.col("from.fetched_at").alias("valid_from"), "valid_to", "n_fetches",
        *line[2:], *values)
