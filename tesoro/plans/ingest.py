"""Loading report pages into the fact table, one or several government levels at a time.

One parameterised job covers the three levels:

* ``region``: regional governments by budget-unit number (pliego); the place
  code comes from the regional mapping; strict amounts.
* ``province``: 4-digit provinces; strict amounts; rows read in tens of cells
  or, as the CSV-producing variant did, by table row.
* ``district``: 6-digit districts addressed through the municipality
  directory; amounts rounded half away from zero; a per-page load audit.

The parsed load is checkpointed once, so facts, errors and audit rows are
written from one parse of the pages.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesoro.functions import urls as U
from tesoro.operators.loads import FACT_OUTPUT_COLUMNS, audit_of, errors_of, facts_of, page_loads
from tesoro.operators.requests import DEFAULT_FACT_YEARS, grid_columns, request_grid
from tesoro.plans import sinks
from tesoro.session import checkpointed


@dataclass
class LoadResult:
    requests: DataFrame
    loads: DataFrame
    kept: bool = False

    def parsed(self) -> LoadResult:
        """The same with the pages parsed now and kept, for callers that read the result several times."""
        return self if self.kept else LoadResult(self.requests, checkpointed(self.loads), kept=True)

    @property
    def facts(self) -> DataFrame:
        return facts_of(self.loads).select(*FACT_OUTPUT_COLUMNS)

    @property
    def errors(self) -> DataFrame:
        return errors_of(self.requests, self.loads)

    def audit(self, loaded_at: dt.datetime) -> DataFrame:
        stamp = F.to_timestamp_ntz(F.lit(loaded_at.strftime("%Y-%m-%d %H:%M:%S")))
        return audit_of(self.loads, stamp)


def fact_requests(levels: tuple[str, ...], places: DataFrame, mapping: DataFrame, directory: DataFrame | None,
                  years=DEFAULT_FACT_YEARS, base: str = U.DEFAULT_BASE,
                  place_filter: list[str] | None = None) -> DataFrame:
    """The fact requests of some levels; ``place_filter`` keeps places whose code starts with one of its prefixes."""
    grid = grid_columns(request_grid(places, mapping, directory, years, "fact", base, levels=levels))
    if place_filter:
        cond = None
        for prefix in place_filter:
            term = F.col("ubigeo").startswith(prefix)
            cond = term if cond is None else cond | term
        grid = grid.where(cond)
    return grid


def load_levels(levels: tuple[str, ...], pages: DataFrame, places: DataFrame, mapping: DataFrame,
                directory: DataFrame | None = None, years=DEFAULT_FACT_YEARS, base: str = U.DEFAULT_BASE,
                rows_by: str = "stride", place_filter: list[str] | None = None) -> LoadResult:
    """Requests of some levels matched to stored pages, parsed and typed (lazy); one scan serves all levels."""
    requests = fact_requests(levels, places, mapping, directory, years, base, place_filter)
    return LoadResult(requests, page_loads(requests, pages, rows_by))


def load_level(level: str, pages: DataFrame, places: DataFrame, mapping: DataFrame,
               directory: DataFrame | None = None, years=DEFAULT_FACT_YEARS, base: str = U.DEFAULT_BASE,
               rows_by: str = "stride", place_filter: list[str] | None = None) -> LoadResult:
    """``load_levels`` for one level."""
    return load_levels((level,), pages, places, mapping, directory, years, base, rows_by, place_filter)


def run_load(result: LoadResult, out_dir: str, loaded_at: dt.datetime | None = None,
             with_audit: bool = False) -> dict:
    """Writes one load: facts appended by year, page errors, and the audit when asked.

    Returns the load id and the output folders.
    """
    load_id = uuid.uuid4().hex
    done = result.parsed()
    sinks.append_facts(done.facts, f"{out_dir}/facts", load_id)
    sinks.append_errors(done.errors, f"{out_dir}/page_errors")
    if with_audit:
        sinks.append_audit(done.audit(loaded_at or dt.datetime.now()), f"{out_dir}/load_audit")
    return {"load_id": load_id, "facts": f"{out_dir}/facts", "page_errors": f"{out_dir}/page_errors",
            "load_audit": f"{out_dir}/load_audit" if with_audit else None}


def loaded_rows(spark, out: dict) -> DataFrame:
    """The fact rows a load wrote, as page_id, row_no and the 15 fact columns."""
    rows = sinks.read_facts(spark, out["facts"]).where(F.col("load_id") == out["load_id"])
    return rows.select(*FACT_OUTPUT_COLUMNS)
