"""Every job of the package as a function of (spark, folder) with its default parameters.

``folder`` holds the stored tables as ``<table>.parquet``. Jobs with outputs
(fact loads, error tables, extract and directory files, CSV exports) write
them to a fresh run folder under the session's shared checkpoint folder and
return what they wrote, read back; analyses return their result lazily.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoro.operators import directory as D
from tesoro.operators import extracts as X
from tesoro.operators import facts as FQ
from tesoro.operators import fetches as FE
from tesoro.operators import models as M
from tesoro.operators import pages as P
from tesoro.operators import requests as R
from tesoro.operators import spending as S
from tesoro.operators.joins import checked_broadcast
from tesoro.operators.loads import FACT_OUTPUT_COLUMNS
from tesoro.plans import crawl, csv_io, fact_table, ingest, publish, query, refresh, resume, sinks
from tesoro.plans import records as RC
from tesoro.schemas import EXTRACT_FIELDS, FACT_COLUMNS, FACT_SCHEMA
from tesoro.session import new_run_dir, checkpointed
from tesoro.sources import fs
from tesoro.sources import tables as TB
from tesoro.sources.files import read_directory_json as _read_directory_json
from tesoro.sources.files import read_extract_json as _read_extract_json
from tesoro.streaming import extracts as SX
from tesoro.streaming import pages as SP
from tesoro.streaming.tables import read_table

DIRECTORY_FILE = "json/distritos.json"
# The open year included.
ALL_YEARS = (*R.DEFAULT_FACT_YEARS, R.EXTRACT_YEAR)


def _directory(spark: SparkSession, folder: str, file_path: str = DIRECTORY_FILE) -> DataFrame:
    return _read_directory_json(TB.directory_files(spark, folder), file_path)


def _fact_grid(spark: SparkSession, folder: str) -> DataFrame:
    return R.grid_columns(R.request_grid(TB.places(spark, folder), TB.regional_mapping(spark, folder),
                                         _directory(spark, folder)))


# --- fact table analyses ---------------------------------------------------------------------

def count_facts(spark, folder):
    return FQ.count_facts(TB.budget_facts(spark, folder))


def dedup_facts(spark, folder):
    return FQ.dedup_facts(TB.budget_facts(spark, folder))


def latest_facts_per_grain(spark, folder):
    return FQ.latest_facts_per_grain(TB.budget_facts(spark, folder))


def duplicate_load_report(spark, folder):
    return FQ.duplicate_load_report(TB.budget_facts(spark, folder))


def fact_quality_quarantine(spark, folder):
    """Quality reason of every fact row; the quarantined rows are also written to their own table."""
    facts = TB.budget_facts(spark, folder)
    out = new_run_dir(spark, "quarantine")
    FQ.quarantined_rows(facts).write.mode("overwrite").parquet(f"{out}/quarantined_facts")
    return FQ.fact_quality_quarantine(facts)


def progress_check(spark, folder):
    return FQ.progress_check(TB.budget_facts(spark, folder))


def orphan_fact_places(spark, folder):
    return FQ.orphan_fact_places(TB.budget_facts(spark, folder), TB.places(spark, folder),
                                 TB.regional_mapping(spark, folder))


def code_catalog(spark, folder):
    return FQ.code_catalog(TB.budget_facts(spark, folder))


def description_variants(spark, folder):
    return FQ.description_variants(TB.budget_facts(spark, folder))


def slice_completeness(spark, folder):
    return FQ.slice_completeness(TB.budget_facts(spark, folder))


def spending_totals_by_level_year(spark, folder):
    return S.spending_totals_by_level_year(TB.budget_facts(spark, folder))


def execution_rate_by_place_year(spark, folder):
    return S.execution_rate_by_place_year(TB.budget_facts(spark, folder))


def top_codes_per_place_year(spark, folder, k: int = 5):
    return S.top_codes_per_place_year(TB.budget_facts(spark, folder), k)


def year_over_year_change(spark, folder):
    return S.year_over_year_change(TB.budget_facts(spark, folder))


def district_rank_in_province(spark, folder):
    return S.district_rank_in_province(TB.budget_facts(spark, folder))


def spending_cube(spark, folder):
    return S.spending_cube(TB.budget_facts(spark, folder))


def function_share(spark, folder):
    return S.function_share(TB.budget_facts(spark, folder))


def scope_reconciliation(spark, folder):
    return S.scope_reconciliation(TB.budget_facts(spark, folder))


def classification_reconciliation(spark, folder):
    return S.classification_reconciliation(TB.budget_facts(spark, folder))


def district_province_reconciliation(spark, folder):
    return S.district_province_reconciliation(TB.budget_facts(spark, folder))


def outlier_lines(spark, folder):
    return S.outlier_lines(TB.budget_facts(spark, folder))


def place_spending_trend(spark, folder):
    return S.place_spending_trend(TB.budget_facts(spark, folder))


def combined_spending_lines(spark, folder, year: int = R.EXTRACT_YEAR):
    return RC.combined_spending_lines(TB.budget_facts(spark, folder), TB.published_extracts(spark, folder),
                                      TB.regional_mapping(spark, folder), year)


def approx_distinct_grains(spark, folder):
    return S.approx_distinct_grains(TB.budget_facts(spark, folder))


def approx_execution_quantiles(spark, folder):
    return S.approx_execution_quantiles(TB.budget_facts(spark, folder))


def approx_top_spenders(spark, folder):
    return S.approx_top_spenders(TB.budget_facts(spark, folder))


def raking_district_to_province(spark, folder):
    return M.raking_district_to_province(TB.budget_facts(spark, folder))


def spending_profile_clusters(spark, folder):
    return M.spending_profile_clusters(TB.budget_facts(spark, folder))


def year_end_execution_forecast(spark, folder):
    return M.year_end_execution_forecast(
        TB.report_pages(spark, folder), TB.budget_facts(spark, folder), TB.places(spark, folder),
        TB.regional_mapping(spark, folder), _directory(spark, folder))


def budget_execution(spark, folder, ubigeo: str = "1401", tipo_gasto: str = "c",
                     years: tuple[int, int] = query.DEFAULT_YEARS):
    return query.budget_execution(TB.budget_facts(spark, folder), ubigeo, tipo_gasto, years)


def budget_execution_sql(spark, folder, ubigeo: str = "1401", tipo_gasto: str = "c"):
    return query.budget_execution_sql(spark, TB.budget_facts(spark, folder), ubigeo, tipo_gasto)


# --- stored pages ----------------------------------------------------------------------------

def page_cells(spark, folder):
    return P.page_cells(TB.report_pages(spark, folder))


def page_rows_stride(spark, folder):
    return P.page_rows_stride(TB.report_pages(spark, folder))


def page_rows_by_tr(spark, folder):
    return P.page_rows_by_tr(TB.report_pages(spark, folder))


def page_status(spark, folder):
    return P.page_status(TB.report_pages(spark, folder))


def latest_fetch_per_url(spark, folder):
    return P.latest_fetch_per_url(TB.report_pages(spark, folder))


def truncated_reports(spark, folder):
    return P.truncated_reports(TB.report_pages(spark, folder))


def stale_urls(spark, folder, as_of: dt.datetime = dt.datetime(2025, 12, 20),
               max_age: dt.timedelta = dt.timedelta(days=30)):
    return P.stale_urls(TB.report_pages(spark, folder), as_of, max_age)


def sample_pages_for_audit(spark, folder, fraction: float = 0.01, seed: int = 7):
    return P.sample_pages_for_audit(TB.report_pages(spark, folder), fraction, seed)


def execution_curve(spark, folder):
    return FE.execution_curve(TB.report_pages(spark, folder))


def fetch_changes(spark, folder):
    return FE.fetch_changes(TB.report_pages(spark, folder))


def compact_records(spark, folder):
    return X.compact_records(TB.report_pages(spark, folder))


def union_slices(spark, folder):
    return X.union_slices(TB.report_pages(spark, folder))


# --- requests --------------------------------------------------------------------------------

def place_hierarchy(spark, folder):
    return R.place_hierarchy(TB.places(spark, folder), TB.regional_mapping(spark, folder))


def request_grid(spark, folder, kind: str = "fact"):
    return R.grid_columns(R.request_grid(TB.places(spark, folder), TB.regional_mapping(spark, folder),
                                         _directory(spark, folder), kind=kind))


def match_requests_to_pages(spark, folder):
    return R.match_requests_to_pages(_fact_grid(spark, folder), TB.report_pages(spark, folder))


def missing_reports(spark, folder):
    return R.missing_reports(_fact_grid(spark, folder), TB.report_pages(spark, folder))


# --- directory -------------------------------------------------------------------------------

def read_directory_json(spark, folder, file_path: str = DIRECTORY_FILE):
    return _directory(spark, folder, file_path)


def directory_pairs(spark, folder):
    return D.directory_pairs(TB.report_pages(spark, folder))


def directory_conflicts(spark, folder):
    return D.directory_conflicts(TB.report_pages(spark, folder))


def build_directory(spark, folder, year: int = D.DEFAULT_DIRECTORY_YEAR):
    """Builds the directory and overwrites one JSON object file with it; returns the file read back."""
    built = D.build_directory(TB.report_pages(spark, folder), TB.places(spark, folder),
                              TB.regional_mapping(spark, folder), year)
    path = f"{new_run_dir(spark, 'directory')}/distritos.json"
    publish.write_directory_file(built, path)
    return _read_directory_json(publish.read_directory_file(spark, path), path)


def directory_diff(spark, folder):
    new = D.build_directory(TB.report_pages(spark, folder), TB.places(spark, folder),
                            TB.regional_mapping(spark, folder))
    return D.directory_diff(_directory(spark, folder), new)


# --- extracts --------------------------------------------------------------------------------

def read_extract_json(spark, folder):
    return _read_extract_json(TB.extract_files(spark, folder))


def sort_extract(spark, folder):
    return X.sort_extract(_read_extract_json(TB.extract_files(spark, folder)))


def merge_extract(spark, folder):
    """Existing published records of every file, then new records of extract pages, per place."""
    pages = TB.report_pages(spark, folder)
    places, mapping, directory = TB.places(spark, folder), TB.regional_mapping(spark, folder), _directory(spark, folder)
    requests = publish.extract_requests(R.LEVELS, places, mapping, directory)
    new = publish.new_extract_records(requests, pages).records
    new = new.withColumn("_order", F.struct(F.col("_order.fetched_at"), F.col("_order.page_id"), F.col("_order.row_no")))
    existing = _read_extract_json(TB.extract_files(spark, folder)).select("place", *EXTRACT_FIELDS, "position")
    merged = X.merge_records(existing, new, ["place"])
    return merged.select("place", "ordinal", *EXTRACT_FIELDS)


def publish_extracts(spark, folder, levels=R.LEVELS, year: int = R.EXTRACT_YEAR, directory_file: str = DIRECTORY_FILE,
                     target: str | None = None, full_refresh: bool = False):
    """Merged, sorted records per place of some levels, written as JSON files and read back.

    The files go to ``target``, by default a new run folder, and replace only those of the places asked for.
    """
    out = target or new_run_dir(spark, "extracts")
    records, errors, write_places = publish.merged_extract(
        tuple(levels), TB.report_pages(spark, folder), TB.places(spark, folder), TB.regional_mapping(spark, folder),
        _directory(spark, folder, directory_file), None if full_refresh else TB.extract_files(spark, folder),
        year, full_refresh=full_refresh)
    publish.write_extract_files(checkpointed(records), write_places, f"{out}/json", replace_all=full_refresh)
    errors.write.mode("overwrite").parquet(f"{out}/slice_errors")
    return publish.read_published(spark, f"{out}/json")


def publish_extracts_full_refresh(spark, folder, target: str | None = None):
    """All files of ``target`` are replaced by what the stored pages alone give."""
    return publish_extracts(spark, folder, target=target, full_refresh=True)


def publish_history_extracts(spark, folder, years: tuple[int, int] = query.DEFAULT_YEARS, target: str | None = None):
    """Every place's past years as one JSON file of extract records, in a folder apart from the current year's."""
    history = checkpointed(RC.history_records(TB.budget_facts(spark, folder), years))
    publish.write_extract_files(history, history.select("ubigeo").distinct(), target or f"{new_run_dir(spark, 'history')}/json",
                                replace_all=False, keys=("ubigeo",))
    return history


def extract_staleness(spark, folder, year: int = R.EXTRACT_YEAR, directory_file: str = DIRECTORY_FILE):
    requests = publish.extract_requests(R.LEVELS, TB.places(spark, folder), TB.regional_mapping(spark, folder),
                                        _directory(spark, folder, directory_file), year)
    return publish.extract_staleness(TB.published_extracts(spark, folder), requests, TB.report_pages(spark, folder))


def extract_vs_facts_check(spark, folder):
    """Published extract records that no loaded fact line supports."""
    records = _read_extract_json(TB.extract_files(spark, folder))
    mapping = checked_broadcast(TB.regional_mapping(spark, folder).select(
        F.col("pliego").cast("string").alias("place"), F.col("ubigeo").alias("_mapped")))
    records = records.join(mapping, "place", "left").withColumn(
        "_ubigeo", F.when(F.col("file_path").contains("/departamentos/"), F.col("_mapped")).otherwise(F.col("place")))
    keys = records.select(
        F.col("_ubigeo").alias("ubigeo"), F.col("g").alias("nivel_gobierno"), F.col("op").alias("tipo_gasto"),
        F.col("t").alias("acti_proy"), F.col("a").try_cast("smallint").alias("anio"), F.col("c").alias("codigo"),
        F.col("p").alias("_p"), F.col("d").alias("_d"), F.col("i").alias("_i"),
    ).distinct()
    facts = TB.budget_facts(spark, folder).select(
        "ubigeo", "nivel_gobierno", "tipo_gasto", "acti_proy", "anio", "codigo",
        F.col("pim").cast("double").alias("_p"), F.col("devengado").cast("double").alias("_d"),
        F.col("girado").cast("double").alias("_i"),
    )
    join_keys = ["ubigeo", "nivel_gobierno", "tipo_gasto", "acti_proy", "anio", "codigo", "_p", "_d", "_i"]
    # Facts stream past the (small) set of published keys; only supported keys come back.
    supported = facts.join(checked_broadcast(keys), join_keys, "left_semi").distinct()
    rec_keys = records.select(
        "file_path", "position", "c", "a", "t",
        F.col("_ubigeo").alias("ubigeo"), F.col("g").alias("nivel_gobierno"), F.col("op").alias("tipo_gasto"),
        F.col("t").alias("acti_proy"), F.col("a").try_cast("smallint").alias("anio"), F.col("c").alias("codigo"),
        F.col("p").alias("_p"), F.col("d").alias("_d"), F.col("i").alias("_i"),
    )
    unsupported = rec_keys.join(supported, join_keys, "left_anti")
    return unsupported.select("file_path", "position", "c", "a", "t")


# --- loads -----------------------------------------------------------------------------------

def _load(spark, folder, level: str, rows_by: str = "stride", with_audit: bool = False,
          loaded_at: dt.datetime | None = None):
    directory = _directory(spark, folder) if level == "district" else None
    result = ingest.load_level(level, TB.report_pages(spark, folder), TB.places(spark, folder),
                               TB.regional_mapping(spark, folder), directory, rows_by=rows_by)
    out = ingest.run_load(result, new_run_dir(spark, f"ingest-{level}"), loaded_at, with_audit)
    return out


def ingest_regional_facts(spark, folder):
    return ingest.loaded_rows(spark, _load(spark, folder, "region"))


def ingest_provincial_facts(spark, folder):
    return ingest.loaded_rows(spark, _load(spark, folder, "province"))


def ingest_provincial_facts_by_row(spark, folder):
    return ingest.loaded_rows(spark, _load(spark, folder, "province", rows_by="tr"))


def ingest_district_facts(spark, folder):
    return ingest.loaded_rows(spark, _load(spark, folder, "district", with_audit=True))


def load_audit(spark, folder, loaded_at: dt.datetime | None = None):
    out = _load(spark, folder, "district", with_audit=True, loaded_at=loaded_at)
    return sinks.read_audit(spark, out["load_audit"])


def _fact_loads(spark, folder, levels=R.LEVELS, years=R.DEFAULT_FACT_YEARS, place_filter: list[str] | None = None,
                directory_file: str = DIRECTORY_FILE) -> ingest.LoadResult:
    """The fact pages of some levels and years, parsed once."""
    return ingest.load_levels(tuple(levels), TB.report_pages(spark, folder), TB.places(spark, folder), TB.regional_mapping(spark, folder),
                              _directory(spark, folder, directory_file), years, place_filter=place_filter).parsed()


def page_errors(spark, folder):
    return _fact_loads(spark, folder).errors


def extend_fact_table(spark, folder, levels=R.LEVELS, years=R.DEFAULT_FACT_YEARS, place_filter: list[str] | None = None,
                      directory_file: str = DIRECTORY_FILE, target: str | None = None):
    """Appends the facts of the stored pages to ``target`` and returns the whole table.

    ``target`` is a folder of its own for each fact table, by default a new one; without rows it starts with
    those of ``budget_facts``. ``place_filter`` keeps places whose code starts with one of its prefixes.
    """
    target = target or f"{new_run_dir(spark, 'extend-facts')}/facts"
    fact_table.start(TB.budget_facts(spark, folder), target)
    fact_table.extend(_fact_loads(spark, folder, levels, years, place_filter, directory_file), target, f"{target}_errors")
    return fact_table.read(spark, target).select("id", *FACT_COLUMNS, "page_id", "row_no")


def refresh_fact_table(spark, folder, levels=R.LEVELS, years=ALL_YEARS, place_filter: list[str] | None = None,
                       directory_file: str = DIRECTORY_FILE, target: str | None = None):
    """Brings ``target`` up to date with each report's newest usable page and returns the whole table.

    Parameters as in ``extend_fact_table``.
    """
    target = target or f"{new_run_dir(spark, 'refresh-facts')}/facts"
    fact_table.start(TB.budget_facts(spark, folder), target)
    fact_table.refresh(_fact_loads(spark, folder, levels, years, place_filter, directory_file), target)
    return fact_table.read(spark, target)


def fact_line_history(spark, folder, years=ALL_YEARS, directory_file: str = DIRECTORY_FILE):
    return FE.fact_line_history(_fact_loads(spark, folder, years=years, directory_file=directory_file).loads)


def request_coverage_by_department(spark, folder):
    return crawl.coverage_by_department(_fact_loads(spark, folder))


def plan_fetches(spark, folder, as_of: dt.datetime = dt.datetime(2025, 12, 20), max_age: dt.timedelta = dt.timedelta(days=30),
                 target: str | None = None):
    """The addresses due for the next crawl; their lists by department go to ``target``, by default a new run folder."""
    requests = publish.extract_requests(R.LEVELS, TB.places(spark, folder), TB.regional_mapping(spark, folder), _directory(spark, folder))
    due = checkpointed(crawl.due_addresses(_fact_loads(spark, folder, years=ALL_YEARS), requests, TB.report_pages(spark, folder), as_of, max_age))
    crawl.write_fetch_lists(due, target or f"{new_run_dir(spark, 'fetch-lists')}/lists")
    return due


def error_summary_by_reason(spark, folder):
    return page_errors(spark, folder).groupBy("level", "reason").agg(
        F.count(F.lit(1)).alias("n_errors"),
        F.count_distinct("ubigeo").alias("n_places"),
        F.count_distinct("url").alias("n_urls"),
    )


def resume_district_ingest(spark, folder):
    """A district load stopped after its first batch and restarted; returns the rows of both runs."""
    return resume.interrupted_and_resumed(
        spark, TB.report_pages(spark, folder), TB.places(spark, folder), TB.regional_mapping(spark, folder),
        _directory(spark, folder), new_run_dir(spark, "resume-district"))


def full_refresh_run(spark, folder):
    return refresh.full_refresh_run(
        spark, TB.report_pages(spark, folder), TB.places(spark, folder), TB.regional_mapping(spark, folder),
        TB.extract_files(spark, folder), new_run_dir(spark, "full-refresh"))


# --- CSV -------------------------------------------------------------------------------------

def csv_file_validation(spark, folder):
    return csv_io.csv_file_validation(TB.csv_exports(spark, folder))


def load_csv_facts(spark, folder):
    """Loads the export files that pass validation; rejected files and the table total are reported."""
    exports = TB.csv_exports(spark, folder)
    out = new_run_dir(spark, "csv-load")
    rows = checkpointed(csv_io.csv_fact_rows(exports))
    rows.select(*FACT_COLUMNS).write.mode("append").partitionBy("anio").parquet(f"{out}/facts")
    csv_io.csv_file_validation(exports).where(F.col("status") != "ok").write.mode("overwrite") \
        .parquet(f"{out}/rejected_files")
    spark.read.schema(FACT_SCHEMA).parquet(f"{out}/facts").agg(F.count(F.lit(1)).alias("total")).write.mode("overwrite") \
        .parquet(f"{out}/table_count")
    return rows


def restore_facts_from_exports(spark, folder, target: str | None = None):
    """Appends to ``target`` the reports that it lacks and an export file has, and returns the lines added.

    ``target`` is as in ``extend_fact_table``. Rejected files are noted with their reason beside it.
    """
    exports = TB.csv_exports(spark, folder)
    target = target or f"{new_run_dir(spark, 'restore-facts')}/facts"
    fact_table.start(TB.budget_facts(spark, folder), target)
    exported = checkpointed(csv_io.csv_fact_rows(exports, old_files=True))
    restored = checkpointed(fact_table.lacking(fact_table.read(spark, target), exported, exports.select("file_name", "written_at")))
    fact_table.restore(restored, target)
    csv_io.csv_file_checks(exports, old_files=True).where(F.col("status") != "ok").drop("records") \
        .write.mode("overwrite").parquet(f"{target}_rejected_files")
    return restored


def export_facts_csv(spark, folder):
    out = f"{new_run_dir(spark, 'csv-export')}/facts_csv"
    csv_io.write_facts_csv(TB.budget_facts(spark, folder), out)
    return csv_io.read_facts_csv(spark, out)


# --- streams ---------------------------------------------------------------------------------

def _stream(spark, folder, max_files: int | None = None):
    table = f"{folder}/report_pages.parquet"
    if fs.is_dir(spark, table):
        return SP.page_stream(spark, table, max_files_per_trigger=max_files)
    # Spark streams folders only, so a single file is picked out of its folder by name
    return SP.page_stream(spark, folder, glob="report_pages.parquet", max_files_per_trigger=max_files)


def stream_page_ingest(spark, folder):
    out = new_run_dir(spark, "stream-ingest")
    requests = _fact_grid(spark, folder)
    SP.stream_page_ingest(spark, _stream(spark, folder), requests, out, f"{out}/_checkpoint")
    return SP.ingested_facts(spark, out).select(*FACT_OUTPUT_COLUMNS)


def stream_latest_page_state(spark, folder):
    out = new_run_dir(spark, "stream-latest")
    SP.stream_latest_page_state(spark, _stream(spark, folder), f"{out}/table", f"{out}/_checkpoint")
    return read_table(spark, f"{out}/table", SP.LATEST_PAGE_SCHEMA)


def stream_page_status_counts(spark, folder):
    out = new_run_dir(spark, "stream-status")
    SP.stream_page_status_counts(spark, _stream(spark, folder), f"{out}/table", f"{out}/_checkpoint")
    return read_table(spark, f"{out}/table", SP.STATUS_COUNT_SCHEMA)


def stream_execution_snapshot(spark, folder):
    out = new_run_dir(spark, "stream-snapshot")
    SP.stream_execution_snapshot(spark, _stream(spark, folder), f"{out}/table", f"{out}/_checkpoint")
    return read_table(spark, f"{out}/table", SP.SNAPSHOT_SCHEMA)


def stream_extract_publish(spark, folder):
    out = new_run_dir(spark, "stream-extracts")
    SX.stream_extract_publish(
        spark, _stream(spark, folder), TB.places(spark, folder), TB.regional_mapping(spark, folder),
        _directory(spark, folder), TB.extract_files(spark, folder), out, f"{out}/_checkpoint")
    return SX.published_state(spark, out)
