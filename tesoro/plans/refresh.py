"""One entry point that rebuilds everything from stored pages, in dependency order.

Steps: build the municipality directory and write its JSON file; load the
regional, provincial and district facts (districts addressed through the
directory just written); publish extracts for the three levels. Each step
reports how many requests it enumerated, pages it used, rows it produced and
errors it reported. A failing step stops the run: later steps do not run,
the summary so far is persisted and the error is raised.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoro.functions import urls as U
from tesoro.operators.directory import build_directory
from tesoro.operators.joins import checked_broadcast
from tesoro.operators.requests import LEVELS, place_hierarchy
from tesoro.plans import ingest, publish, sinks
from tesoro.sources.files import read_directory_json
from tesoro.session import checkpointed

SUMMARY_SCHEMA = "step string, level string, n_requests bigint, n_pages bigint, n_rows bigint, n_errors bigint"


def full_refresh_run(spark: SparkSession, pages: DataFrame, places: DataFrame, mapping: DataFrame,
                     extract_files: DataFrame | None, out_dir: str,
                     loaded_at: dt.datetime | None = None) -> DataFrame:
    summary: list[tuple] = []

    def persist() -> None:
        spark.createDataFrame(summary, SUMMARY_SCHEMA).write.mode("overwrite").parquet(f"{out_dir}/run_summary")

    try:
        # 1. directory
        provinces = place_hierarchy(places.where(F.col("level") == "province"), mapping)
        n_listings = provinces.select(U.directory_url(U.DEFAULT_BASE, F.col("dept"), F.col("prov"),
                                                      F.lit(2025)).alias("url")).distinct().count()
        directory = checkpointed(build_directory(pages, places, mapping))
        directory_path = f"{out_dir}/json/distritos.json"
        publish.write_directory_file(directory, directory_path)
        summary.append(("build_directory", None, n_listings, _listing_pages(pages, provinces),
                        directory.count(), 0))
        written = checkpointed(read_directory_json(publish.read_directory_file(spark, directory_path), directory_path))

        # 2-4. facts, from one parse of all levels' pages
        loads = ingest.load_levels(LEVELS, pages, places, mapping, written).parsed()
        for level in LEVELS:
            own = F.col("level") == level
            result = ingest.LoadResult(loads.requests.where(own), loads.loads.where(own), kept=True)
            out = ingest.run_load(result, out_dir, loaded_at, with_audit=(level == "district"))
            rows = ingest.loaded_rows(spark, out)
            errors = sinks.read_errors(spark, out["page_errors"]).where(own)
            used = result.loads.where(F.col("status") != "failed_fetch").select("page_id").distinct().count()
            summary.append((f"ingest_{_level_name(level)}_facts", None, result.requests.count(), used,
                            rows.count(), errors.count()))

        # 5-7. extracts, likewise
        requests = publish.extract_requests(LEVELS, places, mapping, written)
        records, slice_errors, write_places = publish.merged_extract(LEVELS, pages, places, mapping, written, extract_files)
        records, slice_errors = checkpointed(records), checkpointed(slice_errors)
        publish.write_extract_files(records, write_places, f"{out_dir}/json", replace_all=False)
        slice_errors.write.mode("overwrite").parquet(f"{out_dir}/slice_errors")
        used = pages.select("url", "page_id", F.col("html").isNotNull().alias("has_html")).where("has_html") \
            .join(checked_broadcast(requests.select("url", "level")), "url")
        counts = [_per_level(df) for df in (requests, used.select("level", "page_id").distinct(), records, slice_errors)]
        summary += [("publish_extracts", level, *(own.get(level, 0) for own in counts)) for level in LEVELS]
    finally:
        persist()
    return spark.read.parquet(f"{out_dir}/run_summary")


def _per_level(df: DataFrame) -> dict[str, int]:
    return {r["level"]: r["count"] for r in df.groupBy("level").count().collect()}


def _level_name(level: str) -> str:
    return {"region": "regional", "province": "provincial", "district": "district"}[level]


def _listing_pages(pages: DataFrame, provinces: DataFrame) -> int:
    urls = provinces.select(U.directory_url(U.DEFAULT_BASE, F.col("dept"), F.col("prov"), F.lit(2025)).alias("url"))
    wanted = pages.join(checked_broadcast(urls.distinct()), "url", "left_semi")
    newest = wanted.groupBy("url").agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    return newest.select("page_id").distinct().count()
