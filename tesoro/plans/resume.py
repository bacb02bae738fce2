"""A district load that can be stopped at any point and restarted without loading a page twice.

The pages still to be loaded are dealt into batches by ranges of their ids, as many as their number asks for.
Pages are stored in about the order of their ids, so a batch reads only its part of the table. Each batch is
parsed and its facts, errors and audit rows are written to folders of its own; then its pages go into a
ledger. Readers only trust batches in the ledger, so a page is either loaded with its audit row or not
loaded at all. A restart goes on with the pages that the ledger lacks, and overwrites what a stopped batch wrote. Requests without a page are reported once, when all pages are done.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tesoro.operators.joins import checked_broadcast
from tesoro.operators.loads import FACT_OUTPUT_COLUMNS, fetchable, page_errors_of, page_loads, request_errors_of
from tesoro.operators.requests import DEFAULT_FACT_YEARS
from tesoro.plans import ingest, sinks
from tesoro.schemas import FACT_SCHEMA
from tesoro.sources import fs

#: The pages of each batch; requests without pages have none.
LEDGER_SCHEMA = "batch int, page_id bigint, level string, url string, has_body boolean"
SCHEMAS = {
    "facts": T.StructType([T.StructField("page_id", T.LongType()), T.StructField("row_no", T.IntegerType()), *FACT_SCHEMA.fields]),
    "errors": sinks.PAGE_ERROR_SCHEMA,
    "audit": sinks.AUDIT_SCHEMA,
}


class LoadInterrupted(RuntimeError):
    """Raised when a load is stopped on purpose after some committed batches."""


def read_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    done = [name for name in fs.list_dirs(spark, f"{out_dir}/ledger") if fs.exists(spark, f"{out_dir}/ledger/{name}/_SUCCESS")]
    if not done:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(*(f"{out_dir}/ledger/{name}" for name in done))


def committed_batches(spark: SparkSession, out_dir: str) -> list[int]:
    names = fs.list_dirs(spark, f"{out_dir}/ledger")
    return sorted(int(name[6:]) for name in names if fs.exists(spark, f"{out_dir}/ledger/{name}/_SUCCESS"))


def _ranges(pages: DataFrame, pages_per_batch: int) -> list[F.Column]:
    """Conditions on ``page_id`` that deal the pages into batches of about that many; none for no pages."""
    n = math.ceil(pages.count() / pages_per_batch)
    if not n:
        return []
    shares = [k / n for k in range(1, n + 1)]
    least, borders = pages.agg(F.min("page_id"), F.percentile_approx("page_id", F.lit(shares), F.lit(100 * n))).first()
    borders = sorted({least - 1, *borders})
    return [(F.col("page_id") > low) & (F.col("page_id") <= high) for low, high in zip(borders, borders[1:])]


def resumable_district_ingest(spark: SparkSession, pages: DataFrame, places: DataFrame, mapping: DataFrame,
                              directory: DataFrame, out_dir: str, pages_per_batch: int = 100_000,
                              loaded_at: dt.datetime | None = None, years=DEFAULT_FACT_YEARS, place_filter: list[str] | None = None,
                              stop_after: int | None = None) -> None:
    """Runs (or resumes) the district load into ``out_dir``; ``stop_after`` stops after that many commits."""
    loaded_at = loaded_at or dt.datetime.now().replace(second=0, microsecond=0)
    requests = ingest.fact_requests(("district",), places, mapping, directory, years, place_filter=place_filter)
    ledger = read_ledger(spark, out_dir)
    wanted = checked_broadcast(fetchable(requests).select("url"))
    todo = pages.select("page_id", "url").join(wanted, "url", "left_semi").select("page_id").distinct() \
        .join(ledger.select("page_id"), "page_id", "left_anti")
    number = max(committed_batches(spark, out_dir), default=-1) + 1
    commits = 0

    def commit(parts: dict[str, DataFrame], entries: DataFrame) -> None:
        nonlocal number, commits
        for name, rows in parts.items():
            rows.select(*SCHEMAS[name].fieldNames()).write.mode("overwrite").parquet(f"{out_dir}/{name}/batch={number}")
        entries.write.mode("overwrite").parquet(f"{out_dir}/ledger/batch={number}")
        number += 1
        commits += 1
        if stop_after is not None and commits >= stop_after:
            raise LoadInterrupted(f"stopped after committing {commits} batch(es)")

    for own in _ranges(todo, pages_per_batch):
        # pages that were done before lie in the same range only if others were stored late; they go after the parse, which drops the bodies
        new = page_loads(requests, pages.where(own)).join(ledger.select("page_id"), "page_id", "left_anti")
        done = ingest.LoadResult(requests, new).parsed()
        entries = done.loads.select(F.lit(number).alias("batch"), "page_id", "level", "url", (F.col("status") != "failed_fetch").alias("has_body"))
        commit({"facts": done.facts, "errors": page_errors_of(done.loads), "audit": done.audit(loaded_at)}, entries)
    ledger = read_ledger(spark, out_dir)
    if ledger.where(F.col("page_id").isNull()).isEmpty():
        none = spark.createDataFrame([(number, None, None, None, None)], LEDGER_SCHEMA)
        commit({"errors": request_errors_of(requests, ledger.where("has_body"))}, none)


def committed(spark: SparkSession, out_dir: str, name: str = "facts") -> DataFrame:
    """Rows of committed batches only (``facts``, ``errors`` or ``audit``)."""
    paths = [f"{out_dir}/{name}/batch={b}" for b in committed_batches(spark, out_dir)]
    paths = [path for path in paths if fs.exists(spark, path)]
    return spark.read.schema(SCHEMAS[name]).parquet(*paths) if paths else spark.createDataFrame([], SCHEMAS[name])


def interrupted_and_resumed(spark: SparkSession, pages: DataFrame, places: DataFrame, mapping: DataFrame,
                            directory: DataFrame, out_dir: str, pages_per_batch: int = 100_000) -> DataFrame:
    """Stops the load after one committed batch, restarts it, and returns every row loaded."""
    try:
        resumable_district_ingest(spark, pages, places, mapping, directory, out_dir, pages_per_batch, stop_after=1)
    except LoadInterrupted:
        pass
    resumable_district_ingest(spark, pages, places, mapping, directory, out_dir, pages_per_batch)
    return committed(spark, out_dir).select(*FACT_OUTPUT_COLUMNS)
