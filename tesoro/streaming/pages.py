"""Structured Streaming jobs over report pages as they are stored.

Pages arrive in any order and batching; a page may arrive twice and late
pages must still count. Each job checkpoints its progress so a restart
neither loses nor repeats a batch:

* State that Spark keeps natively (de-duplication of page ids, per-address
  newest record, per-day counts) uses stateful streaming operators.
* Outputs written per micro-batch go to a folder named by the batch id and
  are overwritten when a batch is replayed, which makes ``foreachBatch``
  writes exactly-once. Keyed tables rewrite only the buckets a batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tesoro.operators.fetches import OPEN_YEAR
from tesoro.operators.loads import errors_of, facts_of, stride_loads
from tesoro.operators.pages import parse_pages, status_of
from tesoro.functions import urls as U
from tesoro.functions.values import typed_row
from tesoro.plans import sinks
from tesoro.sources import fs
from tesoro.streaming.tables import KeyedTable
from tesoro.session import checkpointed

PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("html", T.StringType()),
])


def page_stream(spark: SparkSession, source_dir: str, glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored report pages of ``source_dir`` (files matching ``glob``) read as a stream."""
    reader = spark.readStream.schema(PAGES_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def run_available(query_builder, checkpoint: str):
    """Starts a streaming write on everything available now and waits for it to finish."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _batch_dirs(root: str) -> list[str]:
    """``batch=<n>`` folders under ``root``, in batch order."""
    spark = SparkSession.getActiveSession()
    found = [d for d in fs.list_dirs(spark, root) if d.startswith("batch=") and d[6:].isdigit()]
    return sorted(found, key=lambda d: int(d[6:]))


# --- facts -----------------------------------------------------------------------------------

def stream_page_ingest(spark: SparkSession, stream: DataFrame, requests: DataFrame, out_dir: str,
                       checkpoint: str, stop_after_batches: int | None = None) -> None:
    """Loads each micro-batch of pages as the batch loaders would, exactly once per page.

    ``requests`` is the fact request grid of all three levels (small, broadcast
    in each batch). A page id already loaded by an earlier batch is skipped;
    facts and page errors of batch ``b`` are written to ``batch=b`` folders,
    replaced when the batch is replayed after a failure.
    """
    from tesoro.operators.joins import checked_broadcast
    from tesoro.operators.loads import REQUEST_COLUMNS, fetchable

    wanted = fetchable(requests).select(*REQUEST_COLUMNS, "url").cache()

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        facts_root, errors_root, seen_root = f"{out_dir}/facts", f"{out_dir}/page_errors", f"{out_dir}/loaded_pages"
        earlier = [d for d in _batch_dirs(seen_root) if d != f"batch={batch_id}"]
        pages = batch.dropDuplicates(["page_id"])
        if earlier:
            seen = spark.read.parquet(*[f"{seen_root}/{d}" for d in earlier])
            pages = pages.join(seen, "page_id", "left_anti")
        matched = pages.join(checked_broadcast(wanted), "url", "inner")
        loads = checkpointed(stride_loads(matched))
        facts_of(loads).write.mode("overwrite").parquet(f"{facts_root}/batch={batch_id}")
        page_errors = errors_of(wanted.limit(0), loads).where(F.col("page_id").isNotNull())
        page_errors.write.mode("overwrite").parquet(f"{errors_root}/batch={batch_id}")
        # The ledger of loaded pages is written last: a batch counts only once it is complete.
        pages.select("page_id").write.mode("overwrite").parquet(f"{seen_root}/batch={batch_id}")
        if stop_after_batches is not None and batch_id + 1 >= stop_after_batches:
            raise RuntimeError(f"stopped after batch {batch_id}")

    run_available(stream.writeStream.foreachBatch(load_batch), checkpoint)


def ingested_facts(spark: SparkSession, out_dir: str) -> DataFrame:
    dirs = _batch_dirs(f"{out_dir}/facts")
    ledger = set(_batch_dirs(f"{out_dir}/loaded_pages"))
    done = [f"{out_dir}/facts/{d}" for d in dirs if d in ledger]
    if not done:
        return spark.createDataFrame([], facts_schema())
    return spark.read.parquet(*done)


def facts_schema() -> T.StructType:
    return T.StructType([T.StructField("page_id", T.LongType()), T.StructField("row_no", T.IntegerType())]
                        + list(sinks.FACT_SCHEMA.fields))


# --- newest fetch per address ----------------------------------------------------------------

LATEST_PAGE_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("html", T.StringType()),
    T.StructField("n_fetches", T.LongType()),
])


def newest_of(fetches: DataFrame) -> DataFrame:
    """The newest of each address's rows, with the sum of their ``n_fetches``."""
    newest = F.max_by(F.struct("page_id", "fetched_at", "html"), F.struct("fetched_at", "page_id"))
    return fetches.groupBy("url").agg(newest.alias("n"), F.sum("n_fetches").alias("n_fetches")).select(
        "url", "n.page_id", "n.fetched_at", "n.html", "n_fetches")


def stream_latest_page_state(spark: SparkSession, stream: DataFrame, table_root: str, checkpoint: str) -> None:
    """Keeps a keyed table of the newest fetch of every address, upserted per micro-batch.

    The streaming state holds the ids of the pages seen; their bodies are only in the table.
    """
    fetches = stream.dropDuplicates(["page_id"]).withColumn("n_fetches", F.lit(1).cast("bigint"))
    table = KeyedTable(spark, table_root, LATEST_PAGE_SCHEMA, ["url"], combine=newest_of)
    run_available(fetches.writeStream.foreachBatch(table.upsert), checkpoint)


# --- page status counts ----------------------------------------------------------------------

def stream_page_status_counts(spark: SparkSession, stream: DataFrame, table_root: str, checkpoint: str) -> None:
    """Per fetch day, kind and status, the number of distinct pages; late pages are counted too.

    Pages are de-duplicated by id in streaming state with no watermark, so no
    arrival is ever dropped for being late; the counts are kept in state and
    the changed ones upserted into a keyed table each batch.
    """
    # parsed first, so that no bodies are shuffled
    status = status_of(parse_pages(stream)).select("page_id", "fetched_at", "kind", "status").dropDuplicates(["page_id"])
    counts = status.groupBy(F.to_date("fetched_at").alias("day"), "kind", "status").agg(
        F.count(F.lit(1)).alias("n_pages"))
    run_available(
        counts.writeStream.outputMode("update").foreachBatch(
            KeyedTable(spark, table_root, STATUS_COUNT_SCHEMA, ["day", "kind", "status"]).upsert),
        checkpoint,
    )


# --- execution snapshot ----------------------------------------------------------------------

def page_totals(parsed_status: DataFrame) -> DataFrame:
    """Budget and accrued totals of usable pages over their strictly typed stride rows."""
    tipo = U.tipo_gasto(U.gasto_of(F.col("url")))
    rows = F.transform("groups", lambda g: typed_row(g, tipo, "strict", "fixed"))
    return parsed_status.select(
        "url", "page_id", "fetched_at",
        F.aggregate(rows, F.lit(0).cast("bigint"), lambda acc, r: acc + r["pim"]).alias("pim_total"),
        F.aggregate(rows, F.lit(0).cast("bigint"), lambda acc, r: acc + r["devengado"]).alias("dev_total"),
    )


def stream_execution_snapshot(spark: SparkSession, stream: DataFrame, table_root: str, checkpoint: str,
                              year: int = OPEN_YEAR) -> None:
    """Per open-year fact address, the totals of its newest usable fetch, upserted per micro-batch."""
    pages = stream.where(U.year_of(F.col("url")) == str(year))
    status = status_of(parse_pages(pages))
    usable = (F.col("status") == "ok") & (F.col("kind") == "fact")
    totals = page_totals(status.withColumn("groups", F.when(usable, F.col("groups")))) \
        .withColumn("_usable", F.col("pim_total").isNotNull())
    # Unusable pages get a null ordering, which max_by ignores; filtering them instead would
    # re-run the parse inside the pushed-down filter.
    newest = totals.groupBy("url").agg(
        F.max_by(F.struct("page_id", "fetched_at", "pim_total", "dev_total"),
                 F.when(F.col("_usable"), F.struct("fetched_at", "page_id"))).alias("n"))
    snapshot = newest.where(F.col("n").isNotNull()).select(
        "url", "n.page_id", "n.fetched_at", "n.pim_total", "n.dev_total",
        F.when(F.col("n.pim_total") != 0,
               F.col("n.dev_total").cast("double") / F.col("n.pim_total").cast("double")).alias("exec_rate"),
    )
    run_available(
        snapshot.writeStream.outputMode("update").foreachBatch(KeyedTable(spark, table_root, SNAPSHOT_SCHEMA, ["url"]).upsert),
        checkpoint,
    )


STATUS_COUNT_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("kind", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("n_pages", T.LongType()),
])

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("pim_total", T.LongType()),
    T.StructField("dev_total", T.LongType()), T.StructField("exec_rate", T.DoubleType()),
])
