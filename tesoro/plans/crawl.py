"""How far the stored pages cover the reports that are asked for, and which to fetch next.

A page is usable if it gives facts, or records for an extract. Failed fetches, error pages and
rejected pages don't count, and an older usable page still does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesoro.operators.joins import checked_broadcast
from tesoro.operators.loads import fetchable
from tesoro.operators.ordering import number_within
from tesoro.plans.ingest import LoadResult
from tesoro.plans.publish import parsed_slices


def usable_fetches(loads: DataFrame) -> DataFrame:
    """Address and time of every parsed page that gives facts."""
    gives = F.when(F.col("status") == "ok", F.size("rows")) > 0
    return loads.select("url", "fetched_at", gives.alias("_ok")).where("_ok").drop("_ok")


def coverage_by_department(result: LoadResult) -> DataFrame:
    """Per level, department and year: the requests, how many have a usable page, and their share."""
    requests = result.requests.distinct()
    # one row for each address asked for at most
    stored = checked_broadcast(usable_fetches(result.loads).select("url").distinct().withColumn("_stored", F.lit(True)))
    counts = requests.join(stored, "url", "left").groupBy("level", F.substring("ubigeo", 1, 2).alias("dept"), "anio").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count("_stored").alias("n_covered"))
    return counts.withColumn("share", F.col("n_covered") / F.col("n_requests"))


def due_addresses(facts: LoadResult, extract_requests: DataFrame, pages: DataFrame, as_of: dt.datetime, max_age: dt.timedelta) -> DataFrame:
    """Addresses to fetch: those without a usable page, and those whose figures may have changed since the last one.

    Figures can change until the end of the report's year, so a page fetched later is final. ``position``
    orders the addresses of a department, the longest unseen first.
    """
    asked = fetchable(facts.requests).select("url", "ubigeo", "anio").unionByName(extract_requests.select("url", "ubigeo", "anio"))
    addresses = asked.groupBy("url").agg(F.min(F.substring("ubigeo", 1, 2)).alias("dept"), F.max("anio").alias("anio"))
    extracts = parsed_slices(extract_requests, pages).where((F.col("status") == "ok") & (F.size("records") > 0)).select("url", "fetched_at")
    last = usable_fetches(facts.loads).unionByName(extracts).groupBy("url").agg(F.max("fetched_at").alias("last_ok_at"))
    limit = F.to_timestamp_ntz(F.lit((as_of - max_age).strftime("%Y-%m-%d %H:%M:%S")))
    aged = (F.col("last_ok_at") < limit) & (F.year("last_ok_at") <= F.col("anio"))
    due = addresses.join(last, "url", "left").where(F.col("last_ok_at").isNull() | aged)
    numbered = number_within(due, ["dept"], ["last_ok_at"], ["url"])
    return numbered.select("url", "dept", (F.col("ordinal") + 1).alias("position"), "last_ok_at")


def write_fetch_lists(due: DataFrame, path: str) -> None:
    """One ordered list of addresses for each department, as text under ``path/dept=<dept>/``."""
    due.repartition("dept").sortWithinPartitions("dept", "position").select("dept", F.col("url").alias("value")).write.partitionBy("dept").text(path)
