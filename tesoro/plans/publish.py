"""Publishing compact JSON extracts per place, and building the municipality directory file.

``publish_extracts`` merges the records of freshly fetched current-year
extract pages into each place's published array: existing records first, in
file order, then new records that are not already there, then a stable sort
by (scope, code) as strings. Every requested place gets a file, ``[]`` when it
has no records. The full-refresh variant ignores published files, clears the
level's folder and writes only places with at least one usable slice.

Files are written by Spark's partitioned text writer, one folder per place, so
a place's file is produced by one task streaming its sorted lines; no place's
records are gathered into a single row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesoro.functions import urls as U
from tesoro.operators.directory import directory_json
from tesoro.operators.extracts import merge_records, record_rows, slice_order, sort_records, with_records
from tesoro.operators.joins import checked_broadcast
from tesoro.operators.pages import parse_pages
from tesoro.operators.requests import EXTRACT_YEAR, grid_columns, request_grid
from tesoro.schemas import EXTRACT_FIELDS
from tesoro.session import checkpointed
from tesoro.sources.files import place_of_path, read_extract_json

# Folder of each level's published files.
LEVEL_FOLDERS = {"region": "departamentos", "province": "provincias", "district": "distritos"}
# What names a place: a region's number and a province's code may look alike.
PLACE_KEYS = ["level", "place"]


def extract_requests(levels: tuple[str, ...], places: DataFrame, mapping: DataFrame, directory: DataFrame | None,
                     year: int = EXTRACT_YEAR, base: str = U.DEFAULT_BASE) -> DataFrame:
    """Current-year extract requests of some levels with their place name.

    Districts without a non-empty municipality code are skipped: they have no address.
    """
    grid = grid_columns(request_grid(places, mapping, directory, (year,), "extract", base, levels=levels))
    place = F.when(F.col("level") == "region", F.col("pliego").cast("string")).otherwise(F.col("ubigeo"))
    has_code = (F.col("level") != "district") | (F.coalesce("entity_code", F.lit("")) != "")
    return grid.withColumn("place", place).where(has_code & F.col("place").isNotNull() & F.col("url").isNotNull())


@dataclass
class ExtractSlices:
    records: DataFrame      # level, place, fields, _order
    slice_errors: DataFrame  # level, place, url, page_id, reason
    good_places: DataFrame  # level and place of those with at least one usable slice


def parsed_slices(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Every stored fetch with a body of the requested extract addresses: its records and its status.

    The pages are parsed once and kept. ``status`` is no_table, bad_value (an amount isn't a number) or ok.
    """
    wanted = checked_broadcast(requests.select("url", *PLACE_KEYS))
    matched = pages.join(wanted, "url", "inner")
    parsed = with_records(parse_pages(matched, keep=tuple(PLACE_KEYS)).dropDuplicates(["page_id", *PLACE_KEYS]))
    status = F.when(~F.col("has_table"), "no_table").when(F.col("records").isNull(), "bad_value").otherwise("ok")
    return checkpointed(parsed.select("has_html", *PLACE_KEYS, "url", "page_id", "fetched_at", "records", status.alias("status"))) \
        .where("has_html").drop("has_html")


def new_extract_records(requests: DataFrame, pages: DataFrame) -> ExtractSlices:
    """Records of every stored fetch of the requested extract addresses, with failed slices.

    A slice fails when no fetch has a body, when a page has no Data table, or
    when one of its amounts is not a number; a failed page is skipped.
    """
    slices = parsed_slices(requests, pages)
    good = slices.where("status = 'ok'")
    order = F.struct("fetched_at", "page_id", slice_order(F.col("url")).alias("s"), "row_no")
    records = record_rows(good).select(*PLACE_KEYS, *EXTRACT_FIELDS, order.alias("_order"))
    failed = slices.where("status != 'ok'").select(*PLACE_KEYS, "url", "page_id", F.col("status").alias("reason"))
    no_page = requests.join(slices.select("url").distinct(), "url", "left_anti").select(
        *PLACE_KEYS, "url", F.lit(None).cast("bigint").alias("page_id"), F.lit("no_page").alias("reason"))
    return ExtractSlices(records, failed.unionByName(no_page), good.select(*PLACE_KEYS).distinct())


def level_of_path(path: F.Column) -> F.Column:
    """The level whose folder holds a published file; null for other paths."""
    level = F.lit(None).cast("string")
    for name, folder in LEVEL_FOLDERS.items():
        level = F.when(path.startswith(f"json/{folder}/"), name).otherwise(level)
    return level


def existing_extract_records(extract_files: DataFrame) -> DataFrame:
    """Published records in the levels' folders: level, place, the fields, file position."""
    recs = read_extract_json(extract_files).withColumn("level", level_of_path(F.col("file_path")))
    return recs.where(F.col("level").isNotNull()).select(*PLACE_KEYS, *EXTRACT_FIELDS, "position")


def merged_extract(levels: tuple[str, ...], pages: DataFrame, places: DataFrame, mapping: DataFrame,
                   directory: DataFrame | None, extract_files: DataFrame | None,
                   year: int = EXTRACT_YEAR, base: str = U.DEFAULT_BASE, full_refresh: bool = False,
                   require_complete: bool = False):
    """The sorted records of every requested place of some levels, plus slice errors and the places to write.

    A failed slice is skipped and reported; with ``require_complete`` a place
    with any failed slice is withheld entirely (no records, no file).
    """
    requests = extract_requests(levels, places, mapping, directory, year, base)
    slices = new_extract_records(requests, pages)
    requested = requests.select(*PLACE_KEYS).distinct()
    if full_refresh or extract_files is None:
        existing = slices.records.select(*PLACE_KEYS, *EXTRACT_FIELDS, F.lit(0).alias("position")).limit(0)
    else:
        existing = existing_extract_records(extract_files).join(checked_broadcast(requested), PLACE_KEYS, "left_semi")
    merged = merge_records(existing, slices.records, PLACE_KEYS)
    ordered = sort_records(merged, PLACE_KEYS, "ordinal")
    write_places = slices.good_places if full_refresh else requested
    ordered = ordered.select(*PLACE_KEYS, "position", *EXTRACT_FIELDS)
    if require_complete:
        # One row per failed slice at most: bounded by the request grid.
        failed = slices.slice_errors.select(*PLACE_KEYS).distinct()
        ordered = ordered.join(failed, PLACE_KEYS, "left_anti")
        write_places = write_places.join(failed, PLACE_KEYS, "left_anti")
    return ordered, slices.slice_errors, write_places


def _number_text(col: str) -> F.Column:
    """A double as JSON text, integral values with one decimal (``1200.0``)."""
    v = F.col(col)
    integral = (v == F.floor(v)) & (F.abs(v) < 1e15)
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(integral, F.concat(v.cast("bigint").cast("string"), F.lit(".0")))
        .otherwise(v.cast("string"))
    )


def _record_json(indent: str = "    ") -> F.Column:
    """One record as an indented JSON object over several lines, keys in file order."""
    parts = []
    for name in EXTRACT_FIELDS:
        if name in ("p", "d", "i"):
            parts.append(F.concat(F.lit(f'{indent}    "{name}": '), _number_text(name)))
        else:
            value = F.when(F.col(name).isNull(), F.lit("null")).otherwise(
                F.regexp_extract(F.to_json(F.struct(F.col(name).alias("v"))), r'^\{"v":(.*)\}$', 1))
            parts.append(F.concat(F.lit(f'{indent}    "{name}": '), value))
    return F.concat(F.lit(indent + "{\n"), F.concat_ws(",\n", *parts), F.lit("\n" + indent + "}"))


def write_extract_files(records: DataFrame, write_places: DataFrame, path: str, replace_all: bool,
                        keys: tuple[str, ...] = tuple(PLACE_KEYS)) -> None:
    """Writes one JSON array per place under ``path/level=<level>/place=<place>/``, or what ``keys`` names.

    ``replace_all`` clears the folder first (full refresh); otherwise only the
    places written are replaced and other places' files are left as they are.
    """
    counts = records.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    places = write_places.join(counts, list(keys), "left").select(
        *keys, F.coalesce(F.col("_n"), F.lit(0)).alias("_n"))
    # One row per place written: bounded by the place list.
    sized = records.join(places, list(keys), "inner")
    body = sized.select(
        *keys, F.col("position").alias("_k"),
        F.concat(_record_json(), F.when(F.col("position") < F.col("_n") - 1, F.lit(",")).otherwise(F.lit(""))).alias("value"),
    )
    opening = places.select(*keys, F.lit(-1).alias("_k"), F.lit("[").alias("value"))
    closing = places.select(*keys, F.col("_n").cast("int").alias("_k"), F.lit("]").alias("value"))
    lines = opening.unionByName(body).unionByName(closing)
    # The work is a file for each place, however short, so the tasks are not left to be merged by size.
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out = lines.repartition(tasks, *keys).sortWithinPartitions(*keys, "_k").select(*keys, "value")
    writer = out.write.mode("overwrite").partitionBy(*keys)
    if not replace_all:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.text(path)


def read_published(spark, path: str) -> DataFrame:
    """Reads published extract folders back as records: place, position, the fields."""
    texts = spark.read.text(path, wholetext=True).withColumn("_file", F.input_file_name())
    place = F.regexp_extract("_file", r"place=([^/]*)/", 1)
    files = texts.select(place.alias("file_path"), F.col("value").alias("body"))
    recs = read_extract_json(files)
    return recs.select(F.col("file_path").alias("place"), "position", *EXTRACT_FIELDS)


def write_directory_file(directory: DataFrame, path: str) -> None:
    """Overwrites ``path`` with the directory as one JSON object, keys sorted."""
    directory_json(directory).coalesce(1).write.mode("overwrite").text(path)


def read_directory_file(spark, path: str) -> DataFrame:
    """A directory folder written by ``write_directory_file`` as (file_path, body) rows."""
    texts = spark.read.text(path, wholetext=True)
    return texts.select(F.lit(path).alias("file_path"), F.col("value").alias("body"))


def extract_staleness(published: DataFrame, requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Per published file, the newest fetch whose records it holds next to the newest stored one.

    ``published`` has all versions of the files; the newest counts. A page is published if the file has an equal
    record for each of its records. ``n_unpublished`` counts the other pages, and ``stale`` tells whether
    the newest page with records is later than the newest published one.
    """
    newest = published.groupBy("file_path").agg(F.max_by("body", F.struct("published_at", "publish_id")).alias("body"))
    files = newest.select("file_path", level_of_path(F.col("file_path")).alias("level"), place_of_path(F.col("file_path")).alias("place"))
    held = read_extract_json(newest).select("file_path", *EXTRACT_FIELDS).distinct()
    read = parsed_slices(requests, pages).where((F.col("status") == "ok") & (F.size("records") > 0)).join(files, PLACE_KEYS)
    records = record_rows(read).select("file_path", "page_id", *EXTRACT_FIELDS)
    same = records["file_path"] == held["file_path"]
    for name in EXTRACT_FIELDS:
        same = same & records[name].eqNullSafe(held[name])
    missing = records.join(held, same, "left_anti").select("file_path", "page_id").distinct().withColumn("missing", F.lit(True))
    stored = read.select("file_path", "page_id", "fetched_at").distinct().join(missing, ["file_path", "page_id"], "left")
    per_file = stored.groupBy("file_path").agg(
        F.max(F.when(F.col("missing").isNull(), F.col("fetched_at"))).alias("source_at"), F.max("fetched_at").alias("newest_at"),
        F.count("missing").alias("n_unpublished"))
    later = F.col("newest_at").isNotNull() & (F.col("source_at").isNull() | (F.col("newest_at") > F.col("source_at")))
    return newest.select("file_path").join(per_file, "file_path", "left").select(
        "file_path", "source_at", "newest_at", F.coalesce("n_unpublished", F.lit(0)).alias("n_unpublished"), later.alias("stale"))
