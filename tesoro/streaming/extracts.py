"""Publishing extract files continuously as extract pages are stored.

Each micro-batch's extract pages are turned into compact records, merged into
the current records of their places (initially the published files) and the
affected places' files are rewritten. Merging keeps a record only if no equal
record is already kept, so the final contents do not depend on the order or
batching of arrivals; only the order among records with equal (scope, code) may
differ from a batch run.

The merged records are a keyed table of places, so a batch rewrites only the places
it touches, and replaying one after a failure writes the same records and files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tesoro.operators.extracts import extract_pages, merge_records, sort_records
from tesoro.operators.requests import LEVELS
from tesoro.plans.publish import PLACE_KEYS, existing_extract_records, extract_requests, new_extract_records, write_extract_files
from tesoro.schemas import EXTRACT_FIELDS, EXTRACT_RECORD_SCHEMA
from tesoro.session import checkpointed
from tesoro.streaming.pages import run_available
from tesoro.streaming.tables import KeyedTable, read_table

STATE_SCHEMA = T.StructType(
    [T.StructField("level", T.StringType()), T.StructField("place", T.StringType())]
    + list(EXTRACT_RECORD_SCHEMA.fields)
    + [T.StructField("position", T.IntegerType())]
)


def stream_extract_publish(spark: SparkSession, stream: DataFrame, places: DataFrame, mapping: DataFrame,
                           directory: DataFrame | None, extract_files: DataFrame | None, out_dir: str,
                           checkpoint: str) -> None:
    """Merges arriving extract pages into per-place records and rewrites the affected files."""
    requests = checkpointed(extract_requests(LEVELS, places, mapping, directory))
    table = KeyedTable(spark, f"{out_dir}/state", STATE_SCHEMA, PLACE_KEYS)

    def published() -> DataFrame:
        if extract_files is None:
            return spark.createDataFrame([], STATE_SCHEMA)
        return existing_extract_records(extract_files).join(requests.select(*PLACE_KEYS).distinct(), PLACE_KEYS, "left_semi")

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        new = new_extract_records(requests, extract_pages(batch).dropDuplicates(["page_id"])).records
        affected = checkpointed(new.select(*PLACE_KEYS).distinct())
        state = table.before(batch_id)
        # the first batch also takes over what is published of places it has no pages for
        existing = published() if state is None else state.join(affected, PLACE_KEYS, "left_semi")
        merged = checkpointed(merge_records(existing, new, PLACE_KEYS))
        table.upsert(merged.withColumnRenamed("ordinal", "position"), batch_id)
        ordered = sort_records(merged.join(affected, PLACE_KEYS, "left_semi"), PLACE_KEYS, "ordinal")
        write_extract_files(ordered, affected, f"{out_dir}/json", replace_all=False)

    run_available(stream.writeStream.foreachBatch(publish_batch), checkpoint)


def published_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """The final merged records per place: place and the eight fields."""
    return read_table(spark, f"{out_dir}/state", STATE_SCHEMA).select("place", *EXTRACT_FIELDS)
