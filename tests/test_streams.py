"""Streams and restartable loads end where one batch run ends, whatever the batching and interruptions."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import types as T

from tesoro.operators import pages as P
from tesoro.operators.requests import grid_columns, request_grid
from tesoro.plans import ingest, resume
from tesoro.sources import tables as TB
from tesoro.sources.files import read_directory_json
from tesoro.streaming import pages as SP
from tesoro.streaming.tables import KeyedTable, read_table


@pytest.fixture(scope="module")
def split_pages(spark, sf001):
    """The stored pages written as three files in shuffled order, to arrive in three micro-batches."""
    folder = tempfile.mkdtemp(prefix="tesoro-stream-src-")
    pages = spark.read.parquet(f"{sf001}/report_pages.parquet").orderBy("url")
    for i, part in enumerate(pages.randomSplit([1.0, 1.0, 1.0], seed=3)):
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
    flat = tempfile.mkdtemp(prefix="tesoro-stream-flat-")
    for i in range(3):
        src = os.path.join(folder, f"part{i}")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(flat, f"{2 - i:02d}-{name}"))
    return flat


def _dims(spark, folder):
    places, mapping = TB.places(spark, folder), TB.regional_mapping(spark, folder)
    directory = read_directory_json(TB.directory_files(spark, folder), "json/distritos.json")
    return places, mapping, directory


def test_stream_ingest_restart_equals_batch_loads(spark, sf001, split_pages):
    places, mapping, directory = _dims(spark, sf001)
    requests = grid_columns(request_grid(places, mapping, directory))
    out = tempfile.mkdtemp(prefix="tesoro-stream-out-")
    stream = SP.page_stream(spark, split_pages, max_files_per_trigger=1)
    with pytest.raises(Exception):
        SP.stream_page_ingest(spark, stream, requests, out, f"{out}/_ck", stop_after_batches=1)
    SP.stream_page_ingest(spark, SP.page_stream(spark, split_pages, max_files_per_trigger=1),
                          requests, out, f"{out}/_ck")
    got = sorted(map(tuple, SP.ingested_facts(spark, out).collect()))
    pages = TB.report_pages(spark, sf001)
    want = []
    for level in ("region", "province", "district"):
        result = ingest.load_level(level, pages, places, mapping, directory if level == "district" else None)
        want += list(map(tuple, result.facts.collect()))
    assert got == sorted(want)


def test_latest_page_state_stream_equals_batch(spark, sf001, split_pages):
    out = tempfile.mkdtemp(prefix="tesoro-latest-")
    SP.stream_latest_page_state(spark, SP.page_stream(spark, split_pages, max_files_per_trigger=1),
                                f"{out}/table", f"{out}/_ck")
    got = sorted(map(tuple, read_table(spark, f"{out}/table", SP.LATEST_PAGE_SCHEMA).collect()),
                 key=repr)
    want = sorted(map(tuple, P.latest_fetch_per_url(TB.report_pages(spark, sf001)).collect()), key=repr)
    assert got == want


def test_interrupted_district_load_equals_one_run(spark, sf001):
    places, mapping, directory = _dims(spark, sf001)
    pages = TB.report_pages(spark, sf001)
    out = tempfile.mkdtemp(prefix="tesoro-resume-")
    n_pages = pages.select("page_id").distinct().count()
    got = resume.interrupted_and_resumed(spark, pages, places, mapping, directory, out, pages_per_batch=n_pages // 8)
    once = ingest.load_level("district", pages, places, mapping, directory).facts
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, once.collect()))
    audit = resume.committed(spark, out, "audit")
    assert audit.count() == audit.select("page_id").distinct().count()
    assert len(resume.committed_batches(spark, out)) > 2
    errors = [sorted(map(str, e.select("*").collect())) for e in (resume.committed(spark, out, "errors"), ingest.load_level("district", pages, places, mapping, directory).errors)]
    assert errors[0] == errors[1]
    again = resume.committed(spark, out).count()
    resume.resumable_district_ingest(spark, pages, places, mapping, directory, out)
    assert resume.committed(spark, out).count() == again


def test_keyed_tables_rewrite_only_touched_buckets(spark, tmp_path):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    root = str(tmp_path / "table")
    table = KeyedTable(spark, root, schema, ["k"])

    def upsert(batch_id, rows):
        table.upsert(spark.createDataFrame(rows, schema), batch_id)
        return {r.k: r.v for r in read_table(spark, root, schema).collect()}

    assert upsert(0, [(k, 0) for k in range(500)] + [(None, 0)]) == dict.fromkeys([*range(500), None], 0)
    assert upsert(1, [(3, 1), (None, 1)])[3] == 1
    assert len(list((tmp_path / "table" / "batch=1").glob("bucket=*"))) <= 2
    assert upsert(1, [(3, 5), (None, 1)])[3] == 5  # the same batch again
    for batch_id in (2, 3, 4):
        got = upsert(batch_id, [(3, batch_id)])
    assert got == dict.fromkeys(range(500), 0) | {3: 4, None: 1}
    assert not list((tmp_path / "table" / "batch=2").glob("bucket=*"))
    assert read_table(spark, str(tmp_path / "none"), schema).count() == 0
