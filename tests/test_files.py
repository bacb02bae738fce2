"""Stored files: directory and extract JSON, CSV validation, export round trips, extract ordering.

File bodies below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tesoro.operators import extracts as X
from tesoro.plans import publish
from tesoro.schemas import EXTRACT_FIELDS
from tesoro.sources.files import read_directory_json, read_extract_json


def files_df(spark, rows, cols=("file_path", "written_at", "body")):
    stamp = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(p, stamp, b) for p, b in rows], f"{cols[0]} string, {cols[1]} timestamp_ntz, {cols[2]} string")


def test_directory_last_key_wins_and_truncated_fails(spark):
    files = files_df(spark, [
        ("d.json", '{\n "010101": "000123",\n "010102": "7",\n "010101": "000999"\n}'),
        ("bad.json", '{\n "010101": "000123",\n "0101'),
    ])
    got = {r.ubigeo: r.entity_code for r in read_directory_json(files, "d.json").collect()}
    assert got == {"010101": "000999", "010102": "7"}
    with pytest.raises(Exception, match="bad.json"):
        read_directory_json(files, "bad.json").collect()


def test_extract_json_broken_files_are_empty(spark):
    rec = {"a": "2025", "g": "M", "op": "c", "c": "0001", "p": 1.5, "d": 2, "i": 3, "t": "1"}
    files = files_df(spark, [
        ("json/provincias/1401.json", json.dumps([rec, rec, {"a": "2025"}], indent=4)),
        ("json/provincias/1402.json", json.dumps([rec], indent=4)[:20]),
        ("json/provincias/1403.json", ""),
        ("json/provincias/1404.json", "[]"),
    ], ("file_path", "modified_at", "body"))
    rows = read_extract_json(files).orderBy("position").collect()
    assert [(r.place, r.position, r.c, r.p, r.d) for r in rows] == [
        ("1401", 0, "0001", 1.5, 2.0), ("1401", 1, "0001", 1.5, 2.0), ("1401", 2, None, None, None)]


def test_sort_is_stable_by_scope_then_code_as_strings(spark):
    recs = [("f", i, "2025", "M", op, c, 1.0, 1.0, 1.0, t) for i, (op, c, t) in enumerate(
        [("c", "9001", "1"), ("f", "03", "1"), ("c", "0001", "1"), ("c", "0001", "0"), ("f", "10", "2"),
         ("c", "9", "2"), ("c", "0001", "1")])]
    df = spark.createDataFrame(recs, "file_path string, position int, a string, g string, op string, c string, "
                                     "p double, d double, i double, t string")
    out = X.sort_extract(df).orderBy("position").collect()
    assert [(r.t, r.c, r.op) for r in out] == [
        ("0", "0001", "c"), ("1", "0001", "c"), ("1", "0001", "c"), ("1", "03", "f"), ("1", "9001", "c"),
        ("2", "10", "f"), ("2", "9", "c")]


def _records(spark, rows):
    return spark.createDataFrame(rows, "place string, a string, g string, op string, c string, "
                                       "p double, d double, i double, t string")


def test_merge_keeps_old_duplicates_adds_changes_and_is_idempotent(spark):
    old = _records(spark, [("1401", "2025", "M", "c", "0001", 1.0, 1.0, 1.0, "1"),
                           ("1401", "2025", "M", "c", "0001", 1.0, 1.0, 1.0, "1")])
    old = old.withColumn("position", F.row_number().over(Window.orderBy("d")) - 1)
    new_rows = [("1401", "2025", "M", "c", "0001", 1.0, 1.0, 1.0, "1"),     # equal: skipped
                ("1401", "2025", "M", "c", "0001", 1.0, 2.0, 1.0, "1"),     # changed amount: added
                ("1401", "2025", "M", "c", "0001", 1.0, 2.0, 1.0, "1"),     # repeated new: once
                ("1402", None, "M", "f", "03", 5.0, 5.0, 5.0, "2")]
    order = F.struct(F.lit(dt.datetime(2025, 1, 1)).alias("fetched_at"),
                     F.monotonically_increasing_id().alias("page_id"), F.lit(0).alias("row_no"))
    new = _records(spark, new_rows).withColumn("_order", order)
    once = X.merge_records(old, new, ["place"])
    got = sorted((r.place, r.ordinal, r.d) for r in once.collect())
    assert got == [("1401", 0, 1.0), ("1401", 1, 1.0), ("1401", 2, 2.0), ("1402", 0, 5.0)]
    again = X.merge_records(once.withColumnRenamed("ordinal", "position"), new, ["place"])
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in once.collect())


def test_extract_files_round_trip(spark):
    recs = _records(spark, [("613", "2025", "R", "c", "0001", 12345678.0, 2.5, 0.0, "1"),
                            ("613", "2025", "R", "f", "03", 1.0, 1.0, 1.0, "1")])
    recs = recs.withColumn("position", F.row_number().over(Window.orderBy(F.col("c"))) - 1)
    places = recs.sparkSession.createDataFrame([("613",), ("614",)], "place string")
    out = os.path.join(tempfile.mkdtemp(prefix="tesoro-json-"), "departamentos")
    publish.write_extract_files(recs, places, out, replace_all=True, keys=("place",))
    with open(os.path.join(out, "place=614", [f for f in os.listdir(os.path.join(out, "place=614"))
                                               if f.endswith(".txt")][0]), encoding="utf-8") as fh:
        assert json.loads(fh.read()) == []
    back = publish.read_published(spark, out).orderBy("position").collect()
    assert [(r.place, r.c, r.p) for r in back] == [("613", "0001", 12345678.0), ("613", "03", 1.0)]
    assert set(EXTRACT_FIELDS) <= set(back[0].asDict())


def test_require_complete_withholds_places_with_failed_slices(spark, sf001):
    from tesoro.plans.catalog import _directory
    from tesoro.sources import tables as TB

    args = (("province",), TB.report_pages(spark, sf001), TB.places(spark, sf001),
            TB.regional_mapping(spark, sf001), _directory(spark, sf001), TB.extract_files(spark, sf001))
    records, errors, places = publish.merged_extract(*args)
    strict, _, strict_places = publish.merged_extract(*args, require_complete=True)
    failed = {r.place for r in errors.collect()}
    assert {r.place for r in strict.collect()} == {r.place for r in records.collect()} - failed
    assert {r.place for r in strict_places.collect()} == {r.place for r in places.collect()} - failed
