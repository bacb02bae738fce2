"""Inputs that once stopped a job or lost rows. All rows are made up for the tests."""

from __future__ import annotations

import html
import html.entities
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from tesoro.functions import html as H
from tesoro.operators import facts as FQ
from tesoro.plans import catalog, sinks
from tesoro.sources import files


def test_invalid_references_and_control_characters_keep_the_cells(spark):
    page = "<table class='Data'><tr><td>a&#9999999;b</td><td>&#xD800;</td><td>x&#1;y\x01z</td><td>&#211;&#x41;</td></tr></table>"
    cells = spark.createDataFrame([(page,)], "html string").select(H.fragment_cells(H.data_table(F.col("html")))).first()[0]
    assert cells == ["a�b", "�", "xyz", "ÓA"]


def test_references_decode_as_in_the_standard_library(spark):
    texts = [f"x&{name}y" for name in html.entities.html5] + [f"&#{n};&#x{n:x} " for n in [*range(300), 0xD800, 0xFDD0, 0xFFFF, 10**12]]
    texts += ["&bogus; & &#; &", "&notit; &copy2 &eacute"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", H.decode_entities(F.col("t")).alias("decoded")).collect()
    assert [r for r in rows if r.decoded != html.unescape(r.t)] == []


def test_a_csv_load_without_usable_files_gives_no_rows(spark, tmp_path):
    exports = spark.createDataFrame([("bad.csv", None, "codigo;descri")], "file_name string, written_at timestamp_ntz, body string")
    exports.write.parquet(str(tmp_path / "csv_exports.parquet"))
    assert catalog.load_csv_facts(spark, str(tmp_path)).count() == 0


def test_csv_fields_may_start_empty_and_hold_many_quotes(spark):
    long = '"' + '""' * 50_000 + '"'
    rows = spark.createDataFrame([(";b;;",), (long + ";c",)], "r string").select(files.csv_fields(F.col("r"))).collect()
    assert rows[0][0] == [None, "b", None, None]
    assert rows[1][0] == ['"' * 50_000, "c"]


def test_text_after_json_makes_a_file_invalid(spark):
    bodies = ['[{"a":"1"}]', '[{"a":"1"}]]', '[{"a":"1"}]{"a":"2"}', '{"a":"1"}', "", None, '[{"a":"1"}]} x', '[{"a":"1"}],"w":2', '[{"a":"1"}],"v":[]}']
    table = spark.createDataFrame([(f"json/{i}.json", b) for i, b in enumerate(bodies)], "file_path string, body string")
    assert [r.file_path for r in files.read_extract_json(table).collect()] == ["json/0.json"]
    directory = spark.createDataFrame([("d", '{"010101":"1"} , "010102":"2"')], "file_path string, body string")
    with pytest.raises(Exception, match="complete JSON object"):
        files.read_directory_json(directory, "d").collect()
    with pytest.raises(ValueError, match="no directory file"):
        files.read_directory_json(directory, "other")


def test_progress_may_differ_by_rounding(spark):
    rows = [(1, Decimal("50.1"), 2000, 1001), (2, Decimal("50.1"), 2000, 1000), (3, Decimal("12.3"), 0, 5)]  # 50.05, 50.0
    table = spark.createDataFrame(rows, "id long, avance decimal(4,1), pim long, devengado long")
    assert [r.id for r in FQ.progress_check(table).collect()] == [2]


def test_one_year_is_written_by_several_tasks(spark, tmp_path):
    facts = spark.range(200_000).select(*(F.lit(2020).cast(f.dataType).alias(f.name) if f.name == "anio" else (F.xxhash64("id") % 900).cast(f.dataType).alias(f.name)
                                          for f in sinks.LOADED_FACT_SCHEMA if f.name != "load_id"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        sinks.append_facts(facts, str(tmp_path / "facts"), "one")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(list((tmp_path / "facts" / "anio=2020").glob("part-*.parquet"))) > 1
    assert sinks.read_facts(spark, str(tmp_path / "facts")).where("anio = 2020").count() == 200_000


def test_streams_read_a_table_of_part_files(spark, sf001, tmp_path):
    pages = spark.read.parquet(f"{sf001}/report_pages.parquet")
    pages.repartition(3).write.parquet(str(tmp_path / "report_pages.parquet"))
    parts, whole = (catalog.stream_page_status_counts(spark, str(folder)) for folder in (tmp_path, sf001))
    assert parts.count() > 0
    assert sorted(map(str, parts.collect())) == sorted(map(str, whole.collect()))
