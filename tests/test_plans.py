"""Plan shapes that matter at scale: pushed filters, pruned columns, broadcast lookups, no Python in parsing."""

from __future__ import annotations

from tesoro.operators import pages as P
from tesoro.plans import ingest, query
from tesoro.sources import tables as TB
from tesoro.sources.files import read_directory_json


def plan_of(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_query_pushes_filters_and_prunes_columns(spark, sf001, capsys):
    plan = plan_of(query.budget_execution(TB.budget_facts(spark, sf001), "1401", "c"), capsys)
    assert "EqualTo(ubigeo,1401)" in plan and "EqualTo(tipo_gasto,c)" in plan
    assert "GreaterThanOrEqual(anio,2016)" in plan
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "pia" not in read_schema and "id:" not in read_schema


def test_page_loads_broadcast_requests_and_stay_in_the_jvm(spark, sf001, capsys):
    places, mapping = TB.places(spark, sf001), TB.regional_mapping(spark, sf001)
    directory = read_directory_json(TB.directory_files(spark, sf001), "json/distritos.json")
    result = ingest.load_level("district", TB.report_pages(spark, sf001), places, mapping, directory)
    plan = plan_of(result.facts, capsys)
    assert "BroadcastHashJoin" in plan
    assert "EvalPython" not in plan


def test_page_status_has_no_python_and_one_shuffle(spark, sf001, capsys):
    plan = plan_of(P.page_status(TB.report_pages(spark, sf001)), capsys)
    assert "EvalPython" not in plan
    # Only the de-duplication of page copies (and the spreading of a small input) shuffle.
    assert plan.count("Exchange hashpartitioning") <= 1


def test_query_prunes_year_partitions_of_loaded_facts(spark, sf001, capsys, tmp_path):
    from pyspark.sql import functions as F

    from tesoro.plans import sinks

    facts = TB.budget_facts(spark, sf001).limit(200).withColumn("page_id", F.lit(1).cast("long")) \
        .withColumn("row_no", F.lit(0))
    target = str(tmp_path / "facts")
    sinks.append_facts(facts, target, "test-load")
    plan = plan_of(query.budget_execution(sinks.read_facts(spark, target), "1401", "c"), capsys)
    partition_filters = [line for line in plan.splitlines() if "PartitionFilters" in line][0]
    assert "anio" in partition_filters and "2016" in partition_filters
