"""The spending-lines query: ordering, null arguments and the SQL table function under LATERAL."""

from __future__ import annotations

from tesoro.plans import query
from tesoro.sources import tables as TB


def test_newest_year_first_and_null_argument(spark, sf001):
    facts = TB.budget_facts(spark, sf001)
    years = [r.ano_eje for r in query.budget_execution(facts, "1401", "c").collect()]
    assert years == sorted(years, reverse=True) and min(years) >= 2016 and max(years) <= 2023
    assert query.budget_execution(facts, None, "c").count() == 0


def test_table_function_with_lateral_arguments(spark, sf001):
    facts = TB.budget_facts(spark, sf001)
    facts.createOrReplaceTempView("budget_facts_lateral")
    name = query.register_budget_execution_function(spark, "budget_facts_lateral", name="lines_lateral")
    spark.createDataFrame([("1401", "c"), ("1401", "f")], "place string, cls string") \
        .createOrReplaceTempView("wanted_lines")
    lateral = spark.sql(f"SELECT w.place, w.cls, l.* FROM wanted_lines w, LATERAL {name}(w.place, w.cls) l")
    for cls in ("c", "f"):
        got = sorted((tuple(r)[2:] for r in lateral.where(f"cls = '{cls}'").collect()), key=repr)
        want = sorted((tuple(r) for r in query.budget_execution(facts, "1401", cls).collect()), key=repr)
        assert got == want
