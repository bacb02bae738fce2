"""Approximate queries stay within their stated error bounds against exact computations."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from tesoro.operators import spending as S
from tesoro.sources import tables as TB


def test_distinct_grains_within_five_percent(spark, sf001):
    facts = TB.budget_facts(spark, sf001)
    approx = {(r.anio, r.nivel_gobierno): (r.n_rows, r.approx_grains) for r in S.approx_distinct_grains(facts).collect()}
    exact = {(r.anio, r.nivel_gobierno): (r.n, r.g) for r in facts.groupBy("anio", "nivel_gobierno").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.struct("ubigeo", "tipo_gasto", "acti_proy", "codigo")).alias("g")).collect()}
    assert set(approx) == set(exact)
    for key, (n, g) in exact.items():
        assert approx[key][0] == n
        assert abs(approx[key][1] - g) <= 0.05 * g


def test_deciles_within_one_percent_of_rank(spark, sf001):
    facts = TB.budget_facts(spark, sf001)
    by_year = collections.defaultdict(list)
    for r in S.district_rates(facts).select("anio", "exec_rate").collect():
        by_year[r.anio].append(r.exec_rate)
    rows = S.approx_execution_quantiles(facts).collect()
    assert len(rows) == 9 * len(by_year)
    for r in rows:
        values = sorted(by_year[r.anio])
        n = len(values)
        assert r.n_places == n
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert any(abs(rank - r.q * n) <= 0.01 * n + 1 for rank in ranks)


def test_top_spenders_keep_heavy_places_only(spark, sf001):
    facts = TB.budget_facts(spark, sf001)
    totals = {(r.anio, r.nivel_gobierno, r.ubigeo): r.devengado
              for r in S.spending_totals_by_level_year(facts).collect()}
    year_total = collections.Counter()
    for (anio, _, _), dev in totals.items():
        year_total[anio] += dev
    heavy = {(r.anio, r.nivel_gobierno, r.ubigeo): r.approx_dev for r in S.approx_top_spenders(facts).collect()}
    for key, dev in totals.items():
        if dev > 0.02 * year_total[key[0]]:
            assert key in heavy
    for key, approx_dev in heavy.items():
        assert totals[key] >= 0.01 * year_total[key[0]]
        assert abs(approx_dev - totals[key]) <= 0.01 * abs(year_total[key[0]])
