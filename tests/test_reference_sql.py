"""Each query with a SQL statement of its result gives exactly that result, on clean and odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_rows
from tesoro.operators import extracts as X
from tesoro.operators import facts as FQ
from tesoro.operators import pages as P
from tesoro.operators import requests as R
from tesoro.operators import spending as S
from tesoro.plans import catalog as C
from tesoro.plans import query as Q
from tesoro.plans import records as RC
from tesoro.sources import files as FS

CASES = {
    "count_facts": (C.count_facts, FQ.COUNT_FACTS_SQL),
    "dedup_facts": (C.dedup_facts, FQ.DEDUP_FACTS_SQL),
    "latest_facts_per_grain": (C.latest_facts_per_grain, FQ.LATEST_FACTS_PER_GRAIN_SQL),
    "duplicate_load_report": (C.duplicate_load_report, FQ.DUPLICATE_LOAD_REPORT_SQL),
    "fact_quality_quarantine": (C.fact_quality_quarantine, FQ.FACT_QUALITY_QUARANTINE_SQL),
    "progress_check": (C.progress_check, FQ.PROGRESS_CHECK_SQL),
    "orphan_fact_places": (C.orphan_fact_places, FQ.ORPHAN_FACT_PLACES_SQL),
    "code_catalog": (C.code_catalog, FQ.CODE_CATALOG_SQL),
    "description_variants": (C.description_variants, FQ.DESCRIPTION_VARIANTS_SQL),
    "slice_completeness": (C.slice_completeness, FQ.SLICE_COMPLETENESS_SQL),
    "spending_totals_by_level_year": (C.spending_totals_by_level_year, S.SPENDING_TOTALS_BY_LEVEL_YEAR_SQL),
    "execution_rate_by_place_year": (C.execution_rate_by_place_year, S.EXECUTION_RATE_BY_PLACE_YEAR_SQL),
    "top_codes_per_place_year": (C.top_codes_per_place_year, S.TOP_CODES_PER_PLACE_YEAR_SQL),
    "year_over_year_change": (C.year_over_year_change, S.YEAR_OVER_YEAR_CHANGE_SQL),
    "district_rank_in_province": (C.district_rank_in_province, S.DISTRICT_RANK_IN_PROVINCE_SQL),
    "spending_cube": (C.spending_cube, S.SPENDING_CUBE_SQL),
    "function_share": (C.function_share, S.FUNCTION_SHARE_SQL),
    "scope_reconciliation": (C.scope_reconciliation, S.SCOPE_RECONCILIATION_SQL),
    "classification_reconciliation": (C.classification_reconciliation, S.CLASSIFICATION_RECONCILIATION_SQL),
    "district_province_reconciliation": (C.district_province_reconciliation,
                                         S.DISTRICT_PROVINCE_RECONCILIATION_SQL),
    "outlier_lines": (C.outlier_lines, S.OUTLIER_LINES_SQL),
    "budget_execution": (C.budget_execution, Q.BUDGET_EXECUTION_CAPITAL_SQL),
    "budget_execution_sql": (C.budget_execution_sql, Q.BUDGET_EXECUTION_CAPITAL_SQL),
    "place_hierarchy": (C.place_hierarchy, R.PLACE_HIERARCHY_SQL),
    "latest_fetch_per_url": (C.latest_fetch_per_url, P.LATEST_FETCH_PER_URL_SQL),
    "stale_urls": (C.stale_urls, P.STALE_URLS_SQL),
    "read_extract_json": (C.read_extract_json, FS.READ_EXTRACT_JSON_SQL),
    "read_directory_json": (C.read_directory_json, FS.READ_DIRECTORY_JSON_SQL),
    "place_spending_trend": (C.place_spending_trend, S.PLACE_SPENDING_TREND_SQL),
    "publish_history_extracts": (C.publish_history_extracts, RC.HISTORY_RECORDS_SQL),
    "sort_extract": (C.sort_extract, X.SORT_EXTRACT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    fn, sql = CASES[name]
    got = fn(spark, folder).collect()
    want = duckdb_rows(folder, sql)
    assert_same_rows(got, want, f"{name} on {tables}")
