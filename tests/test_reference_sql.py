"""Every query that has reference SQL returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from compare import duck, multiset_diff, rows_of_duck, rows_of_spark
from statmart import jobs
from statmart.functions import labels_sql as LQ
from statmart.operators import history_sql as HQ
from statmart.operators import reports_sql as RQ
from statmart.operators import revisions_sql as VQ
from statmart.operators import stages_sql as SQ
from statmart.plans import refresh_sql as FQ

CASES = {
    "build_monthly": SQ.MONTHLY_ROWS,
    "build_classified": SQ.CLASSIFIED_ROWS,
    "build_section_dim": SQ.SECTION_DIMENSION,
    "build_mart": SQ.MART_ROWS,
    "single_plan_mart": SQ.MART_ROWS,
    "select_roles": SQ.ROLE_COLUMNS,
    "distinct_pairs": SQ.CODE_LABEL_PAIRS,
    "attach_section_names": SQ.SECTION_FAN_OUT,
    "keep_monthly": LQ.MONTHLY_FILTER,
    "strip_provisional": LQ.PROVISIONAL_STRIPPED,
    "pad_month": LQ.PADDED_MONTHS,
    "month_start": LQ.MONTH_STARTS,
    "period_to_date": LQ.PERIOD_DATES,
    "leading_code": LQ.LEADING_CODES,
    "remap_code": LQ.REMAPPED_CODES,
    "division_code": LQ.DIVISION_CODES,
    "division_name": LQ.DIVISION_NAMES,
    "section_of": LQ.SECTIONS_OF_CODES,
    "first_character": LQ.FIRST_CHARACTERS,
    "normalize_nfkc": LQ.NFKC_LABELS,
    "section_name": LQ.SECTION_NAMES,
    "drop_subitems": LQ.SUBITEM_FILTER,
    "keep_divisions": LQ.DIVISION_FILTER,
    "keep_uncoded": LQ.UNCODED_FILTER,
    "drop_totals": LQ.TOTALS_FILTER,
    "latest_revision_monthly": VQ.LATEST_REVISIONS,
    "dedupe_raw_records": VQ.DISTINCT_RECORDS,
    "section_monthly_totals": VQ.SECTION_TOTALS,
    "service_monthly_totals": VQ.SERVICE_TOTALS,
    "total_reconciliation": VQ.TOTAL_RECONCILIATION,
    "subitem_consistency": VQ.SUBITEM_CHECK,
    "area_consistency": VQ.AREA_CHECK,
    "division_share_of_section": VQ.DIVISION_SHARES,
    "missing_months": VQ.MISSING_MONTHS,
    "year_over_year_growth": VQ.YEAR_OVER_YEAR,
    "mart_upsert_by_landing": VQ.MART_UPSERT_ROWS,
    "label_catalog": RQ.LABEL_CATALOG,
    "unmapped_divisions_report": RQ.UNMAPPED_DIVISIONS,
    "spurious_headers_report": RQ.SPURIOUS_HEADERS,
    "section_name_conflicts": RQ.SECTION_NAME_CONFLICTS,
    "period_parse_failures": RQ.PERIOD_PARSE_FAILURES,
    "code_hierarchy_rollup": RQ.CODE_HIERARCHY,
    "late_arrivals_report": RQ.LATE_ARRIVALS,
    "request_coverage": RQ.REQUEST_COVERAGE,
    "table_freshness": RQ.TABLE_FRESHNESS,
    "load_append": FQ.RAW_TABLE_TWICE,
    "table_row_count": FQ.RAW_ROW_COUNT,
    "replace_table": SQ.MONTHLY_ROWS,
    "on_demand_monthly": SQ.MONTHLY_ROWS,
    "mart_all_tables": FQ.MART_PER_TABLE,
    "provisional_revisions": VQ.PROVISIONAL_REVISIONS,
    "division_monthly_totals": VQ.DIVISION_TOTALS,
    "series_outliers": VQ.SERIES_OUTLIERS,
    "series_level_shifts": VQ.SERIES_LEVEL_SHIFTS,
    "drop_table": FQ.DROP_STEPS,
    "mart_history": HQ.VALUE_HISTORY,
    "revision_window_report": HQ.REVISION_WINDOWS,
    "growth_contributions": HQ.GROWTH_CONTRIBUTIONS,
    "period_total_check": HQ.PERIOD_TOTALS,
}

ORDERED = {
    "sort_monthly": (SQ.MONTHLY_ROWS, ["industry", "date"]),
    "sort_by_division_name": (SQ.CLASSIFIED_ROWS, ["middle_category_name"]),
    "sort_by_division": (SQ.CLASSIFIED_ROWS, ["middle_category"]),
    "sort_mart": (SQ.MART_ROWS, ["middle_category", "date"]),
    "build_mart": (SQ.MART_ROWS, ["middle_category", "date"]),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_root):
    import os

    folder = os.path.join(data_root, request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, source, name):
    folder, con = source
    got = rows_of_spark(getattr(jobs, name)(spark, folder))
    want = rows_of_duck(con, CASES[name])
    assert not multiset_diff(got, want), multiset_diff(got, want)


def _key(v):
    # Ascending with NULLs first; strings by code point.
    return (v is not None, v if v is not None else 0)


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_sorted_queries_keep_order(spark, sf001, name):
    sql, keys = ORDERED[name]
    df = getattr(jobs, name)(spark, sf001)
    rows = df.collect()
    idx = [df.columns.index(k) for k in keys]
    seq = [tuple(_key(r[i]) for i in idx) for r in rows]
    assert seq == sorted(seq)
    con = duck(sf001)
    assert not multiset_diff(rows_of_spark(df), rows_of_duck(con, sql))
