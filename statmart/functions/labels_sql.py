"""Reference SQL (DuckDB dialect) for the per-label and per-period queries.

Each constant states over ``stat_records`` what the matching query returns;
the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from statmart.operators.stages_sql import (
    DIVISION_CODE, DIVISION_NAME, IS_MONTHLY, LEADING_CODE, NFKC_KEY, SECTION_CASE, STRIP_PROVISIONAL,
    SUBITEM_LIST, YEAR_MONTH, date_text, fill, valid_month,
)

_LABELS = "(SELECT DISTINCT industry FROM stat_records)"
_PERIODS = "(SELECT DISTINCT period FROM stat_records WHERE period IS NOT NULL)"

LEADING_CODES = f"SELECT industry, {fill(LEADING_CODE, 'industry')} AS code FROM {_LABELS}"
REMAPPED_CODES = (
    f"SELECT industry, CASE WHEN {fill(LEADING_CODE, 'industry')} = '4' THEN '46' "
    f"ELSE {fill(LEADING_CODE, 'industry')} END AS code FROM {_LABELS}"
)
DIVISION_CODES = f"SELECT industry, {fill(DIVISION_CODE, 'industry')} AS middle_category FROM {_LABELS}"
DIVISION_NAMES = f"SELECT industry, {fill(DIVISION_NAME, 'industry')} AS middle_category_name FROM {_LABELS}"
SECTIONS_OF_CODES = f"""
SELECT middle_category, {fill(SECTION_CASE, 'middle_category')} AS large_category
FROM (SELECT DISTINCT {fill(DIVISION_CODE, 'industry')} AS middle_category FROM stat_records)
WHERE middle_category IS NOT NULL
"""
FIRST_CHARACTERS = f"SELECT industry, CASE WHEN length(industry) >= 1 THEN substr(industry, 1, 1) END AS first FROM {_LABELS}"
# NFKC of the characters the labels use: full-width ASCII and U+3000.
NFKC_LABELS = f"SELECT industry, {fill(NFKC_KEY, 'industry')} AS normalized FROM {_LABELS}"
SECTION_NAMES = f"SELECT industry, CASE WHEN length(industry) >= 1 THEN substr(industry, 2) END AS name FROM {_LABELS}"
SUBITEM_FILTER = f"SELECT industry, coalesce(industry NOT IN ({SUBITEM_LIST}), false) AS kept FROM {_LABELS}"
DIVISION_FILTER = (
    f"SELECT industry, coalesce(regexp_matches(industry, '^[0-9]') OR industry = 'その他' "
    f"OR {fill(DIVISION_NAME, 'industry')} = 'その他', false) AS kept FROM {_LABELS}"
)
UNCODED_FILTER = f"SELECT industry, coalesce(NOT regexp_matches(industry, '^[0-9]'), true) AS kept FROM {_LABELS}"
TOTALS_FILTER = (
    f"SELECT industry, coalesce(industry NOT IN ('合計', 'サービス産業計', 'その他'), false) AS kept FROM {_LABELS}"
)

MONTHLY_FILTER = (
    f"SELECT period, coalesce({fill(IS_MONTHLY, 'period')}, false) AS kept "
    "FROM (SELECT DISTINCT period FROM stat_records)"
)
PROVISIONAL_STRIPPED = f"SELECT period, {fill(STRIP_PROVISIONAL, 'period')} AS result FROM {_PERIODS}"
PADDED_MONTHS = (
    f"SELECT period, CASE WHEN ends_with(period, 'p') THEN replace(period, '  p', '') "
    f"ELSE {fill(YEAR_MONTH, 'period')} END AS result FROM {_PERIODS}"
)
MONTH_STARTS = f"SELECT period, replace(period, '月', '-01') AS result FROM {_PERIODS}"
PERIOD_DATES = f"""
SELECT period, {date_text('period')} AS date_text, {valid_month(date_text('period'))} AS month
FROM {_PERIODS} WHERE {fill(IS_MONTHLY, 'period')}
"""
