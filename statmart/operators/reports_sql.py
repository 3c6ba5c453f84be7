"""Reference SQL (DuckDB dialect) for the data-quality reports."""

from __future__ import annotations

from statmart.operators.stages_sql import (
    CLASSIFIED_ROWS, DIVISION_CODE, DIVISION_NAME, IS_MONTHLY, LEADING_CODE, MONTHLY_ROWS, NFKC_KEY,
    SECTION_CASE, SECTION_DIMENSION, SUBITEM_LIST, date_text, fill, valid_month,
)

_UTC_DAY = "(DATE '1970-01-01' + CAST(epoch_us({c}) // 86400000000 AS INTEGER))"
_MONTH = valid_month(date_text("period"))

LABEL_CATALOG = f"""
WITH l AS (SELECT industry, count(*) AS record_rows FROM stat_records GROUP BY industry),
k AS (
  SELECT *, {fill(DIVISION_CODE, 'industry')} AS code, {fill(DIVISION_NAME, 'industry')} AS name,
    CASE WHEN industry IS NULL THEN 'missing'
         WHEN industry IN ({SUBITEM_LIST}) THEN 'subitem'
         WHEN industry IN ('合計', 'サービス産業計') THEN 'total'
         WHEN {fill(DIVISION_CODE, 'industry')} IS NOT NULL THEN 'division'
         WHEN {fill(DIVISION_NAME, 'industry')} = 'その他' THEN 'other'
         ELSE 'header' END AS kind
  FROM l)
SELECT industry, kind, code AS middle_category,
       CASE WHEN kind IN ('division', 'other') THEN name END AS middle_category_name,
       CASE WHEN kind = 'division' THEN {fill(SECTION_CASE, 'code')}
            WHEN kind = 'header' THEN CASE WHEN length(industry) >= 1 THEN {fill(NFKC_KEY, 'substr(industry, 1, 1)')} END
       END AS large_category,
       CASE WHEN kind = 'header' AND length(industry) >= 1 THEN substr(industry, 2) END AS section_name,
       record_rows
FROM k
"""

UNMAPPED_DIVISIONS = f"""
WITH c AS ({CLASSIFIED_ROWS}),
counts AS (SELECT middle_category, count(*) AS classified_rows FROM c
           WHERE middle_category IS NOT NULL AND large_category IS NULL GROUP BY ALL),
labels AS (
  SELECT {fill(DIVISION_CODE, 'industry')} AS middle_category, list_sort(list(DISTINCT industry)) AS labels
  FROM stat_records
  WHERE industry IS NOT NULL AND industry NOT IN ({SUBITEM_LIST}) AND {fill(DIVISION_CODE, 'industry')} IS NOT NULL
  GROUP BY ALL)
SELECT counts.middle_category, coalesce(labels.labels, []) AS labels, counts.classified_rows
FROM counts LEFT JOIN labels USING (middle_category)
"""

SPURIOUS_HEADERS = f"""
WITH m AS ({MONTHLY_ROWS}),
h AS (
  SELECT CASE WHEN length(industry) >= 1 THEN {fill(NFKC_KEY, 'substr(industry, 1, 1)')} END AS large_category,
         CASE WHEN length(industry) >= 1 THEN substr(industry, 2) END AS large_category_name
  FROM m
  WHERE industry IS NOT NULL AND {fill(LEADING_CODE, 'industry')} IS NULL
    AND industry NOT IN ('合計', 'サービス産業計', 'その他'))
SELECT large_category, large_category_name, count(*) AS monthly_rows FROM h
WHERE large_category IS NULL OR large_category NOT IN ('G', 'H', 'K', 'L', 'M', 'N', 'O', 'P', 'R')
GROUP BY ALL
"""

SECTION_NAME_CONFLICTS = f"""
WITH d AS ({SECTION_DIMENSION})
SELECT large_category, list_sort(list(DISTINCT large_category_name) FILTER (WHERE large_category_name IS NOT NULL)) AS names,
       count(DISTINCT large_category_name) + max(CASE WHEN large_category_name IS NULL THEN 1 ELSE 0 END) AS name_count
FROM d WHERE large_category IS NOT NULL GROUP BY large_category
HAVING count(DISTINCT large_category_name) + max(CASE WHEN large_category_name IS NULL THEN 1 ELSE 0 END) >= 2
"""

PERIOD_PARSE_FAILURES = f"""
SELECT period, {date_text('period')} AS date_text, count(*) AS record_rows
FROM stat_records WHERE {fill(IS_MONTHLY, 'period')} AND {_MONTH} IS NULL
GROUP BY ALL
"""

CODE_HIERARCHY = f"""
WITH l AS (SELECT DISTINCT industry FROM stat_records WHERE regexp_matches(industry, '^[0-9]{{3}}')),
d AS (SELECT industry, regexp_extract(industry, '^[0-9]+') AS digits FROM l)
SELECT industry, digits,
       [substr(digits, 1, k) FOR k IN range(length(digits) - 1, 1, -1)] AS ancestors,
       CAST(substr(digits, 1, 2) AS BIGINT) AS division,
       {fill(SECTION_CASE, 'CAST(substr(digits, 1, 2) AS BIGINT)')} AS section,
       {fill(DIVISION_NAME, 'industry')} AS two_digit_name,
       substr(industry, length(digits) + 1) AS own_name
FROM d
"""

LATE_ARRIVALS = f"""
WITH r AS (
  SELECT stats_id, {_MONTH} AS month, {fill(_UTC_DAY, 'landed_at')} AS landed_day,
         coalesce(ends_with(period, 'p'), false) AS prov
  FROM stat_records)
SELECT stats_id,
       CAST((year(landed_day) * 12 + month(landed_day)) - (year(month) * 12 + month(month)) AS INTEGER) AS lag_months,
       count(*) AS record_rows, count(*) FILTER (WHERE prov) AS provisional_rows
FROM r WHERE month IS NOT NULL GROUP BY ALL
"""

REQUEST_COVERAGE = f"""
WITH r AS (SELECT request_id, count(*) AS record_rows, min({_MONTH}) AS first_month, max({_MONTH}) AS last_month
           FROM stat_records GROUP BY request_id)
SELECT q.request_id, q.stats_id, coalesce(r.record_rows, 0) AS record_rows, r.first_month, r.last_month
FROM extract_requests q LEFT JOIN r USING (request_id)
"""

TABLE_FRESHNESS = f"""
WITH r AS (SELECT stats_id, count(*) AS record_rows, max(landed_at) AS last_landed, max({_MONTH}) AS last_month
           FROM stat_records GROUP BY stats_id)
SELECT t.stats_id, t.cycle, t.active, coalesce(r.record_rows, 0) AS record_rows, r.last_landed, r.last_month,
       (r.last_landed IS NULL OR r.last_landed < t.updated_at) AS behind
FROM stats_tables t LEFT JOIN r USING (stats_id)
"""
