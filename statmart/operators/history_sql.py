"""Reference SQL (DuckDB dialect) for value histories and sales checks."""

from __future__ import annotations

from statmart.operators.revisions_sql import _CLASSIFIED_LATEST, LATEST_REVISIONS
from statmart.operators.stages_sql import (
    DIVISION_CODE, DIVISION_NAME, IS_MONTHLY, SECTION_CASE, STRIP_PROVISIONAL, SUBITEM_LIST, date_text, fill, valid_month,
)

VALUE_HISTORY = f"""
WITH kept AS (
  SELECT *, {date_text('period')} AS date, {fill(DIVISION_CODE, 'industry')} AS middle_category,
         {fill(DIVISION_NAME, 'industry')} AS middle_category_name
  FROM stat_records
  WHERE {fill(IS_MONTHLY, 'period')} AND industry IS NOT NULL AND industry NOT IN ({SUBITEM_LIST})
    AND (middle_category IS NOT NULL OR middle_category_name = 'その他')),
landed AS (
  SELECT * FROM kept QUALIFY row_number() OVER (
    PARTITION BY stats_id, tab_code, area_code, industry, date, landed_at ORDER BY line_no DESC, request_id DESC) = 1),
spans AS (
  SELECT * FROM landed
  WINDOW k AS (PARTITION BY stats_id, tab_code, area_code, industry, date ORDER BY landed_at)
  QUALIFY row_number() OVER k = 1 OR value IS DISTINCT FROM lag(value) OVER k)
SELECT stats_id, tab_code, area_code, industry, date, {fill(SECTION_CASE, 'middle_category')} AS large_category,
       middle_category, middle_category_name, value, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY stats_id, tab_code, area_code, industry, date ORDER BY landed_at) AS valid_to
FROM spans
"""

REVISION_WINDOWS = """
WITH marked AS (
  SELECT *, row_number() OVER k > 1 AND value IS DISTINCT FROM lag(value) OVER k AS revised
  FROM value_publications
  WINDOW k AS (PARTITION BY stats_id, tab_code, cat01_code, area_code, time_code ORDER BY published_at, publication_id)),
figures AS (
  SELECT stats_id, tab_code, coalesce(
    (epoch_us(max(published_at) FILTER (WHERE revised)) - epoch_us(min(published_at))) // 86400000000, 0) AS settled_days
  FROM marked GROUP BY stats_id, tab_code, cat01_code, area_code, time_code)
SELECT a.stats_id, a.tab_code, CAST(a.settled_days AS INT) AS settled_days, count(*) AS figures,
       (SELECT count(*) FILTER (WHERE b.settled_days <= a.settled_days) / count(*) FROM figures b
        WHERE b.stats_id = a.stats_id AND b.tab_code = a.tab_code) AS settled_share
FROM figures a GROUP BY a.stats_id, a.tab_code, a.settled_days
"""

GROWTH_CONTRIBUTIONS = f"""
WITH {_CLASSIFIED_LATEST},
sales AS (
  SELECT *, {valid_month('date')} AS month FROM kept
  WHERE tab_code = '001' AND value IS NOT NULL AND {valid_month('date')} IS NOT NULL),
pairs AS (
  SELECT a.*, b.value AS prev_value FROM sales a JOIN sales b
  ON a.stats_id = b.stats_id AND a.area_code IS NOT DISTINCT FROM b.area_code AND a.unit IS NOT DISTINCT FROM b.unit
     AND a.industry = b.industry AND b.month = a.month - INTERVAL 1 YEAR)
SELECT stats_id, area_code, unit, industry, month, value, prev_value,
       100.0 * (value - prev_value) / nullif(sum(prev_value) OVER (PARTITION BY stats_id, area_code, unit, month), 0) AS contribution
FROM pairs
"""

PERIOD_TOTALS = f"""
WITH latest AS ({LATEST_REVISIONS}),
labelled AS (SELECT * REPLACE ({fill(STRIP_PROVISIONAL, 'period')} AS period) FROM stat_records WHERE tab_code = '001'),
spans AS (
  SELECT *, CAST(substr(period, 1, 4) AS INT) AS year,
    regexp_extract(period, '年([0-9]+)～([0-9]+)月', ['a', 'b']) AS r
  FROM labelled
  WHERE regexp_full_match(period, '[0-9]{{4}}年(度|([1-9]|1[0-2])～([1-9]|1[0-2])月期)?')),
bounds AS (
  SELECT *, CASE WHEN r.a <> '' THEN make_date(year, CAST(r.a AS INT), 1)
                 WHEN ends_with(period, '度') THEN make_date(year, 4, 1) ELSE make_date(year, 1, 1) END AS lo,
            CASE WHEN r.b <> '' THEN make_date(year, CAST(r.b AS INT), 1)
                 WHEN ends_with(period, '度') THEN make_date(year + 1, 3, 1) ELSE make_date(year, 12, 1) END AS hi
  FROM spans),
published AS (
  SELECT * FROM bounds WHERE lo <= hi QUALIFY row_number() OVER (
    PARTITION BY stats_id, area_code, industry, period ORDER BY landed_at DESC, line_no DESC, request_id DESC) = 1),
sums AS (
  SELECT p.stats_id, p.area_code, p.industry, p.period, p.value AS published, count(m.value) AS months,
         sum(m.value) AS month_sum, count(m.value) = datediff('month', p.lo, p.hi) + 1 AS complete
  FROM published p LEFT JOIN latest m
  ON m.tab_code = '001' AND m.stats_id = p.stats_id AND m.area_code IS NOT DISTINCT FROM p.area_code
     AND m.industry IS NOT DISTINCT FROM p.industry AND {valid_month('m.date')} BETWEEN p.lo AND p.hi
  WHERE p.value IS NOT NULL GROUP BY p.stats_id, p.area_code, p.industry, p.period, p.value, p.lo, p.hi)
SELECT stats_id, area_code, industry, period, published, CAST(months AS INT) AS months, CAST(month_sum AS BIGINT) AS month_sum,
       complete, CASE WHEN complete THEN CAST(published - month_sum AS BIGINT) END AS difference
FROM sums
"""
