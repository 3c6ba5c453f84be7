"""Reference SQL (DuckDB dialect) for revisions, totals, series and reports
over the latest revision of each series month."""

from __future__ import annotations

from statmart.operators.stages_sql import (
    DIVISION_CODE, DIVISION_NAME, IS_MONTHLY, SECTION_CASE, SUBITEM_LIST, date_text, fill, valid_month,
)

LATEST_REVISIONS = f"""
WITH m AS (SELECT *, {date_text('period')} AS date FROM stat_records WHERE {fill(IS_MONTHLY, 'period')}),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY stats_id, tab_code, area_code, industry, date
    ORDER BY landed_at DESC, line_no DESC, request_id DESC) AS rn
  FROM m)
SELECT stats_id, tab_code, area_code, industry, date, item, area, unit, value,
       coalesce(ends_with(period, 'p'), false) AS provisional, landed_at
FROM r WHERE rn = 1
"""

DISTINCT_RECORDS = """
SELECT request_id, line_no, stats_id, tab_code, item, cat01_code, industry, area_code, area, time_code,
       period, unit, value, annotation, landed_at, count(*) AS copies
FROM stat_records GROUP BY ALL
"""

# Latest rows with the classification stage's derived columns and a flag
# for the rows that stage keeps.
_CLASSIFIED_LATEST = f"""
latest AS ({LATEST_REVISIONS}),
coded AS (
  SELECT *, {fill(DIVISION_CODE, 'industry')} AS middle_category,
         {fill(DIVISION_NAME, 'industry')} AS middle_category_name
  FROM latest),
kept AS (
  SELECT *, {fill(SECTION_CASE, 'middle_category')} AS large_category
  FROM coded
  WHERE industry IS NOT NULL AND industry NOT IN ({SUBITEM_LIST})
    AND (middle_category IS NOT NULL OR middle_category_name = 'その他'))
"""

SECTION_TOTALS = f"""
WITH {_CLASSIFIED_LATEST}
SELECT stats_id, tab_code, area_code, unit, large_category, date,
       CAST(sum(value) AS BIGINT) AS value_sum, count(*) AS divisions, count(*) FILTER (WHERE value IS NULL) AS null_values
FROM kept WHERE large_category IS NOT NULL GROUP BY ALL
"""

SERVICE_TOTALS = f"""
WITH {_CLASSIFIED_LATEST}
SELECT stats_id, tab_code, area_code, unit, date,
       CAST(sum(value) AS BIGINT) AS value_sum, count(*) AS kept_rows, count(*) FILTER (WHERE value IS NULL) AS null_values
FROM kept GROUP BY ALL
"""

TOTAL_RECONCILIATION = f"""
WITH {_CLASSIFIED_LATEST},
totals AS (
  SELECT stats_id, tab_code, area_code, unit, date, CAST(sum(value) AS BIGINT) AS computed FROM kept GROUP BY ALL),
published AS (
  SELECT stats_id, tab_code, area_code, unit, date, value AS published
  FROM latest WHERE industry = 'サービス産業計' AND value IS NOT NULL)
SELECT p.stats_id, p.tab_code, p.area_code, p.unit, p.date, p.published, t.computed,
       t.computed - p.published AS difference, coalesce(t.computed - p.published = 0, false) AS matches
FROM published p LEFT JOIN totals t
  ON p.stats_id IS NOT DISTINCT FROM t.stats_id AND p.tab_code IS NOT DISTINCT FROM t.tab_code
 AND p.area_code IS NOT DISTINCT FROM t.area_code AND p.unit IS NOT DISTINCT FROM t.unit
 AND p.date IS NOT DISTINCT FROM t.date
"""

SUBITEM_CHECK = f"""
WITH latest AS ({LATEST_REVISIONS}),
g AS (
  SELECT stats_id, tab_code, area_code, unit, date,
         CAST(sum(value) FILTER (WHERE (industry IS NULL OR industry NOT IN ({SUBITEM_LIST}))
                          AND {fill(DIVISION_CODE, 'industry')} = 82) AS BIGINT) AS division,
         CAST(sum(value) FILTER (WHERE industry IN ({SUBITEM_LIST})) AS BIGINT) AS subitems
  FROM latest GROUP BY ALL)
SELECT stats_id, tab_code, area_code, unit, date, division, subitems, subitems > division AS exceeds
FROM g WHERE division IS NOT NULL AND subitems IS NOT NULL
"""

AREA_CHECK = f"""
WITH latest AS ({LATEST_REVISIONS}),
g AS (
  SELECT stats_id, tab_code, unit, industry, date,
         max(value) FILTER (WHERE area_code = '00000') AS national,
         CAST(sum(value) FILTER (WHERE area_code <> '00000') AS BIGINT) AS regional_sum,
         count(*) FILTER (WHERE area_code <> '00000') AS regions
  FROM latest GROUP BY ALL)
SELECT stats_id, tab_code, unit, industry, date, national, regional_sum, regions,
       national - regional_sum AS difference
FROM g WHERE national IS NOT NULL
"""

DIVISION_SHARES = f"""
WITH {_CLASSIFIED_LATEST},
s AS (SELECT *, CAST(sum(value) OVER (PARTITION BY stats_id, tab_code, area_code, unit, large_category, date) AS BIGINT) AS section_total
      FROM kept WHERE large_category IS NOT NULL)
SELECT stats_id, tab_code, area_code, unit, industry, date, large_category, value, section_total,
       CASE WHEN value IS NOT NULL AND section_total IS NOT NULL AND section_total <> 0
            THEN CAST(value AS DOUBLE) / CAST(section_total AS DOUBLE) END AS share
FROM s
"""

_DATED = f"""
latest AS ({LATEST_REVISIONS}),
dated AS (
  SELECT *, {valid_month('date')} AS month FROM latest)
"""

MISSING_MONTHS = f"""
WITH {_DATED},
d AS (SELECT stats_id, tab_code, area_code, industry, month FROM dated WHERE month IS NOT NULL),
b AS (SELECT stats_id, tab_code, area_code, industry, min(month) AS lo, max(month) AS hi FROM d GROUP BY ALL),
g AS (
  SELECT stats_id, tab_code, area_code, industry, lo, hi,
         CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM b)
SELECT g.stats_id, g.tab_code, g.area_code, g.industry, g.month FROM g
WHERE g.month > g.lo AND g.month < g.hi AND NOT EXISTS (
  SELECT 1 FROM d WHERE d.stats_id IS NOT DISTINCT FROM g.stats_id AND d.tab_code IS NOT DISTINCT FROM g.tab_code
    AND d.area_code IS NOT DISTINCT FROM g.area_code AND d.industry IS NOT DISTINCT FROM g.industry
    AND d.month = g.month)
"""

YEAR_OVER_YEAR = f"""
WITH {_DATED},
d AS (SELECT stats_id, tab_code, area_code, industry, month, value FROM dated
      WHERE month IS NOT NULL AND value IS NOT NULL)
SELECT a.stats_id, a.tab_code, a.area_code, a.industry, a.month, a.value, b.value AS prev_value,
       CASE WHEN b.value <> 0 THEN CAST(a.value AS DOUBLE) / CAST(b.value AS DOUBLE) - 1 END AS growth
FROM d a JOIN d b
  ON a.stats_id IS NOT DISTINCT FROM b.stats_id AND a.tab_code IS NOT DISTINCT FROM b.tab_code
 AND a.area_code IS NOT DISTINCT FROM b.area_code AND a.industry IS NOT DISTINCT FROM b.industry
 AND b.month = CAST(a.month - INTERVAL 12 MONTH AS DATE)
"""

MART_UPSERT_ROWS = f"""
WITH {_CLASSIFIED_LATEST}
SELECT stats_id, tab_code, area_code, industry, date, item, area, unit, large_category, middle_category,
       middle_category_name, value, landed_at
FROM kept
"""

PROVISIONAL_REVISIONS = f"""
WITH m AS (SELECT *, {date_text('period')} AS date, coalesce(ends_with(period, 'p'), false) AS prov
           FROM stat_records WHERE {fill(IS_MONTHLY, 'period')}),
p AS (SELECT *, row_number() OVER (PARTITION BY request_id, line_no ORDER BY landed_at DESC) AS rn FROM m WHERE prov),
f AS (SELECT *, row_number() OVER (PARTITION BY request_id, line_no ORDER BY landed_at DESC) AS rn FROM m WHERE NOT prov)
SELECT p.request_id, p.line_no, p.stats_id, p.tab_code, p.area_code, p.industry, p.date,
       p.value AS provisional_value, f.value AS final_value, f.value - p.value AS revision,
       CASE WHEN p.value <> 0 THEN CAST(f.value AS DOUBLE) / CAST(p.value AS DOUBLE) - 1 END AS revision_ratio,
       CAST((epoch_us(f.landed_at) - epoch_us(p.landed_at)) // 86400000000 AS INTEGER) AS days_to_final
FROM p JOIN f ON p.request_id = f.request_id AND p.line_no = f.line_no
WHERE p.rn = 1 AND f.rn = 1 AND f.landed_at > p.landed_at
"""

DIVISION_TOTALS = f"""
WITH {_CLASSIFIED_LATEST}
SELECT stats_id, tab_code, area_code, unit, middle_category, date, max(large_category) AS large_category,
       CAST(sum(value) AS BIGINT) AS value_sum, count(*) AS labels, count(*) FILTER (WHERE value IS NULL) AS null_values
FROM kept WHERE middle_category IS NOT NULL GROUP BY stats_id, tab_code, area_code, unit, middle_category, date
"""

SERIES_OUTLIERS = f"""
WITH {_DATED},
d AS (SELECT *, median(abs(CAST(value AS DOUBLE))) OVER (PARTITION BY stats_id, tab_code, area_code, industry) AS series_median
      FROM dated WHERE month IS NOT NULL AND value IS NOT NULL)
SELECT stats_id, tab_code, area_code, industry, month, value, series_median,
       abs(CAST(value AS DOUBLE)) / series_median AS ratio
FROM d WHERE series_median > 0 AND abs(CAST(value AS DOUBLE)) / series_median >= 100
"""

SERIES_LEVEL_SHIFTS = f"""
WITH {_DATED},
d AS (SELECT stats_id, tab_code, area_code, industry, month, value,
             lag(value) OVER (PARTITION BY stats_id, tab_code, area_code, industry ORDER BY month) AS prev_value
      FROM dated WHERE month IS NOT NULL AND value IS NOT NULL),
c AS (SELECT *, value - prev_value AS change,
             median(abs(CAST(value - prev_value AS DOUBLE))) OVER (PARTITION BY stats_id, tab_code, area_code, industry)
               AS median_change
      FROM d)
SELECT stats_id, tab_code, area_code, industry, month, value, prev_value, change, median_change,
       abs(CAST(change AS DOUBLE)) / median_change AS ratio
FROM c WHERE change IS NOT NULL AND median_change > 0 AND abs(CAST(change AS DOUBLE)) / median_change >= 5
"""
