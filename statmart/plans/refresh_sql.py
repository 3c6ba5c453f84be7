"""Reference SQL (DuckDB dialect) for the stored-table and refresh jobs.

A job that stores tables is stated by what a read of its result holds."""

from __future__ import annotations

from statmart.operators.stages_sql import (
    DIVISION_CODE, DIVISION_NAME, IS_MONTHLY, LEADING_CODE, NFKC_KEY, SECTION_CASE, SUBITEM_LIST, date_text, fill,
)

RAW_TABLE = "SELECT * FROM stat_records"
RAW_TABLE_TWICE = "SELECT * FROM stat_records UNION ALL SELECT * FROM stat_records"
RAW_ROW_COUNT = "SELECT count(*) AS num_rows FROM stat_records"
REFRESH_TABLES_AFTER_DROP = """
SELECT * FROM (VALUES ('raw', false), ('monthly', true), ('classified', true), ('section_dim', true), ('mart', true))
AS t(table_name, present)
"""
DROP_STEPS = """
SELECT * FROM (VALUES ('stored', true), ('dropped', false), ('dropped_if_exists', false)) AS t(step, present)
"""
MART_PER_TABLE = f"""
WITH monthly AS (
  SELECT stats_id, {date_text('period')} AS date, item, industry, area, value, unit
  FROM stat_records WHERE {fill(IS_MONTHLY, 'period')}),
coded AS (
  SELECT stats_id, date, item, area, value, unit,
         {fill(DIVISION_NAME, 'industry')} AS middle_category_name,
         {fill(DIVISION_CODE, 'industry')} AS middle_category
  FROM monthly WHERE industry IS NOT NULL AND industry NOT IN ({SUBITEM_LIST})),
classified AS (
  SELECT *, {fill(SECTION_CASE, 'middle_category')} AS large_category FROM coded
  WHERE middle_category IS NOT NULL OR middle_category_name = 'その他'),
dim AS (
  SELECT DISTINCT stats_id,
    CASE WHEN length(industry) >= 1 THEN {fill(NFKC_KEY, 'substr(industry, 1, 1)')} END AS large_category,
    CASE WHEN length(industry) >= 1 THEN substr(industry, 2) END AS large_category_name
  FROM monthly
  WHERE industry IS NOT NULL AND {fill(LEADING_CODE, 'industry')} IS NULL
    AND industry NOT IN ('合計', 'サービス産業計', 'その他'))
SELECT c.stats_id, c.date, c.item, c.area, c.large_category, d.large_category_name, c.middle_category,
       c.middle_category_name, c.value, c.unit
FROM classified c LEFT JOIN dim d ON c.stats_id = d.stats_id AND c.large_category = d.large_category
"""
