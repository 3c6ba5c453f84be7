"""Reference SQL (DuckDB dialect) for the refresh stages.

Each constant states, over a view named ``stat_records``, what a stage
returns; the test suite runs it in DuckDB and compares it with the Spark
result.  DuckDB has no NFKC, so the section key maps the full-width ASCII
block and the ideographic space to their ASCII forms, which is what NFKC
does to those characters.
"""

from __future__ import annotations

# Full-width forms U+FF01..U+FF5E and their ASCII counterparts U+0021..U+007E.
_FULLWIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + "　"
_ASCII = "".join(chr(c) for c in range(0x21, 0x7F)) + " "

SUBITEM_LIST = "'82aうち社会教育，職業・教育支援施設', '82bうち学習塾，教養・技能教授業'"

SECTION_CASE = """CASE
      WHEN {c} BETWEEN 37 AND 41 THEN 'G' WHEN {c} BETWEEN 42 AND 49 THEN 'H'
      WHEN {c} BETWEEN 68 AND 70 THEN 'K' WHEN {c} BETWEEN 72 AND 74 THEN 'L'
      WHEN {c} BETWEEN 75 AND 77 THEN 'M' WHEN {c} BETWEEN 78 AND 80 THEN 'N'
      WHEN {c} = 82 THEN 'O' WHEN {c} BETWEEN 83 AND 85 THEN 'P'
      WHEN {c} BETWEEN 88 AND 95 THEN 'R' END"""

LEADING_CODE = "nullif(regexp_extract({c}, '^[0-9]{1,2}'), '')"
DIVISION_CODE = "CAST(CASE WHEN " + LEADING_CODE + " = '4' THEN '46' ELSE " + LEADING_CODE + " END AS BIGINT)"
DIVISION_NAME = "CASE WHEN {c} = 'その他' THEN {c} WHEN length({c}) >= 2 THEN substr({c}, 3) END"
STRIP_PROVISIONAL = "CASE WHEN ends_with({c}, 'p') THEN replace({c}, '  p', '') ELSE {c} END"
YEAR_MONTH = (
    "CASE WHEN {c} LIKE '%年_月' THEN replace({c}, '年', '-0') "
    "WHEN {c} LIKE '%年__月' THEN replace({c}, '年', '-') ELSE {c} END"
)
IS_MONTHLY = "regexp_matches({c}, '年[^\\n]{1,2}月')"
NFKC_KEY = "translate({c}, '" + _FULLWIDTH + "', '" + _ASCII.replace("'", "''") + "')"


def fill(template: str, c: str) -> str:
    """Put the column expression ``c`` into a template's ``{c}`` slots."""
    return template.replace("{c}", c)


def date_text(c: str) -> str:
    s1 = fill(STRIP_PROVISIONAL, c)
    return f"replace(CASE WHEN ends_with({s1}, 'p') THEN {s1} ELSE {fill(YEAR_MONTH, s1)} END, '月', '-01')"


def valid_month(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"


MONTHLY_ROWS = f"""
SELECT {date_text('period')} AS date, item, industry, area, value, unit
FROM stat_records
WHERE {fill(IS_MONTHLY, 'period')}
"""

CLASSIFIED_ROWS = f"""
WITH monthly AS ({MONTHLY_ROWS}),
coded AS (
  SELECT date, item, area, value, unit,
         {fill(DIVISION_NAME, 'industry')} AS middle_category_name,
         {fill(DIVISION_CODE, 'industry')} AS middle_category
  FROM monthly
  WHERE industry IS NOT NULL AND industry NOT IN ({SUBITEM_LIST})
)
SELECT date, item, area, middle_category_name, {fill(SECTION_CASE, 'middle_category')} AS large_category,
       middle_category, value, unit
FROM coded
WHERE middle_category IS NOT NULL OR middle_category_name = 'その他'
"""

SECTION_DIMENSION = f"""
WITH monthly AS ({MONTHLY_ROWS})
SELECT DISTINCT
  CASE WHEN length(industry) >= 1 THEN {fill(NFKC_KEY, 'substr(industry, 1, 1)')} END AS large_category,
  CASE WHEN length(industry) >= 1 THEN substr(industry, 2) END AS large_category_name
FROM monthly
WHERE industry IS NOT NULL AND {fill(LEADING_CODE, 'industry')} IS NULL
  AND industry NOT IN ('合計', 'サービス産業計', 'その他')
"""

MART_ROWS = f"""
WITH classified AS ({CLASSIFIED_ROWS}), dim AS ({SECTION_DIMENSION})
SELECT c.date, c.item, c.area, c.large_category, d.large_category_name, c.middle_category,
       c.middle_category_name, c.value, c.unit
FROM classified c LEFT JOIN dim d ON c.large_category = d.large_category
ORDER BY c.middle_category NULLS FIRST, c.date NULLS FIRST
"""


ROLE_COLUMNS = "SELECT item, industry, area, period, unit, value FROM stat_records"
CODE_LABEL_PAIRS = "SELECT DISTINCT cat01_code, industry FROM stat_records"
SORTED_MONTHLY = MONTHLY_ROWS + "ORDER BY industry NULLS FIRST, date NULLS FIRST"
CLASSIFIED_BY_NAME = CLASSIFIED_ROWS + "ORDER BY middle_category_name NULLS FIRST"
CLASSIFIED_BY_CODE = CLASSIFIED_ROWS + "ORDER BY middle_category NULLS FIRST"

SECTION_FAN_OUT = f"""
WITH classified AS ({CLASSIFIED_ROWS}), dim AS ({SECTION_DIMENSION})
SELECT c.large_category, d.large_category_name, count(*) AS fact_rows
FROM classified c LEFT JOIN dim d ON c.large_category = d.large_category
GROUP BY ALL
"""
