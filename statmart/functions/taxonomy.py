"""Fixed vocabulary of the service-industry statistics.

The values here decide which rows are kept and how labels are split, so they
are stated once, plainly, and passed as defaults that callers can replace.
"""

from __future__ import annotations

# Section letter and inclusive range of two-digit division codes, in the
# order of the industry classification (G 37-41 ... R 88-95).
SECTION_RANGES: tuple[tuple[str, int, int], ...] = (
    ("G", 37, 41),
    ("H", 42, 49),
    ("K", 68, 70),
    ("L", 72, 74),
    ("M", 75, 77),
    ("N", 78, 80),
    ("O", 82, 82),
    ("P", 83, 85),
    ("R", 88, 95),
)

SECTION_LETTERS: tuple[str, ...] = tuple(letter for letter, _, _ in SECTION_RANGES)

# The two "of which" sub-items of division 82; summing them with the division
# would count the same sales twice.
SUBITEMS: tuple[str, ...] = (
    "82aうち社会教育，職業・教育支援施設",
    "82bうち学習塾，教養・技能教授業",
)

# The residual "other" category, kept as a division-level row without a code.
OTHER = "その他"

# Published totals: the grand total and the service-industry total.
TOTALS: tuple[str, ...] = ("合計", "サービス産業計")

# The service-industry total whose value the reconciliation report checks.
SERVICE_TOTAL = "サービス産業計"

# Short leading codes that the publisher abbreviates: "4" stands for 46, air
# transport, whose label is written with one digit and a filler character.
CODE_CORRECTIONS: dict[str, str] = {"4": "46"}

# Column headers of the publisher's CSV extract, by role.
HEADERS: dict[str, str] = {
    "item": "表章項目",
    "industry": "事業活動の産業",
    "area": "地域",
    "period": "時間軸（年・四半期・月）",
    "unit": "unit",
    "value": "value",
}

ROLES: tuple[str, ...] = ("item", "industry", "area", "period", "unit", "value")

# Output columns of each stored stage, in order.
MONTHLY_COLUMNS = ("date", "item", "industry", "area", "value", "unit")
CLASSIFIED_COLUMNS = (
    "date", "item", "area", "middle_category_name", "large_category",
    "middle_category", "value", "unit",
)
SECTION_DIM_COLUMNS = ("large_category", "large_category_name")
MART_COLUMNS = (
    "date", "item", "area", "large_category", "large_category_name",
    "middle_category", "middle_category_name", "value", "unit",
)

# A monthly series is one (table, item code, area code, industry label).
SERIES_KEY = ("stats_id", "tab_code", "area_code", "industry")

# Spark DDL of the stored stage tables (their column order is fixed).
MONTHLY_DDL = "date string, item string, industry string, area string, value bigint, unit string"
CLASSIFIED_DDL = (
    "date string, item string, area string, middle_category_name string, large_category string, "
    "middle_category bigint, value bigint, unit string"
)
SECTION_DIM_DDL = "large_category string, large_category_name string"
MART_DDL = (
    "date string, item string, area string, large_category string, large_category_name string, "
    "middle_category bigint, middle_category_name string, value bigint, unit string"
)
SECTION_TOTALS_DDL = (
    "stats_id string, tab_code string, area_code string, unit string, large_category string, "
    "date string, value_sum bigint, divisions bigint, null_values bigint"
)
