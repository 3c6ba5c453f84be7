"""The four refresh stages: raw -> monthly -> classified + section_dim -> mart.

Each stage is a pure ``DataFrame -> DataFrame`` function, so a caller can run
them as one lazy plan (:func:`single_plan_mart`) or store every stage
(``statmart.plans.refresh``).  The fact path is narrow (filters and
projections fused into one generated stage); the only wide steps are the
distinct of the small section dimension and the final ordering of the mart.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmart.functions import labels as L
from statmart.functions import periods as P
from statmart.functions.taxonomy import (
    CLASSIFIED_COLUMNS,
    HEADERS,
    MART_COLUMNS,
    MONTHLY_COLUMNS,
    OTHER,
    ROLES,
    SECTION_DIM_COLUMNS,
    SECTION_RANGES,
    SUBITEMS,
    TOTALS,
)

# Largest section dimension that is shipped whole to every executor.  The
# dimension holds one row per distinct header spelling, normally a few dozen.
DIM_BROADCAST_MAX_ROWS = 100_000
#: Rows that one task sorts, about; in tables of many rows up to four times as many.
ROWS_PER_SORT = 1_000_000
#: Up to this many parts, tasks send their rows as they come and hold none of them.
PARTS_SENT_AT_ONCE = 200


def role_aliases(role: str) -> tuple[str, ...]:
    """Names a raw column may carry for a role: the role itself, the
    publisher's header, and the header with every UTF-8 byte replaced by
    ``_`` (how some warehouse loaders sanitise non-ASCII headers)."""
    header = HEADERS[role]
    return (role, header, "_" * len(header.encode("utf-8")))


def select_roles(df: DataFrame, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Keep the six columns the refresh uses and name them by role.

    Columns are bound by name, so reordered sources and extra columns give
    the same result.  ``mapping`` maps role -> source column; roles it does
    not name are looked up through :func:`role_aliases`.
    """
    return df.select(*[c.alias(r) for c, r in zip(_role_columns(df, mapping), ROLES)])


def _role_columns(df: DataFrame, mapping: Mapping[str, str] | None) -> list[Column]:
    mapping = dict(mapping or {})
    present = set(df.columns)
    cols = []
    for role in ROLES:
        src = mapping.get(role)
        if src is None:
            src = next((a for a in role_aliases(role) if a in present), None)
        if src is None:
            raise ValueError(f"no column for role {role!r} among {sorted(present)}")
        c = F.col(f"`{src}`")
        if role == "value":
            c = c.try_cast("bigint")
        cols.append(c)
    return cols


# -- filters ---------------------------------------------------------------

def keep_monthly(df: DataFrame, col: str = "period") -> DataFrame:
    """Keep rows whose period names a month; drops years, quarters and NULL."""
    return df.where(P.is_monthly(col))


def drop_subitems(df: DataFrame, col: str = "industry", labels: Iterable[str] = SUBITEMS) -> DataFrame:
    """Drop the "of which" sub-items of division 82 and NULL labels."""
    return df.where(L.kept_after_subitems(col, labels))


def keep_uncoded(df: DataFrame, col: str = "industry") -> DataFrame:
    """Keep labels that do not start with an ASCII digit (NULL included)."""
    return df.where(L.leading_code(col).isNull())


def drop_totals(df: DataFrame, col: str = "industry", labels: Iterable[str] = TOTALS + (OTHER,)) -> DataFrame:
    """Drop totals, the residual label and NULL from header candidates."""
    c = F.col(col)
    return df.where(c.isNotNull() & ~c.isin(list(labels)))


# -- stage one: monthly ----------------------------------------------------

def build_monthly(
    raw: DataFrame, sort: bool = False, mapping: Mapping[str, str] | None = None, carry: Iterable[str] = ()
) -> DataFrame:
    """raw -> monthly: keep monthly periods and turn them into YYYY-MM-01 text.

    Rows are kept one for one (repeats stay); nothing is validated.
    ``carry`` names extra raw columns passed through in front (for example
    ``stats_id`` when many tables are refreshed at once).
    """
    carry = list(carry)
    roles = select_roles(raw, mapping)
    if carry:
        roles = raw.select(*carry, *[c.alias(r) for c, r in zip(_role_columns(raw, mapping), ROLES)])
    df = keep_monthly(roles)
    out = df.select(*carry, P.period_date_text("period").alias("date"), *MONTHLY_COLUMNS[1:])
    return sort_monthly(out) if sort else out


# -- stage two: classified -------------------------------------------------

def with_classification(df: DataFrame, industry: str = "industry") -> DataFrame:
    """Add middle_category, middle_category_name and large_category.

    The code is derived once and the section read from it in a separate
    projection, so the label regex runs once per row, not once per range.
    """
    ind = F.col(industry)
    df = df.withColumns({"middle_category": L.division_code(ind), "middle_category_name": L.division_name(ind)})
    return df.withColumn("large_category", L.section_of("middle_category"))


def build_classified(monthly: DataFrame, sort: bool = False, carry: Iterable[str] = ()) -> DataFrame:
    """monthly -> classified: split labels into division code, name and section.

    Drops sub-items, NULL labels, headers and totals; keeps the residual
    その他 with NULL codes and unmapped divisions with a NULL section.
    """
    df = with_classification(drop_subitems(monthly))
    df = df.where(F.col("middle_category").isNotNull() | (F.col("middle_category_name") == OTHER))
    out = df.select(*carry, *CLASSIFIED_COLUMNS)
    return sort_by_division(out) if sort else out


# -- stage three: section dimension ---------------------------------------

def section_pairs(df: DataFrame, col: str = "industry", carry: Iterable[str] = ()) -> DataFrame:
    """Distinct (raw first character, rest) of header candidates.

    The distinct is a partial and a final hash aggregate, so each executor
    sends only its distinct pairs through the shuffle.
    """
    c = F.col(col)
    return (
        drop_totals(keep_uncoded(df, col), col)
        .select(*carry, L.first_character(c).alias("first"), L.section_name(c).alias("large_category_name"))
        .distinct()
    )


def build_section_dim(monthly: DataFrame, carry: Iterable[str] = ()) -> DataFrame:
    """monthly -> section_dim: NFKC first character as key, rest as name.

    The key is normalised after the distinct, through a join with the fixed
    table of characters NFKC changes, and a second distinct merges keys that
    normalise alike.  Everything runs in the JVM.
    """
    carry = list(carry)
    pairs = section_pairs(monthly, carry=carry)
    keyed = L.with_nfkc_character(pairs, "first", "large_category")
    return keyed.select(*carry, *SECTION_DIM_COLUMNS).distinct()


# -- stage four: mart ------------------------------------------------------

def sized_broadcast(df: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The frame is cached and counted first, so the check and the join read
    the same rows; above the bound the caller gets a plain frame and Spark
    plans a shuffle join (adaptive execution splits skewed keys).
    """
    cached = df.cache()
    n = cached.count()
    return (F.broadcast(cached), True) if n <= max_rows else (cached, False)


def attach_section_names(
    facts: DataFrame,
    dim: DataFrame,
    on: str = "large_category",
    max_broadcast_rows: int = DIM_BROADCAST_MAX_ROWS,
    keys: Iterable[str] | None = None,
    carry: Iterable[str] = (),
) -> DataFrame:
    """Left join facts to the section dimension on the section key.

    NULL and unmatched keys keep their row with a NULL name; a key with n
    names multiplies its facts n times.  Facts only carry the letters of the
    section ranges, so dimension rows with other keys can never match and
    are dropped before the size check.  ``carry`` adds join keys (such as
    ``stats_id``) that facts and dimension share.
    """
    keys = list(keys) if keys is not None else [letter for letter, _, _ in SECTION_RANGES]
    dim = dim.where(F.col(on).isin(keys))
    side, _ = sized_broadcast(dim, max_broadcast_rows)
    return facts.join(side, on=[*carry, on], how="left")


def build_mart(classified: DataFrame, dim: DataFrame, sort: bool = True, carry: Iterable[str] = ()) -> DataFrame:
    """classified + section_dim -> mart, ordered by division code then date."""
    carry = list(carry)
    out = attach_section_names(classified, dim, carry=carry).select(*carry, *MART_COLUMNS)
    return sort_mart(out) if sort else out


def single_plan_mart(raw: DataFrame, sort: bool = True) -> DataFrame:
    """All four stages as one lazy plan that stores nothing.

    The raw input is scanned twice: a narrow scan (period and industry only)
    for the dimension and the fact scan; both prune to the columns they use.
    """
    monthly = build_monthly(raw)
    return build_mart(build_classified(monthly), build_section_dim(monthly), sort=sort)


# The whole pipeline as one plan is also known as running the pipeline.
run_pipeline = single_plan_mart


# -- distinct pairs and sorts ---------------------------------------------

def distinct_pairs(df: DataFrame, columns: Iterable[str] = ("cat01_code", "industry")) -> DataFrame:
    """Distinct combinations of the given columns; NULLs compare equal."""
    return df.select(*columns).distinct()


def parts_to_sort(rows: int) -> int:
    """Into how many parts ``rows`` rows go to be sorted with little memory.

    Larger parts come before more than ``PARTS_SENT_AT_ONCE`` of them, because tasks
    would then hold all the rows that they read and send.
    """
    return max(1, min(-(-rows // ROWS_PER_SORT), PARTS_SENT_AT_ONCE), -(-rows // (4 * ROWS_PER_SORT)))


def _ordered(df: DataFrame, keys: list[str]) -> DataFrame:
    # Ascending, NULLs first.  Columns after the requested keys only break
    # ties (whose order is free); they give the range partitioner more
    # distinct sort keys so a heavy (key, date) does not land in one task.
    rest = [c for c in df.columns if c not in keys and df.schema[c].dataType.typeName() in
            ("string", "long", "integer", "date", "timestamp", "boolean", "double")]
    order = [F.col(k).asc_nulls_first() for k in keys + rest]
    # Sorted rows compress so well that Spark, which goes by compressed size, would
    # give one task far too many of them.
    return df.repartitionByRange(parts_to_sort(df.count()), *order).sortWithinPartitions(*order)


def sort_monthly(df: DataFrame) -> DataFrame:
    """Order monthly rows by industry label, then date text."""
    return _ordered(df, ["industry", "date"])


def sort_by_division_name(df: DataFrame) -> DataFrame:
    """Order classified rows by division name."""
    return _ordered(df, ["middle_category_name"])


def sort_by_division(df: DataFrame) -> DataFrame:
    """Order classified rows by numeric division code."""
    return _ordered(df, ["middle_category"])


def sort_mart(df: DataFrame) -> DataFrame:
    """Order mart rows by division code, then date text."""
    return _ordered(df, ["middle_category", "date"])
