"""Data-quality reports on labels, periods, arrivals and coverage.

Label and period reports first count rows per distinct label or period
(a partial and final hash aggregate, so executors ship only their distinct
values), then derive everything else from that small frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.functions import labels as L
from statmart.functions import periods as P
from statmart.functions.taxonomy import OTHER, SECTION_LETTERS, SECTION_RANGES, SUBITEMS, TOTALS
from statmart.functions.timeparts import month_index, utc_date
from statmart.operators.stages import section_pairs


def label_counts(records: DataFrame) -> DataFrame:
    """Rows per distinct industry label (NULL is one label)."""
    return records.groupBy("industry").agg(F.count(F.lit(1)).alias("record_rows"))


def label_catalog(records: DataFrame) -> DataFrame:
    """Every distinct label with its kind, codes, names, section and row count.

    kind, first rule that applies: missing, subitem, total, division (has a
    code), other (name is その他), header (everything else).
    """
    ind = F.col("industry")
    code = L.division_code(ind)
    name = L.division_name(ind)
    kind = (
        F.when(ind.isNull(), "missing")
        .when(ind.isin(list(SUBITEMS)), "subitem")
        .when(ind.isin(list(TOTALS)), "total")
        .when(code.isNotNull(), "division")
        .when(name == OTHER, "other")
        .otherwise("header")
    )
    df = label_counts(records).withColumns({"kind": kind, "middle_category": code})
    df = df.withColumn("_first", L.first_character(ind))
    df = L.with_nfkc_character(df, "_first", "_key")
    k = F.col("kind")
    return df.select(
        "industry", "kind", "middle_category",
        F.when(k.isin("division", "other"), name).alias("middle_category_name"),
        F.when(k == "division", L.section_of("middle_category"))
        .when(k == "header", F.col("_key")).alias("large_category"),
        F.when(k == "header", L.section_name(ind)).alias("section_name"),
        "record_rows",
    )


def unmapped_divisions_report(records: DataFrame, classified: DataFrame) -> DataFrame:
    """Division codes that fall in no section, with their labels and row counts."""
    counts = (
        classified.where(F.col("middle_category").isNotNull() & F.col("large_category").isNull())
        .groupBy("middle_category").agg(F.count(F.lit(1)).alias("classified_rows"))
    )
    ind = F.col("industry")
    labels = (
        records.select("industry").distinct()
        .where(L.kept_after_subitems(ind))
        .withColumn("middle_category", L.division_code(ind))
        .where(F.col("middle_category").isNotNull())
        .groupBy("middle_category").agg(F.array_sort(F.collect_set("industry")).alias("labels"))
    )
    return counts.join(labels, on="middle_category", how="left").select(
        "middle_category", F.coalesce("labels", F.array().cast("array<string>")).alias("labels"), "classified_rows"
    )


def spurious_headers_report(monthly: DataFrame, known=SECTION_LETTERS) -> DataFrame:
    """Dimension pairs whose key is not a known section letter, with the
    number of monthly rows that produce each pair."""
    c = F.col("industry")
    counted = (
        monthly.where(L.kept_as_header_candidate(c))
        .groupBy(L.first_character(c).alias("first"), L.section_name(c).alias("large_category_name"))
        .agg(F.count(F.lit(1)).alias("monthly_rows"))
    )
    keyed = L.with_nfkc_character(counted, "first", "large_category")
    pairs = keyed.groupBy("large_category", "large_category_name").agg(F.sum("monthly_rows").alias("monthly_rows"))
    key = F.col("large_category")
    return pairs.where(key.isNull() | ~key.isin(list(known))).select(
        "large_category", "large_category_name", F.col("monthly_rows").cast("bigint")
    )


def section_name_conflicts(dim: DataFrame) -> DataFrame:
    """Section keys with two or more names (a NULL name counts as one)."""
    g = dim.where(F.col("large_category").isNotNull()).groupBy("large_category").agg(
        F.array_sort(F.collect_set("large_category_name")).alias("names"),
        (F.count_distinct("large_category_name") + F.max(F.col("large_category_name").isNull().cast("int")))
        .cast("bigint").alias("name_count"),
    )
    return g.where(F.col("name_count") >= 2)


def period_parse_failures(records: DataFrame) -> DataFrame:
    """Monthly period labels whose month-start text is not a valid date."""
    p = F.col("period")
    counts = records.where(P.is_monthly(p)).groupBy("period").agg(F.count(F.lit(1)).alias("record_rows"))
    text = P.period_date_text(p)
    out = counts.select("period", text.alias("date_text"), "record_rows")
    return out.where(P.date_text_to_date("date_text").isNull())


def code_hierarchy_rollup(records: DataFrame) -> DataFrame:
    """Labels with three- or four-digit codes placed under their two-digit
    division and section, with the name the two-digit rule gives them."""
    ind = F.col("industry")
    labels = records.select("industry").distinct().where(ind.rlike("^[0-9]{3}"))
    digits = F.regexp_substr(ind, F.lit("^[0-9]+"))
    df = labels.withColumn("digits", digits)
    n = F.length("digits")
    ancestors = F.transform(F.sequence(n - 1, F.lit(2), F.lit(-1)), lambda k: F.substring(F.col("digits"), F.lit(1), k))
    division = F.substring("digits", 1, 2).cast("bigint")
    return df.select(
        "industry", "digits", ancestors.alias("ancestors"), division.alias("division"),
        L.section_of(division).alias("section"),
        L.division_name(ind).alias("two_digit_name"),
        F.substring(ind, n + 1, 2147483647).alias("own_name"),
    )


def section_fan_out(classified: DataFrame, dim: DataFrame, keys=None) -> DataFrame:
    """Classified rows per section key and attached name.

    Facts are counted per key before the join, so the join sees at most one
    row per section key; a key with n names gives n rows with equal counts.
    """
    keys = list(keys) if keys is not None else [letter for letter, _, _ in SECTION_RANGES]
    per_key = classified.groupBy("large_category").agg(F.count(F.lit(1)).alias("fact_rows"))
    d = dim.where(F.col("large_category").isin(keys))
    return per_key.join(d, on="large_category", how="left").select(
        "large_category", "large_category_name", "fact_rows"
    )


def late_arrivals_report(records: DataFrame) -> DataFrame:
    """Rows per table and lag in months between reference month and landing."""
    month = P.period_month("period")
    df = records.select(
        "stats_id", month.alias("month"), "landed_at", P.is_provisional("period").alias("prov")
    ).where(F.col("month").isNotNull())
    lag = (month_index(utc_date("landed_at")) - month_index("month")).cast("int")
    return df.groupBy("stats_id", lag.alias("lag_months")).agg(
        F.count(F.lit(1)).alias("record_rows"), F.count_if("prov").alias("provisional_rows")
    )


def request_coverage(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Per API request: raw rows produced and the months they cover."""
    month = P.period_month("period")
    per_req = records.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("record_rows"), F.min(month).alias("first_month"), F.max(month).alias("last_month")
    )
    return requests.select("request_id", "stats_id").join(per_req, on="request_id", how="left").select(
        "request_id", "stats_id", F.coalesce("record_rows", F.lit(0)).cast("bigint").alias("record_rows"),
        "first_month", "last_month",
    )


def table_freshness(catalogue: DataFrame, records: DataFrame) -> DataFrame:
    """Per catalogued table: rows landed, last landing and month, and whether
    the landed data is older than the catalogue's last publication."""
    per_table = records.groupBy("stats_id").agg(
        F.count(F.lit(1)).alias("record_rows"),
        F.max("landed_at").alias("last_landed"),
        F.max(P.period_month("period")).alias("last_month"),
    )
    df = catalogue.select("stats_id", "cycle", "active", "updated_at").join(per_table, on="stats_id", how="left")
    behind = F.col("last_landed").isNull() | (F.col("last_landed") < F.col("updated_at"))
    return df.select(
        "stats_id", "cycle", "active", F.coalesce("record_rows", F.lit(0)).cast("bigint").alias("record_rows"),
        "last_landed", "last_month", behind.alias("behind"),
    )
