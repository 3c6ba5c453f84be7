"""Series that were published again in another survey under other codes.

Codes say nothing here, so series are compared by their figures.  One figure
is soon shared by many series, two of them by few.  So series are looked up by
pairs of figures: of 12 months with different numbers, which two such series
share at least, two are a multiple of 11 months apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmart.functions.timeparts import month_index

SERIES = ("survey_id", "area_code", "industry_code")
#: Fewest common months, percentage of them with equal values, and different numbers among these.
MIN_COMMON, PERCENT_EQUAL, MIN_DIFFERENT = 24, 90, 12
#: Every so many months a pair of figures is looked up; of ``MIN_DIFFERENT`` months, two are that far apart.
STEP = MIN_DIFFERENT - 1


def _pairs_of_figures(figures: Column) -> Column:
    """Hashes of all pairs of different values that are a multiple of ``STEP`` months apart."""
    def later(some: Column, x: Column) -> Column:
        return F.filter(some, lambda y: (y["t"] > x["t"]) & (y["value"] != x["value"]))

    def hashes(some: Column) -> Column:
        return F.flatten(F.transform(some, lambda x: F.transform(later(some, x), lambda y: F.xxhash64(x["t"], x["value"], y["t"], y["value"]))))

    steps = F.sequence(F.lit(0), F.lit(STEP - 1))
    return F.flatten(F.transform(steps, lambda r: hashes(F.filter(figures, lambda x: F.pmod(x["t"], F.lit(STEP)) == r))))


def likely_pairs(series: DataFrame) -> DataFrame:
    """``series, other_series`` of different surveys that have a pair of figures in common."""
    keys = series.select("survey_id", "series", F.explode(_pairs_of_figures(F.col("figures"))).alias("key"))
    # Spark takes exploded rows for as small as their arrays, and would broadcast them.
    pairs = keys.hint("merge").join(keys.select(F.col("survey_id").alias("other_survey_id"), F.col("series").alias("other_series"), "key"), "key")
    return pairs.where("survey_id < other_survey_id").select("series", "other_series").distinct()


def same_series(figures: DataFrame) -> DataFrame:
    """Pairs of series of different surveys with mostly equal values.

    The series of the smaller ``survey_id`` comes first; ``common_months`` have a
    value in both, ``equal_months`` the same one.
    """
    values = figures.dropna(subset=[*SERIES, "value"]).select(*SERIES, month_index("month").alias("t"), "value")
    series = values.groupBy(*SERIES).agg(F.collect_set(F.struct("t", "value")).alias("figures"))
    series = series.where((F.size("figures") >= MIN_COMMON) & (F.size(F.array_distinct("figures.value")) >= MIN_DIFFERENT))
    # Series with equal hashes only make more pairs to compare.
    series = series.withColumn("series", F.xxhash64(*SERIES))

    other = [F.col(c).alias(f"other_{c}") for c in (*SERIES, "series")]
    by_month = F.map_from_entries("figures")
    pairs = likely_pairs(series).join(series.select(*SERIES, "series", by_month.alias("by_month")), "series").join(
        series.select(*other, by_month.alias("other")), "other_series").where("survey_id < other_survey_id")
    common = F.map_filter("by_month", lambda t, _: F.map_contains_key("other", t))
    equal = F.map_filter("common", lambda t, v: F.element_at("other", t) == v)
    found = pairs.withColumn("common", common).withColumn("equal", equal).where(
        (F.size("common") >= MIN_COMMON) & (100 * F.size("equal") >= PERCENT_EQUAL * F.size("common"))
        & (F.size(F.array_distinct(F.map_values("equal"))) >= MIN_DIFFERENT))
    return found.select(*SERIES, *[f"other_{c}" for c in SERIES], F.size("common").alias("common_months"), F.size("equal").alias("equal_months"))
