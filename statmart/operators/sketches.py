"""Approximate statistics that stay cheap at any scale.

All use mergeable sketches inside Spark's partial aggregation: each
executor builds a small sketch per group and only sketches cross the
shuffle, so memory per group is fixed however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from statmart.functions.timeparts import utc_date


def _with_null_marker(col: str):
    # NULL becomes "n" and a value v becomes "v" + v, so NULL is a value of
    # its own and can never collide with a real string.
    return F.coalesce(F.concat(F.lit("v"), F.col(col)), F.lit("n"))


def approx_distinct_series(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (item, area, industry) series per table (HyperLogLog++),
    with the exact row count."""
    series = F.struct(*[_with_null_marker(c) for c in ("tab_code", "area_code", "industry")])
    return records.groupBy("stats_id").agg(
        F.approx_count_distinct(series, rsd).cast("double").alias("series_estimate"),
        F.count(F.lit(1)).alias("record_rows"),
    )


def approx_value_quantiles(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of values per table, item and unit.

    ``percentile_approx`` keeps a Greenwald-Khanna summary whose rank error
    is at most n / accuracy, well inside one percent of n.
    """
    df = latest.where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    g = df.groupBy("stats_id", "tab_code", "unit").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select(
        "stats_id", "tab_code", "unit", "n",
        F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90"),
    )


#: Days that a range covers, back from its last landing day.
RANGES = (7, 30, 365)
#: Buckets (as a power of two) of a distinct-count sketch, and size of a quantile
#: sketch: errors of about 0.8% of the count and 0.3% of the rank.
DISTINCT_BITS, QUANTILE_SIZE = 14, 1000


def daily_summaries(records: DataFrame) -> DataFrame:
    """One small summary per table and landing day, to be stored."""
    series = F.concat_ws("\0", *[_with_null_marker(c) for c in ("tab_code", "area_code", "industry")])
    return records.groupBy("stats_id", utc_date("landed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("record_rows"), F.count("value").alias("n"),
        F.hll_sketch_agg(series, DISTINCT_BITS).alias("series"), F.kll_sketch_agg_bigint("value", QUANTILE_SIZE).alias("values"))


def sketches_of_ranges(summaries: DataFrame, ranges: tuple[int, ...] = RANGES) -> DataFrame:
    """Counts, distinct series and median of every range that ends on a landing day.

    Only summaries are read, never records.  Time is cut into blocks as long as
    the range, so a range is the end of one block and the beginning of the next.
    Both grow day by day, so each summary is merged twice per range, however
    many days that covers.
    """
    day = F.unix_date("day")
    spread = summaries.dropna(subset=["stats_id", "day"]).select("*", F.explode(F.array(*map(F.lit, ranges))).alias("days"))
    # A day counts in its own block, and leaves the ranges of the next one after ``days`` days.
    spread = spread.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("earlier"))
    spread = spread.withColumn("block", F.floor(day / F.col("days")) + F.col("earlier").cast("int")).withColumn(
        "place", day + F.when(F.col("earlier"), F.col("days")).otherwise(0))
    block = Window.partitionBy("stats_id", "days", "block").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def merged(rows: Column, over: WindowSpec) -> Column:
        part = {c: F.when(rows, F.col(c)) for c in ("record_rows", "n", "series", "values")}
        return F.struct(
            F.coalesce(F.sum(part["record_rows"]).over(over), F.lit(0)).alias("record_rows"),
            F.coalesce(F.sum(part["n"]).over(over), F.lit(0)).alias("n"),
            F.hll_union_agg(part["series"]).over(over).alias("series"),
            F.kll_merge_agg_bigint(part["values"], QUANTILE_SIZE).over(over).alias("values"))

    ends = spread.select("*", merged(F.col("earlier"), block.orderBy(F.desc("place"), "earlier")).alias("before"))
    ends = ends.where(~F.col("earlier")).select("*", merged(F.lit(True), block.orderBy("place")).alias("since"))
    n = F.col("before.n") + F.col("since.n")
    # A union of no sketches has a coarser default size, which the other side must not take on.
    series = F.when(F.col("before.record_rows") > 0, F.hll_union("before.series", "since.series")).otherwise(F.col("since.series"))
    median = F.when(n > 0, F.kll_sketch_get_quantile_bigint(F.kll_sketch_merge_bigint("before.values", "since.values"), F.lit(0.5)))
    return ends.select(
        "stats_id", F.col("day").alias("last_day"), "days", (F.col("before.record_rows") + F.col("since.record_rows")).alias("record_rows"), n.alias("n"),
        F.hll_sketch_estimate(series).cast("double").alias("series_estimate"), median.alias("median"))
