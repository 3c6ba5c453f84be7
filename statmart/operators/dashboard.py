"""The table behind a sales dashboard: sales by level of industry and by period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statmart.functions.timeparts import month_index
from statmart.operators.revisions import with_valid_month
from statmart.operators.totals import classified_latest

KEY = ("stats_id", "area_code", "unit", "level", "code")
#: Months of each kind of period.
CYCLES = {"month": 1, "quarter": 3, "year": 12}


def dashboard_cube(latest: DataFrame, item: str = "001") -> DataFrame:
    """Sums, completeness and yearly growth of one item's latest values.

    Each kept row counts for the whole industry, its section and its division
    (where it has one), in its month, quarter and year.  A period is complete if
    all its months have a value; growth needs two complete periods.  Months are
    summed first, so the longer periods are sums over few rows.
    """
    rows = with_valid_month(classified_latest(latest.where(F.col("tab_code") == item))).where(F.col("month").isNotNull())
    levels = F.array(*[F.struct(F.lit(name).alias("level"), code.cast("string").alias("code")) for name, code in (
        ("total", F.lit(None)), ("section", F.col("large_category")), ("division", F.col("middle_category")))])
    wanted = F.filter(levels, lambda x: (x.level == "total") | x.code.isNotNull())
    monthly = rows.select("stats_id", "area_code", "unit", "month", "value", F.inline(wanted)).groupBy(*KEY, "month").agg(F.sum("value").alias("value"))
    cycles = F.array(*[F.struct(F.lit(c).alias("cycle"), F.trunc("month", c).alias("period_start"), F.lit(n).alias("length")) for c, n in CYCLES.items()])
    sums = monthly.select(*KEY, "value", F.inline(cycles)).groupBy(*KEY, "cycle", "period_start", "length").agg(
        F.sum("value").alias("value_sum"), F.count("value").cast("int").alias("months"))
    periods = sums.withColumns({"complete": F.col("months") == F.col("length"), "at": month_index("period_start")})
    year_ago = Window.partitionBy(*KEY, "cycle").orderBy("at").rangeBetween(-12, -12)
    before = F.max(F.when(F.col("complete"), F.col("value_sum"))).over(year_ago)
    growth = F.when(F.col("complete") & (F.col("before") != 0), F.col("value_sum").cast("double") / F.col("before") - 1)
    return periods.withColumn("before", before).select(
        *KEY, "cycle", "period_start", "value_sum", "months", "complete", growth.alias("growth"))
