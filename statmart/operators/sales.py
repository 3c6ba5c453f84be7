"""Checks and analyses of published sales figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statmart.functions import periods as P
from statmart.operators.revisions import latest_per_key, latest_revision_monthly, with_valid_month
from statmart.operators.totals import classified_latest

SALES = "001"
#: Labels of several months: a range in a year, a calendar year, a fiscal year from April.
RANGE_LABEL = r"\A([0-9]{4})年([1-9]|1[0-2])～([1-9]|1[0-2])月期\z"
YEAR_LABEL = r"\A([0-9]{4})年\z"
FISCAL_YEAR_LABEL = r"\A([0-9]{4})年度\z"


def growth_contributions(latest: DataFrame) -> DataFrame:
    """Percentage points that each industry adds to the yearly growth of sales.

    Only industries with a value in both years count, also in the total, so a
    month's contributions add up to the growth of that total.
    """
    sales = with_valid_month(classified_latest(latest.where((F.col("tab_code") == SALES) & F.col("value").isNotNull())))
    number = F.year("month") * 12 + F.month("month")
    year_before = Window.partitionBy("stats_id", "area_code", "unit", "industry").orderBy(number).rangeBetween(-12, -12)
    pairs = sales.where(F.col("month").isNotNull()).withColumn("prev_value", F.first("value").over(year_before))
    pairs = pairs.where(F.col("prev_value").isNotNull())
    total = F.sum("prev_value").over(Window.partitionBy("stats_id", "area_code", "unit", "month"))
    share = F.lit(100.0) * (F.col("value") - F.col("prev_value")) / F.nullif(total, F.lit(0))
    return pairs.select("stats_id", "area_code", "unit", "industry", "month", "value", "prev_value", share.alias("contribution"))


def _covered_months(period: str):
    """Month-start texts that a label of several months covers; NULL for other labels."""
    def part(pattern: str, group: int):
        return F.regexp_extract(period, pattern, group).cast("int")

    label = F.col(period)
    january = lambda pattern: part(pattern, 1) * 12
    first = (F.when(label.rlike(RANGE_LABEL), january(RANGE_LABEL) + part(RANGE_LABEL, 2) - 1)
             .when(label.rlike(YEAR_LABEL), january(YEAR_LABEL))
             .when(label.rlike(FISCAL_YEAR_LABEL), january(FISCAL_YEAR_LABEL) + 3))
    last = F.when(label.rlike(RANGE_LABEL), january(RANGE_LABEL) + part(RANGE_LABEL, 3) - 1).otherwise(first + 11)
    text = lambda month: F.format_string("%04d-%02d-01", F.floor(month / 12), month % 12 + 1)
    return F.when(first <= last, F.transform(F.sequence(first, F.greatest(first, last)), text))


def period_total_check(records: DataFrame) -> DataFrame:
    """Published sales of quarters and years against the sum of their months.

    ``difference`` is only given where every covered month has a value.
    """
    sales = records.where(F.col("tab_code") == SALES)
    key = ["stats_id", "area_code", "industry"]
    longer = sales.withColumn("period", P.strip_provisional("period")).where(_covered_months("period").isNotNull())
    published = latest_per_key(longer, [*key, "period"], ["value"]).where(F.col("value").isNotNull())
    asked = published.select(*key, "period", F.col("value").alias("published"), F.explode(_covered_months("period")).alias("date"))
    months = latest_revision_monthly(sales).where(F.col("value").isNotNull()).select(
        *[F.col(c).alias(f"m_{c}") for c in (*key, "date")], "value")
    same = [F.col(c).eqNullSafe(F.col(f"m_{c}")) for c in key] + [F.col("date") == F.col("m_date")]
    sums = asked.join(months, same, "left").groupBy(*key, "period", "published").agg(
        F.count("value").cast("int").alias("months"), F.sum("value").alias("month_sum"),
        (F.count("value") == F.count(F.lit(1))).alias("complete"))
    return sums.withColumn("difference", F.when(F.col("complete"), F.col("published") - F.col("month_sum")))
