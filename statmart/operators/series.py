"""Monthly series analytics: gaps, growth, seasonal adjustment, forecasts.

A series is one (table, item code, area code, industry label); its rows are
the latest revisions with a real calendar month.  Every operation works per
series through window functions or grouped arrays whose size is bounded by
the number of calendar months in the series' span, never by row volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statmart.functions.taxonomy import SERIES_KEY
from statmart.functions.timeparts import month_from_index, month_index
from statmart.operators.revisions import with_valid_month


def dated_series(latest: DataFrame, require_value: bool = False) -> DataFrame:
    """Latest rows whose date is a real month, with ``month`` and ``mi``
    (year * 12 + month)."""
    df = with_valid_month(latest).where(F.col("month").isNotNull())
    if require_value:
        df = df.where(F.col("value").isNotNull())
    return df.withColumn("mi", month_index("month"))


def missing_months(latest: DataFrame, key=SERIES_KEY) -> DataFrame:
    """Months strictly inside each series' reported span that it does not report.

    Each reported month is compared with the next one, and only the gaps
    between them are written out.
    """
    after = F.lead("mi").over(Window.partitionBy(*key).orderBy("mi"))
    steps = dated_series(latest).select(*key, "mi", after.alias("after")).where(F.col("after") - F.col("mi") > 1)
    gaps = steps.select(*key, F.explode(F.sequence(F.col("mi") + 1, F.col("after") - 1)).alias("mi"))
    return gaps.select(*key, month_from_index("mi").alias("month"))


def year_over_year_growth(latest: DataFrame, key=SERIES_KEY) -> DataFrame:
    """Growth of each series month against the same month a year earlier.

    A range frame of exactly twelve months back on the month index finds the
    earlier value without a self-join.
    """
    df = dated_series(latest, require_value=True)
    w = Window.partitionBy(*key).orderBy("mi").rangeBetween(-12, -12)
    df = df.withColumn("prev_value", F.max("value").over(w))
    growth = F.when(
        F.col("prev_value") != 0, F.col("value").cast("double") / F.col("prev_value").cast("double") - 1.0
    )
    return df.where(F.col("prev_value").isNotNull()).select(
        *key, "month", "value", "prev_value", growth.alias("growth")
    )


def _centered_trend(df: DataFrame, part) -> DataFrame:
    """2x12 centred moving average on the month index; NULL without the full
    thirteen-month neighbourhood."""
    o = Window.partitionBy(*part).orderBy("mi")
    inner = o.rangeBetween(-5, 5)
    df = df.withColumns({
        "_s11": F.sum("value").over(inner),
        "_n11": F.count("value").over(inner),
        "_back": F.max("value").over(o.rangeBetween(-6, -6)),
        "_fwd": F.max("value").over(o.rangeBetween(6, 6)),
    })
    trend = F.when(
        (F.col("_n11") == 11) & F.col("_back").isNotNull() & F.col("_fwd").isNotNull(),
        (F.col("_s11") + 0.5 * F.col("_back") + 0.5 * F.col("_fwd")) / 12.0,
    )
    return df.withColumn("trend", trend).drop("_s11", "_n11", "_back", "_fwd")


def seasonal_adjustment(series: DataFrame, key) -> DataFrame:
    """Classical ratio-to-moving-average seasonal adjustment per series.

    ``series`` has the ``key`` columns, ``month`` (a date) and ``value``.
    The trend is a centred 2x12 moving average; seasonal factors are the
    median detrended value of each calendar month (robust to outliers),
    normalised over the year.
    Series with any value <= 0 use the additive model (differences),
    the others the multiplicative one (ratios).  Months whose calendar month
    has no factor yet are left unadjusted.
    """
    key = list(key)
    df = series.where(F.col("month").isNotNull() & F.col("value").isNotNull())
    df = df.withColumns({"mi": month_index("month"), "moy": F.month("month")})
    df = df.withColumn("_additive", F.min("value").over(Window.partitionBy(*key)) <= 0)
    df = _centered_trend(df, key)
    detrended = F.when(F.col("_additive"), F.col("value") - F.col("trend")).otherwise(
        F.when(F.col("trend") != 0, F.col("value") / F.col("trend"))
    )
    df = df.withColumn("_d", detrended)
    # One value per year for each calendar month, so each median is small.
    raw = df.groupBy(*key, "moy").agg(F.median("_d").alias("_raw"))
    year = Window.partitionBy(*key)
    norm = raw.withColumn("_mean", F.avg("_raw").over(year)).withColumn("_k", F.count("_raw").over(year))
    # Keys may be NULL, which a join on names would not match.
    both = [*key, "moy"]
    norm = norm.select(*[F.col(c).alias(f"_{c}") for c in both], "_raw", "_mean", "_k")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in both]
    joined = df.join(norm, on=same, how="left")
    factor = F.when(F.col("_additive"), F.col("_raw") - F.col("_mean")).otherwise(
        F.when(F.col("_mean") != 0, F.col("_raw") / F.col("_mean"))
    )
    joined = joined.withColumn("seasonal_factor", F.when(F.col("_k") == 12, factor))
    adjusted = F.when(
        F.col("seasonal_factor").isNull(), F.col("value").cast("double")
    ).when(F.col("_additive"), F.col("value") - F.col("seasonal_factor")).otherwise(
        F.when(F.col("seasonal_factor") != 0, F.col("value") / F.col("seasonal_factor"))
    )
    return joined.select(
        *key, "month", "value", "trend", "seasonal_factor", adjusted.alias("adjusted"),
        F.when(F.col("_additive"), F.lit("additive")).otherwise(F.lit("multiplicative")).alias("model"),
    )


def forecast_next_month(latest: DataFrame, key=SERIES_KEY, drift_months: int = 3) -> DataFrame:
    """Forecast each series' value for the month after its last reported one.

    Seasonal naive with drift: the value twelve months before the target
    month plus the mean year-over-year change of the last ``drift_months``
    reported months.  Without a value a year back the forecast is the last
    value.  Everything is window arithmetic on the month index.
    """
    df = dated_series(latest, require_value=True)
    o = Window.partitionBy(*key).orderBy("mi")
    df = df.withColumn("_yoy", F.col("value") - F.max("value").over(o.rangeBetween(-12, -12)))
    last = Window.partitionBy(*key).orderBy(F.col("mi").desc())
    df = df.withColumn("_rank", F.row_number().over(last))
    # The season value needed for month hi+1 is the one at hi-11.
    df = df.withColumn("_hi", F.max("mi").over(Window.partitionBy(*key)))
    g = df.groupBy(*key).agg(
        F.max("_hi").alias("hi"),
        F.max(F.when(F.col("_rank") == 1, F.col("value"))).alias("last_value"),
        F.max(F.when(F.col("mi") == F.col("_hi") - 11, F.col("value"))).alias("season_value"),
        F.avg(F.when(F.col("_rank") <= drift_months, F.col("_yoy"))).alias("drift"),
        F.count(F.lit(1)).alias("history_months"),
    )
    seasonal = F.col("season_value") + F.coalesce(F.col("drift"), F.lit(0.0))
    forecast = F.when(F.col("season_value").isNotNull(), seasonal).otherwise(F.col("last_value").cast("double"))
    method = F.when(F.col("season_value").isNotNull(), F.lit("seasonal_naive_drift")).otherwise(F.lit("last_value"))
    return g.select(
        *key, month_from_index(F.col("hi") + 1).alias("month"), forecast.alias("forecast"),
        method.alias("method"), "last_value", "history_months",
    )


def series_outliers(latest: DataFrame, key=SERIES_KEY, factor: float = 100.0) -> DataFrame:
    """Values far outside their series: at least ``factor`` times the series'
    median absolute value, the mark of a unit slip (a figure in the wrong
    unit multiplies it by 1000).  The median is exact per series, whose size
    is bounded by its months."""
    df = dated_series(latest, require_value=True)
    # A window over the series (NULL key parts group together) instead of a
    # join back, so each series is shuffled once.
    w = Window.partitionBy(*key)
    joined = df.withColumn("series_median", F.median(F.abs(F.col("value")).cast("double")).over(w))
    ratio = F.abs(F.col("value")).cast("double") / F.col("series_median")
    return joined.where((F.col("series_median") > 0) & (ratio >= factor)).select(
        *key, "month", "value", "series_median", ratio.alias("ratio")
    )


def series_level_shifts(latest: DataFrame, key=SERIES_KEY, factor: float = 5.0) -> DataFrame:
    """Months where a series moves far more than it usually does.

    The change from the previous reported month is compared with the series'
    median absolute change; a change at least ``factor`` times that median
    (and not zero) is listed.  Both are window computations per series.
    """
    df = dated_series(latest, require_value=True)
    o = Window.partitionBy(*key).orderBy("mi")
    df = df.withColumn("prev_value", F.lag("value").over(o)).withColumn("change", F.col("value") - F.col("prev_value"))
    df = df.withColumn(
        "median_change", F.median(F.abs(F.col("change")).cast("double")).over(Window.partitionBy(*key))
    )
    ratio = F.abs(F.col("change")).cast("double") / F.col("median_change")
    return df.where(F.col("change").isNotNull() & (F.col("median_change") > 0) & (ratio >= factor)).select(
        *key, "month", "value", "prev_value", "change", "median_change", ratio.alias("ratio")
    )
