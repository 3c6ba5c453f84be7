"""Long monthly series across surveys that continue one another.

A new sample starts at another level.  Over the months that both surveys
cover, the ratio of their sums brings the older one to the level of the newer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def survey_chains(surveys: DataFrame) -> DataFrame:
    """``chain, place, survey_id``: each newest survey with those it continues.

    A chain is named by its newest survey, at place 0.  It ends where no earlier
    survey is named, the named one is unknown, or it is already in the chain.
    Chains grow by one survey in every round, and rounds read surveys only.
    """
    links = surveys.select("survey_id", "continues").distinct()
    older = links.where("continues <> survey_id").select(F.col("continues").alias("survey_id"))
    chains = links.join(older, "survey_id", "left_anti").select(
        F.col("survey_id").alias("chain"), F.lit(0).alias("place"), "survey_id", "continues", F.array("survey_id").alias("seen")).checkpoint()
    found = chains
    while not chains.isEmpty():
        named = chains.where(~F.array_contains("seen", F.col("continues"))).select("chain", (F.col("place") + 1).alias("place"), F.col("continues").alias("survey_id"), "seen")
        chains = named.join(links, "survey_id").select(
            "chain", "place", "survey_id", "continues", F.concat("seen", F.array("survey_id")).alias("seen")).checkpoint()
        found = found.unionByName(chains)
    return found.select("chain", "place", "survey_id")


def linked_long_series(surveys: DataFrame, figures: DataFrame) -> DataFrame:
    """One row per chain, area, industry and month with a value.

    ``survey_id`` is the newest survey of the chain and ``source_id`` the newest one
    with a value for the month.  Its ``value`` is brought to the newest survey's
    level, link by link.  Where a link has no common month or a sum of 0, that
    older survey and all before it are left out.
    """
    series = ["chain", "area_code", "industry_code"]
    known = figures.where(F.col("value").isNotNull()).select("survey_id", "area_code", "industry_code", "month", "value").distinct()
    rows = known.join(survey_chains(surveys), "survey_id")
    newer = F.lag(F.struct("place", "value")).over(Window.partitionBy(*series, "month").orderBy("place"))
    rows = rows.withColumn("newer", newer)
    both = rows.where(F.col("newer.place") == F.col("place") - 1)
    links = both.groupBy(*series, "place").agg(F.sum("newer.value").alias("new"), F.sum("value").alias("old")).where("new <> 0 AND old <> 0")
    upto = Window.partitionBy(*series).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    factors = F.collect_list(F.col("new").cast("double") / F.col("old")).over(upto)
    # Every link up to the newest survey must exist.
    levels = links.withColumn("factors", factors).where(F.size("factors") == F.col("place")).select(
        *series, "place", F.aggregate("factors", F.lit(1.0), lambda a, b: a * b).alias("factor"))
    usable = rows.join(levels, [*series, "place"], "left").where((F.col("place") == 0) | F.col("factor").isNotNull())
    value = F.col("value") * F.coalesce("factor", F.lit(1.0))
    best = usable.groupBy(*series, "month").agg(F.min_by(F.struct("survey_id", value.alias("value")), "place").alias("best"))
    return best.select(F.col("chain").alias("survey_id"), "area_code", "industry_code", "month", F.col("best.survey_id").alias("source_id"), "best.value")
