"""Revisions and repeats in the raw records.

Publishers revise figures: a provisional month (period ending in ``p``) is
later landed again as final, and whole files are sometimes loaded twice.
These transforms keep one value per series and month, or count exact
repeats, reduced before the shuffle so that only one candidate row per key
and partition crosses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statmart.functions import periods as P
from statmart.operators.stages import parts_to_sort

LATEST_KEY = ("stats_id", "tab_code", "area_code", "industry", "date")
LATEST_COLUMNS = LATEST_KEY + ("item", "area", "unit", "value", "provisional", "landed_at")
# Order of revisions: a later landing wins; line number and request id
# break ties between rows landed in the same instant.
REVISION_ORDER = ("landed_at", "line_no", "request_id")
#: Rows that a task may sort as it reads them.
ROWS_PER_READ = 2_000_000


def monthly_records(records: DataFrame) -> DataFrame:
    """Raw records with a monthly period, plus their month-start ``date`` text."""
    return records.where(P.is_monthly("period")).withColumn("date", P.period_date_text("period"))


def _spread(df: DataFrame, key, revision) -> DataFrame:
    """``df`` in tasks that can sort their rows with little memory.

    A part of a well compressed file can hold many millions of rows.  Only then are
    they sent to their key first, and dealt out by revision too where a task would
    otherwise get far more rows than the others, as from a key with many copies.
    """
    tasks = df.groupBy(F.spark_partition_id()).count()
    most, rows = tasks.agg(F.max("count"), F.sum("count")).first()
    if (most or 0) <= ROWS_PER_READ:
        return df
    parts = parts_to_sort(rows)
    sent = df.groupBy(F.pmod(F.hash(*key), F.lit(parts))).count()
    uneven = sent.agg(F.max("count")).first()[0] > 2 * rows / parts
    return df.repartition(parts, *key, *(revision if uneven else ()))


def latest_per_key(df: DataFrame, key, carry, revision=REVISION_ORDER) -> DataFrame:
    """One row per ``key``: the row greatest by the columns of ``revision``.

    Every task that sorts sends only its own greatest row of a key, so copies and
    revisions of one key never gather in one task.  Rows equal in the order
    fields are copies, so any of them is the same answer.
    """
    fields = list(revision) + [c for c in carry if c not in revision]
    order = Window.partitionBy(*key).orderBy(*[F.desc(c) for c in revision])
    rows = _spread(df.select(*key, *fields), key, revision)
    return rows.select("*", F.row_number().over(order).alias("_rank")).where(F.col("_rank") == 1).drop("_rank")


def latest_revision_monthly(records: DataFrame) -> DataFrame:
    """One row per (table, item, area, industry, month date): the latest landed
    revision, so provisional figures give way to final ones."""
    m = monthly_records(records)
    latest = latest_per_key(m, LATEST_KEY, ("item", "area", "unit", "value", "period"))
    return latest.withColumn("provisional", P.is_provisional("period")).select(*LATEST_COLUMNS)


def dedupe_raw_records(records: DataFrame) -> DataFrame:
    """Distinct raw rows (all columns, NULLs equal) with their number of copies.

    Few rows have copies, so counting before the shuffle would only hold nearly
    all rows of a file in memory.
    """
    cols = records.columns
    return records.repartition(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def with_valid_month(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``month``: the date of ``date_col`` when it is a real calendar date."""
    return df.withColumn("month", P.date_text_to_date(date_col))


def provisional_revisions(records: DataFrame) -> DataFrame:
    """How far provisional figures move when their final value lands.

    A landed line (request_id, line_no) first arrives provisional (period
    ending in ``p``) and later again as final.  One grouped pass over the
    narrow (request, line) columns takes the latest provisional and the
    latest final version of each line; lines whose final landed after the
    provisional give one row with both values.
    """
    m = monthly_records(records)
    prov = P.is_provisional("period")
    version = F.struct("landed_at", "value", "date", "stats_id", "tab_code", "area_code", "industry")
    g = m.groupBy("request_id", "line_no").agg(
        F.max(F.when(prov, version)).alias("p"), F.max(F.when(~prov, version)).alias("f")
    )
    g = g.where(F.col("p").isNotNull() & F.col("f").isNotNull() & (F.col("f.landed_at") > F.col("p.landed_at")))
    revision = F.col("f.value") - F.col("p.value")
    ratio = F.when(F.col("p.value") != 0, F.col("f.value").cast("double") / F.col("p.value").cast("double") - 1.0)
    return g.select(
        "request_id", "line_no", F.col("p.stats_id").alias("stats_id"), F.col("p.tab_code").alias("tab_code"),
        F.col("p.area_code").alias("area_code"), F.col("p.industry").alias("industry"), F.col("p.date").alias("date"),
        F.col("p.value").alias("provisional_value"), F.col("f.value").alias("final_value"),
        revision.alias("revision"), ratio.alias("revision_ratio"),
        (F.unix_micros(F.col("f.landed_at")) - F.unix_micros(F.col("p.landed_at"))).alias("_us"),
    ).withColumn("days_to_final", F.floor(F.col("_us") / F.lit(86_400_000_000)).cast("int")).drop("_us")
