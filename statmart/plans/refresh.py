"""The daily full refresh and the jobs built around it.

The refresh loads the day's extract into a staging ``raw`` table, stores
``monthly``, ``classified``, ``section_dim`` and ``mart`` in that order,
drops ``raw`` last and returns a read of the stored mart.  Every table is
replaced atomically (see ``statmart.sources.tables``), so a refresh stopped
at any point leaves each published table either as it was or complete, and
simply running it again ends exactly as one uninterrupted run would.  A
refresh with a name goes on after the last table that it completed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.functions import labels as L
from statmart.functions.taxonomy import OTHER
from statmart.operators import stages as S
from statmart.operators.revisions import LATEST_KEY, monthly_records
from statmart.sources import revision_store
from statmart.sources import tables as TB
from statmart.sources.responses import land_bodies, landed_answers, parse_landed, quarantine_lines, validate_answers, with_checks

STAGE_TABLES = ("raw", "monthly", "classified", "section_dim", "mart")
# Steps of the refresh, in order; ``on_step`` is called after each one.
STEPS = ("load", "monthly", "classified", "section_dim", "mart", "drop")

Hook = Callable[[str], None] | None


def _t(database: str, name: str) -> str:
    return f"`{database}`.`{name}`"


def daily_full_refresh(
    spark: SparkSession, extract: DataFrame | str, database: str, on_step: Hook = None, run: str | None = None
) -> DataFrame:
    """Run the full refresh of ``database`` from ``extract`` (a frame or a
    CSV path) and return the stored mart, ordered by division and date.

    ``run`` names this refresh of this extract.  Started again under the same
    name after a stop, it keeps the tables that it had completed; without a
    name, or under a new one, every table is built anew."""
    step = on_step or (lambda _name: None)

    def table(name: str) -> DataFrame:
        return spark.table(_t(database, name))

    def clustered_mart() -> DataFrame:
        # Stored files are clustered by division and month within each task (no
        # global sort: a read does not keep file order, so the returned read is
        # the one that is ordered).  One number sorts faster than two columns.
        mart = S.build_mart(table("classified"), table("section_dim"), sort=False)
        month = F.replace(F.substring("date", 1, 7), F.lit("-"), F.lit("")).try_cast("int")
        return mart.sortWithinPartitions(F.coalesce("middle_category", F.lit(-1)) * 1_000_000 + F.coalesce(month, F.lit(0)))

    builds = {
        "load": lambda: TB.load_overwrite(spark, extract, _t(database, "raw")),
        "monthly": lambda: TB.replace_table(S.build_monthly(table("raw")), _t(database, "monthly")),
        "classified": lambda: TB.replace_table(S.build_classified(table("monthly")), _t(database, "classified")),
        "section_dim": lambda: TB.replace_table(S.build_section_dim(table("monthly")), _t(database, "section_dim")),
        "mart": lambda: TB.replace_table(clustered_mart(), _t(database, "mart")),
    }
    for (name, build), stored in zip(builds.items(), STAGE_TABLES):
        if run is None or not TB.is_made_by(spark, _t(database, stored), run):
            build()
            if run is not None:
                TB.set_made_by(spark, _t(database, stored), run)
        step(name)
    TB.drop_table(spark, _t(database, "raw"))
    step("drop")
    return S.sort_mart(spark.table(_t(database, "mart")))


# The staged refresh under its other name.
refresh_staged = daily_full_refresh


def tables_present(spark: SparkSession, database: str, names=STAGE_TABLES) -> DataFrame:
    """Which refresh tables exist in ``database``."""
    rows = [(n, TB.table_exists(spark, _t(database, n))) for n in names]
    return spark.createDataFrame(rows, "table_name string, present boolean")


def on_demand_monthly(spark: SparkSession, raw_table: str, monthly_table: str) -> DataFrame:
    """Build and store the monthly table from a loaded raw table, replacing
    any earlier one; the write completes (or raises) before returning."""
    TB.replace_table(S.build_monthly(spark.table(raw_table)), monthly_table)
    return spark.table(monthly_table)


def load_append_and_count(spark: SparkSession, extract: DataFrame | str, table: str) -> DataFrame:
    """Append an extract to a raw table and report its total rows afterwards."""
    TB.load_append(spark, extract, table)
    n = spark.table(table).count()
    return spark.createDataFrame([(n,)], "num_rows bigint")


def refresh_from_responses(spark: SparkSession, answers: DataFrame, database: str, work_dir: str) -> DataFrame:
    """End to end from API answers: land the good ones as CSV files, quarantine
    bad answers and lines, store the parsed rows and run the daily refresh over
    them.  Files are in ``landed``, the rest in ``quarantine`` of ``work_dir``."""
    validated = validate_answers(answers)
    validated.where(~F.col("ok")).select("response_id", "request_id", "reason", "body").write.parquet(
        f"{work_dir}/quarantine/answers")
    landed = with_checks(landed_answers(answers)).checkpoint()
    land_bodies(landed.withColumn("landed", F.lit(True)), f"{work_dir}/landed").write.parquet(f"{work_dir}/report")
    quarantine_lines(landed).write.parquet(f"{work_dir}/quarantine/lines")
    TB.replace_table(parse_landed(landed), _t(database, "parsed_raw"))
    return daily_full_refresh(spark, spark.table(_t(database, "parsed_raw")), database)


def mart_all_tables(raw: DataFrame) -> DataFrame:
    """The mart of every statistical table at once, each table with its own
    section dimension (a header seen in one table never names another's)."""
    carry = ("stats_id",)
    monthly = S.build_monthly(raw, carry=carry)
    classified = S.build_classified(monthly, carry=carry)
    dim = S.build_section_dim(monthly, carry=carry)
    return S.build_mart(classified, dim, sort=False, carry=carry)


def store_mart_by_table(mart: DataFrame, path: str) -> None:
    """Store a multi-table mart partitioned by statistical table.

    Rows are rebalanced on the table id first: adaptive execution packs small
    tables into few files and splits a table holding a large share of the
    rows across several tasks.
    """
    mart.hint("rebalance", "stats_id").write.mode("errorifexists").partitionBy("stats_id").parquet(path)


MART_UPSERT_COLUMNS = (
    "stats_id", "tab_code", "area_code", "industry", "date", "item", "area", "unit",
    "large_category", "middle_category", "middle_category_name", "value", "landed_at",
)


def landing_batches(records: DataFrame) -> DataFrame:
    """Mart rows of raw records with their place among revisions, keeping what
    the monthly and classification stages keep."""
    m = monthly_records(records)
    m = m.where(L.kept_after_subitems("industry"))
    m = S.with_classification(m)
    m = m.where(F.col("middle_category").isNotNull() | (F.col("middle_category_name") == OTHER))
    cols = [c for c in MART_UPSERT_COLUMNS] + ["line_no", "request_id"]
    return m.select(*cols)


def merge_landing_batch(batch: DataFrame, store_path: str) -> None:
    """Merge landed rows (of :func:`landing_batches`) into the keyed mart store.

    A landing day may arrive in portions; merging rows again changes nothing."""
    revision_store.merge(batch, store_path)


def read_mart_store(batches: DataFrame, store_path: str) -> DataFrame:
    """Rows of the mart store, one per series month; ``batches`` gives the schema."""
    latest = revision_store.read_latest(batches.sparkSession, store_path, LATEST_KEY, batches.schema)
    return latest.select(*MART_UPSERT_COLUMNS)


def mart_upsert_by_landing(records: DataFrame, store_path: str) -> DataFrame:
    """Merge the landing days of ``records`` into the keyed mart store at
    ``store_path`` and return its rows, one per series month."""
    batches = landing_batches(records)
    merge_landing_batch(batches, store_path)
    return read_mart_store(batches, store_path)


def compact_mart_store(records: DataFrame, store_path: str) -> DataFrame:
    """Rewrite the mart store with current rows alone.

    Returns the files that were superseded, for an operator to remove;
    ``records`` gives the schema."""
    return revision_store.compact(records.sparkSession, store_path, LATEST_KEY, landing_batches(records).schema)
