"""Refresh from the API: ask, check and land, and merge only what is new."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmart.operators import stages as S
from statmart.sources import revision_store
from statmart.sources.responses import land_bodies, parse_landed, validate_answers, with_header, write_quarantine
from statmart.sources.stats_api import Transport, fetch_answers, requests_from_extract

MART_KEY = ("stats_id", "item", "area", "industry", "date")
MART_VALUES = ("large_category", "middle_category", "middle_category_name", "unit", "value")


def ask_and_check(
    requests: DataFrame, transport: Transport | None, work_dir: str, credential: tuple[str, str] | None = None
) -> DataFrame:
    """Ask the API for every request and check each answer.

    Answers that are not ok go to ``quarantine`` in ``work_dir`` with their reason.
    """
    spark = requests.sparkSession
    # Waiting for answers takes the time, so even few requests go to all cores.
    asked = requests_from_extract(requests).repartition(spark.sparkContext.defaultParallelism, "request_id")
    answers = fetch_answers(asked, transport, credential).withColumn("response_id", F.col("request_id"))
    checked = validate_answers(answers, carry=("status", "error", "fetched_at", "body"))
    unanswered = F.col("status").isNull() & F.col("error").isNull()
    checked = checked.withColumn("reason", F.when(unanswered, "no_answer").otherwise(F.col("reason")))
    # Stored once, because reading an answer again would ask for it again.
    checked.write.parquet(f"{work_dir}/answers")
    stored = spark.read.parquet(f"{work_dir}/answers")
    write_quarantine(stored, f"{work_dir}/quarantine")
    return stored


def fetch_and_validate(
    requests: DataFrame,
    transport: Transport | None,
    landing_dir: str,
    work_dir: str,
    credential: tuple[str, str] | None = None,
) -> DataFrame:
    """Ask the API for every request, check each answer and land the good ones.

    Good bodies replace ``<request_id>.csv`` in ``landing_dir``; a request
    without a good answer keeps its earlier file.  Returns one row per
    request with ``status, ok, reason, data_lines, bad_lines, body``.
    """
    stored = ask_and_check(requests, transport, work_dir, credential)
    land_bodies(stored.where("ok").withColumn("landed", F.lit(True)), landing_dir).write.parquet(f"{work_dir}/landed")
    return stored.select("request_id", "status", "ok", "reason", "data_lines", "bad_lines", "body")


def query_api(
    requests: DataFrame,
    transport: Transport | None,
    work_dir: str,
    item: tuple[str, str],
    area: tuple[str, str],
    credential: tuple[str, str] | None = None,
) -> DataFrame:
    """Rows of one item and area, as (code, label), from the live API.

    Only requests that can hold such rows are sent: those for the item, and for
    the area or for all areas.  The codes reach the scan of the requests as
    filters.  Answers are stored once, so the result may be read repeatedly.
    """
    code = F.col("area_code")
    able = requests.where((F.col("tab_code") == item[0]) & ((code == area[0]) | code.isNull()))
    good = ask_and_check(able, transport, work_dir, credential).where("ok")
    # Compressed answers look small to Spark, which would broadcast their bodies.
    known = good.hint("merge").join(able.select("request_id", "stats_id"), "request_id")
    lines = parse_landed(with_header(known), carry=("stats_id",))
    return lines.where((F.col("item") == item[1]) & (F.col("area") == area[1])).select(
        "request_id", "line_no", "stats_id", "industry", "period", "unit", "value")


def due_requests(requests: DataFrame, tables: DataFrame, records: DataFrame) -> DataFrame:
    """Requests whose table was updated after all that landed for them.

    A request without an area asks for all areas of its table and item.
    Requests of unknown tables are never due.
    """
    updated = tables.groupBy("stats_id").agg(F.max("updated_at").alias("updated_at"))
    by_area = records.groupBy("stats_id", "tab_code", "area_code").agg(F.max("landed_at").alias("area_landed"))
    by_item = by_area.groupBy("stats_id", "tab_code").agg(F.max("area_landed").alias("item_landed"))
    landed = F.when(F.col("area_code").isNull(), F.col("item_landed")).otherwise(F.col("area_landed"))
    joined = requests.join(updated, "stats_id").join(by_area, ["stats_id", "tab_code", "area_code"], "left").join(
        by_item, ["stats_id", "tab_code"], "left")
    return joined.where(landed.isNull() | (F.col("updated_at") > landed)).select(requests.columns)


def _mart_rows(raw: DataFrame, fetched: bool, *order: Column) -> DataFrame:
    """Classified monthly rows with their place among revisions of a month."""
    revision = F.struct(F.lit(fetched).alias("fetched"), *[c.alias(f"order_{i}") for i, c in enumerate(order)])
    monthly = S.build_monthly(raw.withColumn("revision", revision), carry=("stats_id", "revision"))
    rows = S.build_classified(monthly, carry=("stats_id", "revision", "industry"))
    return rows.select(*MART_KEY, *MART_VALUES, "revision")


def merge_records(records: DataFrame, store: str) -> None:
    """Put records loaded earlier into the mart store."""
    order = F.col("landed_at"), F.col("line_no").cast("long"), F.col("request_id")
    revision_store.merge(_mart_rows(records, False, *order), store)


def merge_answers(requests: DataFrame, answers: DataFrame, store: str) -> DataFrame:
    """Merge good answers into the mart store and return the whole mart.

    ``answers`` are rows of :func:`fetch_and_validate`.  Fetched rows replace
    earlier records, and later requests replace earlier ones.  Merging the same
    answers again changes nothing.
    """
    # Compressed answers look small to Spark, which would broadcast their bodies.
    good = answers.where("ok").hint("merge").join(requests.select("request_id", "stats_id", "requested_at"), "request_id")
    lines = parse_landed(with_header(good), carry=("stats_id", "requested_at"))
    order = F.col("requested_at"), F.col("request_id"), F.col("line_no").cast("long")
    rows = _mart_rows(lines, True, *order)
    revision_store.merge(rows, store)
    mart = revision_store.read_latest(requests.sparkSession, store, MART_KEY, rows.schema, ["revision"])
    return mart.select(*MART_KEY, *MART_VALUES, F.col("revision.fetched").alias("fetched"))
