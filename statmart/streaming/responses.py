"""Ingest statistics API answers continuously into raw rows.

Every micro-batch is validated: usable answers are parsed into raw rows and
bad answers go to a quarantine folder.  The raw store keeps, per request,
only the rows of its usable answer with the highest attempt: a later good
answer replaces an earlier one, a later bad answer removes nothing, and a
good answer without data lines replaces earlier rows with none.  Each good
answer also stores one marker row (no line number), so that answer is known
even when it carries no lines.

Every micro-batch is its own partition of the store, and reading picks each
request's answer.  A batch replayed after a restart replaces its own rows and
touches no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statmart.sources.latest_store import BATCH, read_batches, write_batches
from statmart.sources.responses import RAW_COLUMNS, parse_landed, validate_answers, with_header
from statmart.streaming.common import run_to_end

STORE_SCHEMA = (
    "request_id bigint, line_no int, item string, industry string, area string, period string, "
    "unit string, value bigint, response_id bigint, attempt int"
)


def _best_rows(rows: DataFrame) -> DataFrame:
    """Rows of each request's answer with the highest (attempt, response_id)."""
    best = rows.groupBy("request_id").agg(F.max(F.struct("attempt", "response_id")).alias("_b")).select(
        "request_id", F.col("_b.response_id").alias("response_id"))
    return rows.join(best, ["request_id", "response_id"], "left_semi")


def merge_answers_batch(store_path: str, quarantine_path: str):
    """foreachBatch function storing the rows of good answers and setting bad
    answers aside."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        good = with_header(batch).where(F.coalesce((F.col("status") == 200) & F.col("header_ok"), F.lit(False)))
        parsed = parse_landed(good, carry=("response_id", "attempt"))
        markers = good.select("request_id", "response_id", "attempt")
        rows = parsed.unionByName(markers, allowMissingColumns=True)
        write_batches(rows.withColumn(BATCH, F.lit(batch_id)), store_path)
        bad = validate_answers(batch).where(~F.col("ok")).select("response_id", "request_id", "reason", "body")
        write_batches(bad.withColumn(BATCH, F.lit(batch_id)), quarantine_path)

    return merge


def read_stream_raw(spark: SparkSession, store_path: str) -> DataFrame:
    """The raw rows of each request's best answer (markers left out)."""
    stored = read_batches(spark, store_path, StructType.fromDDL(STORE_SCHEMA))
    return _best_rows(stored).where(F.col("line_no").isNotNull()).select(*RAW_COLUMNS)


def stream_responses_to_raw(answers: DataFrame, store_path: str, quarantine_path: str, checkpoint: str) -> DataFrame:
    """Run the answer stream into the raw store; return the raw rows."""
    run_to_end(answers, merge_answers_batch(store_path, quarantine_path), checkpoint, "responses_to_raw")
    return read_stream_raw(answers.sparkSession, store_path)
