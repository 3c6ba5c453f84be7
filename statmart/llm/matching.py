"""Pick documents by id without moving their texts where that is possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Up to this many ids, some 50 MB, go to every task; more are joined by shuffle.
MAX_BROADCAST_IDS = 2_000_000


def match_documents(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is in ``ids``, or is not (``left_anti``).

    The ids are stored and counted first.  NULL ids match nothing.
    """
    wanted = ids.select("doc_id").where(F.col("doc_id").isNotNull()).distinct().checkpoint()
    few = wanted.count() <= MAX_BROADCAST_IDS
    return docs.join(F.broadcast(wanted) if few else wanted.hint("merge"), "doc_id", how).select(docs.columns)


#: Rows of a small table with one row per source or language.
MAX_BROADCAST_RULES = 100_000


def small_side(rules: DataFrame) -> DataFrame:
    """``rules`` stored, and sent to every task if it has few rows.

    Otherwise the documents of a frequent source or language would meet in
    one task.
    """
    stored = rules.checkpoint()
    return F.broadcast(stored) if stored.count() <= MAX_BROADCAST_RULES else stored
