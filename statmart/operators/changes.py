"""What a refresh altered in the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGE_KEY = ("mart_id", "item", "area", "unit", "middle_category", "middle_category_name", "date")
#: Rows that one task compares, about.
ROWS_PER_TASK = 500_000


def mart_changes(versions: DataFrame, old: int = 1, new: int = 2) -> DataFrame:
    """Series months that differ between two versions of each mart.

    Few rows repeat, so they are sent to their key first and counted there: tasks
    that read files would hold nearly all their rows.  NULLs are equal to each other.  A key is
    ``added``, ``removed`` or ``changed``, with the rows and the sum of values
    that it had in both versions.
    """
    is_old, is_new = F.col("version") == old, F.col("version") == new
    parts = -(-versions.count() // ROWS_PER_TASK) or 1
    sent = versions.where(is_old | is_new).repartition(parts, *CHANGE_KEY)
    rows = sent.groupBy(*CHANGE_KEY, "large_category", "large_category_name", "value").agg(
        F.count_if(is_old).alias("n_old"), F.count_if(is_new).alias("n_new"))

    def total(n: str):
        return F.sum(F.when(F.col(n) > 0, F.col("value") * F.col(n)))

    keys = rows.groupBy(*CHANGE_KEY).agg(
        F.sum("n_old").alias("old_rows"), F.sum("n_new").alias("new_rows"), total("n_old").alias("old_value"),
        total("n_new").alias("new_value"), F.bool_or(F.col("n_old") != F.col("n_new")).alias("differs"))
    change = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("changed")
    return keys.where("differs").select(*CHANGE_KEY, change.alias("change"), "old_rows", "new_rows", "old_value", "new_value")
