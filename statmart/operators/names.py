"""Match misspelt names with official ones.

Two names within an edit distance of two become equal when at most two
characters are left out of each.  So both sides are joined on what remains of
their beginnings without up to two characters, instead of comparing all names
with each other; the distance of whole names decides.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

MAX_DISTANCE = 2
#: Characters of a name that the index covers.  It stays exact: what two names
#: have in common within this many characters is short of them by no more edits
#: than the names are apart.
INDEXED = 14


@F.pandas_udf(StringType())
def compared_form(names: pd.Series) -> pd.Series:
    """Names in NFKC without white space at both ends."""
    return names.map(lambda name: unicodedata.normalize("NFKC", name).strip(), na_action="ignore")


def _without_one(text: Column) -> Column:
    """All results of leaving one character out of ``text``."""
    left_out = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.when(F.length(text) > 0, left_out).otherwise(F.array().cast("array<string>"))


def _keys(name: str) -> Column:
    """Hashes of the beginning of a name without up to two characters."""
    start = F.substring(name, 1, INDEXED)
    one = _without_one(start)
    forms = F.concat(F.array(start), one, F.flatten(F.transform(one, _without_one)))
    return F.explode(F.array_distinct(F.transform(forms, lambda f: F.xxhash64(f))))


def match_misspelt_names(names: DataFrame) -> DataFrame:
    """``name, match, distance`` of every distinct name that is not official.

    ``names`` has ``name`` and ``official``; NULL names are left out, and NULL in
    ``official`` means no.  ``match`` is the nearest official name in its
    compared form, the first by code point of several; it is NULL, like
    ``distance``, if none is within ``MAX_DISTANCE`` edits.
    """
    known = F.coalesce("official", F.lit(False))
    forms = names.where(F.col("name").isNotNull()).select("name", known.alias("official")).distinct().withColumn("form", compared_form("name"))
    typed = forms.where(~F.col("official")).select("name", "form")
    official = forms.where("official").select(F.col("form").alias("match")).distinct()
    # Spark takes exploded rows for as small as their names, and would broadcast them.
    pairs = typed.select("form").distinct().select("form", _keys("form").alias("key")).hint("merge").join(
        official.select("match", _keys("match").alias("key")), "key")
    near = pairs.where(F.abs(F.length("form") - F.length("match")) <= MAX_DISTANCE).withColumn(
        "distance", F.levenshtein("form", "match", MAX_DISTANCE)).where("distance >= 0")
    best = near.groupBy("form").agg(F.min(F.struct("distance", "match")).alias("best"))
    return typed.join(best, "form", "left").select("name", "best.match", "best.distance")
