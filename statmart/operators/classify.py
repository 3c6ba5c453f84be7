"""Predict the kind and section of industry labels nobody has reviewed.

Reviews (label, kind, section) are noisy and repeat labels, so the model is
a set of majority votes, learned with grouped counts:

1. text votes: reviews grouped by the label's core text (trailing spaces,
   ideographic spaces and a trailing revision mark removed);
2. shape votes: reviews grouped by the label's shape (class of the first
   character, number of leading ASCII digits, whether it reads "of which"),
   backed off to the first character's class alone for unseen shapes;
3. section votes per two-digit division code, used for predicted divisions
   when enough reviews agree; otherwise the published section ranges.

A label's kind comes from its text vote when its core text was reviewed,
else from its shape vote.  Every step is a grouped aggregation or a join;
the shape model has at most a few dozen rows and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmart.functions import labels as L
from statmart.functions.taxonomy import SECTION_LETTERS

KINDS = ("section", "division", "subitem", "total", "other", "unknown")
# Trailing blanks (ASCII or ideographic) and a trailing revision mark.
_DECORATION = "[ 　]+$|（改）$"


def core_text(c: Column | str) -> Column:
    """Label without trailing spaces, ideographic spaces and revision mark."""
    c = F.col(c) if isinstance(c, str) else c
    once = F.regexp_replace(c, _DECORATION, "")
    return F.regexp_replace(once, _DECORATION, "")


def shape_columns(c: Column | str) -> dict[str, Column]:
    """Shape features of a label's core text."""
    t = core_text(c)
    first = F.substring(t, 1, 1)
    first_class = (
        F.when(F.length(t) == 0, "empty")
        .when(first.rlike("^[0-9]"), "digit")
        .when(first.rlike("^[０-９]"), "wide_digit")
        .when(first.rlike("^[Ａ-Ｚａ-ｚ]"), "wide_letter")
        .when(first.rlike("^[A-Za-z]"), "letter")
        .otherwise("other")
    )
    digits = F.least(F.coalesce(F.length(F.regexp_substr(t, F.lit("^[0-9]+"))), F.lit(0)), F.lit(3))
    return {"f_first": first_class, "f_digits": digits, "f_of_which": F.coalesce(t.contains("うち"), F.lit(False))}


SHAPE = ("f_first", "f_digits", "f_of_which")


def _majority(df: DataFrame, key, value: str, out: str) -> DataFrame:
    """Most frequent non-NULL ``value`` per key (ties: the greatest value)."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*key, value).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(*key).agg(
        F.max(F.struct("_n", value)).alias("_b"), F.sum("_n").alias("_total")
    )
    return best.select(*key, F.col(f"_b.{value}").alias(out), F.col("_b._n").alias(f"{out}_votes"),
                       F.col("_total").alias(f"{out}_reviews"))


def train(reviews: DataFrame) -> dict[str, DataFrame]:
    """Learn the vote tables from reviews (industry, kind, section)."""
    r = reviews.where(F.col("industry").isNotNull()).withColumn("core", core_text("industry"))
    r = r.withColumns(shape_columns("industry"))
    r = r.withColumn("code", L.division_code("core"))
    return {
        "text_kind": _majority(r, ["core"], "kind", "text_kind"),
        "text_section": _majority(r, ["core"], "section", "text_section"),
        "shape_kind": _majority(r, list(SHAPE), "kind", "shape_kind"),
        "first_kind": _majority(r, ["f_first"], "kind", "first_kind"),
        "code_section": _majority(r.where(F.col("kind") == "division"), ["code"], "section", "code_section"),
        "kind_section": _majority(r, ["kind"], "section", "kind_section"),
    }


def predict(labels: DataFrame, model: dict[str, DataFrame], min_votes: int = 2) -> DataFrame:
    """Kind and section for a frame of distinct ``industry`` labels."""
    df = labels.withColumn("core", core_text("industry")).withColumns(shape_columns("industry"))
    df = df.withColumn("code", L.division_code("core"))
    df = df.join(model["text_kind"], "core", "left").join(model["text_section"], "core", "left")
    # Shape tables are bounded by the feature space, not by data: at most
    # 6 first-character classes x 4 digit counts x 2, and 6 rows.
    df = df.join(F.broadcast(model["shape_kind"]), list(SHAPE), "left")
    df = df.join(F.broadcast(model["first_kind"]), ["f_first"], "left")
    df = df.join(model["code_section"], "code", "left")
    kind = F.coalesce("text_kind", "shape_kind", "first_kind", F.lit("unknown"))
    df = df.withColumn("kind", kind)
    df = df.join(model["kind_section"].select("kind", "kind_section"), "kind", "left")
    trusted_code_vote = (F.col("code_section_votes") >= min_votes) & (
        F.col("code_section_votes") * 3 >= F.col("code_section_reviews") * 2
    )
    df = L.with_nfkc_character(df.withColumn("_first", L.first_character("core")), "_first", "_key")
    key = F.col("_key")
    section = (
        F.when(F.col("kind") == "division",
               F.when(trusted_code_vote, F.col("code_section")).otherwise(L.section_of("code")))
        .when(F.col("kind") == "section",
              F.when(key.isin(list(SECTION_LETTERS)), key).otherwise(F.col("text_section")))
        .when(F.col("kind") == "subitem", F.col("kind_section"))
    )
    return df.select("industry", "kind", section.alias("section"))


def classify_new_labels(reviews: DataFrame, records: DataFrame) -> DataFrame:
    """Predictions for every distinct non-NULL label that was never reviewed."""
    labels = records.select("industry").where(F.col("industry").isNotNull()).distinct()
    reviewed = reviews.select("industry").where(F.col("industry").isNotNull()).distinct()
    unseen = labels.join(reviewed, "industry", "left_anti")
    return predict(unseen, train(reviews))
