"""Toxic passages as maximum-scoring segments over word log-odds.

Reviewed documents teach how much likelier each word is in toxic text, with a
Dirichlet prior that holds back rare words.  Words with significant odds score
them; every other word costs a little, so passages end where the toxic words
do.  A linear scan finds all maximal segments of a text.  Extreme-value
statistics tell how many segments of such a score chance alone would give in
a clean text of that length, which makes long and short documents comparable.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.llm.near_duplicates import find_components

#: Reviewed documents that the model learns from at most, chosen by hash.
MAX_TRAINING = 200_000
#: Weight of the prior as a share of a word's own count, and at least: without
#: that, the odds of a word that clean text never holds would have no bound.
PRIOR_SHARE, MIN_PRIOR = 0.01, 1.0
#: A word scores only if it is this many standard deviations from being as
#: frequent in clean text.
MIN_Z = 4.0
#: Score of every other word.
STEP = -0.1
#: Passages that chance gives more often than this per text are not reported.
MAX_EXPECTED = 0.35
WORD = r"[\p{L}]+"
_WORD = re.compile(r"[^\W\d_]+")

PASSAGES = "array<struct<first_word:long,last_word:long,score:double,expected:double,text:string>>"


@dataclass
class ToxicityModel:
    """Word scores with the parameters of chance segments in clean text:
    a text of n words has ``k * n * exp(-decay * s)`` segments of score s."""

    scores: dict[str, float]
    decay: float = 1.0
    k: float = 1.0


def _words(text):
    return F.regexp_extract_all(F.lower(text), F.lit(f"({WORD})"))


def one_of_each_copy(reviewed: DataFrame) -> DataFrame:
    """``doc_id, toxic`` without near copies, whose words would count often.

    Of each group of near copies one toxic and one clean text stay, as what
    they differ in tells most.
    """
    groups = find_components(reviewed).select("doc_id", "component_id").distinct()
    found = reviewed.select("doc_id", "toxic").join(groups, "doc_id")
    return found.groupBy("component_id", "toxic").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "toxic")


def word_log_odds(texts: DataFrame) -> DataFrame:
    """``word, toxic, clean, odds, z`` from rows of ``text, toxic``.

    Words count once per document, so that one text's pet word weighs little.
    ``z`` is the signed root of the likelihood ratio against equal rates.  It
    holds for words that one side lacks, where standard errors have no limit.
    """
    word = F.explode(F.array_distinct(_words(F.col("text"))))
    toxic, clean = F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") != 1)
    counts = texts.select("toxic", word.alias("word")).groupBy("word").agg(toxic.alias("toxic"), clean.alias("clean"))
    counts = counts.checkpoint()
    n_toxic, n_clean = (float(x or 0) for x in counts.agg(F.sum("toxic"), F.sum("clean")).first())
    n = F.col("toxic") + F.col("clean")
    prior = F.greatest(PRIOR_SHARE * n, F.lit(MIN_PRIOR))

    def share(size):
        return size / max(n_toxic + n_clean, 1.0)

    def log_rate(count, size):
        """The prior alone gives both sides the same rate."""
        return F.log(count + prior * share(size)) - F.log(F.lit(max(size, 1.0)))

    def surprise(count, size):
        return F.when(count > 0, count * F.log(count / (n * share(size)))).otherwise(0.0)

    odds = log_rate(F.col("toxic"), n_toxic) - log_rate(F.col("clean"), n_clean)
    ratio = surprise(F.col("toxic"), n_toxic) + surprise(F.col("clean"), n_clean)
    z = F.signum("odds") * F.sqrt(2 * F.greatest(ratio, F.lit(0.0)))
    return counts.withColumn("odds", odds).withColumn("z", z)


def _decay(rates: np.ndarray, scores: np.ndarray) -> float:
    """The positive root of sum(rate * exp(decay * score)) = 1 over clean words."""
    def excess(x: float) -> float:
        return float((rates * np.exp(x * scores)).sum() + (1 - rates.sum()) * math.exp(x * STEP)) - 1

    low, high = 1e-3, 1.0
    while excess(high) < 0 and high < 64:
        low, high = high, 2 * high
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return high


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the documents that ``labels`` (``doc_id, toxic``) covers.

    At most ``MAX_TRAINING`` labels are used, so the words they give are
    bounded too.  Without toxic or without clean documents no word scores.
    """
    reviewed = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = reviewed.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING).checkpoint()
    texts = docs.select("doc_id", "text")
    single = one_of_each_copy(texts.join(F.broadcast(chosen), "doc_id")).checkpoint()
    words = word_log_odds(texts.join(F.broadcast(single), "doc_id"))
    telling = words.where((F.col("z") > MIN_Z) & (F.col("odds") > -STEP)).orderBy("word").collect()
    if not telling:
        return ToxicityModel({})
    n_clean = max(float(words.agg(F.sum("clean")).first()[0] or 0), 1.0)
    rates = np.array([r["clean"] + 0.5 for r in telling]) / n_clean
    scores = np.array([r["odds"] for r in telling])
    decay = _decay(rates, scores)
    # Telling words stand alone in clean text: each is a segment of its score.
    k = float(rates.sum() / np.exp(-decay * np.average(scores, weights=rates)))
    return ToxicityModel(dict(zip((r["word"] for r in telling), map(float, scores))), decay, k)


def maximal_segments(hits: list[tuple[int, float]]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a text, in linear time.

    ``hits`` has position and score of the words that score above 0, in order;
    all others score ``STEP``.  Returns first word, last word and score.  Each
    candidate keeps the running total before and after it; a new one joins
    back to the last candidate that started lower, if that also ended lower.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, total before, total after
    total, last = 0.0, -1
    for at, score in hits:
        before = total + STEP * (at - last - 1)
        total, last = before + score, at
        new = (at, at, before, total)
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= new[2]:
                j -= 1
            if j < 0 or found[j][3] >= new[3]:
                found.append(new)
                break
            new = (found[j][0], new[1], found[j][2], new[3])
            del found[j:]
    return [(a, b, right - left) for a, b, left, right in found]


def score_text(text: str | None, model: ToxicityModel) -> tuple[float, list[tuple]]:
    """A text's toxicity from 0 to 1 and its significant passages."""
    spans = _WORD.findall((text or "").lower())
    hits = [(i, model.scores[w]) for i, w in enumerate(spans) if w in model.scores]
    if not hits:
        return 0.0, []
    segments = [(a, b, s, model.k * len(spans) * math.exp(-model.decay * s)) for a, b, s in maximal_segments(hits)]
    passages = [(a, b, s, e, " ".join(spans[a : b + 1])) for a, b, s, e in segments if e <= MAX_EXPECTED]
    return math.exp(-min(e for *_, e in segments)), passages


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``found``: a struct of ``score`` and ``passages``.

    The score is the chance that a clean text of this length has no segment
    as strong as the strongest one.  NULL and empty texts score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = ("first_word", "last_word", "score", "expected", "text")
        for batch in texts:
            rows = [score_text(t, shared.value) for t in batch]
            yield pd.DataFrame({"score": [s for s, _ in rows], "passages": [[dict(zip(names, p)) for p in ps] for _, ps in rows]})

    return docs.withColumn("found", F.pandas_udf(score, f"score double, passages {PASSAGES}")("text"))
