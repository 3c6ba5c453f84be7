"""Mix sources to target weights without sorting the documents.

Every document has a fixed place on a hash scale.  A source that needs more
than its own size takes every document a whole number of times; what is left
of its target goes to the documents below a threshold on the scale.
Histograms of words by source and hash bucket find the threshold: the first
gives the bucket in which the budget runs out, the next ones divide only that
bucket.  Where a long document stands at the threshold, what it leaves of the
budget goes to documents beyond that fit, by a threshold of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmart.llm.matching import small_side

#: A word is a run of characters other than space and the ASCII controls 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"
#: Bits of the hash that each histogram adds, and the number of histograms.
BITS, LEVELS = 10, 3
#: No source gives more than this many times its own size.
MAX_REPEATS = 3
#: Thresholds of a source, each for documents that fit into what is left.
PASSES = 4


def word_count(text: Column) -> Column:
    """Number of words; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def hash_place(doc_id: Column, levels: int = LEVELS) -> Column:
    """Place of a document on the scale, to ``levels`` times ``BITS`` bits."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - BITS * levels)


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Sources in code point order, NULL last, weigh 1, 2, 3, 1, ...  They share
    the words of all sources by weight, up to ``MAX_REPEATS`` times their own
    size; what exceeds that is shared among the others.  With sources ordered
    by cap over weight, the words for one unit of weight are the largest of
    (words left by the sources before) / (weight of this and later sources).
    The windows see one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cap = MAX_REPEATS * F.col("source_size")
    weighted = per_source.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)
    by_ratio = Window.orderBy(cap / F.col("weight"), F.col("source"))
    rest, everything = by_ratio.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    before = F.coalesce(F.sum(cap).over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("source_size").over(everything) - before
    shares = weighted.withColumn("unit", left / F.sum("weight").over(rest))
    target = F.least(cap.cast("double"), F.col("weight") * F.max("unit").over(everything))
    return shares.select("source", "source_size", target.alias("target"))


def _thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Where on the hash scale each source's budget runs out.

    ``budgets`` has ``source, left`` and, to say which documents count, ``longest``
    and ``start``, a place on the scale.  Returns ``source, longest, place, left, words``: the
    budget left before the last bucket, and the words of that bucket, which
    holds a document or few.
    """
    edge = budgets.withColumn("prefix", F.lit(0).cast("long"))
    for level in range(1, LEVELS + 1):
        place = sizes.select("source", "size", hash_place(F.col("doc_id")).alias("whole_place"), hash_place(F.col("doc_id"), level).alias("place"))
        s, e = place.alias("s"), edge.alias("e")
        inside = F.col("s.source").eqNullSafe(F.col("e.source")) & (F.shiftrightunsigned("s.place", BITS) == F.col("e.prefix")) & (
            F.col("s.size") <= F.col("e.longest")) & (F.col("s.whole_place") >= F.col("e.start"))
        kept = ["longest", "start", "left"]
        histogram = s.join(e, inside).groupBy("s.source", "s.place").agg(
            F.sum("size").alias("words"), *[F.first(f"e.{c}").alias(c) for c in kept])
        by_source = Window.partitionBy("source")
        upto = histogram.withColumns({"upto": F.sum("words").over(by_source.orderBy("place")), "last": F.max("place").over(by_source)})
        # The first bucket that the budget does not cover whole, or else the last.
        edge = upto.where((F.col("upto") > F.col("left")) | (F.col("place") == F.col("last"))).groupBy("source").agg(
            F.min_by(F.struct("place", "longest", "start", (F.col("left") - F.col("upto") + F.col("words")).alias("left"), "words"),
                     "place").alias("b"),
        ).select("source", F.col("b.place").alias("prefix"), "b.longest", "b.start", "b.left", "b.words")
    return edge.select("source", "longest", F.col("prefix").alias("place"), "left", "words")


def mix_rules(sizes: DataFrame) -> DataFrame:
    """One row per source: ``source, source_size, target, whole, fits``.

    A document is taken ``whole`` times, and once more if for one of ``fits`` it has
    at most ``longest`` words and its hash place is smaller than ``below``.
    ``sizes`` has ``doc_id, source, size``; it is read once for each histogram,
    so callers store it first.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rules = source_targets(sizes).withColumn("whole", whole.cast("int")).checkpoint()
    left = F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))
    start = F.lit(0).cast("long").alias("start")
    found = _thresholds(sizes, rules.select("source", left.alias("left"), F.lit(2**62).alias("longest"), start)).checkpoint()
    passes = found.withColumn("number", F.lit(0))
    for number in range(1, PASSES):
        rest = found.select("source", "left", F.floor("left").alias("longest"), F.col("place").alias("start"))
        found = _thresholds(sizes, rest).checkpoint()
        passes = passes.unionByName(found.withColumn("number", F.lit(number)))

    # End where the budget is met best, with or without the last bucket.
    ends = F.inline(F.array(
        F.struct(F.col("left").alias("missed"), F.lit(0).alias("taken")),
        F.struct(F.abs(F.col("words") - F.col("left")).alias("missed"), F.lit(1).alias("taken"))))
    best = passes.select("source", "number", ends).groupBy("source").agg(
        F.min(F.struct("missed", "number", "taken")).alias("end")).alias("b")
    p, r = passes.alias("p"), rules.alias("r")
    last = F.when(F.col("p.number") == F.col("b.end.number"), F.col("b.end.taken")).otherwise(0)
    used = p.join(best, F.col("p.source").eqNullSafe(F.col("b.source"))).where("p.number <= b.end.number")
    fits = used.groupBy("p.source").agg(
        F.collect_list(F.struct("p.longest", (F.col("p.place") + last).alias("below"))).alias("fits")).alias("f")
    return r.join(fits, F.col("r.source").eqNullSafe(F.col("f.source")), "left").select("r.*", "f.fits")


def _times(doc_id: Column, size: Column) -> Column:
    more = F.exists("fits", lambda f: (size <= f.longest) & (hash_place(doc_id) < f.below))
    return F.col("whole") + F.coalesce(more, F.lit(False)).cast("int")


def mix_sizes(sizes: DataFrame) -> DataFrame:
    """How much of each document the mix takes.

    Returns ``doc_id, source, size, source_size, target, times, taken``.
    Documents without words are taken zero words of; a NULL source is a source
    like any other; rows that repeat a ``doc_id`` are taken alike.
    """
    s, r = sizes.alias("s"), small_side(mix_rules(sizes)).alias("r")
    joined = s.join(r, F.col("s.source").eqNullSafe(F.col("r.source")), "left")
    return joined.select(
        "s.doc_id", "s.source", "s.size", "r.source_size", "r.target", _times(F.col("s.doc_id"), F.col("s.size")).alias("times"),
    ).withColumn("taken", F.col("size") * F.col("times"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size`` of every document, stored for repeated reads."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix with their own columns, repeated as often as taken."""
    rules = small_side(mix_rules(document_sizes(docs))).alias("r")
    packed = docs.select(F.struct("*").alias("document"), "doc_id", "source", word_count(F.col("text")).alias("size")).alias("d")
    joined = packed.join(rules, F.col("d.source").eqNullSafe(F.col("r.source")), "left")
    copies = F.explode(F.sequence(F.lit(1), F.col("times")))
    taken = joined.select("document", _times(F.col("doc_id"), F.col("d.size")).alias("times")).where(F.col("times") > 0)
    return taken.select("document", copies).select("document.*")
