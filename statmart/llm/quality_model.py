"""Text quality as perplexity under a character n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model of order 4 over the
characters themselves.  Its counts, joined with the totals of their contexts,
stay in a table that is spread by n-gram and grows with the trusted text.
Documents are scored in blocks of a few megabytes: the distinct n-grams of a
block are joined with the table, and the rows found return to the block.  A
document is kept if its perplexity is not above a high quantile of what
trusted documents of its language have, or, where there are few of those, not
far above the median of its language.  One in five trusted documents is left
out of the model for this, since a text that it has seen looks more usual
than an equally good new one.

An n-gram is a long of 16 bits for each UTF-16 unit, the last one lowest.
Shorter n-grams leave the upper bits 0, which no unit is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.llm.matching import match_documents, small_side

ORDER = 4
UNIT_BITS = 16
#: Stands before the start of a text.
START = 1
#: Trusted documents up to this quantile of perplexity mark what is usual.
QUANTILE = 0.99
#: Perplexity may exceed that quantile by this factor.  Text that reviewers
#: reject exceeds it at least twofold; clean text with a password or key in it
#: reaches 1.2.
SLACK = 1.3
#: One in this many trusted documents sets limits, the others train the model.
HELD_OUT = 5
#: Languages with fewer such documents are judged around their own median.
MIN_TRUSTED = 100
#: Characters of average text added to each document, so that a short one is
#: not judged by a few rare words, and the loss of each.
PRIOR_CHARS, PRIOR_LOSS = 200, 2.0
#: N-grams are held for this many characters at a time to bound memory.
PIECE = 1 << 20
#: Bytes of text in a block of documents, on average.
BLOCK_BYTES = 16 << 20


def ngram_codes(text: str | None) -> Iterator[np.ndarray]:
    """The n-gram that ends at each UTF-16 unit, in pieces."""
    units = np.frombuffer((text or "").encode("utf-16-le", "surrogatepass"), np.uint16)
    units = np.concatenate([np.full(ORDER - 1, START, np.uint16), np.maximum(units, START)])
    for start in range(0, len(units) - ORDER + 1, PIECE):
        piece = units[start : start + PIECE + ORDER - 1].astype(np.uint64)
        codes = piece[: len(piece) - ORDER + 1].copy()
        for i in range(1, ORDER):
            codes <<= np.uint64(UNIT_BITS)
            codes |= piece[i : len(codes) + i]
        yield codes


def distinct_ngrams(texts: Iterable[pa.StringScalar]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct n-grams and their counts, for about ``PIECE`` characters at a time."""
    held, size = [], 0
    for text in texts:
        for codes in ngram_codes(text.as_py()):
            held.append(codes)
            size += len(codes)
            if size >= PIECE:
                yield np.unique(np.concatenate(held), return_counts=True)
                held, size = [], 0
    if held:
        yield np.unique(np.concatenate(held), return_counts=True)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for grams, n in distinct_ngrams(batch.column("text")):
            yield pa.RecordBatch.from_pydict({"gram": grams.view(np.int64), "n": n.astype(np.int64)})


def _discount(level: DataFrame) -> F.Column:
    """What to take off the counts of a level: by n-grams counted once, twice, or more often."""
    row = level.agg(*[F.count_if(F.col("n") == i) for i in (1, 2, 3, 4)]).first()
    n1, n2, n3, n4 = (max(x, 1) for x in row)
    y = n1 / (n1 + 2 * n2)
    d1, d2, d3 = (min(max(i - (i + 1) * y * b / a, 0.1), i - 0.1) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))
    return F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)


def train_model(trusted: DataFrame) -> DataFrame:
    """``gram, own, rest`` of the n-grams of all orders in ``trusted``.

    The probability of an n-gram's last character is ``own`` plus ``rest`` of
    its context times the probability under the next shorter n-gram.  N-grams
    that are missing have 0 and 1.  ``trusted`` has ``text``; NULL texts are
    left out.
    """
    texts = trusted.select("text").where(F.col("text").isNotNull())
    level = texts.mapInArrow(_count_ngrams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).checkpoint()
    levels = [level.withColumn("cut", _discount(level))]
    for k in range(ORDER - 1, 0, -1):  # lower orders count the characters seen before an n-gram
        shorter = F.col("gram").bitwiseAND(F.lit((1 << UNIT_BITS * k) - 1))
        level = level.groupBy(shorter.alias("gram")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
        levels.append(level.withColumn("cut", _discount(level)))
    counts = reduce(DataFrame.unionByName, levels).withColumn("context", F.shiftrightunsigned("gram", UNIT_BITS))
    contexts = counts.groupBy("context").agg(F.sum("n").alias("total"), F.sum("cut").alias("cuts"))
    own = counts.join(contexts, "context").select("gram", ((F.col("n") - F.col("cut")) / F.col("total")).alias("own"), F.lit(None).cast("double").alias("rest"))
    rest = contexts.select(F.col("context").alias("gram"), F.lit(None).cast("double").alias("own"), (F.col("cuts") / F.col("total")).alias("rest"))
    return own.unionByName(rest).groupBy("gram").agg(
        F.coalesce(F.max("own"), F.lit(0.0)).alias("own"), F.coalesce(F.max("rest"), F.lit(1.0)).alias("rest")).checkpoint()


def _parts(grams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each n-gram's ending of 1, 2, ... characters, and the context in it."""
    for k in range(1, ORDER + 1):
        ending = grams & np.uint64((1 << UNIT_BITS * k) - 1)
        yield ending, ending >> np.uint64(UNIT_BITS)


def _block_ngrams(block: pa.Table) -> pa.Table:
    """The distinct n-grams of all orders that scoring a block needs."""
    full = [grams for grams, _ in distinct_ngrams(block.column("text"))]
    grams = np.unique(np.concatenate(full)) if full else np.empty(0, np.uint64)
    needed = np.unique(np.concatenate([part for pair in _parts(grams) for part in pair]))
    return pa.table({"block": np.full(len(needed), block.column("block")[0].as_py()), "gram": needed.view(np.int64)})


def _score_block(block: pa.Table, model: pa.Table) -> pa.Table:
    """Perplexity of each text of a block, given the model's rows for it."""
    known = pd.Index(model.column("gram").to_numpy())
    own = np.append(model.column("own").to_numpy(), 0.0)  # the last one is for n-grams not found, at -1
    rest = np.append(model.column("rest").to_numpy(), 1.0)
    full = [grams for grams, _ in distinct_ngrams(block.column("text"))]
    grams = np.unique(np.concatenate(full)) if full else np.empty(0, np.uint64)
    prob = np.full(len(grams), 2.0**-UNIT_BITS)
    for ending, context in _parts(grams):
        prob = own[known.get_indexer(ending.view(np.int64))] + rest[known.get_indexer(context.view(np.int64))] * prob
    loss = -np.log(prob)

    def perplexity(text: str | None) -> float | None:
        if not text:
            return None
        total, size = PRIOR_LOSS * PRIOR_CHARS, PRIOR_CHARS
        for codes in ngram_codes(text):
            total += float(loss[np.searchsorted(grams, codes)].sum())
            size += len(codes)
        return float(np.exp(total / size))

    scores = pa.array((perplexity(text.as_py()) for text in block.column("text")), pa.float64())
    return block.drop_columns(["block", "text"]).append_column("perplexity", scores)


def score_texts(docs: DataFrame, model: DataFrame) -> DataFrame:
    """``docs`` with ``perplexity`` in place of ``text``; NULL without text.

    Texts move once, to their block; both steps on blocks read that shuffle.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64(*docs.columns), F.lit(size // BLOCK_BYTES + 1)).alias("block")
    blocks = docs.select(block, "*").repartition("block")
    needed = blocks.groupBy("block").applyInArrow(_block_ngrams, "block long, gram long")
    found = needed.join(model, "gram").select("block", "gram", F.col("own").cast("float"), F.col("rest").cast("float"))
    schema = docs.drop("text").withColumn("perplexity", F.lit(None).cast("double")).schema
    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(_score_block, schema)


def language_limits(scores: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """``lang, limit`` of every language in ``scores`` (``doc_id, lang, perplexity``).

    A language that the model has hardly seen has a higher perplexity in all
    its text.  Its limit lies as far above the median of its own documents as
    trusted documents of any language go above the median of theirs.
    """
    median = F.percentile_approx("perplexity", 0.5, 10_000)
    medians = small_side(scores.groupBy(F.col("lang").alias("_lang")).agg(median.alias("median")))
    same = F.col("lang").eqNullSafe(F.col("_lang"))
    trusted = scores.join(trusted_ids.select("doc_id").distinct(), "doc_id", "left_semi").join(medians, same)

    def high(value):
        return F.percentile_approx(value, QUANTILE, 10_000) * SLACK

    by_lang = trusted.groupBy("lang").agg(high(F.col("perplexity")).alias("own"), F.count(F.lit(1)).alias("n"))
    spread = trusted.agg(high(F.col("perplexity") / F.col("median")).alias("spread"))
    own = by_lang.where(F.col("n") >= MIN_TRUSTED).select("lang", "own")
    return medians.join(own, same, "left").join(F.broadcast(spread), F.lit(True), "left").select(
        F.col("_lang").alias("lang"), F.coalesce("own", F.col("median") * F.col("spread")).alias("limit"))


def judge(scores: DataFrame, limits: DataFrame) -> DataFrame:
    """``scores`` with ``limit`` and ``kept``.

    A NULL language is a language like any other.  Documents without text are
    not kept; without trusted documents all others are.
    """
    own = small_side(limits.select(F.col("lang").alias("_lang"), F.col("limit").alias("_limit")))
    joined = scores.join(own, F.col("lang").eqNullSafe(F.col("_lang")), "left")
    kept = F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("_limit"), F.lit(True))
    return joined.select(*scores.columns, F.col("_limit").alias("limit"), kept.alias("kept"))


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that reviewers labelled as good."""
    return match_documents(docs.select("doc_id", "text"), labels.where(F.col("quality") == 1))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, lang, perplexity, limit, kept`` of every document."""
    return _judge_rows(docs.select("doc_id", "lang", "text"), labels)


def _judge_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT == 0
    scores = score_texts(docs, train_model(trusted_documents(docs, labels.where(~held_out)))).checkpoint()
    return judge(scores, language_limits(scores, labels.where(held_out & (F.col("quality") == 1))))


def keep_usual(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that ``judge_documents`` keeps, with their own columns.

    Rows are told apart by a hash of what they are judged by, so that
    documents without a ``doc_id`` of their own are too.
    """
    row = F.xxhash64("doc_id", "lang", "text")
    judged = _judge_rows(docs.select(row.alias("row"), "doc_id", "lang", "text"), labels)
    rejected = judged.where(~F.col("kept")).select(F.col("row").alias("doc_id"))
    keyed = docs.select(F.struct("*").alias("document"), row.alias("doc_id"))
    return match_documents(keyed, rejected, "left_anti").select("document.*")
