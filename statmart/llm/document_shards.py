"""Deal documents into shards of equal size by a k-d tree over their metadata.

The tree splits a group of documents at the weighted median of the dimension
in which the group is widest, and so on until every leaf holds the bytes of
one shard.  Documents alike in language, source and length thus share a
shard, and a reader that wants one of them can skip the others.

A median is found without sorting: histograms of bytes by the leading bits of
a place locate the cut, each one dividing only the bucket that holds the cut
of the one before.  Documents of the same metadata follow one another by text,
so a dimension in which most documents are alike is split like any other.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmart.context import new_work_dir

#: Bits of a place that each histogram adds, and the number of histograms.
BITS, ROUNDS = 16, 3
#: Leading bits of a place that hold the dimension; the rest tell texts, then documents, apart.
DIMENSION_BITS, TEXT_BITS = 16, 20
#: Rows of a shard that are numbered together.
NUMBERED_ROWS = 100_000


def stored_size(text: Column) -> Column:
    """Bytes of a document: its text in UTF-8 and 8 for its length; NULL has no text."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def document_dimensions() -> dict[str, Column]:
    """Language and source by hash, and length by its logarithm."""
    return {"lang": F.xxhash64("lang"), "source": F.xxhash64("source"), "length": F.log2(stored_size(F.col("text")))}


def _scaled(value: Column, low: float | None, high: float | None) -> Column:
    """A dimension as a whole number of ``DIMENSION_BITS`` bits; NULL is the smallest."""
    if low is None or low == high:
        return F.lit(0).cast("long")
    return F.coalesce(F.floor((value - low) / (high - low) * (2**DIMENSION_BITS - 1)), F.lit(0)).cast("long")


def _splits(items: DataFrame, names: list[str]) -> DataFrame:
    """Axis and cut of every group that still spans several shards.

    Returns ``first, span, axis, cut``; there is at most one row per shard.
    """
    group = ["first", "span"]
    extents = [F.struct((F.max(n) - F.min(n)).alias("width"), F.lit(-i).alias("order"), F.lit(n).alias("name")) for i, n in enumerate(names)]
    widest = F.greatest(*extents) if len(names) > 1 else extents[0]
    wanted = F.sum("size") * F.floor(F.col("span") / 2) / F.col("span")
    edge = items.groupBy(group).agg(widest["name"].alias("axis"), wanted.alias("left")).withColumn("prefix", F.lit(0).cast("long"))
    for done in range(1, ROUNDS + 1):
        placed = items.join(F.broadcast(edge), group).select(
            *group, "axis", "left", "prefix", "size", F.shiftright(_place(names), BITS * (ROUNDS - done)).alias("bucket"))
        histogram = placed.where(F.shiftright("bucket", BITS) == F.col("prefix")).groupBy(*group, "axis", "left", "bucket").agg(
            F.sum("size").alias("bytes"))
        upto = F.sum("bytes").over(Window.partitionBy(group).orderBy("bucket"))
        # The first bucket that reaches the cut; the last bucket reaches it but for rounding.
        reached = histogram.withColumn("upto", upto).withColumn("rest", F.col("left") - F.col("upto") + F.col("bytes"))
        last = F.max("bucket").over(Window.partitionBy(group))
        edge = reached.withColumn("last", last).where((F.col("upto") >= F.col("left")) | (F.col("bucket") == F.col("last"))).groupBy(
            *group, "axis").agg(F.min_by(F.struct("bucket", "rest", "bytes"), "bucket").alias("b")).select(
            *group, "axis", F.col("b.bucket").alias("prefix"), F.col("b.rest").alias("left"), F.col("b.bytes").alias("bytes"))
    # The last bucket holds a document or few, which go where they fit better.
    cut = F.col("prefix") + (2 * F.col("left") >= F.col("bytes")).cast("long")
    return edge.select(*group, "axis", cut.alias("cut"))


def _place(names: list[str]) -> Column:
    """Place of a document along the axis of its group."""
    along = F.coalesce(*[F.when(F.col("axis") == n, F.col(n)) for n in names])
    return F.shiftleft(along, BITS * ROUNDS - DIMENSION_BITS) + F.col("tie")


def shard_numbers(items: DataFrame, names: list[str], shards: int) -> DataFrame:
    """``items`` with their ``shard``, from 0 to ``shards`` - 1.

    ``items`` has ``size``, ``tie`` and a whole number for each of ``names``.
    Every level of the tree is stored, as the next one reads it several times.
    """
    folder = new_work_dir(items.sparkSession, "shards")
    items = items.withColumns({"first": F.lit(0), "span": F.lit(shards)})
    for level in range((shards - 1).bit_length()):
        # Groups of one shard have no split and stay as they are.
        joined = items.join(F.broadcast(_splits(items.where("span > 1"), names)), ["first", "span"], "left")
        half = F.floor(F.col("span") / 2).cast("int")
        upper = _place(names) >= F.col("cut")
        first = F.when(upper, F.col("first") + half).otherwise(F.col("first"))
        span = F.when(F.col("cut").isNull(), F.col("span")).when(upper, F.col("span") - half).otherwise(half)
        others = [c for c in items.columns if c not in ("first", "span")]
        joined.select(*others, first.alias("first"), span.alias("span")).write.parquet(f"{folder}/{level}")
        items = items.sparkSession.read.parquet(f"{folder}/{level}")
    return items.withColumnRenamed("first", "shard").drop("span")


def number_rows(items: DataFrame, rows: int) -> DataFrame:
    """Add ``slot``: the place of a row in its shard, from 0 without gaps.

    A shard is numbered in parts, each from where the parts before it end.
    """
    part = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(-(-rows // NUMBERED_ROWS) or 1)).alias("part")
    parted = items.select("*", part)
    counts = parted.groupBy("shard", "part").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count")
    starts = counts.select("shard", "part", before.alias("start"))
    order = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    numbered = parted.withColumn("slot", F.row_number().over(order) - 1)
    return numbered.join(starts, ["shard", "part"]).withColumn("slot", F.col("slot") + F.col("start")).drop("start", "part")


def assign_shards(
    docs: DataFrame, shards: int | None = None, target_bytes: int = 256 << 20, dimensions: Mapping[str, Column] | None = None
) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every row of ``docs``.

    Without ``shards`` there are as many as ``target_bytes`` asks for.
    ``dimensions`` are numbers that the tree splits by, from the columns of
    ``docs``; language, source and length by default.  NULLs in them come
    first.  A NULL text is empty.  Equal texts stay together unless a cut falls
    among them; rows that repeat a ``doc_id`` with its text share a shard.
    With fewer documents than shards some shards stay empty.
    """
    dimensions = dimensions or document_dimensions()
    names = [f"d{i}" for i in range(len(dimensions))]
    rest = BITS * ROUNDS - DIMENSION_BITS
    text = F.coalesce("text", F.lit(""))
    tie = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 64 - TEXT_BITS), rest - TEXT_BITS) + F.shiftrightunsigned(
        F.xxhash64("doc_id"), 64 - (rest - TEXT_BITS))
    items = docs.select(
        "doc_id", stored_size(F.col("text")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), tie.alias("tie"),
        *[c.cast("double").alias(n) for n, c in zip(names, dimensions.values())])
    # Texts are read once; all that follows reads this small table.
    path = f"{new_work_dir(docs.sparkSession, 'shards')}/items"
    items.write.parquet(path)
    items = docs.sparkSession.read.parquet(path)
    rows, total, *ends = items.agg(
        F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0)), *[f(n) for n in names for f in (F.min, F.max)]).first()
    items = items.withColumns({n: _scaled(F.col(n), *ends[2 * i : 2 * i + 2]) for i, n in enumerate(names)})
    dealt = shard_numbers(items, names, shards or max(1, -(-total // target_bytes)))
    return number_rows(dealt, rows).select("doc_id", "size", "text_crc32", "shard", "slot")
