"""The prefix trie of conversations: what shared openings save.

Conversations that begin with the same turns share the nodes of these turns,
so a model that keeps what it computed for a node reads the turns once.  The
trie is never held in one place.  An Euler tour of it enters and leaves every
node once; the tour is a linked list of arcs, and sums over that list give the
leaves and the savings below each node as a difference of two places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statmart.context import new_work_dir
from statmart.llm.list_sums import suffix_sums

#: Ids whose numbers agree but for this many last bits are handled together.
BLOCK_BITS = 12
#: Characters that order turns of one number; a digest decides between longer equal beginnings.
COMPARED = 40


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, position, digest, n_chars`` of every turn.

    Turns are ordered by ``turn``, NULL first, then role and text; positions
    start at 1.  NULL roles and texts are empty.  Texts stay where they are:
    a digest of role and text stands for both.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select(
        "conv_id", "turn", role.alias("role"), F.left(text, F.lit(COMPARED)).alias("opening"),
        F.unhex(F.md5(F.concat_ws(":", F.char_length(role), role, text))).alias("digest"), F.char_length(text).cast("long").alias("n_chars"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "opening", "digest")
    return turns.select("conv_id", F.row_number().over(order).alias("position"), "digest", "n_chars")


def _visits(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, n_chars, path, above``: each conversation at each of its nodes.

    A sequence of turns is known by the combined hashes of its turns and their
    positions, 128 bits in all.
    """
    hashes = F.xxhash64("digest", "position"), F.xxhash64("position", F.lit("second"), "digest")
    upto = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    placed = turns.select("*", hashes[0].alias("a"), hashes[1].alias("b")).select(
        "conv_id", F.col("position").alias("depth"), "n_chars", "a", "b",
        F.bit_xor("a").over(upto).alias("all_a"), F.bit_xor("b").over(upto).alias("all_b"))
    path = F.struct(F.col("all_a").alias("a"), F.col("all_b").alias("b"))
    above = F.struct(F.col("all_a").bitwiseXOR(F.col("a")).alias("a"), F.col("all_b").bitwiseXOR(F.col("b")).alias("b"))
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    return placed.select("conv_id", "depth", "n_chars", path.alias("path"), above.alias("above")).unionByName(
        conversations.select("conv_id").distinct().select(
            "conv_id", F.lit(0).alias("depth"), F.lit(0).cast("long").alias("n_chars"), root.alias("path"), root.alias("above")))


def _family(nodes: DataFrame) -> DataFrame:
    """Nodes with parent, children and neighbours among the parent's children.

    Children are ordered by name.  A parent may have very many of them, so
    they are taken in blocks of names, and blocks know their neighbours.
    """
    block = F.shiftright("conv_id", BLOCK_BITS).alias("block")
    children = nodes.where("depth > 0").select(F.col("depth") - 1, F.col("above").alias("path"), "conv_id", block).toDF("up", "path", "conv_id", "block")
    blocks = children.groupBy("up", "path", "block").agg(F.min("conv_id").alias("first"), F.max("conv_id").alias("last"), F.count(F.lit(1)).alias("n"))
    parents = blocks.groupBy(F.col("up").alias("depth"), "path").agg(
        F.min("first").alias("first_child"), F.max("last").alias("last_child"), F.sum("n").alias("n_children"))
    names = nodes.select(F.col("depth").alias("up"), "path", F.col("conv_id").alias("parent_conv_id"))
    by_block = Window.partitionBy("up", "path").orderBy("block")
    blocks = blocks.withColumns({"block_after": F.lead("first").over(by_block), "block_before": F.lag("last").over(by_block)}).join(names, ["up", "path"])
    blocks = blocks.select(F.col("up"), F.col("path").alias("above"), "block", "block_after", "block_before", "parent_conv_id")
    placed = nodes.join(parents, ["depth", "path"], "left").select("*", (F.col("depth") - 1).alias("up"), block).join(
        blocks, ["up", "above", "block"], "left")
    inside = Window.partitionBy("up", "above", "block").orderBy("conv_id")
    return placed.select(
        "depth", "path", "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "first_child", "last_child",
        F.coalesce(F.lead("conv_id").over(inside), "block_after").alias("sibling_after"),
        F.coalesce(F.lag("conv_id").over(inside), "block_before").alias("sibling_before"),
        ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved"))


def _arc(conv_id: str, depth: Column, leaving: bool) -> Column:
    """An arc that enters or leaves a node; NULL without a node."""
    arc = F.struct(F.col(conv_id).alias("conv_id"), depth.cast("int").alias("depth"), F.lit(leaving).alias("leaving"))
    return F.when(F.col(conv_id).isNotNull(), arc)


def _tour(family: DataFrame) -> DataFrame:
    """The arcs of the tour with their neighbours; nodes weigh on the way in."""
    d = F.col("depth")
    enter, leave = _arc("conv_id", d, False), _arc("conv_id", d, True)
    leaves = (F.col("n_children") == 0).cast("long")
    ways = F.array(
        F.struct(enter.alias("item"), F.coalesce(_arc("sibling_before", d, True), _arc("parent_conv_id", d - 1, False)).alias("before"),
                 F.coalesce(_arc("first_child", d + 1, False), leave).alias("after"), leaves.alias("leaves"), F.col("saved").alias("saved")),
        F.struct(leave.alias("item"), F.coalesce(_arc("last_child", d + 1, True), enter).alias("before"),
                 F.coalesce(_arc("sibling_after", d, False), _arc("parent_conv_id", d - 1, True)).alias("after"),
                 F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved")))
    return family.select(F.inline(ways))


def _hash_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's ids, which arrive in order and in several rows."""
    node = digest = None
    for batch in batches:
        done = []
        for depth, conv_id, ids in zip(batch["depth"], batch["conv_id"], batch["ids"]):
            if (depth, conv_id) != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (depth, conv_id), hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pd.DataFrame(done, columns=["depth", "conv_id", "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["depth", "conv_id", "ends_sha256"])


def _end_hashes(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """``depth, conv_id, ends_sha256`` of nodes at which conversations end."""
    lists = ends.groupBy("depth", "path", F.shiftright("conv_id", BLOCK_BITS).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    named = lists.join(nodes.select("depth", "path", "conv_id"), ["depth", "path"])
    ordered = named.select("depth", "conv_id", "block", "ids").repartition("depth", "conv_id").sortWithinPartitions("depth", "conv_id", "block")
    return ordered.mapInPandas(_hash_lists, "depth int, conv_id long, ends_sha256 string")


def build_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node of the trie of ``turns``, as :func:`ordered_turns` gives them.

    ``conversations`` names all by ``conv_id``, those without turns too; they
    end at the root.  A node has the smallest conversation that passes it as
    ``conv_id``, and its ``depth``, ``parent_conv_id`` (the root's is NULL),
    ``n_convs`` passing it, ``n_children``, ``n_leaves`` below or at it,
    ``saved_tokens`` (characters that sharing saves there and below), and
    ``ends_sha256`` of the ids of conversations that end there.  Without
    conversations there is no node.
    """
    spark, folder = turns.sparkSession, new_work_dir(turns.sparkSession, "trie")
    _visits(turns, conversations).write.parquet(f"{folder}/visits")
    visits = spark.read.parquet(f"{folder}/visits")
    visits.groupBy("depth", "path").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("n_chars").alias("n_chars"),
        F.first("above").alias("above")).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    ends = visits.groupBy("conv_id").agg(F.max_by(F.struct("depth", "path"), "depth").alias("end")).select("conv_id", "end.*")
    _family(nodes).write.parquet(f"{folder}/family")
    family = spark.read.parquet(f"{folder}/family")
    sums = suffix_sums(_tour(family), ["leaves", "saved"])
    below = sums.groupBy("item.conv_id", "item.depth").agg(*[
        F.sum(F.when(F.col("item.leaving"), -F.col(w)).otherwise(F.col(w))).alias(name)
        for w, name in (("leaves", "n_leaves"), ("saved", "saved_tokens"))])
    key = ["conv_id", "depth"]
    found = family.join(below, key).join(_end_hashes(nodes, ends), key, "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The trie of ``conv_id, turn, role, text`` rows; see :func:`build_trie`."""
    return build_trie(ordered_turns(conversations), conversations)
