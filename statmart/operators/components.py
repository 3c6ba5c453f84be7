"""Connected components, and label spellings that share publisher codes.

Components are found by alternating two steps over the edge list.  Both link
nodes to the smallest node that they see: one for the larger neighbours of
each node, one for the smaller.  Paths shorten by about half each time, so
even long chains take few rounds.  Each round's edges are checkpointed, which
keeps the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Nodes are strings ordered so that a code id ("c" + code) is always smaller
# than a label id ("l" + label): a component containing any code is named
# after its smallest code.
_CODE, _LABEL = "c", "l"


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("a").alias("b"), F.col("b").alias("a")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low"))
    near = both.where(F.col("b") > F.col("a")).join(lowest, "a")
    return near.select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = down.groupBy("a").agg(F.min("b").alias("low"))
    others = down.join(lowest, "a").where(F.col("b") > F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return lowest.select("a", F.col("low").alias("b")).unionByName(others).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` of every node of the edges ``a, b``.

    The component is its smallest node.  Edges may repeat and go either way;
    those with a NULL end are left out, and a node linked with itself only is
    a component of its own.
    """
    given = edges.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct().checkpoint()
    now, before = given.where(F.col("a") != F.col("b")), None
    while True:
        now = _link_smaller(_link_larger(now)).checkpoint()
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = given.select(F.col("a").alias("node")).union(given.select("b")).distinct()
    found = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def connected_labels(edges: DataFrame) -> DataFrame:
    """Component of every label of an edge list (``cat01_code``, ``industry``).

    Returns (industry, comp) for each distinct non-NULL label.  Labels that
    only occur with a NULL code form components of their own.
    """
    label = F.concat(F.lit(_LABEL), F.col("industry"))
    code = F.coalesce(F.concat(F.lit(_CODE), F.col("cat01_code")), label)
    found = connected_components(edges.select(label.alias("a"), code.alias("b")))
    return found.where(F.col("node").startswith(_LABEL)).select(
        F.substring("node", 2, 2147483647).alias("industry"), F.col("component").alias("comp"))


def label_variant_groups(records: DataFrame) -> DataFrame:
    """Each label's group: the smallest code of its component and the number
    of distinct labels in it."""
    comp = connected_labels(records.select("cat01_code", "industry"))
    sizes = comp.groupBy("comp").agg(F.count(F.lit(1)).alias("labels"))
    group_code = F.when(F.col("comp").startswith(_CODE), F.substring("comp", 2, 2147483647))
    return comp.join(sizes, "comp").select("industry", group_code.alias("group_code"), "labels")
