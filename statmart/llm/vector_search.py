"""Exact search for the vectors of largest inner product.

Vectors are grouped by length.  A first look at some of the longest vectors
gives each query a score that its results must reach.  For a group, that score
over both lengths is the cosine which a candidate needs at least.  A cosine
above 1 rules the group out; a high one confines each coordinate of the
candidate's direction to an interval around the query's; a low one only asks
for a minimum length.  The products of what remains are computed exactly.

Queries and candidates meet in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block of queries and of candidates.
QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 8192
#: Lengths in a group differ by this factor at most.
LENGTH_STEP = 1.1
#: From this cosine on, coordinates rule out more candidates than lengths do.
HIGH_COSINE = 0.6
#: Coordinates of the query that are compared, the largest ones first.
FOCUS = 4

_RESULT = "query_id long, vec_id long, score long"


def integer_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id, v, length`` with ``v`` = floor(scale * component).

    Vectors that are NULL or hold a NULL, infinite or not-a-number component
    are left out; so are rows without ``vec_id``.
    """
    x = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall("v", lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) != float("inf")), F.lit(False)))
    usable = vectors.select("vec_id", x.alias("v")).where(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & finite)
    whole = usable.select("vec_id", F.transform("v", lambda c: F.floor(c * scale)).alias("v"))
    squares = F.aggregate("v", F.lit(0.0), lambda total, c: total + c.cast("double") * c)
    return whole.withColumn("length", F.sqrt(squares))


def _matrix(rows: pd.DataFrame) -> np.ndarray:
    return np.array(rows["v"].tolist(), np.int64).reshape(len(rows), -1)


def _best(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of a block for each query of a block.

    Queries may carry ``reach``, a score that their results have at least.
    """
    out = []
    if len(queries) and len(candidates):
        candidates = candidates.sort_values("length", ascending=False)
        ids, lengths, c, q = candidates["vec_id"].to_numpy(), candidates["length"].to_numpy(), _matrix(candidates), _matrix(queries)
        # Doubles add up products exactly as long as all sums stay below 2^53.
        exact = np.float64 if lengths[0] * queries["length"].max() < 2**52 else object
        c, q = c.astype(exact), q.astype(exact)
        directions = (c / np.maximum(lengths, 1e-300)[:, None]).astype(float)
        for query_id, length, reach, vector in zip(queries["vec_id"], queries["length"], queries["reach"], q):
            rows = np.arange(len(c))
            if reach > 0:
                cosine = reach / max(length * lengths[0], 1e-300) - 1e-9
                if cosine > 1:
                    continue
                if cosine < HIGH_COSINE:
                    rows = rows[: np.searchsorted(-lengths, -reach / length * (1 - 1e-9), side="right")]
                else:
                    for i in np.argsort(-np.abs(vector.astype(float)))[:FOCUS]:
                        # Angles to an axis differ by no more than the angle between the vectors.
                        own, apart = np.arccos(np.clip(float(vector[i]) / length, -1, 1)), np.arccos(cosine)
                        low, high = np.cos(min(own + apart, np.pi)) - 1e-9, np.cos(max(own - apart, 0)) + 1e-9
                        rows = rows[(directions[rows, i] >= low) & (directions[rows, i] <= high)]
            rows = rows[ids[rows] != query_id]
            scores = (c[rows] @ vector).astype(np.int64)
            order = np.lexsort((ids[rows], -scores))[:k]
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows][order], "score": scores[order]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")


def _rank(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Best candidates per pair of blocks; both sides have ``block, other``."""
    columns = ["block", "other", "vec_id", "v", "length", "reach"]
    asked = queries.select(*[F.col(c).alias(f"q_{c}") for c in columns])
    by_pair = asked.groupBy("q_block", "q_other").cogroup(candidates.groupBy("block", "other"))
    return by_pair.applyInPandas(lambda q, c: _best(q.set_axis(columns, axis=1), c, k), _RESULT)


def top_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's ``k`` best vectors.

    ``vectors`` comes from ``integer_vectors``; queries are the rows that
    ``is_query`` selects, candidates all rows but the query's own.  Equal
    scores rank by smaller ``vec_id``.  Vectors of another dimension are no
    candidates.  Repeated rows count once.
    """
    group = F.struct(F.size("v").alias("dim"), F.floor(F.log(F.greatest("length", F.lit(1.0))) / F.log(F.lit(LENGTH_STEP))).alias("step"))
    rows = vectors.dropDuplicates(["vec_id"]).withColumn("group", group).checkpoint()
    # Blocks of a group: one for each CANDIDATE_BLOCK rows, dealt by hash.
    sizes = rows.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / CANDIDATE_BLOCK).alias("blocks"), F.max("length").alias("longest"))
    blocks = sizes.select("group", "blocks", "longest", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("part"))
    part = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    name = lambda part: F.concat_ws("/", "group.dim", "group.step", part)
    dealt = rows.join(sizes, "group").select("vec_id", "v", "length", name(part).alias("block"))
    queries = rows.where(is_query)
    query_blocks = -(-queries.count() // QUERY_BLOCK)
    if not query_blocks:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score")).limit(0)
    queries = queries.withColumn("other", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(query_blocks)))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))).alias("other")

    # A first look at one block of the longest vectors of each dimension.
    longest = blocks.groupBy("group.dim").agg(F.max_by(name(F.col("part")), F.struct("longest", "part")).alias("block"))
    first = queries.withColumn("dim", F.col("group.dim")).join(longest, "dim").withColumn("reach", F.lit(0.0))
    seen = _rank(_search(first, dealt.join(longest.select("block"), "block", "left_semi").select("*", every), k), k)
    reach = seen.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("reach")).checkpoint()

    # Then every block whose longest vector can reach that score.
    asked = queries.join(reach, "vec_id", "left").fillna(0.0, subset=["reach"])
    near = blocks.select(F.col("group.dim").alias("dim"), "longest", name(F.col("part")).alias("block"))
    sent = asked.withColumn("dim", F.col("group.dim")).join(near, "dim").where(F.col("length") * F.col("longest") * (1 + 1e-9) >= F.col("reach"))
    found = _search(sent, dealt.select("*", every), k)
    return _rank(found, k).select("query_id", "rank", "vec_id", "score")
