"""Near-duplicate documents by b-bit MinHash.

Documents are sets of word shingles.  Those with the same set count as one.
Bands of minimum hashes bring similar sets together: all sets of a bucket meet
under the smallest document of that bucket, so a pair that shares many buckets
is seen once.  The low bits of the minima, packed into a few bytes, estimate
how similar two sets are after correction for chance matches; only sets with a
promising partner fetch their full shingles, which decide on each link.

Large groups are divided into parts, and every two parts meet in a task of
their own.  Tasks report links that connect their documents, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.operators.components import connected_components

SHINGLE_WORDS = 5
#: Two sets are linked if 100 * common >= PERCENT * together.
PERCENT = 75
#: A pair at that similarity misses all bands once in 6,000 times.
BANDS, BAND_ROWS = 32, 5
HASHES = BANDS * BAND_ROWS
#: Low bits kept of each minimum.
BITS = 2
#: Four standard errors of the estimate at the similarity asked for.
MARGIN = 0.165
#: Sets, and shingles, that a part of a group holds at most on average.
PART_SETS, PART_SHINGLES = 512, 1_000_000

_MULTIPLY, _ADD = np.random.default_rng(20).integers(0, 2**63, (2, HASHES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text.

    A-Z count as a-z.  A text of fewer words is one shingle; without words
    there is none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return hashes
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ mixed >> np.uint64(29)) * _MIX + hashes[i : len(words) - width + 1 + i]
    return np.unique(mixed)


def minima(found: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set's shingles."""
    lowest = np.full(HASHES, 2**32 - 1, np.uint64)
    for start in range(0, len(found), 2048):
        values = found[start : start + 2048, None] * _MULTIPLY + _ADD
        lowest = np.minimum(lowest, (values >> np.uint64(32)).min(axis=0))
    return lowest


def low_bits(lowest: np.ndarray) -> bytes:
    """The low ``BITS`` bits of each minimum, packed."""
    return np.packbits((lowest[:, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1)).astype(bool)).tobytes()


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity by packed signatures, corrected for minima that agree in
    their low bits by chance."""
    differ = one ^ others
    for shift in range(1, BITS):
        differ = differ | (one ^ others) >> np.uint64(shift)
    first_bits = np.uint64(sum(1 << i for i in range(0, 64, BITS)))
    agree = 1 - np.bitwise_count(differ & first_bits).sum(axis=-1) / HASHES
    return (agree - 2.0**-BITS) / (1 - 2.0**-BITS)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            found = shingles(text)
            lowest = minima(found)
            bands = [xxhash.xxh3_64_intdigest(band.tobytes(), i) - 2**63 for i, band in enumerate(lowest.reshape(BANDS, -1))]
            rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), bands if len(found) else [], low_bits(lowest)))
        out = pd.DataFrame(rows, columns=["n_shingles", "set_id", "bands", "bits"])
        yield out.assign(doc_id=batch["doc_id"].values)


def _promising(group: pd.DataFrame) -> pd.DataFrame:
    """Sets of a task that some other set may be linked with."""
    bits = np.frombuffer(b"".join(group["bits"]), np.uint64).reshape(len(group), -1)
    keep = np.zeros(len(group), bool)
    for i in range(len(group) - 1):
        close = estimated_similarity(bits[i], bits[i + 1 :]) >= PERCENT / 100 - MARGIN
        keep[i] |= close.any()
        keep[i + 1 :] |= close
    return group.loc[keep, ["pivot", "task", "node"]]


def _links(group: pd.DataFrame) -> pd.DataFrame:
    """Links that connect the similar sets of a task, confirmed on all shingles."""
    group = group.sort_values("node")
    sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
    sizes = np.array([len(s) for s in sets])
    # A bit for each shingle that two sets or more have.
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(count > 1) * (count > 1)
    width = -(-(int(shared.max(initial=0)) + 1) // 64) * 64
    bits = np.zeros((len(sets), width // 64), np.uint64)
    for row, places in enumerate(np.split(shared[place], np.cumsum(sizes)[:-1])):
        flags = np.zeros(width, bool)
        flags[places] = True
        flags[0] = False
        bits[row] = np.packbits(flags).view(np.uint64)
    top = np.arange(len(sets))
    for i in range(len(sets) - 1):
        common = np.bitwise_count(bits[i] & bits[i + 1 :]).sum(axis=1, dtype=np.int64)
        linked = np.flatnonzero(100 * common >= PERCENT * (sizes[i] + sizes[i + 1 :] - common)) + i + 1
        groups = np.unique(top[np.append(linked, i)])
        top[np.isin(top, groups)] = groups[0]
    nodes = group["node"].to_numpy()
    moved = top != np.arange(len(sets))
    return pd.DataFrame({"a": nodes[moved], "b": nodes[top[moved]]})


def _tasks(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """``pivot, task, node``: each two parts of a group meet in one task."""
    weighed = members.join(sizes, "node")
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / PART_SETS, F.sum("n_shingles") / PART_SHINGLES))
    groups = weighed.groupBy("pivot").agg(parts.cast("long").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    dealt = weighed.join(groups, "pivot").select("pivot", "node", "bits", "parts", part.alias("part"), other.alias("other"))
    task = F.least("part", "other") * F.col("parts") + F.greatest("part", "other")
    # Dealt out anew, as all tasks of a group would otherwise stay where its members met.
    return dealt.select("pivot", task.alias("task"), "node", "bits").repartition("pivot", "task")


def find_components(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row of ``docs``.

    ``component_id`` is the smallest document that links reach, and ``kept``
    marks it.  Texts that are NULL or have no words are linked with nothing.
    Rows that repeat a ``doc_id`` count as one document if their texts have
    equal shingles; a row without ``doc_id`` has no component and is kept.
    Other columns are left out.
    """
    texts = docs.select("doc_id", "text")
    schema = "n_shingles long, set_id binary, bands array<long>, bits binary, doc_id long"
    sketches = texts.mapInPandas(_sketch, schema).checkpoint()
    named = sketches.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    sets = named.groupBy("set_id").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"),
        F.first("bits").alias("bits"), F.first("bands").alias("bands"))

    entries = sets.select("node", F.explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(F.min("node").alias("pivot"), F.max("node").alias("last"))
    shared = entries.join(buckets.where(F.col("pivot") < F.col("last")).select("band", "pivot"), "band")
    members = shared.select("pivot", "node").distinct()
    tasks = _tasks(members, sets.select("node", "n_shingles", "bits"))
    promising = tasks.groupBy("pivot", "task").applyInPandas(_promising, "pivot long, task long, node long").checkpoint()

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"node": batch["doc_id"], "shingles": [shingles(t).tobytes() for t in batch["text"]]})

    wanted = promising.select(F.col("node").alias("doc_id")).distinct()
    full = texts.join(wanted, "doc_id", "left_semi").mapInPandas(full_sets, "node long, shingles binary")
    links = promising.join(full, "node").groupBy("pivot", "task").applyInPandas(_links, "a long, b long")

    components = connected_components(links)
    of_sets = sets.select("set_id", "node").join(components, "node", "left").select(
        "set_id", F.coalesce("component", "node").alias("found"))
    component = F.coalesce("found", "doc_id")
    return sketches.join(of_sets, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
