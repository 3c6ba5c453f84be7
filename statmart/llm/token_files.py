"""Lengths of the documents in flat token files without an index.

A flat token file is nothing but token ids of a fixed width, with an
end-of-document id after each document.  Tasks search blocks of a file for
that id and report where it stands.  A prefix scan over the blocks, first
within spans of blocks and then over the spans, tells each block how many
documents ended before it and where the last one did, which stitches together
the documents that cross blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Tokens of a block, and blocks of a span.
BLOCK_TOKENS, SPAN_BLOCKS = 1 << 22, 1024


def list_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path, length`` in bytes of the files of a folder; reads no content."""
    return spark.read.format("binaryFile").load(folder).select("path", "length")


def _separators(separator: int, dtype: str):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        width = np.dtype(dtype).itemsize
        for batch in batches:
            for path, block in zip(batch["path"], batch["block"]):
                store, name = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
                first = block * BLOCK_TOKENS
                with store.open_input_file(name) as file:
                    raw = file.read_at(BLOCK_TOKENS * width, first * width)
                tokens = np.frombuffer(raw, dtype, len(raw) // width)
                ends = np.flatnonzero(tokens == separator) + first
                yield pd.DataFrame({"path": [path], "block": [block], "ends": [ends]})

    return search


def document_lengths(files: DataFrame, separator: int, dtype: str = "<u2") -> DataFrame:
    """``path, document, first_token, n_tokens, complete`` of every document.

    ``files`` has ``path`` and ``length``.  Documents are numbered from 0 in
    each file; the separator counts for none of them, so two in a row enclose
    an empty document.  Tokens after the last separator are a document that is
    not ``complete``.  Empty files have no documents; files listed twice are
    read once.
    """
    width = np.dtype(dtype).itemsize
    files = files.select("path", F.floor(F.col("length") / width).alias("tokens")).where(
        F.col("path").isNotNull() & (F.col("tokens") > 0)).distinct()
    last_block = F.floor((F.col("tokens") - 1) / BLOCK_TOKENS)
    blocks = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), last_block)).alias("block"))
    spread = blocks.repartition("path", "block")
    found = spread.mapInPandas(_separators(separator, dtype), "path string, block long, ends array<long>").checkpoint()

    per_block = found.select("path", "block", F.floor(F.col("block") / SPAN_BLOCKS).alias("span"), "ends",
                             F.size("ends").alias("n"), F.array_max("ends").alias("last"))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    in_span = earlier(Window.partitionBy("path", "span").orderBy("block"))
    over_spans = earlier(Window.partitionBy("path").orderBy("span"))
    spans = per_block.groupBy("path", "span").agg(F.sum("n").alias("n"), F.max("last").alias("last")).select(
        "path", "span", F.sum("n").over(over_spans).alias("span_n"), F.max("last").over(over_spans).alias("span_last"))
    carried = per_block.select(
        "path", "span", "ends", F.sum("n").over(in_span).alias("n"), F.max("last").over(in_span).alias("last"),
    ).join(spans, ["path", "span"])
    before = F.coalesce("n", F.lit(0)) + F.coalesce("span_n", F.lit(0))
    previous = F.coalesce("last", "span_last", F.lit(-1).cast("long"))
    stitched = carried.select("path", before.alias("before"), F.concat(F.array(previous), "ends").alias("ends"))
    bounds = stitched.select("path", "before", "ends", F.posexplode(F.slice("ends", 2, F.size("ends")))).select(
        "path", (F.col("before") + F.col("pos")).alias("document"), (F.get("ends", F.col("pos")) + 1).alias("first_token"),
        F.col("col").alias("end"), F.lit(True).alias("complete"))

    closed = found.groupBy("path").agg(F.sum(F.size("ends")).alias("document"), F.max(F.array_max("ends")).alias("last"))
    tails = files.join(closed, "path").select(
        "path", "document", F.coalesce(F.col("last") + 1, F.lit(0).cast("long")).alias("first_token"),
        F.col("tokens").alias("end"), F.lit(False).alias("complete")).where(F.col("first_token") < F.col("end"))
    return bounds.unionByName(tails).select(
        "path", "document", "first_token", (F.col("end") - F.col("first_token")).alias("n_tokens"), "complete")
