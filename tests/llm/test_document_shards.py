"""Shards of documents: sizes, places and odd rows.  All texts are made up."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from statmart.llm import document_shards

SCHEMA = "doc_id long, text string, lang string, source string"


def shards_of(rows):
    found = defaultdict(list)
    for r in rows:
        found[r.shard].append(r)
    return found


def test_shards_hold_equal_bytes_and_number_their_rows(spark):
    rng = random.Random(5)
    # One source and one text make up most of the rows.
    texts = ["the same text"] * 400 + ["é" * rng.randint(0, 300) for _ in range(800)]
    docs = [(i, t, rng.choice(["de", "en"]), "hot" if i % 3 else f"s{i % 7}") for i, t in enumerate(texts)]
    rows = document_shards.assign_shards(spark.createDataFrame(docs, SCHEMA), 7).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(docs)))
    for r in rows:
        body = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(body) + 8, zlib.crc32(body))
    shards = shards_of(rows)
    assert sorted(shards) == list(range(7))
    target = sum(r.size for r in rows) / 7
    for members in shards.values():
        # A cut misses its place by at most half a document at each of three levels.
        assert abs(sum(r.size for r in members) - target) <= 1.5 * 608
        assert sorted(r.slot for r in members) == list(range(len(members)))


def test_each_shard_covers_few_sources(spark):
    docs = [(i, "x" * 50, "en", f"s{i % 4}") for i in range(400)]
    rows = document_shards.assign_shards(spark.createDataFrame(docs, SCHEMA), 4).collect()
    assert all(len({r.doc_id % 4 for r in members}) == 1 for members in shards_of(rows).values())


def test_odd_rows_empty_tables_and_target_size(spark):
    docs = [(None, None, None, None), (1, "", "en", "a"), (2, "y" * 100_000, None, "a"), (3, "漢字 🙂", "de", None)] + [(4, "z", "de", "b")] * 3
    frame = spark.createDataFrame(docs, SCHEMA).withColumns({c: F.lit("own") for c in ("shard", "size", "first", "tie", "d0")})
    for shards in (1, 2, 24):
        rows = document_shards.assign_shards(frame, shards).collect()
        assert len(rows) == len(docs)
        assert len({r.shard for r in rows if r.doc_id == 4}) == 1
        for members in shards_of(rows).values():
            assert sorted(r.slot for r in members) == list(range(len(members)))
    assert document_shards.assign_shards(frame.limit(0), 24).count() == 0
    assert document_shards.assign_shards(frame, target_bytes=50_000).agg(F.max("shard")).first()[0] == 2
