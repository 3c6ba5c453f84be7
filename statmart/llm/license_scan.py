"""Find licence statements through a positional index of rare words.

Licence phrases and notices are templates: words in order.  How many documents
hold each of their words tells which words are rare, and only the rarest ones
of a template are indexed.  A document is searched for those words alone; each
one found says where the template would have to start.  A template is present
where enough of its indexed words agree on the start and its mandatory phrase
stands in its place word by word.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases whose places are counted: (label, phrase).
PHRASES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))

#: Notices: (label, words, mandatory phrase among them).
NOTICES = (
    ("agpl", "gnu affero general public license", "affero general public license"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"
            " provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    ("gpl-2.0", "gnu general public license version 2", "general public license version 2"),
    ("gpl-3.0", "gnu general public license version 3", "general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"
            " is hereby granted", "distribute this software for any purpose with or without fee"),
    ("lgpl", "gnu lesser general public license", "lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and"
            " associated documentation files", "permission is hereby granted free of charge"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    ("unlicense", "free and unencumbered software released into the public domain",
                  "unencumbered software released into the public domain"),
)
#: Indexed words of a notice, and the share of them that must agree.
RARE_WORDS, AGREEING = 5, 0.6
#: Words kept on either side of an indexed word to verify phrases.
AROUND = 12


def text_words(text: Column) -> Column:
    """Words of a text with A-Z as a-z; NULL has none.

    The dotted capital I and the Kelvin sign are the only other characters
    whose lower case holds an ASCII letter, so another letter stands in.
    """
    plain = F.lower(F.translate(text, "İK", "éé"))
    return F.coalesce(F.regexp_extract_all(plain, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def _strings(words: list[str]) -> Column:
    return F.array(*[F.lit(w) for w in words])


def word_rarity(docs: DataFrame) -> dict[str, float]:
    """Inverse document frequency of every word of the templates."""
    vocabulary = sorted({w for _, phrase in PHRASES for w in phrase.split()} | {w for _, notice, _ in NOTICES for w in notice.split()})
    found = docs.select(F.explode(F.array_append(F.array_intersect(text_words(F.col("text")), _strings(vocabulary)), F.lit(""))).alias("word"))
    counts = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}
    return {w: math.log((1 + counts.get("", 0)) / (1 + counts.get(w, 0))) for w in vocabulary}


def _postings(rarity: dict[str, float]) -> list[dict]:
    """A row for each indexed word of each template.

    The rarest word of the mandatory phrase is always indexed, which makes
    the search complete however common the words are.
    """
    templates = [(label, phrase.split(), phrase.split(), True) for label, phrase in PHRASES]
    templates += [(label, notice.split(), key.split(), False) for label, notice, key in NOTICES]
    rows = []
    for number, (label, words, key, base) in enumerate(templates):
        key_at = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        places = sorted(range(len(words)), key=lambda i: (-rarity[words[i]], i))
        first = next(i for i in places if key_at <= i < key_at + len(key))
        chosen = [first] if base else [first, *[i for i in places if i != first]][:RARE_WORDS]
        rows += [{"template": number, "label": label, "base": base, "word": words[i], "at": i, "key": key,
                  "key_at": key_at, "indexed": len(chosen)} for i in chosen]
    return rows


def _occurrences(docs: DataFrame, rare: list[str]) -> DataFrame:
    """``doc_id, n_words, row, hits``: indexed words with what stands around them."""
    index = _strings(rare)
    start = lambda i: F.greatest(i - AROUND, F.lit(0))
    hit = lambda i: F.struct(
        i.alias("at"), F.get("words", i).alias("word"), start(i).alias("from"),
        F.slice("words", start(i) + 1, 2 * AROUND + 1).alias("around"))
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.array_contains(index, F.get("words", i)))
    hits = F.when(F.arrays_overlap("words", index), F.transform(places, hit))
    words = docs.select("doc_id", text_words(F.col("text")).alias("words"))
    found = words.select("doc_id", F.size("words").cast("long").alias("n_words"), hits.alias("hits"))
    return found.withColumn("row", F.monotonically_increasing_id()).checkpoint()


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licence statements of every document.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score``: places of the ``PHRASES`` with the smallest and largest
    start, their labels, and those of all templates.  The score is the largest
    share of a template's indexed words that agree.  Texts that are NULL or
    empty have no words and no labels; repeated rows each have their result.
    """
    postings = _postings(word_rarity(docs))
    found = _occurrences(docs, sorted({p["word"] for p in postings}))
    schema = "array<struct<template:int,label:string,base:boolean,word:string,at:int,key:array<string>,key_at:int,indexed:int>>"
    index = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(postings)), schema)))
    hits = found.select("row", F.inline("hits")).withColumnsRenamed({"at": "place"})
    start = F.col("place") - F.col("at")
    key_from = start + F.col("key_at") - F.col("from")
    verified = F.when(key_from >= 0, F.slice("around", key_from + 1, F.size("key")) == F.col("key"))
    matches = hits.join(F.broadcast(index), "word").groupBy("row", "template", start.alias("start")).agg(
        F.first("label").alias("label"), F.first("base").alias("base"),
        (F.count_distinct("at") / F.first("indexed")).alias("share"), F.max(F.coalesce(verified, F.lit(False))).alias("verified"))
    present = matches.where(F.col("verified") & (F.col("share") >= AGREEING))
    base = F.col("base")
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    per_row = present.groupBy("row").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined(F.when(base, F.col("label"))).alias("base_labels"), joined(F.col("label")).alias("labels"), F.max("share").alias("score"))
    none = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return found.select("row", "doc_id", "n_words").join(per_row, "row", "left").drop("row").fillna(none, subset=list(none))
