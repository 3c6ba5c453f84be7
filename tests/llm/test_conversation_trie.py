"""The conversation trie against a trie built in memory.  All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from statmart.llm.conversation_trie import conversation_trie
from statmart.llm.list_sums import suffix_sums

SCHEMA = "conv_id long, turn int, role string, text string"


def trie_in_memory(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(turns):
        path = tuple(t[2:] for t in sorted(turns[conv]))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
        ends[path].append(str(conv))
    found = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in members if n}
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        found.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs),
                   sum(n[:-1] == node for n in members if n), sum(n not in parents for n in below), saved,
                   hashlib.sha256(",".join(ends[node]).encode()).hexdigest()))
    return found


def test_trie_matches_one_built_in_memory(spark):
    rng = random.Random(3)
    # Most conversations open alike, some are the same throughout, ids are far apart.
    rows = [(c * 1500, t, rng.choice(["user", "bot"]) if t > 2 else "user", "hello" if t < 2 else rng.choice(["né", "", "yes 🙂"]))
            for c in range(60) for t in range(rng.randint(1, 6))]
    rows += [(7, None, None, None), (7, 1, "user", "x" * 100_000), (7, 1, "user", "a"), (8, 0, "user", "hello"), (8, 0, "user", "hello")]
    frame = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("own") for c in ("path", "depth", "n_convs", "item")})
    assert {tuple(r) for r in conversation_trie(frame).collect()} == trie_in_memory(rows)


def test_no_conversations_have_no_trie(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_suffix_sums_follow_the_list(spark):
    n = 300
    order = random.Random(4).sample(range(n), n)

    def item(i):
        return (order[i],) if 0 <= i < n else None

    rows = [(item(i), item(i - 1), item(i + 1), i, 1) for i in range(n)]
    kind = "struct<id:long>"
    frame = spark.createDataFrame(rows, f"item {kind}, before {kind}, after {kind}, w long, one long")
    sums = {r.item.id: (r.w, r.one) for r in suffix_sums(frame, ["w", "one"], task_elements=60).collect()}
    assert sums == {order[i]: (sum(range(i, n)), n - i) for i in range(n)}
