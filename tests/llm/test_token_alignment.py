"""Token alignment against a plain search for overlaps.  All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from statmart.llm import token_alignment as T


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [open(os.path.join(folder, name), "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(tokenizer, text):
    encode, table = tokenizer
    found, at = [], 0
    for token in encode([text])[0]:
        found.append((token, at, at + len(table[token])))
        at += len(table[token])
    return found if b"".join(table[t] for t, _, _ in found) == b" " + text.encode() else None


def plain_alignment(docs, files):
    first, second = T.byte_level_tokenizer(files[0]), T.piece_tokenizer(files[1])
    links, rows = [], []
    for _, text in docs:
        a, b = (spans(t, text) if text else None for t in (first, second))
        a, b = (a, b) if a and b else ([], [])  # "▁" comes back as a space
        links.append([(x, y) for x, s, e in a for y, t, f in b if max(s, t) < min(e, f)])
        common = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [[",".join(str(t) for t, s, e in side if low <= s and e <= high) for side in (a, b)] for low, high in zip([0, *common], common)]
        written = ";".join("|".join(g) for g in groups)
        rows.append((len(a), len(b), len(groups), len(links[-1]), hashlib.sha256(written.encode()).hexdigest() if a else ""))
    counts = Counter(pair for some in links for pair in some)
    top = Counter()
    for (_, y), n in counts.items():
        top[y] = max(top[y], n)
    return counts, {
        (doc_id, *r[:4], sum(counts[p] == top[p[1]] for p in some), sum(counts[p] for p in some), r[4])
        for (doc_id, _), r, some in zip(docs, rows, links)}


@pytest.mark.parametrize("small", [False, True])
def test_alignment_matches_plain_search(spark, files, monkeypatch, small):
    rng = random.Random(8)
    words = "the unbelievable Donau- dampf  schiff 漢字 🙂 naïve <s> <|endoftext|> 12345 \n\n\tx=y; ▁  ".split(" ")
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(1, 40)))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, " "), (103, "the the the"), (103, "the the the"), (None, "x" * 5000)]
    if small:  # several runs, blocks and levels of merging
        for name, value in {"RUN_LINKS": 50, "ENCODED_CHARS": 100, "BLOCK_PAIRS": 8, "FAN_IN": 3}.items():
            monkeypatch.setattr(T, name, value)
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumns({c: F.lit("own") for c in ("run", "range", "n_a")})
    found, pairs = T.align_tokens(frame.repartition(3), *files)
    counts, expected = plain_alignment(docs, files)
    rows = found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()
    assert len(rows) == len(docs) and {tuple(r) for r in rows} == expected
    assert {(r.a, r.b): r.links for r in T.token_pairs(pairs).collect()} == counts


def test_tokens_are_those_of_the_file(files):
    import tokenizers

    texts = ["It's 12 o'clock<|endoftext|>  \n\n now", "Größe 漢字 🙂", " " * 3000 + "x" * 3000]
    whole = tokenizers.Tokenizer.from_str(files[0].decode())
    whole.encode_special_tokens = True
    assert T.byte_level_tokenizer(files[0])[0](texts) == [whole.encode(" " + t, add_special_tokens=False).ids for t in texts]


def test_no_documents(spark, files):
    found, pairs = T.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert found.count() == 0 and T.token_pairs(pairs).count() == 0
