"""Corpus operators against brute force, exact round trips and held-out rows.

All texts, scores and labels here are made up for the tests.
"""

from __future__ import annotations

import base64
import functools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import zstandard
from pyspark.sql import functions as F

import corpus_pipeline
from statmart.llm import (
    compression_rules, language_id, license_scan, near_duplicates, quality_model, source_mix, token_files, toxicity,
    unigram_pieces, vector_search,
)

SYLLABLES = {"aa": "ka to mi re su no".split(), "bb": "stra plen gror wist dach eim".split()}


def prose(rng: random.Random, n: int, lang: str = "aa") -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def letters(rng: random.Random, n: int) -> str:
    """Text that compresses like prose."""
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 9))) for _ in range(n))[:n]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """NULLs, empty and long texts, a repeated row and columns that clash."""
    rng = random.Random(1)
    rows = [(1, None, None, None), (2, "", "aa", "s"), (3, " \t\n", "aa", "s"), (4, "MIT License", "aa", None),
            (5, prose(rng, 40_000), "aa", "s"), (5, "kato mire", "aa", "s"), (6, "x" * 50_000, None, "t"), (7, "漢字 🙂 ▁", "bb", "t")]
    schema = "doc_id long, text string, lang string, source string"
    return spark.createDataFrame(rows + rows[-1:], schema).withColumns({"kept": F.lit("own"), "score": F.lit(1), "document": F.lit(2), "times": F.lit(3)})


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(5, 1, 0), (6, None, None)], "doc_id long, quality int, toxic int")


def test_odd_rows_and_empty_tables(spark, odd_docs, labels):
    model = unigram_pieces.UnigramModel([("<unk>", 0.0, None), ("▁", -1.0, None), ("ka", -2.0, None)])
    jobs = [
        compression_rules.judge_documents, near_duplicates.find_components, license_scan.find_licenses,
        lambda d: quality_model.judge_documents(d, labels), lambda d: source_mix.mix_sizes(source_mix.document_sizes(d)),
        lambda d: language_id.predict_language(d, language_id.train_centroids(d)),
        lambda d: toxicity.score_toxicity(d, toxicity.train_toxicity(d, labels)), lambda d: unigram_pieces.encode_documents(d, model),
    ]
    for job in jobs:
        assert job(odd_docs).count() == 9
        assert job(odd_docs.limit(0)).count() == 0
    for keep in (compression_rules.keep_regular, lambda d: quality_model.keep_usual(d, labels), source_mix.mixed_documents):
        assert keep(odd_docs).columns == odd_docs.columns
        keep(odd_docs).collect()


def test_compression_rules_count_repeats():
    words = "a b c d a b c e".encode().split()
    assert compression_rules.repeated_words(words) == 6
    rng = random.Random(2)
    for _ in range(50):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 30))]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        assert compression_rules.repeated_words(words) == len(covered)


def test_compression_rules_reject_repetition_and_noise(spark):
    rng = random.Random(3)
    texts = [prose(rng, 900), "the same line again \n" * 300, " ".join("%032x" % rng.getrandbits(128) for _ in range(2)) * 200]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.kept for r in compression_rules.judge_documents(docs).orderBy("doc_id").collect()] == [True, False, False]


def test_compression_rules_read_texts_to_their_end():
    compress = zstandard.ZstdCompressor(level=3).compress
    regular, repeated = letters(random.Random(15), 8192), ("the same line again \n" * 300)[:4090]
    for text, in_band in ((regular + repeated, False), (repeated + regular, False), (regular + regular[:50], True)):
        assert compression_rules.measure_text(text, compress)[-1] == in_band


def test_compression_rules_find_encoded_parts():
    """Random bytes in base64 after made-up prose."""
    rng = random.Random(16)
    text = letters(rng, 12_288) + base64.b64encode(rng.randbytes(21_504)).decode()
    measured = compression_rules.measure_text(text, zstandard.ZstdCompressor(level=3).compress)
    assert measured[-2] > compression_rules.BAD_CHUNK_SHARE and not measured[-1]


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(12):
        base = prose(rng, rng.choice([4, 30, 80])).split()
        for _ in range(6):
            copy = [w if rng.random() > 0.02 else "new" + str(rng.random()) for w in base]
            texts += [" ".join(copy), " ".join(copy).upper()]
    sets = [set(near_duplicates.shingles(t).tolist()) for t in texts]
    top = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and top[i] != top[j]:
                low, high = sorted((top[i], top[j]))
                top = [low if t == high else t for t in top]
    found = near_duplicates.find_components(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == top


def test_large_groups_meet_part_by_part(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_SETS", 3)
    base = prose(random.Random(5), 200).split()
    docs = [(i, " ".join(base[:i] + ["other"] + base[i + 1 :])) for i in range(40)]
    found = near_duplicates.find_components(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_corpus_keeps_one_row_of_repeated_documents(spark):
    rng = random.Random(19)
    a, b, c, d = (prose(rng, 60) for _ in range(4))
    rows = [(1, a, "s"), (1, a, "s"), (2, b, "s"), (2, c, "s"), (3, b, "s"), (None, d, "s"), (None, d, "s"), (4, prose(rng, 60), "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted({text for _, text, _ in rows})


def test_maximal_segments_match_definition():
    rng = random.Random(6)
    for _ in range(200):
        n = rng.randint(1, 12)
        scores = [rng.choice([toxicity.STEP, toxicity.STEP, 0.15, 0.5]) for _ in range(n)]

        def best(low, high):  # the best span splits what lies beside it
            spans = [(sum(scores[a:b]), -(b - a), -a) for a in range(low, high) for b in range(a + 1, high + 1)]
            if not spans or max(spans)[0] <= 1e-9:
                return []
            top = max(s[0] for s in spans)
            _, size, start = max(s for s in [(0, *x[1:]) for x in spans if x[0] > top - 1e-9])
            a, b = -start, -start - size
            return [*best(low, a), (a, b - 1), *best(b, high)]

        found = toxicity.maximal_segments([(i, s) for i, s in enumerate(scores) if s > 0])
        assert round(max(s for *_, s in found), 6) == round(max(sum(scores[a : b + 1]) for a, b in best(0, n)), 6) if found else not best(0, n)


def test_toxicity_and_language_on_held_out_rows(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        lang, toxic = rng.choice(["aa", "bb"]), int(rng.random() < 0.3)
        words = prose(rng, 60, lang).split()
        for _ in range(3 * toxic):
            words.insert(rng.randrange(60), rng.choice(["vile", "foul"]))
        rows.append((i, " ".join(words), lang, toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    train, test = docs.where("doc_id < 400"), docs.where("doc_id >= 400")
    scored = toxicity.score_toxicity(test, toxicity.train_toxicity(train, train)).collect()
    assert all((r.found.score >= 0.7) == bool(r.toxic) for r in scored)
    named = language_id.predict_language(test, language_id.train_centroids(train)).collect()
    assert all(r.found.lang == r.lang for r in named)


def test_toxicity_learns_from_few_toxic_rows(spark):
    """Thirty toxic texts with six rare words that no clean text holds."""
    rng = random.Random(14)
    rows = []
    for i in range(360):
        toxic, words = int(i % 9 == 0), [*prose(rng, 60).split(), "".join(rng.choices(SYLLABLES["aa"], k=9))]
        for _ in range(2 * toxic):
            words.insert(rng.randrange(60), rng.choice("vile foul grim crude nasty rotten".split()))
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    train, test = docs.where("doc_id < 270"), docs.where("doc_id >= 270")
    model = toxicity.train_toxicity(train, train)
    assert set(model.scores) == set("vile foul grim crude nasty rotten".split())
    assert all((r.found.score >= 0.7) == bool(r.toxic) for r in toxicity.score_toxicity(test, model).collect())


def test_toxicity_learns_from_unlike_texts_with_a_common_word(spark):
    rng = random.Random(18)
    base = prose(rng, 60)
    texts = [prose(rng, 60) + " uncharacteristically" for _ in range(20)] + [base, base + " ka", base + " vile"]
    rows = [(i, text, int("vile" in text)) for i, text in enumerate(texts)]
    found = toxicity.one_of_each_copy(spark.createDataFrame(rows, "doc_id long, text string, toxic int")).collect()
    assert sorted(map(tuple, found)) == [*((i, 0) for i in range(21)), (22, 1)]


def test_quality_model_is_a_distribution_and_rejects_noise(spark):
    rng = random.Random(8)
    docs = [(i, prose(rng, 80), "aa") for i in range(150)] + [(200, "#%7&" * 100, "aa"), (201, prose(rng, 80), "aa")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    trusted = spark.createDataFrame([(i, 1) for i in range(150)], "doc_id long, quality int")
    model = {r.gram: r for r in quality_model.train_model(frame.where("doc_id < 150")).collect()}
    contexts = {gram >> 16 for gram in model if gram >> 48}
    for context in contexts:  # what n-grams have and what they leave to shorter ones is all there is
        own = sum(model[gram].own for gram in model if gram >> 16 == context)
        assert own + model[context].rest == pytest.approx(1)
    kept = {r.doc_id: r.kept for r in quality_model.judge_documents(frame, trusted).collect()}
    assert not kept[200] and kept[201]


def plain_perplexities(trusted: list[str], texts: list[str]) -> list[float]:
    """Modified Kneser-Ney over strings, written out from its definition."""
    start = "\x01" * 3
    levels = {4: Counter((start + t)[i : i + 4] for t in trusted for i in range(len(t)))}
    for k in (3, 2, 1):
        levels[k] = Counter(gram[1:] for gram in levels[k + 1])
    cuts = {}
    for k, level in levels.items():
        n = [max(sum(c == i for c in level.values()), 1) for i in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        cuts[k] = [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.1), i - 0.1) for i in (1, 2, 3)]

    def probability(gram: str) -> float:
        if not gram:
            return 2**-16
        level, cut = levels[len(gram)], cuts[len(gram)]
        after = [n for other, n in level.items() if other[:-1] == gram[:-1]]
        if not after:
            return probability(gram[1:])
        n = level.get(gram, 0)
        own = n - cut[min(n, 3) - 1] if n else 0
        return (own + sum(cut[min(m, 3) - 1] for m in after) * probability(gram[1:])) / sum(after)

    known = functools.cache(probability)
    prior = quality_model.PRIOR_CHARS
    return [np.exp((quality_model.PRIOR_LOSS * prior - sum(np.log(known((start + t)[i : i + 4])) for i in range(len(t))))
                   / (prior + len(t))) for t in texts]


def test_perplexities_match_a_plain_model(spark, monkeypatch):
    monkeypatch.setattr(quality_model, "BLOCK_BYTES", 2000)  # several blocks
    rng = random.Random(21)
    chinese = "".join(chr(0x4E00 + rng.randrange(300)) for _ in range(60))
    trusted = [prose(rng, 30) for _ in range(12)] + [chinese[i : i + 30] * 2 for i in range(20)]
    texts = [*trusted, prose(rng, 50, "bb"), "k", "\uffff unseen", chinese[::-1], "".join(rng.sample(chinese, 50))]
    model = quality_model.train_model(spark.createDataFrame([(t,) for t in trusted], "text string"))
    docs = spark.createDataFrame([*enumerate(texts), (99, None), (98, "")], "i long, text string")
    found = {r.i: r.perplexity for r in quality_model.score_texts(docs, model).collect()}
    assert found.pop(99) is None and found.pop(98) is None
    assert [found[i] for i in range(len(texts))] == pytest.approx(plain_perplexities(trusted, texts), rel=1e-5)


def test_quality_model_reads_chinese(spark):
    rng = random.Random(22)
    words = ["".join(chr(0x4E00 + rng.randrange(2000)) for _ in range(2)) for _ in range(200)]
    docs = [(i, "".join(rng.choices(words, k=150)), "zh") for i in range(200)]
    docs += [(i, "".join(rng.sample(text, len(text))), "zh") for i, (_, text, _) in enumerate(docs[:20], 500)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    trusted = spark.createDataFrame([(i, 1) for i in range(150)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_model.judge_documents(frame, trusted).where("kept").collect()}
    assert kept == set(range(200))


def test_quality_model_keeps_languages_without_trusted_text(spark):
    rng = random.Random(17)
    docs = [(i, prose(rng, 80), "aa") for i in range(150)] + [(i, prose(rng, 80, "bb"), "bb") for i in range(200, 230)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    trusted = spark.createDataFrame([(i, 1) for i in range(150)], "doc_id long, quality int")
    judged = quality_model.judge_documents(frame, trusted).where("lang = 'bb'").collect()
    assert len(judged) == 30 and all(r.kept for r in judged)


def test_source_mix_reaches_targets(spark):
    rng = random.Random(9)
    rows = [(i, rng.choice(["a", "b", "b", "b", "b", "b", "b", None]), rng.randint(1, 50)) for i in range(4000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = source_mix.mix_sizes(sizes).toPandas()
    own = mixed.groupby("source", dropna=False)["size"].sum().to_dict()
    shares, left, open_ = {}, sum(own.values()), {k: w for w, k in enumerate(sorted(own, key=lambda s: (not isinstance(s, str), str(s))), 1)}
    while open_:
        unit = left / sum(open_.values())
        full = [k for k, w in open_.items() if w * unit > 3 * own[k]]
        for k in full or list(open_):
            shares[k] = 3 * own[k] if full else open_[k] * unit
            left -= shares[k]
            del open_[k]
    for (source, rows_) in mixed.groupby("source", dropna=False):
        target = next(v for k, v in shares.items() if k == source or (k != k or k is None) and source != source)
        assert abs(rows_["target"].iloc[0] - target) < 1e-6 * target and abs(rows_["taken"].sum() - target) <= 50
    assert (mixed["taken"] <= 3 * mixed["size"]).all()


def test_licenses_match_a_plain_search(spark):
    texts = ["Released under the MIT\nLicense. mit-license", "GNU General Public License, version 3", "mİt license", "limit license",
             "Licensed under CC BY-NC 4.0.", "the Apache license " * 3, "a license of the general public"]
    found = license_scan.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    for text, row in zip(texts, found):
        words = re.findall(license_scan.WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [i for _, p in license_scan.PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (
            len(words), len(places), min(places, default=None), max(places, default=None))
    assert [r.labels for r in found] == ["mit", "gpl,gpl-3.0", "", "", "cc-by-nc", "apache", ""]


def test_licenses_at_the_start_of_a_text(spark):
    texts = ["Apache License, Version 2.0", "See the Apache License, Version 2.0"]
    texts += ["licensed under the same terms"] * 5
    found = license_scan.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.labels for r in found.orderBy("doc_id").collect()] [:2] == ["apache,apache-2.0"] * 2


@pytest.mark.parametrize("alike", [False, True])
def test_top_products_match_all_products(spark, monkeypatch, alike):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 40)
    rng = np.random.default_rng(10)
    x = rng.normal(size=(300, 6)) * rng.lognormal(sigma=1.0, size=(300, 1))
    if alike:
        x = 1 + x / np.linalg.norm(x, axis=1, keepdims=True) / 9
    x[5] = x[6]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [float("nan")] * 6), (902, [1.0, None])]
    vectors = vector_search.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = vector_search.top_products(vectors, F.col("vec_id") % 25 == 0, 4).collect()
    whole = np.floor(1024 * x).astype(np.int64)
    expected = []
    for q in range(0, 300, 25):
        scores = whole @ whole[q]
        order = [j for j in np.lexsort((np.arange(300), -scores)) if j != q][:4]
        expected += [(q, n, j, scores[j]) for n, j in enumerate(order, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def _field(number: int, wire: int, data: bytes) -> bytes:
    return bytes([number << 3 | wire]) + (bytes([len(data)]) if wire == 2 else b"") + data


def test_pieces_match_the_library(tmp_path):
    """The same small unigram vocabulary, read by the library itself."""
    rng = random.Random(11)
    texts = ["▁", "a", "b", "c", "ab", "bc", "abc", "▁a", "▁ab", "ca", "▁c", "bca"]
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)] + [(t, -1 - 7 * rng.random(), 1) for t in texts]
    pieces += [(f"<0x{b:02X}>", 0.0, 6) for b in range(256)]
    proto = b"".join(_field(1, 2, _field(1, 2, p.encode()) + _field(2, 5, np.float32(s).tobytes()) + _field(3, 0, bytes([kind]))) for p, s, kind in pieces)
    proto += _field(2, 2, _field(3, 0, b"\1") + bytes([0x98, 0x02, 1])) + _field(3, 2, _field(1, 2, b"identity") + _field(4, 0, b"\0"))
    path = tmp_path / "small.model"
    path.write_bytes(proto)
    library, model = sentencepiece.SentencePieceProcessor(model_file=str(path)), unigram_pieces.load_model(str(path))
    samples = ["".join(rng.choices("aabbcc x é", k=rng.randint(0, 40))) for _ in range(300)]
    for text, ids in zip(samples, model.encode(samples)):
        assert ids.tolist() == library.encode(text)
        assert model.decode(ids) == text


def test_pieces_round_trip_with_a_public_vocabulary(monkeypatch):
    monkeypatch.setattr(unigram_pieces, "_PART", 50)
    model = unigram_pieces.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["", "  two  spaces ", "línea\n\nnueva\t漢字🙂", prose(random.Random(12), 300), None]
    assert [model.decode(i) for i in model.encode(texts)] == texts


def test_token_files_stitch_documents_across_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 7)
    monkeypatch.setattr(token_files, "SPAN_BLOCKS", 3)
    rng, expected = random.Random(13), []
    for name in ("a.bin", "b.bin", "empty.bin"):
        lengths = [rng.choice([0, 1, 6, 7, 8, 40]) for _ in range(30)] if name != "empty.bin" else []
        tail = [5] * (3 if name == "a.bin" else 0)
        tokens = [t for n in lengths for t in [*[1] * n, 9]] + tail
        (tmp_path / name).write_bytes(np.array(tokens, "<u2").tobytes())
        expected += [(name, i, n, True) for i, n in enumerate(lengths)] + ([(name, 30, 3, False)] if tail else [])
    found = token_files.document_lengths(token_files.list_token_files(spark, str(tmp_path)), 9).collect()
    assert sorted((os.path.basename(r.path), r.document, r.n_tokens, r.complete) for r in found) == expected


def test_texts_move_to_their_block_once(spark):
    docs = spark.createDataFrame([(i, "kato mire suno " * i) for i in range(1, 9)], "doc_id long, text string")
    scores = quality_model.score_texts(docs, quality_model.train_model(docs))
    scores.collect()
    plan = scores._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("REPARTITION_BY_COL") == 2 and "ReusedExchange" in plan  # the second is a reference to the first


def python_steps(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum(plan.count(step) for step in ("EvalPython", "InArrow", "InPandas"))


def test_filtering_by_quality_does_not_score_again(spark, labels):
    docs = spark.createDataFrame([(i, "kato mire suno " * i, "aa", "s") for i in range(1, 9)], "doc_id long, text string, lang string, source string")
    assert python_steps(quality_model.keep_usual(docs, labels)) == 0


def test_parts_of_a_group_go_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_SETS", 4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    members = spark.range(60).selectExpr("1L AS pivot", "id AS node")
    sizes = spark.range(60).selectExpr("id AS node", "5L AS n_shingles", "binary('') AS bits")
    tasks = near_duplicates._tasks(members, sizes)
    used = tasks.groupBy(F.spark_partition_id()).count().count()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert used > 4


def test_a_long_document_does_not_spoil_a_budget(spark):
    # One document in ten holds most words of its source, wherever it stands on the scale.
    rows = [(i, source, 3000 if i % 10 == 0 else 1 + i % 90) for source in "ab" for i in range(ord(source) * 1000, ord(source) * 1000 + 200)]
    mixed = source_mix.mix_sizes(spark.createDataFrame(rows, "doc_id long, source string, size long"))
    for r in mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken")).collect():
        assert abs(r.taken - r.target) <= 0.01 * r.target
