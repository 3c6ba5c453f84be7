"""Align the tokens that two tokenizers cut the same text into.

Tokens of both sides that share bytes are linked.  How often two tokens are
linked in the whole corpus shows which ones stand for each other, for instance
to carry embeddings over to a new vocabulary.

There are far more links than fit anywhere at once.  Tasks write them in runs:
sorted by pair of tokens, then document, cut by token into ranges, and packed.
Runs are merged a few at a time, up to one list of counts for each range.  It
is sorted by the second side's token, so that the most frequent partner of
each token is known as soon as its pairs have passed.  The counts then meet
the runs again, which add up what their documents' links count for.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Callable, Iterator
from itertools import chain, compress

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.context import new_work_dir

#: Bits of a token's number, of a document's place in its run, and of the range of a pair.
TOKEN_BITS, PLACE_BITS, RANGE_BITS = 20, 20, 5
#: Links and documents after which a run ends, characters encoded at once, and pairs in a packed block.
RUN_LINKS, RUN_DOCS, ENCODED_CHARS, BLOCK_PAIRS = 2_000_000, 50_000, 1 << 20, 1 << 14
#: Runs that a task merges or reads.
FAN_IN = 32

#: Where byte-level BPE divides a text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A tokenizer: tokens of texts, and the bytes of each token by number.
Tokenizer = tuple[Callable[[list[str]], list[list[int]]], list[bytes]]


def byte_level_tokenizer(file: bytes) -> Tokenizer:
    """A byte-level BPE from its JSON file; texts get a leading space.

    The file must number tokens in the order of its merges, as is usual.
    """
    import tiktoken

    model = json.loads(file)["model"]
    # Bytes that print stand for themselves, the others for characters from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
    if [model["vocab"][m] for m in merged] != list(range(256, 256 + len(merged))):
        raise ValueError("tokens are not numbered in the order of merges")
    ranks = {bytes(byte_of[c] for c in token): number for token, number in model["vocab"].items() if number < 256 + len(merged)}
    encoding = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    return lambda texts: [encoding.encode_ordinary(" " + t) for t in texts], sorted(ranks, key=ranks.get)


def piece_tokenizer(file: bytes) -> Tokenizer:
    """A SentencePiece model, which puts a space in front of a text by itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=file)
    table = [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
             for i, piece in ((i, model.id_to_piece(i)) for i in range(len(model)))]
    return lambda texts: model.encode(texts, num_threads=1), table


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), kind)


def _blocks(pairs: np.ndarray, *values: np.ndarray) -> list[bytes]:
    """Sorted pairs with their values in packed blocks."""
    rows = [(pairs[i : i + BLOCK_PAIRS], *[v[i : i + BLOCK_PAIRS] for v in values]) for i in range(0, len(pairs), BLOCK_PAIRS)]
    return [_pack(np.stack([np.diff(p, prepend=0), *v]).astype(np.int64)) for p, *v in rows]


def _open(block: bytes, columns: int) -> np.ndarray:
    rows = _unpack(block, np.int64).reshape(columns, -1).copy()
    rows[0] = rows[0].cumsum()
    return rows


class _Aligner:
    """Aligns texts of one task and gathers their links until a run is full."""

    def __init__(self, first: Tokenizer, second: Tokenizer) -> None:
        self.sides = first, second
        self.lengths = [np.array([len(t) for t in table]) for _, table in self.sides]
        # Each token's number with the mark after it: within its side, and at the side's end.
        self.words = [f"{i}{mark}" for (_, table), end in zip(self.sides, "|;") for mark in ("," + end) for i in range(len(table))]
        self.start_run()

    def start_run(self) -> None:
        self.docs: list[tuple] = []
        self.keys: list[np.ndarray] = []
        self.links = 0

    def add(self, doc_ids: list, texts: list[str | None]) -> None:
        """Align texts; their tokens are handled as one long sequence."""
        given = [t or "" for t in texts]
        tokens = [encode(given) for encode, _ in self.sides]
        counts = np.zeros((2, len(given)), np.int64)
        for i, text in enumerate(given):
            whole = b" " + text.encode()
            if text and all(b"".join(map(table.__getitem__, side[i])) == whole for (_, table), side in zip(self.sides, tokens)):
                counts[:, i] = [len(side[i]) for side in tokens]
        a, b = (np.fromiter(chain.from_iterable(compress(side, counts[0])), np.int64, n) for side, n in zip(tokens, counts.sum(axis=1)))
        ends_a, ends_b = (length[t].cumsum() for length, t in zip(self.lengths, (a, b)))
        size = int(ends_a[-1]) + 1 if len(a) else 1
        at_a, at_b = np.zeros(size, bool), np.zeros(size, bool)
        at_a[ends_a] = at_b[ends_b] = True
        upto_a, upto_b, upto_link = (np.cumsum(x, dtype=np.int64) for x in (at_a, at_b, at_a | at_b))
        both = np.flatnonzero(at_a & at_b)  # ends of groups
        # A link ends wherever a token of either side does.
        link_ends = np.flatnonzero(at_a | at_b)
        linked_a, linked_b = a[upto_a[link_ends] - at_a[link_ends]], b[upto_b[link_ends] - at_b[link_ends]]

        last_a, last_b = counts.cumsum(axis=1)
        doc_ends = np.concatenate([[0], ends_a])[last_a]
        links = np.diff(upto_link[doc_ends], prepend=0)
        groups = np.diff(np.searchsorted(both, doc_ends, "right"), prepend=0)
        self._add_links(linked_a, linked_b, np.repeat(np.arange(len(given)), links))

        # Tokens in the order in which groups are written: first side, then second.
        group_a, group_b = np.searchsorted(both, ends_a), np.searchsorted(both, ends_b)
        order = np.empty(len(a) + len(b), np.int64)
        n_a, n_b = len(self.lengths[0]), len(self.lengths[1])
        order[np.arange(len(a)) + upto_b[np.concatenate([[0], both])[group_a]]] = a + n_a * at_b[ends_a]
        order[np.arange(len(b)) + upto_a[both[group_b]]] = b + 2 * n_a + n_b * at_a[ends_b]
        done = 0
        for i, doc_id in enumerate(doc_ids):
            upto = int(last_a[i] + last_b[i])
            written = "".join(map(self.words.__getitem__, order[done:upto].tolist()))[:-1]
            digest = hashlib.sha256(written.encode()).hexdigest() if written else ""
            self.docs.append((doc_id, int(counts[0, i]), int(counts[1, i]), int(groups[i]), int(links[i]), digest))
            done = upto

    def _add_links(self, a: np.ndarray, b: np.ndarray, doc: np.ndarray) -> None:
        low = b & ((1 << RANGE_BITS) - 1)  # frequent tokens have small numbers, so ranges go by the last bits
        token = low << (TOKEN_BITS - RANGE_BITS) | b >> RANGE_BITS
        self.keys.append((token << TOKEN_BITS | a) << PLACE_BITS | (doc + len(self.docs)))
        self.links += len(a)

    def finish_run(self, run: int) -> pa.RecordBatch:
        """The run's documents, and its links by range."""
        keys, links = np.unique(np.concatenate(self.keys), return_counts=True)
        pairs, starts, docs = np.unique(keys >> PLACE_BITS, return_index=True, return_counts=True)
        totals = np.add.reduceat(links, starts) if len(starts) else starts
        rows = [{"run": run, "place": i, **dict(zip(DOC_COLUMNS, d))} for i, d in enumerate(self.docs)]
        cuts = np.searchsorted(pairs, np.arange(2**RANGE_BITS + 1) << (2 * TOKEN_BITS - RANGE_BITS))
        bounds = np.append(starts, len(keys))
        for number, (low, high) in enumerate(zip(cuts, cuts[1:])):
            if low < high:
                part = slice(bounds[low], bounds[high])
                places = (keys[part] & ((1 << PLACE_BITS) - 1)).astype(np.int32)
                rows.append({"run": run, "range": number, "counts": _blocks(pairs[low:high], totals[low:high]),
                             "records": [_pack(places), _pack(links[part].astype(np.int32)), _pack(docs[low:high].astype(np.int32))]})
        self.start_run()
        return pa.RecordBatch.from_pylist(rows, schema=RUN_ARROW)


DOC_COLUMNS = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
RUN_ARROW = pa.schema([
    ("run", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), *[(c, pa.int64()) for c in DOC_COLUMNS[1:5]], ("groups_sha256", pa.string()),
    ("range", pa.int32()), ("counts", pa.list_(pa.binary())), ("records", pa.list_(pa.binary()))])
RUN_SCHEMA = ("run long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
              "range int, counts array<binary>, records array<binary>")


def _write_runs(files) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(byte_level_tokenizer(files.value[0]), piece_tokenizer(files.value[1]))
        run = TaskContext.get().partitionId() << 32
        ids: list = []
        texts: list = []
        chars = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids.append(doc_id.as_py())
                texts.append(text.as_py())
                chars += len(texts[-1] or "")
                if chars >= ENCODED_CHARS or len(ids) >= RUN_DOCS:
                    aligner.add(ids, texts)
                    ids, texts, chars = [], [], 0
                    if aligner.links >= RUN_LINKS or len(aligner.docs) >= RUN_DOCS:
                        yield aligner.finish_run(run)
                        run += 1
        if ids:
            aligner.add(ids, texts)
        if aligner.docs:
            yield aligner.finish_run(run)

    return write


def _merge(runs: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of all runs in order with their total counts.

    One block of each run is open.  The heap knows which of them ends first;
    up to there all runs are known.
    """
    rest = [iter(blocks) for blocks in runs]
    opened: dict[int, np.ndarray] = {}
    ends: list[tuple[int, int]] = []

    def open_next(i: int) -> None:
        block = next(rest[i], None)
        if block is None:
            opened.pop(i, None)
        else:
            opened[i] = _open(block, 2)
            heapq.heappush(ends, (int(opened[i][0, -1]), i))

    for i in range(len(runs)):
        open_next(i)
    while ends:
        upto, taken = ends[0][0], []
        for i, rows in opened.items():
            cut = int(np.searchsorted(rows[0], upto, "right"))
            taken.append(rows[:, :cut])
            opened[i] = rows[:, cut:]
        while ends and ends[0][0] == upto:
            open_next(heapq.heappop(ends)[1])
        pairs, counts = np.concatenate(taken, axis=1)
        order = np.argsort(pairs, kind="stable")
        distinct, starts = np.unique(pairs[order], return_index=True)
        yield distinct, np.add.reduceat(counts[order], starts)


def _mark_best(merged: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Add whether a pair is the most frequent one of its second token."""
    held = np.zeros((2, 0), np.int64)
    for last, rows in ((False, np.stack(m)) for m in merged):
        held = np.concatenate([held, rows], axis=1)
        tokens = held[0] >> TOKEN_BITS
        cut = int(np.searchsorted(tokens, tokens[-1]))  # the last token may have more pairs
        if cut:
            yield _best(held[:, :cut])
            held = held[:, cut:]
    if held.shape[1]:
        yield _best(held)


def _best(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    _, starts, sizes = np.unique(rows[0] >> TOKEN_BITS, return_index=True, return_counts=True)
    return rows[0], rows[1], rows[1] == np.repeat(np.maximum.reduceat(rows[1], starts), sizes)


def _merge_group(group: pd.DataFrame) -> pd.DataFrame:
    blocks = [b for merged in _merge(group["counts"].tolist()) for b in _blocks(*merged)]
    return pd.DataFrame({"run": [group["part"].iat[0]], "range": [group["range"].iat[0]], "counts": [blocks]})


def _finish_range(group: pd.DataFrame) -> pd.DataFrame:
    blocks = [b for marked in _mark_best(_merge(group["counts"].tolist())) for b in _blocks(*marked)]
    return pd.DataFrame({"range": [group["range"].iat[0]], "counts": [blocks]})


def _add_up(runs: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
    """What the links of a range add to the documents of some runs."""
    if runs.empty:
        return pd.DataFrame({"run": [], "sums": []})
    known = np.concatenate([_open(b, 3) for b in totals["counts"].iat[0]], axis=1)
    sums = []
    for counts, (places, links, docs) in zip(runs["counts"], runs["records"]):
        pairs = np.concatenate([_open(b, 2)[0] for b in counts])
        _, count, best = np.repeat(known[:, np.searchsorted(known[0], pairs)], _unpack(docs, np.int32), axis=1)
        place, n = _unpack(places, np.int32), _unpack(links, np.int32)
        total = np.zeros((2, int(place.max()) + 1), np.int64)
        np.add.at(total[0], place, n * best)
        np.add.at(total[1], place, n * count)
        sums.append(_pack(total))
    return pd.DataFrame({"run": runs["run"], "sums": sums})


def _finish_docs(docs: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
    docs = docs.sort_values("place")
    total = np.zeros((2, len(docs)), np.int64)
    for packed in parts["sums"]:
        some = _unpack(packed, np.int64).reshape(2, -1)
        total[:, : some.shape[1]] += some
    return docs.drop(columns=["run", "place"]).assign(n_best=total[0], count_sum=total[1])


def _count_pairs(runs: DataFrame, n_runs: int) -> DataFrame:
    """``range, counts``: one row per range with all its pairs."""
    counts = runs.select("run", "range", "counts")
    while n_runs > FAN_IN:
        n_runs = -(-n_runs // FAN_IN)
        part = F.pmod(F.xxhash64("run"), F.lit(n_runs)).alias("part")
        counts = counts.select("range", part, "counts").groupBy("range", "part").applyInPandas(
            _merge_group, "run long, range int, counts array<binary>")
    return counts.select("range", "counts").groupBy("range").applyInPandas(_finish_range, "range int, counts array<binary>")


def align_tokens(docs: DataFrame, byte_level_file: bytes, piece_file: bytes) -> tuple[DataFrame, DataFrame]:
    """Align every text of ``docs``; returns documents and pairs of tokens.

    Side a is a byte-level BPE (its JSON file), side b a SentencePiece model;
    both see the text after one space.  Tokens are grouped where both sides end
    one at the same byte, and linked where they share bytes.

    Documents have ``doc_id, n_a, n_b, n_groups, n_links``; ``n_best``, the links
    whose pair is the most frequent one of its b token, ties included;
    ``count_sum``, over links, how often their pair is linked in all documents;
    and ``groups_sha256`` of the groups as ``a1,a2|b1;a3|b2``.  A text that is NULL
    or empty, or that the tokens do not give back, has none: zeros and ''.
    Rows that repeat a ``doc_id`` are documents of their own.

    Pairs are packed; :func:`token_pairs` reads them.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "alignment")
    files = spark.sparkContext.broadcast((byte_level_file, piece_file))
    docs.select("doc_id", "text").mapInArrow(_write_runs(files), RUN_SCHEMA).write.parquet(f"{folder}/runs")
    stored = spark.read.parquet(f"{folder}/runs")
    runs, documents = stored.where("range IS NOT NULL"), stored.where("range IS NULL")
    n_runs = stored.select("run").distinct().count()
    _count_pairs(runs, n_runs).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")

    parts = -(-n_runs // FAN_IN) or 1
    key = ["range", "part"]
    dealt = runs.select("run", "range", F.pmod(F.xxhash64("run"), F.lit(parts)).alias("part"), "counts", "records")
    copies = pairs.select("range", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"), "counts")
    sums = dealt.groupBy(key).cogroup(copies.groupBy(key)).applyInPandas(_add_up, "run long, sums binary")
    columns = ", ".join(RUN_SCHEMA.split(", ")[2:8])
    found = documents.select("run", "place", *DOC_COLUMNS).groupBy("run").cogroup(sums.groupBy("run")).applyInPandas(
        _finish_docs, f"{columns}, n_best long, count_sum long")
    return found, pairs


def token_pairs(pairs: DataFrame) -> DataFrame:
    """``b, a, links, best`` of all pairs of tokens that are linked."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for blocks in (b for batch in batches for b in batch["counts"]):
            for block in blocks:
                pair, links, best = _open(block, 3)
                token = pair >> TOKEN_BITS
                low = token >> (TOKEN_BITS - RANGE_BITS)
                b = (token & ((1 << (TOKEN_BITS - RANGE_BITS)) - 1)) << RANGE_BITS | low
                yield pd.DataFrame({"b": b, "a": pair & ((1 << TOKEN_BITS) - 1), "links": links, "best": best > 0})

    return pairs.select("counts").mapInPandas(rows, "b int, a int, links long, best boolean")
