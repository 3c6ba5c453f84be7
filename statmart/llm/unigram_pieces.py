"""SentencePiece encoding and decoding with a unigram model.

Spaces become the marker ``▁`` and a text is cut into the vocabulary pieces
whose log scores have the largest sum.  A double-array trie finds the pieces
that start at each character, and Viterbi search picks the best path.  A
character without a piece falls back to the pieces of its UTF-8 bytes.
Decoding joins pieces and bytes and turns markers back into spaces.

No piece has a marker after another character, and none holds a line break,
so words can be searched one by one; each task does so once for words that
repeat, and for many words at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
#: What an unknown character costs below the least likely piece.
UNKNOWN_COST = 10.0
#: Words that a task remembers before it starts over, which bounds its memory.
REMEMBERED = 200_000
#: Characters whose words are searched at a time, and those split into words.
_BLOCK, _PART = 1 << 14, 1 << 20
#: Texts whose pieces are returned at a time.
_ROWS = 256


def read_pieces(path: str) -> list[tuple[str, float, int | None]]:
    """Pieces of a SentencePiece model file with log score and byte value.

    Byte pieces have no text to match, control pieces neither.  A model of
    merges scores its pieces by rank; Zipf's law turns ranks into log scores.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    scores = [model.get_score(i) for i in range(size)]
    plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    ranks = all(scores[i] == int(scores[i]) for i in plain)
    norm = np.log(np.log(size + 2.0))
    out: list[tuple[str, float, int | None]] = [("", 0.0, None)] * size
    for i in range(size):
        if model.is_byte(i):
            out[i] = ("", 0.0, int(model.id_to_piece(i)[3:5], 16))
    for i in plain:
        out[i] = (model.id_to_piece(i), float(-np.log(2.0 - scores[i]) - norm) if ranks else scores[i], None)
    return out


class DoubleArrayTrie:
    """Piece texts as a trie in two arrays: the child of node ``s`` by symbol
    ``c`` is ``t = base[s] + c``, if ``check[t] == s``."""

    def __init__(self, texts: dict[str, int]):
        letters = sorted({c for t in texts for c in t})
        self.symbols = np.zeros(max(map(ord, letters), default=0) + 2, np.int32)  # 0: in no piece
        self.symbols[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        children: dict[str, list[str]] = {"": []}
        for text in texts:
            for end in range(1, len(text) + 1):
                if text[:end] in children:
                    continue
                children[text[:end]] = []
                children[text[: end - 1]].append(text[end - 1])
        size = 3 * len(children) + 2 * len(letters) + 2
        self.base, self.check, self.value = (np.full(size + len(letters) + 1, x, np.int32) for x in (0, -1, -1))
        self.check[0] = len(self.check)  # the root is nobody's child
        place, free = {"": 0}, 1
        for prefix in sorted(children, key=lambda p: (len(p), -len(children[p]), p)):
            node = place[prefix]
            self.value[node] = texts.get(prefix, -1)
            if not children[prefix]:
                continue
            codes = np.sort(self.symbols[[ord(c) for c in children[prefix]]])
            while self.check[free] >= 0:
                free += 1
            start = max(free, int(codes[0]))
            while len(codes) == 1 and self.check[start] >= 0:
                start += 1
            bases, fits = np.array([start - codes[0]]), [0]
            while len(codes) > 1:  # the first offset at which every child finds an empty place
                bases = np.flatnonzero(self.check[start : min(start + 4096, size)] < 0) + start - codes[0]
                fits = np.flatnonzero((self.check[bases[:, None] + codes] < 0).all(axis=1))
                if len(fits):
                    break
                start += 4096
            self.base[node] = bases[fits[0]]
            self.check[self.base[node] + codes] = node
            for c in children[prefix]:
                place[prefix + c] = int(self.base[node] + self.symbols[ord(c)])

    def step(self, nodes: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Children of ``nodes`` by code point, or -1."""
        symbols = self.symbols[np.minimum(points, len(self.symbols) - 1)]
        to = self.base[nodes] + symbols
        return np.where((symbols > 0) & (self.check[to] == nodes), to, -1)


class UnigramModel:
    """Encodes and decodes texts with a vocabulary of scored pieces."""

    def __init__(self, pieces: list[tuple[str, float, int | None]], unknown_id: int = 0):
        texts = {p: i for i, (p, _, _) in reversed(list(enumerate(pieces))) if p}
        crossing = [p for p in texts if MARK in p.lstrip(MARK) or "\n" in p]
        if crossing:
            raise ValueError(f"pieces that cross words: {crossing[:3]}")
        self.trie = DoubleArrayTrie(texts)
        self.longest = max(map(len, texts), default=1)
        self.scores = np.array([s for _, s, _ in pieces])
        self.unknown_score = min((pieces[i][1] for i in texts.values()), default=0.0) - UNKNOWN_COST
        self.unknown_id = unknown_id
        self.byte_ids = {b: i for i, (_, _, b) in enumerate(pieces) if b is not None}
        self.surface = [bytes([b]) if b is not None else p.replace(MARK, " ").encode() for p, _, b in pieces]
        self.words = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n")
        self.between_words = re.compile(f"[^{MARK}](?={MARK})")
        self.known: dict[str, bytes] = {}

    def _bytes_of(self, char: str) -> list[int]:
        ids = [self.byte_ids.get(b) for b in char.encode("utf-8", "surrogatepass")]
        return [self.unknown_id] if None in ids else ids

    def _search(self, words: list[str]) -> list[bytes]:
        """Best pieces of each word as packed ids; longest words first."""
        lengths = np.array([len(w) for w in words])
        starts = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])
        text = "\0".join(words) + "\0"
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        ends = np.repeat(starts + lengths, lengths + 1)
        # Pieces by first character and length.
        piece = np.full((len(points), self.longest + 1), -1, np.int32)
        score = np.full(piece.shape, -np.inf)
        score[:, 1] = self.unknown_score
        at, nodes = np.arange(len(points)), np.zeros(len(points), np.int32)
        for length in range(1, self.longest + 1):
            inside = at + length <= ends[at]
            at, nodes = at[inside], nodes[inside]
            nodes = self.trie.step(nodes, points[at + length - 1])
            at, nodes = at[nodes >= 0], nodes[nodes >= 0]
            ids = self.trie.value[nodes]
            whole = ids >= 0
            piece[at[whole], length] = ids[whole]
            score[at[whole], length] = self.scores[ids[whole]]
        # Best path to each character, for all words at once.
        best, taken = np.zeros(len(points)), np.zeros(len(points), np.int32)
        for end in range(1, int(lengths[0]) + 1):
            node = starts[: np.searchsorted(-lengths, -end, side="right")] + end
            back = np.arange(1, min(end, self.longest) + 1)
            paths = best[node[:, None] - back] + score[node[:, None] - back, back]
            pick = np.argmax(paths, axis=1)
            best[node], taken[node] = paths[np.arange(len(node)), pick], pick + 1
        # Walk back from the ends and note where each piece of the path starts.
        chosen = np.full(len(points), -2, np.int32)
        node, first = starts + lengths, starts
        while len(node):
            length = taken[node]
            node = node - length
            chosen[node] = piece[node, length]
            node, first = node[node > first], first[node > first]
        used = chosen > -2
        upto = np.concatenate([[0], np.cumsum(used)])
        packed = chosen[used].tobytes()
        out = [packed[4 * a : 4 * b] for a, b in zip(upto[starts].tolist(), upto[starts + lengths].tolist())]
        for i in np.unique(np.searchsorted(starts, np.flatnonzero(chosen == -1), side="right") - 1):
            at, full = 0, []
            for piece_id in np.frombuffer(out[i], np.int32).tolist():
                full += [piece_id] if piece_id >= 0 else self._bytes_of(words[i][at])
                at += len(self.surface[piece_id].decode()) if piece_id >= 0 else 1
            out[i] = np.array(full, np.int32).tobytes()
        return out

    def _parts(self, text: str) -> Iterator[str]:
        """The text with markers, cut between words about every ``_PART`` characters."""
        marked, start = MARK + text.replace(" ", MARK), 0
        while start < len(marked):
            cut = self.between_words.search(marked, start + _PART)
            end = cut.end() if cut else len(marked)
            yield marked[start:end]
            start = end

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        split = [self.words.findall(part) for part in parts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = sorted({w for words in split for w in words if w not in self.known}, key=len, reverse=True)
        start = size = 0
        for i, word in enumerate(new):
            size += len(word) + 1
            if size > _BLOCK or i == len(new) - 1:
                self.known.update(zip(new[start : i + 1], self._search(new[start : i + 1])))
                start, size = i + 1, 0
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """Piece ids of each text; NULL stays NULL, an empty text has none."""
        encoded: list[list[bytes]] = [[] for _ in texts]
        waiting: list[tuple[int, str]] = []
        size = 0

        def finish() -> None:
            for (row, _), ids in zip(waiting, self._encode_parts([part for _, part in waiting])):
                encoded[row].append(ids)
            waiting.clear()

        for row, text in enumerate(texts):
            for part in self._parts(text) if text else ():
                waiting.append((row, part))
                size += len(part)
                if size > _PART:
                    finish()
                    size = 0
        finish()
        return [None if t is None else np.frombuffer(b"".join(ids), np.int32) for t, ids in zip(texts, encoded)]

    def decode(self, ids: np.ndarray | None) -> str | None:
        """The text of piece ids, without the space put before the first word."""
        if ids is None:
            return None
        raw = b"".join(map(self.surface.__getitem__, ids.tolist()))
        return raw.decode("utf-8", "replace").removeprefix(" ")


def load_model(path: str) -> UnigramModel:
    """The model of a SentencePiece vocabulary file."""
    return UnigramModel(read_pieces(path))


def encode_documents(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """``docs`` with ``encoded``: a struct of ``ids`` and ``same``.

    ``same`` tells whether decoding gives the text back; it does unless the
    text holds the marker itself or a character that has no bytes in the
    vocabulary.  NULL has NULL ids; an empty text has an empty list.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            for start in range(0, len(batch), _ROWS):
                texts = list(batch.iloc[start : start + _ROWS])
                ids = model.encode(texts)
                yield pd.DataFrame({"ids": ids, "same": [model.decode(i) == t for i, t in zip(ids, texts)]})
        model.known.clear()

    return docs.withColumn("encoded", F.pandas_udf(encode, "ids array<int>, same boolean")("text"))
