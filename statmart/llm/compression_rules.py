"""Quality rules that read repetition and noise from how well a text compresses.

Prose of a given length compresses to a narrow range of its size.  Text far
below that range repeats itself, text far above it is encoded or random data.
The whole document is held against limits for its length, and fixed chunks
against limits of their own, so that a repetitive part shows in a document
that is ordinary as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (bytes from, lowest ratio, highest ratio) of a whole document at zstandard
#: level 3; shorter text has no limits, since the frame outweighs it.
WHOLE_BANDS = ((300, 0.35, 0.90), (1_000, 0.30, 0.80), (4_000, 0.25, 0.75), (16_000, 0.20, 0.75))
CHUNK_BYTES = 4096
#: Prose has up to 0.63 (Chinese; 0.56 in other languages), base64 0.76.
CHUNK_BAND = (0.20, 0.70)
#: A document goes when more than this share of its chunks is out of their band.
BAD_CHUNK_SHARE = 0.25
MIN_WORDS = 50
SYMBOLS = b"#*$%&|<>"

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " whole_ratio double, bad_chunk_share double, in_band boolean"
)


def repeated_words(words: list[bytes]) -> int:
    """Words inside a three-word window that the text holds at least twice."""
    if len(words) < 4:
        return 0
    index = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(index.__getitem__, words), np.int64, len(words))
    pairs = ids[:-2] * len(index) + ids[1:-1]
    if len(index) >= 1 << 21:  # three ids no longer fit into one integer
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs * len(index) + ids[2:]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    repeated = np.isin(windows, twice)
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(windows)] |= repeated
    return int(covered.sum())


def _band(size: int) -> tuple[float, float]:
    limits = [(low, high) for start, low, high in WHOLE_BANDS if size >= start]
    return limits[-1] if limits else (0.0, float("inf"))


def measure_text(text: str | None, compress) -> tuple:
    """The fields of ``MEASURES`` for one text; NULL counts as empty."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    blanks = len(raw) - sum(map(len, words))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    whole = len(compress(raw)) / len(raw) if raw else 1.0
    starts = [*range(0, len(raw) - CHUNK_BYTES + 1, CHUNK_BYTES)]
    if starts and len(raw) % CHUNK_BYTES:  # the last chunk reaches back, to be as long as the others
        starts.append(len(raw) - CHUNK_BYTES)
    chunks = [len(compress(raw[s : s + CHUNK_BYTES])) / CHUNK_BYTES for s in starts]
    bad = sum(not CHUNK_BAND[0] <= r <= CHUNK_BAND[1] for r in chunks) / max(len(chunks), 1)
    low, high = _band(len(raw))
    return (
        len(words), len(text or "") - blanks, len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)), repeated_words(words),
        whole, bad, low <= whole <= high and bad <= BAD_CHUNK_SHARE,
    )


def _measure_batches(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    names, kinds = zip(*(field.split() for field in MEASURES.split(",")))
    kinds = [{"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}[kind] for kind in kinds]
    compress = zstandard.ZstdCompressor(level=3).compress
    for batch in texts:
        rows = [measure_text(t.as_py(), compress) for t in batch]  # one text in memory at a time
        yield pa.StructArray.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)


def text_measures(text: Column) -> Column:
    """Counts and compression ratios of each text, as one struct column."""
    return F.arrow_udf(_measure_batches, MEASURES)(text)


def base_failed(m: Column) -> Column:
    """Too short, or more than half of the words lie in repeated windows."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def judge_documents(docs: DataFrame) -> DataFrame:
    """One row per document with its measures, ``base_failed`` and ``kept``.

    NULL and empty texts have no words and fail.  Repeated rows are judged
    each on its own; other columns are left out.
    """
    m = F.col("m")
    judged = docs.select("doc_id", text_measures(F.col("text")).alias("m"))
    return judged.select(
        "doc_id", "m.*", base_failed(m).alias("base_failed"),
        (~base_failed(m) & m["in_band"]).alias("kept"),
    )


def keep_regular(docs: DataFrame) -> DataFrame:
    """The documents that ``judge_documents`` keeps, with their own columns."""
    m = F.col("m")
    judged = docs.select(F.struct("*").alias("document"), text_measures(F.col("text")).alias("m"))
    return judged.where(~base_failed(m) & m["in_band"]).select("document.*")
