"""Language identification by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of hashed character n-grams.  Each
language has a few centroids, found by spherical k-means, since one language
may be written in several styles.  The centroid of highest cosine similarity
names the language; a text further from it than nearly all training texts is
marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

#: Length of the vectors; n-grams share it by hash.
DIM = 4096
UNKNOWN = "und"
#: Training texts per language for the centroids; the inverse document
#: frequencies come from all training texts.
SAMPLE_PER_LANGUAGE = 1000
CENTROIDS = 4
ROUNDS = 8
#: Share of a centroid's training texts that lie beyond its rejection distance.
REJECT_SHARE = 0.005
#: Texts are read in pieces of this many characters to bound memory.
PIECE = 1 << 20
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_ROWS = 256


def _letter_table() -> np.ndarray:
    """Each code point below 65536 if it is a letter, else the space."""
    return np.array([i if chr(i).isalpha() else 32 for i in range(65536)], np.uint32)


_LETTERS = _letter_table()


def gram_counts(text: str) -> np.ndarray:
    """Counts of the n-grams of one to three characters, by hash.

    Case is ignored and everything but letters is one space.
    """
    counts = np.zeros(DIM, np.int64)
    for start in range(0, len(text), PIECE):
        points = np.frombuffer(text[start : start + PIECE].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = np.where(points < 65536, _LETTERS[np.minimum(points, 65535)], points)
        gap = letters == 32
        letters = np.concatenate([[32], letters[~(gap & np.roll(gap, 1))], [32]]).astype(np.uint32)
        mixed = np.zeros(len(letters), np.uint32)
        for n in range(3):
            mixed = mixed[: len(letters) - n] * np.uint32(31) + letters[n:] * _FACTORS[n]
            counts += np.bincount((mixed ^ mixed >> np.uint32(15)) * _FACTORS[0] >> np.uint32(20), minlength=DIM)
    return counts


def _vectors(texts: list[str], idf: np.ndarray) -> np.ndarray:
    weights = np.log1p(np.array([gram_counts(t) for t in texts], np.float32).reshape(-1, DIM)) * idf
    return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-9)


def _document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        seen = np.zeros(DIM + 1, np.int64)  # the last cell counts the texts
        for text in batch["text"]:
            seen[:DIM] += gram_counts(text) > 0
            seen[DIM] += 1
        yield pd.DataFrame({"cell": np.arange(DIM + 1), "n": seen})


def _centroids(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means; each centroid with the similarity below which it rejects."""
    by_likeness = np.argsort(vectors @ vectors.mean(axis=0), kind="stable")
    centers = vectors[by_likeness[np.linspace(0, len(vectors) - 1, 2 * CENTROIDS + 1).astype(int)[1::2]]]
    for _ in range(ROUNDS):
        nearest = np.argmax(vectors @ centers.T, axis=1)
        centers = np.array([vectors[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centers)])
        centers /= np.maximum(np.linalg.norm(centers, axis=1, keepdims=True), 1e-9)
    similar = vectors @ centers.T
    nearest = np.argmax(similar, axis=1)
    floors = [np.quantile(similar[nearest == i, i], REJECT_SHARE) if (nearest == i).any() else 0.0 for i in range(len(centers))]
    return centers, np.array(floors)


def train_centroids(training: DataFrame) -> dict:
    """Inverse document frequencies and centroids from ``doc_id, text, lang``.

    Rows without text, letters or language teach nothing.  The result's size
    depends on the number of languages only.
    """
    usable = training.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull() & F.coalesce(has_letter(F.col("text")), F.lit(False)))
    cells = usable.select("text").mapInPandas(_document_frequencies, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    df = np.zeros(DIM + 1)
    for cell, n in cells.collect():
        df[cell] = n
    idf = np.log((1 + df[DIM]) / (1 + df[:DIM])).astype(np.float32) + np.float32(0.1)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = usable.select("doc_id", "lang").withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= SAMPLE_PER_LANGUAGE).select("doc_id")
    sample = usable.join(F.broadcast(picked.distinct()), "doc_id", "left_semi")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "text"]).head(SAMPLE_PER_LANGUAGE)
        centers, floors = _centroids(_vectors(list(rows["text"]), idf))
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "center": list(centers.astype(float)), "floor": floors})

    fitted = sample.groupBy("lang").applyInPandas(fit, "lang string, center array<double>, floor double").collect()
    fitted.sort(key=lambda r: (r["lang"], r["center"]))
    return {
        "idf": idf, "langs": np.array([r["lang"] for r in fitted], object),
        "centers": np.array([r["center"] for r in fitted], np.float32).reshape(-1, DIM),
        "floors": np.array([r["floor"] for r in fitted]),
    }


def has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def predict_language(docs: DataFrame, model: dict) -> DataFrame:
    """``docs`` with ``found``: a struct of ``lang, score, rejected``.

    ``lang`` is a learned language, or ``und`` with score 0 if the text is
    NULL, has no letter, or nothing was learned.  ``score`` is the cosine
    similarity.  Equal similarities go to the language first in order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = shared.value
        for batch in texts:
            out = pd.DataFrame({"lang": UNKNOWN, "score": 0.0, "rejected": True}, index=range(len(batch)))
            known = np.flatnonzero(batch.notna()) if len(m["langs"]) else np.array([], int)
            for rows in np.array_split(known, len(known) // _ROWS + 1):
                similar = _vectors([batch.iloc[i] for i in rows], m["idf"]) @ m["centers"].T
                if len(rows):
                    best = np.argmax(similar, axis=1)
                    score = similar[np.arange(len(rows)), best]
                    out.loc[rows, "lang"] = m["langs"][best]
                    out.loc[rows, "score"] = np.clip(score, 0, 1).astype(float)
                    out.loc[rows, "rejected"] = score < m["floors"][best]
            yield out

    udf = F.pandas_udf(predict, "lang string, score double, rejected boolean")
    return docs.withColumn("found", udf(F.when(has_letter(F.col("text")), F.col("text"))))
