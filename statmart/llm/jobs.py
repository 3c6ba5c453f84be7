"""Corpus jobs over a folder of source tables.

Every function takes ``(spark, source_dir)``, reads the Parquet tables that it
needs whole and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.context import checkpoint_root
from statmart.llm import (
    compression_rules, document_shards, language_id, license_scan, near_duplicates, quality_model, source_mix, token_alignment, toxicity,
    unigram_pieces, vector_search,
)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    checkpoint_root(spark)
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _remainder(divisor: int) -> Column:
    """Fold of a document, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of near-duplicates of every document, and the one that stays."""
    return near_duplicates.find_components(_table(spark, source_dir, "documents"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a third of them teaches the model nothing."""
    docs = _table(spark, source_dir, "documents")
    held_out = (_remainder(3) == 1).alias("held_out")
    model = toxicity.train_toxicity(docs.where(_remainder(3) != 1), _table(spark, source_dir, "labels"))
    found = toxicity.score_toxicity(docs.select("doc_id", "text", held_out), model)
    score = F.col("found.score")
    return found.select("doc_id", "held_out", score.alias("score"), (score >= 0.7).cast("int").alias("predicted"),
                        F.size("found.passages").alias("n_passages"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; a fifth of them teaches the model nothing."""
    docs = _table(spark, source_dir, "documents")
    held_out = (_remainder(5) == 0).alias("held_out")
    model = language_id.train_centroids(docs.where(_remainder(5) != 0))
    found = language_id.predict_language(docs.select("doc_id", "text", held_out), model)
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the trusted ones."""
    return quality_model.judge_documents(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def weighted_source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    sizes = source_mix.document_sizes(_table(spark, source_dir, "documents"))
    return source_mix.mix_sizes(sizes).select("doc_id", "size", "source_size", "target", "taken", "source")


def license_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.find_licenses(_table(spark, source_dir, "documents"))


def compression_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and compression verdict of every document."""
    return compression_rules.judge_documents(_table(spark, source_dir, "documents"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten vectors of largest inner product for every hundredth vector."""
    vectors = vector_search.integer_vectors(_table(spark, source_dir, "embeddings"))
    return vector_search.top_products(vectors, F.col("vec_id") % 100 == 0, k=10)


def piece_file() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document as vocabulary pieces, and whether they decode to its text."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    encoded = unigram_pieces.encode_documents(docs, unigram_pieces.load_model(piece_file()))
    return encoded.select("doc_id", F.size("encoded.ids").alias("n_pieces"), "encoded.ids", "encoded.same")


#: Shards that the documents are dealt into.
SHARDS = 24


def balanced_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard of every document and its place there; shards are of equal size."""
    found = document_shards.assign_shards(_table(spark, source_dir, "documents"), SHARDS)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def linked_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document."""
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            files.append(file.read())
    found, _ = token_alignment.align_tokens(_table(spark, source_dir, "documents"), *files)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
