"""Turn raw documents into an encoded training corpus.

Text that compresses like noise or repetition goes first, then text that is
unusual for its language.  One document of each group of near-duplicates
stays.  The rest is mixed to target weights by source and cut into vocabulary
pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.context import new_work_dir
from statmart.llm import compression_rules, near_duplicates, quality_model, source_mix, unigram_pieces
from statmart.llm.jobs import piece_file
from statmart.llm.matching import match_documents


def keep_regular_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents within the limits on length, repetition and compression."""
    return compression_rules.keep_regular(docs)


def keep_usual_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are usual under a model of the trusted ones among them."""
    return quality_model.keep_usual(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that repeat or nearly repeat another one.

    Rows that share a ``doc_id`` or have none are told apart by their text, and
    one row of each text stays.
    """
    shared = docs.groupBy("doc_id").count().where("count > 1").checkpoint()
    document = F.struct(*docs.columns).alias("document")
    single = match_documents(docs.where(F.col("doc_id").isNotNull()), shared, "left_anti")
    others = match_documents(docs, shared).unionByName(docs.where(F.col("doc_id").isNull())).dropDuplicates(["doc_id", "text"])
    keyed = single.select(document, "doc_id", "text").unionByName(
        others.select(document, F.xxhash64("doc_id", "text").alias("doc_id"), "text"))
    repeats = near_duplicates.find_components(keyed).where(~F.col("kept"))
    return match_documents(keyed, repeats, "left_anti").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mix.mixed_documents(docs)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as vocabulary pieces."""
    encoded = unigram_pieces.encode_documents(docs.select("doc_id", "source", "text"), unigram_pieces.load_model(piece_file()))
    return encoded.select("doc_id", "source", "encoded.ids", "encoded.same")


STAGES = [
    ("quality rules", keep_regular_text),
    ("quality classifier", keep_usual_text),
    ("near-duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("pieces", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing what each one returns."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
