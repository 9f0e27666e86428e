"""A training corpus from raw documents, in five stages.

Each stage takes (session, documents, folder of tables) and returns the
documents that go on, with the same columns; the last returns them as
SentencePiece ids. ``run`` writes each stage's result as Parquet in the shared
checkpoint folder, from which the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from switchyard.llm import contamination, near_copies, perplexity, pieces, secrets
from switchyard.llm.tables import saved, small_or_shuffled


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the length, repetition and perplexity rules."""
    kept = saved(perplexity.quality_rules(docs).where("kept").select("doc_id"), "kept")
    return docs.join(small_or_shuffled(kept), "doc_id", "left_semi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near copies."""
    groups = near_copies.near_copy_groups(docs, width=5, percent=80)
    first = saved(groups.where("component_id = doc_id").select("doc_id"), "kept")
    return docs.join(small_or_shuffled(first), "doc_id", "left_semi")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = saved(contamination.benchmark_matches(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(small_or_shuffled(found), "doc_id", "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    spans = saved(secrets.secret_spans(docs).where("spans <> ''").select("doc_id", "spans"), "masked")
    masked = docs.join(small_or_shuffled(spans), "doc_id", "left")
    masked = masked.withColumn("text", F.when(F.col("spans").isNull(), F.col("text")).otherwise(secrets.mask(F.col("text"), F.col("spans"))))
    if "n_chars" in docs.columns:
        size = F.length("text").cast(docs.schema["n_chars"].dataType)
        masked = masked.withColumn("n_chars", F.when(F.col("spans").isNull(), F.col("n_chars")).otherwise(size))
    return masked.select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as SentencePiece ids."""
    return pieces.encode_texts(docs, pieces.read_model())


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("secret scan", mask_secrets),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
