"""The operators applied to a folder of tables: each job takes the session and the folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from switchyard.llm import collocations, contamination, language, licenses, main_text, near_copies, perplexity, pieces, preference, secrets, shards, source_audit

HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"  # a fifth of the documents, from which nothing is learned


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _with_fold(df: DataFrame) -> DataFrame:
    held_out: Column = F.expr(HELD_OUT).alias("held_out")
    return df.select("doc_id", held_out, *(c for c in df.columns if c != "doc_id"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of equal bytes, equal texts together."""
    return shards.balanced_shards(_table(spark, folder, "documents"), 16)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts and perplexity verdict of every document."""
    return perplexity.quality_rules(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_pages(_table(spark, folder, "pages"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document states."""
    return licenses.license_notices(_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials."""
    return secrets.secret_spans(_table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return contamination.benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = _table(spark, folder, "documents")
    return _with_fold(language.identify_languages(docs, docs.where(f"not ({HELD_OUT})")))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, checked by decoding them."""
    return pieces.encode_texts(_table(spark, folder, "documents"), pieces.read_model())


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_copies.near_copy_groups(_table(spark, folder, "documents"), width=3, percent=90)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labels."""
    labels = _table(spark, folder, "labels").where(f"not ({HELD_OUT})")
    return _with_fold(preference.quality_scores(_table(spark, folder, "documents"), labels))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the word use of each source differs from that of others in its language."""
    return source_audit.source_divergence(_table(spark, folder, "documents"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of two and three words in each language."""
    return collocations.phrases(_table(spark, folder, "documents"))
