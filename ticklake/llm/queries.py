"""The operators of this package over the tables of a folder: ``documents``, ``benchmark``,
``embeddings``, ``pages`` and ``labels``, each a Parquet table of that name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm import decontamination, language_model, lexical_search, line_dedup, manifest, near_duplicates, packing, personal_data, shards, token_counts, toxicity, url_filter, vector_duplicates


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document is in, and which one of it stays."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicate_classes(documents).select("doc_id", "class_id", "kept")


def personal_data_places(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document names e-mail and IP addresses, card numbers and phone numbers."""
    return personal_data.find_personal_data(_table(spark, folder, "documents"))


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    return shards.shard_by_bytes(_table(spark, folder, "documents"), 24)


def vector_components(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each embedding is in."""
    return vector_duplicates.vector_duplicates(_table(spark, folder, "embeddings"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark's questions and answers."""
    return decontamination.benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules allow and block."""
    return url_filter.judge_urls(_table(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, by a classifier that a third of the labels is held back from."""
    fold = language_model.held_out_fold(F.col("doc_id"), 3, 1)
    return toxicity.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"), fold)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier document holds."""
    return line_dedup.remove_repeated_passages(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), with_ids=False)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability under a language model of four fifths of them."""
    return language_model.score_documents(_table(spark, folder, "documents"), language_model.held_out_fold(F.col("doc_id"), 5, 1))


def token_counts_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, and which ones don't fit a context of 2048."""
    return token_counts.count_tokens(_table(spark, folder, "documents")).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def documents_ranked_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that score highest for each benchmark item."""
    return lexical_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def merkle_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof in a manifest of all, checked against texts of which a third lost their capitals."""
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    lowered = language_model.held_out_fold(F.col("doc_id"), 3, 0)
    text = F.when(lowered, F.translate("text", capitals, small)).otherwise(F.col("text"))
    return manifest.dataset_manifest(_table(spark, folder, "documents"), text).drop("steps")
