"""From raw documents to packed training sequences, one written table after each stage.

``STAGES`` holds the stages in order. Each is a function of the session, the documents so
far and the folder of the source tables, and works on all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm import decontamination, line_dedup, near_duplicates, packing, toxicity
from ticklake.llm.staging import Stage


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier fitted to the folder's labels rejects go."""
    return toxicity.drop_toxic(documents, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_repeated_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Passages that stand in an earlier document go, and documents of which nothing is left."""
    left = line_dedup.remove_repeated_passages(documents, drop_emptied=True)
    return left.withColumn("n_chars", F.length("text").cast(left.schema["n_chars"].dataType)) if "n_chars" in left.columns else left


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return near_duplicates.drop_near_duplicates(documents)


def drop_contaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark go."""
    return decontamination.drop_contaminated(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Token ids of what is left, in sequences of 1024."""
    return packing.pack_documents(documents)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    stage = Stage(spark, "corpus")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for _, step in STAGES:
        documents = stage.keep(step(spark, documents, folder))
    return documents
