"""Parquet tables and file streams, always read with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklake.schemas import TABLE_SCHEMAS
from ticklake.session import is_folder


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming read of table ``name``, stored as one file or as a folder of files.

    A stream reads folders only. A single file is read as the folder around it, which may
    hold other tables too; ``pathGlobFilter`` keeps this one. A table that doesn't exist is
    an error, as in a batch read; a stream would wait for its first file.
    """
    read_table(spark, folder, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(folder, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
