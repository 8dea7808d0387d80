"""Intermediate tables written once to the shared folder and read again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ticklake.session import run_folder


class Stage:
    """A fresh folder of one run under ``spark.checkpoint.dir``.

    Writing a table cuts its lineage: later steps read files that survive the loss of
    any executor instead of recomputing or refetching what came before.
    """

    def __init__(self, spark, job: str) -> None:
        self.spark = spark
        self.folder = run_folder(spark, job)
        self.tables = 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
