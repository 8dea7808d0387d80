"""Tables that streaming jobs write one micro-batch at a time.

A batch's rows lie in a folder named for its id. ``foreachBatch`` may run a batch again
after a failure; the rows it then writes replace the earlier ones, so each counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from ticklake.session import ensure_folder


def put_batch(rows: DataFrame, table: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{table}/batch={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: StructType | str) -> DataFrame:
    """The rows of all batches so far; none if the stream had nothing to read yet."""
    ensure_folder(spark, table)
    return spark.read.schema(schema).parquet(table)


def with_batch(schema: StructType) -> StructType:
    """The schema of such a table, read with the ids of its batches."""
    return StructType([*schema.fields, StructField("batch", LongType())])
