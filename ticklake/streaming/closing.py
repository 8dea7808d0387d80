"""Closing a finite stream: an end-of-stream marker that moves the watermark past every window.

Append-mode windowed aggregations emit a window only once the watermark has
passed its end, and the watermark follows the data. When a replay or a
drained topic has no more rows, the last windows would stay open. Each job
therefore unions its input with a small control stream; writing one marker
row there with an event time far in the future moves the watermark beyond
every open window, and the next micro-batch emits them. Marker rows carry
null keys; the jobs drop their group after the aggregation, because a filter
placed before it would be pushed below the watermark and hide the marker.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

END_OF_STREAM = datetime(9000, 1, 1, tzinfo=timezone.utc)


def control_stream(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Stream of marker rows written to ``folder``; creates the folder empty if absent."""
    spark.createDataFrame([], schema).write.mode("append").parquet(folder)
    return spark.readStream.schema(schema).parquet(folder)


def write_end_marker(spark: SparkSession, folder: str, schema: StructType, time_column: str) -> None:
    """Append one marker row whose ``time_column`` is far in the future."""
    row = {f.name: None for f in schema.fields}
    row[time_column] = END_OF_STREAM
    spark.createDataFrame([tuple(row[f.name] for f in schema.fields)], schema).write.mode("append").parquet(folder)

