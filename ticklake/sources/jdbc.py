"""Appending metric rows to a relational table over JDBC.

Only the five result columns are sent; the table's ``time`` column takes the
database's insert time by default. Rows go in batches of at most 100 per
statement, a micro-batch trigger of 1 second bounds their wait, and Spark's
task retries (set ``spark.task.maxFailures`` to 4 for three retries) repeat a
failed partition. A failure after the retries fails the job; partitions
already committed stay, so replays can duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENT_COLUMNS = ["ticker", "vwap", "total_volume", "window_start", "window_end"]


def rows_to_send(metrics: DataFrame) -> DataFrame:
    cond = None
    for c in SENT_COLUMNS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return metrics.where(cond).select(*SENT_COLUMNS)


def jdbc_options(url: str, table: str, batch_size: int = 100) -> dict[str, str]:
    return {"url": url, "dbtable": table, "batchsize": str(batch_size), "isolationLevel": "READ_COMMITTED"}


def write_metrics_jdbc(metrics: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 100) -> None:
    """Append validated metric rows; ``properties`` carries user, password and driver."""
    (
        rows_to_send(metrics)
        .write.format("jdbc")
        .options(**jdbc_options(url, table, batch_size))
        .options(**properties)
        .mode("append")
        .save()
    )


def jdbc_sink(url: str, table: str, properties: dict[str, str], batch_size: int = 100):
    """A ``foreachBatch`` function writing each micro-batch of metrics over JDBC."""

    def write(batch: DataFrame, _batch_id: int) -> None:
        write_metrics_jdbc(batch, url, table, properties, batch_size)

    return write
