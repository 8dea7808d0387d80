"""Folding delivered shard partials into the stored per-window partials table.

The store keeps a ledger of applied partials (one row per ``partial_id``),
partitioned by the UTC day of the window. A partial always lands in the day
of its own window, so checking a batch for already-applied ids only reads
the ledger days the batch touches. The per-key table is an aggregate of the
ledger, rewritten for the touched days after each batch. Any split of the
input into batches, in any order, leaves the same rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ticklake.functions.timecols import utc_date
from ticklake.operators.vwap import with_vwap
from ticklake.plans.table_jobs import replace_days
from ticklake.schemas import PARTIAL

LEDGER = StructType(PARTIAL.fields + [StructField("day", DateType())])
KEY = ["ticker", "window_start", "window_end"]
PARTIAL_COLUMNS = [f.name for f in PARTIAL.fields]


def _read_ledger(spark: SparkSession, ledger: str, days: list) -> DataFrame:
    try:
        stored = spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException:  # no ledger before the first batch
        return spark.createDataFrame([], LEDGER)
    return stored.where(F.col("day").isin(days))


def summarize_ledger(ledger_rows: DataFrame) -> DataFrame:
    agg = ledger_rows.groupBy(*KEY, "day").agg(
        F.countDistinct("partial_id").alias("partials"),
        F.sum("notional").alias("notional"),
        F.sum("total_volume").alias("total_volume"),
    )
    return with_vwap(agg).select(*KEY, "partials", "notional", "total_volume", "vwap", "day")


def upsert_partials(spark: SparkSession, batch: DataFrame, ledger: str, table: str, staging_root: str) -> None:
    """Apply one delivered batch: skip known partial ids, add the rest, refresh touched keys."""
    incoming = batch.select(*PARTIAL_COLUMNS).distinct().withColumn("day", utc_date(F.col("window_start")))
    days = [r[0] for r in incoming.select("day").distinct().collect()]
    if not days:
        return
    known = _read_ledger(spark, ledger, days).select("partial_id", "day")
    new = incoming.join(known, ["partial_id", "day"], "left_anti")
    new.write.mode("append").partitionBy("day").parquet(ledger)
    touched = spark.read.schema(LEDGER).parquet(ledger).where(F.col("day").isin(days))
    replace_days(spark, summarize_ledger(touched), days, table, staging_root, [F.col("day"), F.col("ticker"), F.col("window_start")])


PARTIALS_TABLE = StructType(
    [
        StructField("ticker", PARTIAL["ticker"].dataType),
        StructField("window_start", PARTIAL["window_start"].dataType),
        StructField("window_end", PARTIAL["window_end"].dataType),
        StructField("partials", PARTIAL["partial_id"].dataType),
        StructField("notional", PARTIAL["notional"].dataType),
        StructField("total_volume", PARTIAL["total_volume"].dataType),
        StructField("vwap", PARTIAL["notional"].dataType),
        StructField("day", DateType()),
    ]
)
