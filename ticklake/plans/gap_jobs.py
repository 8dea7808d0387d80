"""Filling in window results that were lost while the processor was down."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.timecols import add_seconds, floor_to
from ticklake.operators.metrics import complete_rows, metric_rows, with_day
from ticklake.operators.vwap import record_window_vwap
from ticklake.plans.rollup_jobs import RollupStore
from ticklake.plans.table_jobs import ordered_for_reads, read_metrics_table
from ticklake.schemas import METRIC_COLUMNS


def covered_windows(metrics: DataFrame, seconds: int = 5) -> DataFrame:
    """``ticker`` and ``window_start`` of the windows that stored rows hold.

    Rows of the older job carry their storing time in both bounds; they hold the last window
    that had ended by then.
    """
    stamped = F.col("window_start") == F.col("window_end")
    start = F.when(stamped, add_seconds(floor_to(F.col("window_start"), seconds), -seconds)).otherwise(F.col("window_start"))
    return complete_rows(metrics).select("ticker", start.alias("window_start")).distinct()


def fill_gaps(spark: SparkSession, records: DataFrame, table: str, rollup: RollupStore, added: str, seconds: int = 5) -> DataFrame:
    """Append the windows of decoded ``records`` that the metrics table lacks, and bring the rollup in line.

    The new rows, stamped at window end, are first written to ``added`` and returned from there;
    stored rows stay as they are. The minutes concerned are logged before the table changes, so a
    run that stops halfway can be repeated: it adds what is still missing and recomputes the rest.
    """
    results = metric_rows(record_window_vwap(records, "arrival_time", seconds), F.col("window_end"))
    covered = covered_windows(read_metrics_table(spark, table), seconds)
    complete_rows(results).join(covered, ["ticker", "window_start"], "left_anti").select(*METRIC_COLUMNS).write.parquet(added)
    missing = spark.read.parquet(added)
    if not missing.isEmpty():
        rollup.invalidate(missing)
        ordered_for_reads(with_day(missing)).write.mode("append").partitionBy("day").parquet(table)
    rollup.work_off(read_metrics_table(spark, table))
    return missing
