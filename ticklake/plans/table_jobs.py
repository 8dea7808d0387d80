"""Writing and maintaining the day-partitioned metrics and partials tables.

Tables are Parquet folders partitioned by ``day``. Partial rewrites stage the
new rows of the touched days in their own folder first, then replace just
those partitions with dynamic partition overwrite, so a failure before the
swap leaves the old days intact and untouched days are never rewritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ticklake.functions.timecols import utc_date
from ticklake.operators.metrics import complete_rows, dedup_metrics, null_columns, with_day
from ticklake.schemas import METRIC, METRIC_COLUMNS
from ticklake.session import remove_own_folder

METRIC_TABLE = StructType(METRIC.fields + [StructField("day", DateType())])


def metrics_order() -> list:
    """Stored order of the metrics table: day, then ticker, then newest first."""
    return [F.col("day"), F.col("ticker"), F.desc("time")]


def ordered_for_reads(rows: DataFrame, order=None, layout: str = "range") -> DataFrame:
    """Lay rows out for per-ticker, newest-first reads.

    ``range`` (tables of any size): a range shuffle on (day, ticker, time
    desc) splits a large day over many tasks instead of sending each day to
    one task; every task writes one sorted run, so Parquet row-group
    statistics on ticker and time let readers skip most of a day.
    ``hash`` (bounded inputs such as one micro-batch): a hash shuffle on
    (day, ticker) with sorted files, without the sampling pass.
    ``day`` (small tables): one sorted file per day.
    """
    order = order or metrics_order()
    if layout == "hash":
        return rows.repartition("day", "ticker").sortWithinPartitions(*order)
    if layout == "day":
        return rows.repartition("day").sortWithinPartitions(*order)
    if layout != "range":
        raise ValueError("layout must be 'range', 'hash' or 'day'")
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def store_metrics(metrics: DataFrame, table: str, quarantine: str, layout: str = "range") -> None:
    """Append complete metric rows to ``table`` by day; rows with nulls go to ``quarantine``.

    The input is checked once: rows are tagged with their null columns and
    then split, so stored plus quarantined rows always equal the input.
    """
    tagged = null_columns(metrics)
    good = with_day(tagged.where(F.col("error").isNull()).select(*METRIC_COLUMNS))
    ordered_for_reads(good, layout=layout).write.mode("append").partitionBy("day").parquet(table)
    rejected = tagged.where(F.col("error").isNotNull())
    if not rejected.isEmpty():  # no empty files for batches without rejects
        rejected.write.mode("append").parquet(quarantine)


def read_metrics_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(METRIC_TABLE).parquet(table)


def replace_days(
    spark: SparkSession, rows: DataFrame, days: Collection[date], table: str, staging_root: str | None, order=None, layout: str = "range"
) -> None:
    """Make ``rows`` the whole content of its days and of the given ones; a given day without rows is left empty.

    ``rows`` is written to a fresh staging folder first; only then are the
    partitions overwritten from the staged copy, ordered as ``ordered_for_reads``
    does for ``layout``, and the staging folder (created here) is removed.
    Without a ``staging_root`` the partitions are overwritten from ``rows``
    itself: persist it, since ordering reads it twice, and don't read it from
    ``table``.
    """
    staged = rows
    if staging_root is not None:
        staging = f"{staging_root}/stage-{uuid.uuid4().hex}"
        rows.write.partitionBy("day").parquet(staging)
        staged = spark.read.schema(rows.schema).parquet(staging)
    (
        ordered_for_reads(staged, order, layout)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(table)
    )
    if days:
        filled = {r["day"] for r in staged.select("day").distinct().collect()}
        empty = spark.createDataFrame([], StructType([f for f in rows.schema.fields if f.name != "day"]))
        for day in set(days) - filled:
            empty.write.mode("overwrite").parquet(f"{table}/day={day.isoformat()}")
    if staging_root is not None:
        remove_own_folder(spark, staging)


def compact_metrics(spark: SparkSession, table: str, staging_root: str) -> None:
    """Rewrite every day of the metrics table deduplicated and ordered for reads."""
    stored = read_metrics_table(spark, table)
    compacted = with_day(dedup_metrics(stored.select(*METRIC_COLUMNS)))
    days = [r["day"] for r in stored.select("day").distinct().collect()]
    replace_days(spark, compacted, days, table, staging_root)


def merge_metrics(
    spark: SparkSession, recomputed: DataFrame, table: str, staging_root: str
) -> None:
    """Merge recomputed window rows into the metrics table, replacing matching windows.

    A stored row with true window bounds whose (ticker, window_start) matches a
    recomputed row is removed; every recomputed row is added; everything else
    stays. Only the days holding a removed or added row are rewritten; that
    set is bounded by the merge range plus insert lateness, so it is
    collected as a short list of dates for partition pruning.
    """
    keys = recomputed.select("ticker", "window_start").distinct()
    bounds = keys.agg(F.min("window_start").alias("low"), F.max("window_start").alias("high")).first()
    if bounds["low"] is None:
        return
    stored = read_metrics_table(spark, table)
    # Only windows in the merged range can match, and the scan skips the others.
    inside = (F.col("window_start") >= F.lit(bounds["low"])) & (F.col("window_start") <= F.lit(bounds["high"]))
    true_window = F.col("window_start") < F.col("window_end")
    fresh = with_day(complete_rows(recomputed).select(*METRIC_COLUMNS))
    hit = stored.where(inside & true_window).join(keys, ["ticker", "window_start"], "left_semi")
    days = [r["day"] for r in hit.select("day").union(fresh.select("day")).distinct().collect()]
    marked = keys.withColumn("_hit", F.lit(True))
    kept = stored.where(F.col("day").isin(days)).join(marked, ["ticker", "window_start"], "left")
    kept = kept.where(F.col("_hit").isNull() | ~F.coalesce(true_window, F.lit(False))).select(*METRIC_COLUMNS, "day")
    replace_days(spark, kept.unionByName(fresh), days, table, staging_root)


def write_partials(partials: DataFrame, table: str) -> None:
    """Store per-ticker, per-window partial sums partitioned by the UTC day of window_start."""
    rows = partials.withColumn("day", utc_date(F.col("window_start")))
    rows.repartitionByRange("day", "ticker", "window_start").sortWithinPartitions(
        "day", "ticker", "window_start"
    ).write.mode("append").partitionBy("day").parquet(table)


