"""Time-bucket rollups of stored metrics and the bounded refresh rule."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.timecols import floor_to
from ticklake.operators.metrics import complete_rows

ROLLUP_COLUMNS = ["bucket", "ticker", "avg_vwap", "total_volume"]


def rollup_metrics(metrics: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Plain mean of window VWAPs and summed volume per ticker and bucket of insert ``time``.

    The mean is unweighted on purpose (it is what the stored rollup holds);
    ``weighted_rollup`` gives the volume-weighted figure.
    """
    return (
        complete_rows(metrics)
        .groupBy(floor_to(F.col("time"), bucket_seconds).alias("bucket"), "ticker")
        .agg(F.avg("vwap").alias("avg_vwap"), F.sum("total_volume").alias("total_volume"))
    )


def weighted_rollup(metrics: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Volume-weighted VWAP per bucket and ticker from window results."""
    agg = (
        complete_rows(metrics)
        .groupBy(floor_to(F.col("time"), bucket_seconds).alias("bucket"), "ticker")
        .agg(
            F.count(F.lit(1)).alias("windows"),
            F.sum("total_volume").alias("total_volume"),
            F.sum(F.col("vwap") * F.col("total_volume").cast("double")).alias("_num"),
        )
    )
    vwap = F.when(F.col("total_volume") > 0, F.col("_num") / F.col("total_volume").cast("double")).otherwise(0.0)
    return agg.select("bucket", "ticker", "windows", "total_volume", vwap.alias("vwap"))


def reconcile(stored: DataFrame, computed: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Buckets where the stored rollup and a recomputation disagree: missing, stale or differs."""
    s = stored.select(
        "bucket", "ticker", F.col("avg_vwap").alias("stored_avg_vwap"), F.col("total_volume").alias("stored_total_volume")
    )
    c = computed.select(
        "bucket",
        "ticker",
        F.col("avg_vwap").alias("computed_avg_vwap"),
        F.col("total_volume").alias("computed_total_volume"),
    )
    j = s.join(c, ["bucket", "ticker"], "full_outer")
    scale = F.greatest(F.abs("stored_avg_vwap"), F.abs("computed_avg_vwap"))
    differs = (F.col("stored_total_volume") != F.col("computed_total_volume")) | (
        F.abs(F.col("stored_avg_vwap") - F.col("computed_avg_vwap")) > F.lit(rel_tol) * scale
    )
    status = (
        F.when(F.col("stored_total_volume").isNull(), F.lit("missing"))
        .when(F.col("computed_total_volume").isNull(), F.lit("stale"))
        .when(differs, F.lit("differs"))
    )
    return j.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "bucket",
        "ticker",
        "status",
        "stored_avg_vwap",
        "stored_total_volume",
        "computed_avg_vwap",
        "computed_total_volume",
    )


def rollup_series(rollup: DataFrame, ticker: str, start: datetime, end: datetime) -> DataFrame:
    cond = (F.col("ticker") == F.lit(ticker)) & (F.col("bucket") >= F.lit(start)) & (F.col("bucket") < F.lit(end))
    return rollup.where(cond).select(*ROLLUP_COLUMNS).orderBy("bucket")


def refresh_range(
    now: datetime,
    start_offset: timedelta = timedelta(hours=1),
    end_offset: timedelta = timedelta(minutes=1),
    bucket: timedelta = timedelta(minutes=1),
) -> tuple[datetime, datetime]:
    """Buckets wholly inside [now - start_offset, now - end_offset), as [lo, hi) of bucket starts."""
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    now = now if now.tzinfo else now.replace(tzinfo=timezone.utc)
    width = bucket.total_seconds()
    lo_s = (now - start_offset - epoch).total_seconds()
    hi_s = (now - end_offset - epoch).total_seconds()
    lo = -(-lo_s // width) * width
    hi = (hi_s // width) * width
    return epoch + timedelta(seconds=lo), epoch + timedelta(seconds=max(hi, lo))


def refreshed_rollup(
    metrics: DataFrame,
    rollup: DataFrame,
    lo: datetime,
    hi: datetime,
    bucket_seconds: int = 60,
) -> DataFrame:
    """The rollup after recomputing buckets in [lo, hi) from metrics; other rows kept."""
    inside = (F.col("bucket") >= F.lit(lo)) & (F.col("bucket") < F.lit(hi))
    kept = rollup.where(~inside).select(*ROLLUP_COLUMNS)
    fresh_metrics = metrics.where((F.col("time") >= F.lit(lo)) & (F.col("time") < F.lit(hi)))
    fresh = rollup_metrics(fresh_metrics, bucket_seconds).select(*ROLLUP_COLUMNS)
    return kept.unionByName(fresh)
