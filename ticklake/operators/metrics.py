"""Operators on stored window metrics: shaping, validation, dedup and reads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.text import half_up_2dp, timestamp_text
from ticklake.functions.timecols import seconds_between, utc_date
from ticklake.schemas import METRIC_COLUMNS


def complete_rows(metrics: DataFrame) -> DataFrame:
    """Rows with no null in any metric column (the only rows storage accepts)."""
    cond = None
    for c in METRIC_COLUMNS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return metrics.where(cond)


def null_columns(metrics: DataFrame) -> DataFrame:
    """Add ``error``: the null metric columns joined by commas, or null when complete."""
    listed = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in METRIC_COLUMNS])
    return metrics.select(*METRIC_COLUMNS, F.when(listed != "", listed).alias("error"))


def validate_metrics(metrics: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Check the storage rule that no metric column is null.

    ``quarantine`` adds ``error`` (see ``null_columns``); ``fail`` raises
    inside the tasks at the first incomplete row, so nothing is written.
    """
    if on_error == "quarantine":
        return null_columns(metrics)
    if on_error != "fail":
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    tagged = null_columns(metrics)
    check = F.when(
        F.col("error").isNotNull(), F.raise_error(F.concat(F.lit("metric row with null columns: "), F.col("error")))
    ).otherwise(F.lit(True))
    return tagged.where(check.cast("boolean")).select(*METRIC_COLUMNS)


def metric_rows(results: DataFrame, time, bounds: str = "window") -> DataFrame:
    """Project window results to metric rows stamped with ``time``.

    ``bounds="emit"`` overwrites both window bounds with the stamp, the shape
    the older live job stored.
    """
    stamped = results.withColumn("time", time)
    if bounds == "emit":
        stamped = stamped.withColumn("window_start", F.col("time")).withColumn("window_end", F.col("time"))
    elif bounds != "window":
        raise ValueError("bounds must be 'window' or 'emit'")
    return stamped.select(*METRIC_COLUMNS)


def with_day(metrics: DataFrame, time: str = "time") -> DataFrame:
    return metrics.withColumn("day", utc_date(F.col(time)))


def dedup_metrics(metrics: DataFrame) -> DataFrame:
    """One row per (ticker, window_start) for true windows; identical rows collapse otherwise.

    Kept row: earliest ``time``, then smallest ``vwap``, then smallest
    ``total_volume``. Identical rows are collapsed first with a
    partial-aggregated ``distinct`` (so even a flood of copies reaches the
    shuffle as one row per task); what remains per window are its distinct
    retried inserts, which the ranking window sorts.
    """
    rows = complete_rows(metrics).distinct()
    windowed = rows.where(F.col("window_start") < F.col("window_end"))
    order = Window.partitionBy("ticker", "window_start").orderBy("time", "vwap", "total_volume", "window_end")
    kept = windowed.withColumn("_n", F.row_number().over(order)).where(F.col("_n") == 1).drop("_n")
    stamped = rows.where(~(F.col("window_start") < F.col("window_end")))
    return kept.unionByName(stamped)


def latest_per_ticker(metrics: DataFrame) -> DataFrame:
    """Each ticker's latest row: greatest time, then window_end, vwap, total_volume.

    ``max`` over a struct is a mergeable aggregate, so a busy ticker is reduced
    in every task before the shuffle.
    """
    best = F.max(F.struct("time", "window_end", "vwap", "total_volume", "window_start")).alias("b")
    return complete_rows(metrics).groupBy("ticker").agg(best).select(
        F.col("b.time").alias("time"),
        "ticker",
        F.col("b.vwap").alias("vwap"),
        F.col("b.total_volume").alias("total_volume"),
        F.col("b.window_start").alias("window_start"),
        F.col("b.window_end").alias("window_end"),
    )


def insert_lag(metrics: DataFrame, late_seconds: float = 60.0) -> DataFrame:
    """Per ticker: rows, rows stored more than ``late_seconds`` after window end, max and mean lag."""
    rows = complete_rows(metrics).where(F.col("window_start") < F.col("window_end"))
    lag = seconds_between(F.col("time"), F.col("window_end"))
    return rows.select("ticker", lag.alias("lag")).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("lag") > late_seconds, 1)).alias("late_rows"),
        F.max("lag").alias("max_lag_seconds"),
        F.avg("lag").alias("mean_lag_seconds"),
    )


def ticker_series(
    metrics: DataFrame, ticker: str, start: datetime, end: datetime, limit: int | None = None
) -> DataFrame:
    """One ticker's rows with ``time`` in [start, end), newest first.

    On a day-partitioned table the ``day`` predicate prunes partitions; the
    ticker and time predicates reach the Parquet reader as pushed filters.
    """
    cond = (F.col("ticker") == F.lit(ticker)) & (F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(end))
    if "day" in metrics.columns:
        cond = cond & F.col("day").between(F.lit(start.date()), F.lit(end.date()))
    out = complete_rows(metrics.where(cond)).select(*METRIC_COLUMNS).orderBy(F.desc("time"))
    return out.limit(limit) if limit is not None else out


def result_lines(metrics: DataFrame) -> DataFrame:
    """The processor's console text of each window result."""
    needed = [c for c in METRIC_COLUMNS if c != "time"]
    rows = metrics.where(F.greatest(*[F.col(c).isNull().cast("int") for c in needed]) == 0)
    line = F.concat(
        F.lit("VwapResult{ticker='"),
        F.col("ticker"),
        F.lit("', vwap="),
        half_up_2dp(F.col("vwap")),
        F.lit(", totalVolume="),
        F.col("total_volume").cast("string"),
        F.lit(", window=["),
        timestamp_text(F.col("window_start")),
        F.lit(", "),
        timestamp_text(F.col("window_end")),
        F.lit("]}"),
    )
    return rows.select(line.alias("line"))


def tick_lines(ticks: DataFrame) -> DataFrame:
    """The processor's one-line text of each tick."""
    line = F.concat(
        F.lit("MarketEvent{ticker='"),
        F.col("ticker"),
        F.lit("', price="),
        half_up_2dp(F.col("price")),
        F.lit(", volume="),
        F.col("volume").cast("string"),
        F.lit(", timestamp="),
        F.col("timestamp").cast("string"),
        F.lit("}"),
    )
    return ticks.select(line.alias("line"))
