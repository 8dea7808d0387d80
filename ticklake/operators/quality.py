"""Data-quality and behaviour reports over stored ticks."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.timecols import MAX_EPOCH_SECOND, MICROS_PER_SECOND, floor_to, seconds_between

TICK_HISTORY_COLUMNS = ["ticker", "price", "volume", "timestamp", "arrival_time"]


def tick_quality(history: DataFrame) -> DataFrame:
    """Per ticker counts of repeats, zero prices, non-positive volumes and odd timestamps."""
    grouped = history.groupBy(*TICK_HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    return grouped.groupBy("ticker").agg(
        F.sum(n).alias("rows"),
        (F.sum(n) - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum(F.when(F.col("price") == 0, n).otherwise(0)).alias("zero_price_rows"),
        F.sum(F.when(F.col("volume") <= 0, n).otherwise(0)).alias("nonpositive_volume_rows"),
        F.sum(F.when(F.col("timestamp") == 0, n).otherwise(0)).alias("zero_timestamp_rows"),
        F.sum(F.when(F.col("timestamp") > MAX_EPOCH_SECOND, n).otherwise(0)).alias("millisecond_rows"),
        F.max("volume").alias("max_volume"),
    )


def arrival_lag(history: DataFrame, late_seconds: float = 60.0) -> DataFrame:
    """Per ticker: how far arrival trails the tick's own second, and how many ticks are late."""
    usable = (F.col("timestamp") >= 1) & (F.col("timestamp") <= MAX_EPOCH_SECOND)
    lag = F.when(usable, seconds_between(F.col("arrival_time"), F.timestamp_seconds(F.col("timestamp"))))
    rows = history.select("ticker", usable.alias("usable"), lag.alias("lag"))
    return rows.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~F.col("usable"), 1)).alias("unusable_rows"),
        F.count(F.when(F.col("lag") > late_seconds, 1)).alias("late_rows"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("negative_rows"),
        F.max("lag").alias("max_lag_seconds"),
    )


def activity_gaps(history: DataFrame, window_seconds: int = 5, chunk_seconds: int = 60) -> DataFrame:
    """Per ticker: ticks, first and last arrival, longest silence and empty windows in between.

    Gaps between consecutive distinct instants are found in two levels so no
    task holds a busy ticker's whole history: inside each chunk of
    ``chunk_seconds``, then between consecutive non-empty chunks.
    """
    instants = history.groupBy("ticker", "arrival_time").agg(F.count(F.lit(1)).alias("n"))
    instants = instants.withColumn("chunk", floor_to(F.col("arrival_time"), chunk_seconds)).where(
        F.col("ticker").isNotNull() & F.col("arrival_time").isNotNull() & F.col("chunk").isNotNull()
    )
    inner = Window.partitionBy("ticker", "chunk").orderBy("arrival_time")
    gaps_in = instants.withColumn("gap", seconds_between(F.col("arrival_time"), F.lag("arrival_time").over(inner)))
    chunks = gaps_in.groupBy("ticker", "chunk").agg(
        F.min("arrival_time").alias("first"),
        F.max("arrival_time").alias("last"),
        F.max("gap").alias("inner_gap"),
        F.sum("n").alias("n"),
    )
    across = Window.partitionBy("ticker").orderBy("chunk")
    chunks = chunks.withColumn("cross_gap", seconds_between(F.col("first"), F.lag("last").over(across)))
    per_ticker = chunks.groupBy("ticker").agg(
        F.sum("n").alias("ticks"),
        F.min("first").alias("first_arrival"),
        F.max("last").alias("last_arrival"),
        F.coalesce(F.max(F.greatest("inner_gap", "cross_gap")), F.lit(0.0)).alias("max_gap_seconds"),
    )
    width = window_seconds * MICROS_PER_SECOND
    busy = (
        instants.select("ticker", F.floor(F.unix_micros("arrival_time") / F.lit(width)).alias("w"))
        .distinct()
        .groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("busy"), F.min("w").alias("w0"), F.max("w").alias("w1"))
    )
    idle = (F.col("w1") - F.col("w0") + 1 - F.col("busy")).alias("idle_windows")
    return per_ticker.join(busy, "ticker").select(
        "ticker", "ticks", "first_arrival", "last_arrival", "max_gap_seconds", idle
    )


def watermark_drops(history: DataFrame, delays: Sequence[int] = (0, 10, 60, 3600), window_seconds: int = 5) -> DataFrame:
    """Ticks and volume an event-time window aggregation would drop as late, per watermark delay.

    Ticks arrive in ``arrival_time`` order; a tick's watermark is the largest
    event time seen at strictly earlier instants, minus the delay. The running
    maximum over the global arrival order is built in three levels (hour,
    second, instant), each a window over a bounded partition, so no single
    task sees the whole table.
    """
    ev = history.where((F.col("timestamp") >= 0) & (F.col("timestamp") <= MAX_EPOCH_SECOND)).select(
        "arrival_time", F.col("timestamp").alias("ev"), F.col("volume").cast("long").alias("volume")
    )
    inst = ev.groupBy("arrival_time").agg(F.max("ev").alias("inst_max"))
    inst = inst.withColumn("sec", floor_to(F.col("arrival_time"), 1)).withColumn(
        "hour", floor_to(F.col("arrival_time"), 3600)
    )
    # Explicit non-null keys keep the three uses of ``inst`` identical, so
    # Spark reuses one scan and shuffle instead of inferring different filters.
    inst = inst.where(F.col("arrival_time").isNotNull() & F.col("sec").isNotNull() & F.col("hour").isNotNull())
    secs = inst.groupBy("hour", "sec").agg(F.max("inst_max").alias("sec_max"))
    hours = secs.groupBy("hour").agg(F.max("sec_max").alias("hour_max"))
    earlier = Window.unboundedPreceding
    # Hour maxima: one row per hour of arrival, small enough for one ordered pass.
    hours = hours.withColumn(
        "before_hour", F.max("hour_max").over(Window.partitionBy().orderBy("hour").rowsBetween(earlier, -1))
    )
    secs = secs.withColumn(
        "before_sec", F.max("sec_max").over(Window.partitionBy("hour").orderBy("sec").rowsBetween(earlier, -1))
    )
    inst = inst.withColumn(
        "before_inst",
        F.max("inst_max").over(Window.partitionBy("sec").orderBy("arrival_time").rowsBetween(earlier, -1)),
    )
    marks = (
        inst.join(secs.select("sec", "before_sec"), "sec")
        .join(hours.select("hour", "before_hour"), "hour")
        .select("arrival_time", F.greatest("before_hour", "before_sec", "before_inst").alias("seen"))
    )
    rows = ev.join(marks, "arrival_time")
    window_end = (F.floor(F.col("ev") / window_seconds) + 1) * window_seconds
    per_delay = rows.select(
        "volume", window_end.alias("wend"), "seen", F.explode(F.array(*[F.lit(d) for d in delays])).alias("d")
    )
    dropped = F.col("seen").isNotNull() & (F.col("wend") <= F.col("seen") - F.col("d"))
    counted = per_delay.groupBy("d").agg(
        F.count(F.when(dropped, 1)).alias("dropped_rows"),
        F.coalesce(F.sum(F.when(dropped, F.col("volume"))), F.lit(0).cast("long")).alias("dropped_volume"),
    )
    asked = history.sparkSession.createDataFrame([(d,) for d in delays], "d int")
    return asked.join(counted, "d", "left").select(
        F.col("d").alias("delay_seconds"),
        F.coalesce("dropped_rows", F.lit(0).cast("long")).alias("dropped_rows"),
        F.coalesce("dropped_volume", F.lit(0).cast("long")).alias("dropped_volume"),
    )


# Unicode White_Space code points, stripped from canonical symbol ends.
UNICODE_WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def ticker_variants(ticks: DataFrame) -> DataFrame:
    """Raw ticker spellings that share a canonical symbol (NFKC, trimmed, upper-cased).

    Counting happens first, so the Python normalisation runs once per
    distinct ticker text, not once per tick.
    """
    white_space = UNICODE_WHITE_SPACE

    # Defined here so it is shipped to Python workers by value.
    def canonical_series(series: pd.Series) -> pd.Series:
        import unicodedata

        return series.map(lambda t: None if t is None else unicodedata.normalize("NFKC", t).strip(white_space).upper())

    canonical = F.pandas_udf(canonical_series, "string")
    per_raw = ticks.groupBy("ticker").agg(F.count(F.lit(1)).alias("records"))
    named = per_raw.withColumn("canonical", canonical(F.col("ticker")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return named.withColumn("_k", spellings).where(F.col("_k") > 1).select("canonical", "ticker", "records")
