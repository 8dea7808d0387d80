"""VWAP aggregations: whole-table, tumbling, sliding, cumulative and partial sums.

All of them aggregate with sums, which Spark splits into a map-side partial
aggregate and a final one; a hot ticker therefore reaches the shuffle as one
partial row per task and window, not as its raw ticks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.timecols import MICROS_PER_SECOND, add_seconds, epoch_second_time, floor_to
from ticklake.functions.vwap import guarded_vwap, vwap_sums

RESULT_COLUMNS = ["ticker", "vwap", "total_volume", "window_start", "window_end"]


def vwap_partials(ticks: DataFrame, keys: Sequence[str | Column] = ("ticker",)) -> DataFrame:
    """Storable partial sums per key: ``notional`` and ``total_volume``."""
    return ticks.groupBy(*keys).agg(*vwap_sums())


def with_vwap(partials: DataFrame) -> DataFrame:
    return partials.withColumn("vwap", guarded_vwap(F.col("notional"), F.col("total_volume")))


def vwap_by_key(ticks: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """VWAP and total volume per key over all given ticks (no windows)."""
    return with_vwap(vwap_partials(ticks, keys)).select(*keys, "notional", "total_volume", "vwap")


def merge_vwap_partials(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add stored partial sums per key and divide last; independent of how rows were split."""
    merged = partials.groupBy(*keys).agg(
        F.sum("notional").alias("notional"), F.sum(F.col("total_volume").cast("long")).alias("total_volume")
    )
    return with_vwap(merged).select(*keys, "notional", "total_volume", "vwap")


def tumbling_vwap(ticks: DataFrame, time: str, seconds: int = 5, watermark: str | None = None) -> DataFrame:
    """VWAP per ticker and epoch-aligned window [start, start + seconds) of ``time``.

    Works on batch and streaming frames; on a stream pass ``watermark`` (or
    set one on ``time`` beforehand) so windows close. Empty windows produce
    no row.
    """
    if watermark is not None:
        ticks = ticks.withWatermark(time, watermark)
    window = F.window(F.col(time), f"{seconds} seconds")
    agg = ticks.groupBy("ticker", window.alias("w")).agg(*vwap_sums())
    return with_vwap(agg).select(
        "ticker",
        "vwap",
        "total_volume",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
    )


def record_window_vwap(records: DataFrame, time: str, seconds: int = 5) -> DataFrame:
    """Tumbling VWAP over decoded records that may hold copies.

    Copies go first, hashed on all columns, so a busy ticker's records spread
    over all tasks; the sums then send one partial row per task and window.
    """
    return tumbling_vwap(records.distinct(), time, seconds)


def tumbling_partials(ticks: DataFrame, time: str, seconds: int = 60) -> DataFrame:
    """Partial sums per ticker and window, the first stage that later merges combine."""
    window = F.window(F.col(time), f"{seconds} seconds")
    agg = ticks.groupBy("ticker", window.alias("w")).agg(*vwap_sums())
    return agg.select(
        "ticker",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "notional",
        "total_volume",
    )


def multi_window_vwap(ticks: DataFrame, time: str, widths: Sequence[int] = (1, 5, 60, 3600)) -> DataFrame:
    """VWAP bars at several window widths in one pass over the ticks.

    Each tick is exploded into one row per width before a single aggregation,
    so the input is scanned once and shuffled once.
    """
    widths_col = F.explode(F.array(*[F.lit(w) for w in widths])).alias("width_seconds")
    t = ticks.select("ticker", "price", "volume", F.col(time).alias("_t"), widths_col)
    width_micros = F.col("width_seconds").cast("long") * F.lit(MICROS_PER_SECOND)
    start = F.floor(F.unix_micros("_t") / width_micros) * width_micros
    agg = t.groupBy("width_seconds", "ticker", start.alias("_start")).agg(*vwap_sums())
    return with_vwap(agg).select(
        F.col("width_seconds").cast("int").alias("width_seconds"),
        "ticker",
        "vwap",
        "total_volume",
        F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros(F.col("_start") + width_micros).alias("window_end"),
    )


def sliding_vwap(ticks: DataFrame, time: str, length: int = 60, step: int = 5) -> DataFrame:
    """VWAP over windows [s, s + length) for every s that is a multiple of ``step``.

    Ticks are first summed per step-sized slice, then each slice feeds the
    length / step windows that cover it; the fan-out is on slice sums, not
    on raw ticks.
    """
    if length % step:
        raise ValueError("window length must be a multiple of the step")
    slices = ticks.groupBy("ticker", floor_to(F.col(time), step).alias("slice")).agg(*vwap_sums())
    k = length // step
    fanned = slices.select(
        "ticker",
        "notional",
        "total_volume",
        F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("back"),
        "slice",
    ).select(
        "ticker",
        "notional",
        "total_volume",
        F.timestamp_micros(
            F.unix_micros("slice") - F.col("back").cast("long") * F.lit(step * MICROS_PER_SECOND)
        ).alias("window_start"),
    )
    agg = fanned.groupBy("ticker", "window_start").agg(
        F.sum("notional").alias("notional"), F.sum("total_volume").alias("total_volume")
    )
    return with_vwap(agg).select(
        "ticker", "vwap", "total_volume", "window_start", add_seconds(F.col("window_start"), length).alias("window_end")
    )


def event_time(ticks: DataFrame) -> DataFrame:
    """Ticks with ``event_time`` from their own epoch-second field; non-seconds dropped."""
    return ticks.withColumn("event_time", epoch_second_time(F.col("timestamp"))).where(
        F.col("event_time").isNotNull()
    )


def cumulative_vwap(ticks: DataFrame, time: str = "arrival_time", chunk_seconds: int = 60) -> DataFrame:
    """Running VWAP per ticker and UTC day up to every distinct arrival instant.

    A running sum over one ticker's day would put a hot ticker's whole day in
    one task. Instead, sums are taken per instant, then per chunk of
    ``chunk_seconds``; a running sum over chunk totals (at most one row per
    chunk of the day) gives each chunk's opening balance, and a running sum
    inside each chunk finishes the job. No task holds more than one ticker's
    chunk or one ticker-day of chunk totals.
    """
    from ticklake.functions.timecols import utc_date

    per_instant = ticks.groupBy("ticker", F.col(time).alias("arrival_time")).agg(*vwap_sums())
    per_instant = per_instant.withColumn("day", utc_date(F.col("arrival_time"))).withColumn(
        "chunk", floor_to(F.col("arrival_time"), chunk_seconds)
    )
    # Both branches below start from this aggregate. Stating the join keys'
    # non-null constraint here keeps the branches identical, so Spark reuses
    # one scan and shuffle for both instead of inferring different filters.
    per_instant = per_instant.where(
        F.col("ticker").isNotNull() & F.col("day").isNotNull() & F.col("chunk").isNotNull()
    )
    chunk_totals = per_instant.groupBy("ticker", "day", "chunk").agg(
        F.sum("notional").alias("chunk_notional"), F.sum("total_volume").alias("chunk_volume")
    )
    before = Window.partitionBy("ticker", "day").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    opening = chunk_totals.select(
        "ticker",
        "day",
        "chunk",
        F.coalesce(F.sum("chunk_notional").over(before), F.lit(0.0)).alias("open_notional"),
        F.coalesce(F.sum("chunk_volume").over(before), F.lit(0).cast("long")).alias("open_volume"),
    )
    upto = Window.partitionBy("ticker", "day", "chunk").orderBy("arrival_time").rowsBetween(
        Window.unboundedPreceding, 0
    )
    running = per_instant.select(
        "ticker",
        "day",
        "chunk",
        "arrival_time",
        F.sum("notional").over(upto).alias("run_notional"),
        F.sum("total_volume").over(upto).alias("run_volume"),
    )
    joined = running.join(opening, ["ticker", "day", "chunk"])
    cum_notional = F.col("open_notional") + F.col("run_notional")
    cum_volume = F.col("open_volume") + F.col("run_volume")
    return joined.select(
        "ticker",
        "arrival_time",
        "day",
        cum_volume.alias("cum_volume"),
        guarded_vwap(cum_notional, cum_volume).alias("cum_vwap"),
    )


def nonpositive_volume_windows(ticks: DataFrame, time: str, seconds: int = 5) -> DataFrame:
    """Windows whose total volume is zero or negative, where VWAP is reported as 0.0."""
    window = F.window(F.col(time), f"{seconds} seconds")
    agg = ticks.groupBy("ticker", window.alias("w")).agg(
        F.count(F.lit(1)).alias("ticks"), *vwap_sums()
    )
    return agg.where(F.col("total_volume") <= 0).select(
        "ticker",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "ticks",
        "total_volume",
        "notional",
    )


def top_by_volume(ticks: DataFrame, time: str, seconds: int = 3600, k: int = 10) -> DataFrame:
    """The k tickers with most volume per time bucket (ties by ticker ascending).

    ``row_number`` filtered to k lets Spark insert a group limit before the
    shuffle, so each task forwards at most k rows per bucket.
    """
    per = ticks.groupBy(floor_to(F.col(time), seconds).alias("hour"), "ticker").agg(
        F.sum(F.col("volume").cast("long")).alias("total_volume")
    )
    rank = F.row_number().over(Window.partitionBy("hour").orderBy(F.desc("total_volume"), F.asc("ticker")))
    return per.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "hour", F.col("rank").cast("int").alias("rank"), "ticker", "total_volume"
    )


