"""Prices against their own past: bars, execution prices against the VWAP known then, band alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.timecols import MICROS_PER_SECOND, add_seconds, floor_to
from ticklake.functions.vwap import notional
from ticklake.operators.metrics import complete_rows, dedup_metrics


def ohlc_bars(ticks: DataFrame, time: str = "arrival_time", seconds: int = 60) -> DataFrame:
    """Open, high, low and close price, ticks and volume per ticker and time bucket.

    A price of 0 stands for a missing one: such a tick counts, but not for prices. The first
    and the last tick of a bucket are the smallest and greatest by time, then timestamp, then
    price, so the order of storage is open. Everything is reduced in each task first.
    """
    priced = F.col("price") != 0
    place = F.when(priced, F.struct(F.col(time), F.col("timestamp"), F.col("price")))
    price = F.when(priced, F.col("price"))
    return ticks.groupBy("ticker", floor_to(F.col(time), seconds).alias("bucket")).agg(
        F.min(place)["price"].alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max(place)["price"].alias("close"),
        F.count("*").alias("ticks"),
        F.sum(F.col("volume").cast("long")).alias("total_volume"),
    )


def trades_against_vwap(ticks: DataFrame, metrics: DataFrame, chunk_seconds: int = 300) -> DataFrame:
    """Per ticker and hour, what was paid against the latest VWAP stored at or before each trade.

    Trades and VWAPs of one ticker meet in chunks of ``chunk_seconds``. A trade that has no
    VWAP before it in its chunk takes the last one of the chunks before, which are one row
    each, so no task sorts a ticker's whole history.
    """
    trades = ticks.where((F.col("price") > 0) & (F.col("volume") > 0)).groupBy("ticker", F.col("arrival_time").alias("at"))
    # Trades of one instant share their benchmark.
    paid = trades.agg(F.count("*").alias("trades"), F.sum(notional(F.col("price"), F.col("volume"))).alias("notional"), F.sum(F.col("volume").cast("double")).alias("volume"))
    known = complete_rows(metrics).where("total_volume > 0").groupBy("ticker", F.col("time").alias("at"))
    known = known.agg(F.max(F.struct("window_end", "vwap"))["vwap"].alias("benchmark"))
    events = known.unionByName(paid, allowMissingColumns=True).withColumn("chunk", floor_to(F.col("at"), chunk_seconds))
    # A VWAP stored at the very instant of a trade is known to it, so it comes first.
    order = Window.partitionBy("ticker", "chunk").orderBy("at", F.col("benchmark").isNull())
    here = events.withColumn("here", F.last("benchmark", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    chunks = events.groupBy("ticker", "chunk").agg(F.max_by("benchmark", F.when(F.col("benchmark").isNotNull(), F.col("at"))).alias("latest"))
    before = Window.partitionBy("ticker").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select("ticker", "chunk", F.last("latest", ignorenulls=True).over(before).alias("carried"))
    priced = here.where("trades is not null").join(carried, ["ticker", "chunk"]).withColumn("benchmark", F.coalesce("here", "carried"))
    matched = lambda column: F.sum(F.when(F.col("benchmark").isNotNull(), column))
    hours = priced.groupBy("ticker", floor_to(F.col("at"), 3600).alias("hour")).agg(
        F.sum("trades").alias("trades"),
        F.sum(F.when(F.col("benchmark").isNull(), F.col("trades")).otherwise(0)).alias("unmatched_trades"),
        matched(F.col("notional")).alias("notional"),
        matched(F.col("benchmark") * F.col("volume")).alias("benchmark_notional"),
    )
    return hours.withColumn("price_ratio", F.when(F.col("benchmark_notional") != 0, F.col("notional") / F.col("benchmark_notional")))


def band_alerts(metrics: DataFrame, width: float = 3.0, hours: int = 1, least_rows: int = 10) -> DataFrame:
    """Window results whose VWAP lies ``width`` standard deviations or more from the mean of the hour before.

    The hour before holds the ticker's results that ended earlier, by ``hours`` at most; with
    fewer than ``least_rows`` there is no alert. Windows without positive volume have no price.
    Each result is laid beside those of its own and the previous stretch of ``hours``, so a
    task sorts no more than two of them, and mean and deviation are taken afresh from the rows
    of each hour: running sums would lose small spreads of high prices to rounding.
    """
    span = hours * 3600
    rows = dedup_metrics(metrics).where("total_volume > 0")
    stretch = floor_to(F.col("window_end"), span)
    laid = rows.withColumn("stretch", F.explode(F.array(stretch, add_seconds(stretch, span)))).withColumn("own", F.col("stretch") == stretch)
    ended = F.unix_micros("window_end")
    before = Window.partitionBy("ticker", "stretch").orderBy(ended).rangeBetween(-span * MICROS_PER_SECOND, -1)
    band = laid.withColumns({"history_rows": F.count("*").over(before), "mean": F.avg("vwap").over(before), "deviation": F.stddev_samp("vwap").over(before)})
    lower, upper = F.col("mean") - width * F.col("deviation"), F.col("mean") + width * F.col("deviation")
    slack = F.col("mean") * 0.000001  # rounding raises no alert
    side = F.when(F.col("vwap") < lower - slack, "below").when(F.col("vwap") > upper + slack, "above")
    found = band.where(F.col("own") & (F.col("history_rows") >= least_rows)).withColumns({"lower": lower, "upper": upper, "side": side})
    return found.where("side is not null").select("time", "ticker", "vwap", "window_start", "window_end", "history_rows", "lower", "upper", "side")
