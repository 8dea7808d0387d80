"""Reports over stored ticks (``tick_history``): VWAP bars, rankings and quality.

Each ``*_report`` function takes (spark, folder holding the tables) and
returns a DataFrame. The ``*_SQL`` constants state the same results in plain
SQL over the tables registered as views; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.timecols import utc_date
from ticklake.operators import prices as PRICES
from ticklake.operators import metrics as M
from ticklake.operators import quality as Q
from ticklake.operators import vwap as V
from ticklake.sources.tables import read_table

# Bucket start of a timestamp column on an epoch-aligned grid of N seconds.
_EPOCH_BUCKET = "to_timestamp(floor(epoch_us({col}) / {us}) * {sec})"


def _bucket(col: str, seconds: int) -> str:
    return _EPOCH_BUCKET.format(col=col, us=seconds * 1_000_000, sec=seconds)


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tick_history")


def vwap_by_ticker_report(spark: SparkSession, folder: str) -> DataFrame:
    return V.vwap_by_key(_history(spark, folder))


VWAP_BY_TICKER_SQL = """
SELECT ticker, sum(price * volume) AS notional, CAST(sum(volume) AS BIGINT) AS total_volume,
       CASE WHEN sum(volume) > 0 THEN sum(price * volume) / sum(volume) ELSE 0.0 END AS vwap
FROM tick_history GROUP BY ticker
"""


def _window_sql(seconds: int, time_col: str = "arrival_time", extra_where: str = "TRUE") -> str:
    b = _bucket(time_col, seconds)
    return f"""
SELECT ticker,
       CASE WHEN sum(volume) > 0 THEN sum(price * volume) / sum(volume) ELSE 0.0 END AS vwap,
       CAST(sum(volume) AS BIGINT) AS total_volume,
       {b} AS window_start, {b} + INTERVAL '{seconds} seconds' AS window_end
FROM tick_history WHERE {extra_where} GROUP BY ticker, {b}
"""


def replay_sql(where: str) -> str:
    """5-second results on arrival time as metric rows stamped at window end."""
    b = _bucket("arrival_time", 5)
    return f"""
SELECT {b} + INTERVAL '5 seconds' AS time, ticker,
       CASE WHEN sum(volume) > 0 THEN sum(price * volume) / sum(volume) ELSE 0.0 END AS vwap,
       CAST(sum(volume) AS BIGINT) AS total_volume,
       {b} AS window_start, {b} + INTERVAL '5 seconds' AS window_end
FROM tick_history WHERE {where} GROUP BY ticker, {b}
"""


def hourly_vwap_report(spark: SparkSession, folder: str) -> DataFrame:
    return V.tumbling_vwap(_history(spark, folder), "arrival_time", 3600)


HOURLY_VWAP_SQL = _window_sql(3600)


def daily_vwap_report(spark: SparkSession, folder: str) -> DataFrame:
    ticks = _history(spark, folder).withColumn("day", utc_date(F.col("arrival_time")))
    agg = ticks.groupBy("day", "ticker").agg(F.count(F.lit(1)).alias("trades"), *V.vwap_sums("price", "volume"))
    return V.with_vwap(agg).select("day", "ticker", "trades", "vwap", "total_volume")


DAILY_VWAP_SQL = """
SELECT CAST(timezone('UTC', arrival_time) AS DATE) AS day, ticker, count(*) AS trades,
       CASE WHEN sum(volume) > 0 THEN sum(price * volume) / sum(volume) ELSE 0.0 END AS vwap,
       CAST(sum(volume) AS BIGINT) AS total_volume
FROM tick_history GROUP BY 1, 2
"""


def event_time_vwap_report(spark: SparkSession, folder: str) -> DataFrame:
    return V.tumbling_vwap(V.event_time(_history(spark, folder)), "event_time", 5)


EVENT_TIME_VWAP_SQL = f"""
SELECT ticker,
       CASE WHEN sum(volume) > 0 THEN sum(price * volume) / sum(volume) ELSE 0.0 END AS vwap,
       CAST(sum(volume) AS BIGINT) AS total_volume,
       to_timestamp(floor("timestamp" / 5) * 5) AS window_start,
       to_timestamp(floor("timestamp" / 5) * 5 + 5) AS window_end
FROM tick_history WHERE "timestamp" BETWEEN 0 AND 253402300799
GROUP BY ticker, floor("timestamp" / 5)
"""


def multi_window_vwap_report(spark: SparkSession, folder: str) -> DataFrame:
    return V.multi_window_vwap(_history(spark, folder), "arrival_time", (1, 5, 60, 3600))


MULTI_WINDOW_VWAP_SQL = """
SELECT CAST(w AS INTEGER) AS width_seconds, ticker,
       CASE WHEN sum(volume) > 0 THEN sum(price * volume) / sum(volume) ELSE 0.0 END AS vwap,
       CAST(sum(volume) AS BIGINT) AS total_volume,
       to_timestamp(floor(epoch_us(arrival_time) / (w * 1000000)) * w) AS window_start,
       to_timestamp(floor(epoch_us(arrival_time) / (w * 1000000)) * w + w) AS window_end
FROM tick_history, (VALUES (1::BIGINT), (5::BIGINT), (60::BIGINT), (3600::BIGINT)) AS widths(w)
GROUP BY w, ticker, floor(epoch_us(arrival_time) / (w * 1000000))
"""


def rolling_vwap_report(spark: SparkSession, folder: str) -> DataFrame:
    return V.sliding_vwap(_history(spark, folder), "arrival_time", 60, 5)


ROLLING_VWAP_SQL = """
WITH s AS (
  SELECT ticker, price, volume, floor(epoch_us(arrival_time) / 5000000) * 5 - k * 5 AS ws
  FROM tick_history, range(0, 12) AS r(k)
)
SELECT ticker,
       CASE WHEN sum(volume) > 0 THEN sum(price * volume) / sum(volume) ELSE 0.0 END AS vwap,
       CAST(sum(volume) AS BIGINT) AS total_volume,
       to_timestamp(ws) AS window_start, to_timestamp(ws + 60) AS window_end
FROM s GROUP BY ticker, ws
"""


def intraday_cumulative_vwap_report(spark: SparkSession, folder: str) -> DataFrame:
    return V.cumulative_vwap(_history(spark, folder), "arrival_time")


INTRADAY_CUMULATIVE_VWAP_SQL = """
WITH i AS (
  SELECT ticker, arrival_time, CAST(timezone('UTC', arrival_time) AS DATE) AS day,
         sum(price * volume) AS pv, sum(volume) AS v
  FROM tick_history GROUP BY 1, 2, 3
), c AS (
  SELECT ticker, arrival_time, day,
         sum(pv) OVER (PARTITION BY ticker, day ORDER BY arrival_time) AS cpv,
         sum(v) OVER (PARTITION BY ticker, day ORDER BY arrival_time) AS cv
  FROM i
)
SELECT ticker, arrival_time, day, CAST(cv AS BIGINT) AS cum_volume,
       CASE WHEN cv > 0 THEN cpv / cv ELSE 0.0 END AS cum_vwap
FROM c
"""


def vwap_partials_from_ticks_report(spark: SparkSession, folder: str) -> DataFrame:
    return V.tumbling_partials(_history(spark, folder), "arrival_time", 60)


VWAP_PARTIALS_FROM_TICKS_SQL = f"""
SELECT ticker, {_bucket('arrival_time', 60)} AS window_start,
       {_bucket('arrival_time', 60)} + INTERVAL '60 seconds' AS window_end,
       sum(price * volume) AS notional, CAST(sum(volume) AS BIGINT) AS total_volume
FROM tick_history GROUP BY 1, 2, 3
"""


def nonpositive_volume_windows_report(spark: SparkSession, folder: str) -> DataFrame:
    return V.nonpositive_volume_windows(_history(spark, folder), "arrival_time", 5)


NONPOSITIVE_VOLUME_WINDOWS_SQL = f"""
SELECT ticker, {_bucket('arrival_time', 5)} AS window_start,
       {_bucket('arrival_time', 5)} + INTERVAL '5 seconds' AS window_end,
       count(*) AS ticks, CAST(sum(volume) AS BIGINT) AS total_volume, sum(price * volume) AS notional
FROM tick_history GROUP BY 1, 2, 3 HAVING sum(volume) <= 0
"""


def top_tickers_by_volume_report(spark: SparkSession, folder: str) -> DataFrame:
    return V.top_by_volume(_history(spark, folder), "arrival_time", 3600, 10)


TOP_TICKERS_BY_VOLUME_SQL = f"""
WITH h AS (
  SELECT {_bucket('arrival_time', 3600)} AS hour, ticker, CAST(sum(volume) AS BIGINT) AS total_volume
  FROM tick_history GROUP BY 1, 2
), r AS (
  SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY total_volume DESC, ticker) AS INTEGER) AS rank,
         ticker, total_volume FROM h
)
SELECT * FROM r WHERE rank <= 10
"""


def tick_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.tick_quality(_history(spark, folder))


TICK_QUALITY_REPORT_SQL = """
SELECT ticker, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tick_history d WHERE d.ticker = t.ticker)) AS repeated_rows,
       count(*) FILTER (WHERE price = 0) AS zero_price_rows,
       count(*) FILTER (WHERE volume <= 0) AS nonpositive_volume_rows,
       count(*) FILTER (WHERE "timestamp" = 0) AS zero_timestamp_rows,
       count(*) FILTER (WHERE "timestamp" > 253402300799) AS millisecond_rows,
       max(volume) AS max_volume
FROM tick_history t GROUP BY ticker
"""


def tick_arrival_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.arrival_lag(_history(spark, folder))


TICK_ARRIVAL_LAG_SQL = """
WITH l AS (
  SELECT ticker, "timestamp" BETWEEN 1 AND 253402300799 AS usable,
         CASE WHEN "timestamp" BETWEEN 1 AND 253402300799
              THEN (epoch_us(arrival_time) - "timestamp" * 1000000) / 1e6 END AS lag
  FROM tick_history
)
SELECT ticker, count(*) AS rows, count(*) FILTER (WHERE NOT usable) AS unusable_rows,
       count(*) FILTER (WHERE lag > 60) AS late_rows, count(*) FILTER (WHERE lag < 0) AS negative_rows,
       max(lag) AS max_lag_seconds
FROM l GROUP BY ticker
"""


def ticker_activity_gaps_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.activity_gaps(_history(spark, folder))


TICKER_ACTIVITY_GAPS_SQL = """
WITH i AS (SELECT DISTINCT ticker, arrival_time FROM tick_history),
g AS (
  SELECT ticker, (epoch_us(arrival_time) - epoch_us(lag(arrival_time) OVER (PARTITION BY ticker ORDER BY arrival_time))) / 1e6 AS gap
  FROM i
),
w AS (SELECT ticker, count(DISTINCT floor(epoch_us(arrival_time) / 5000000)) AS busy,
             min(floor(epoch_us(arrival_time) / 5000000)) AS w0, max(floor(epoch_us(arrival_time) / 5000000)) AS w1
      FROM i GROUP BY ticker)
SELECT t.ticker, t.ticks, t.first_arrival, t.last_arrival,
       coalesce((SELECT max(gap) FROM g WHERE g.ticker = t.ticker), 0.0) AS max_gap_seconds,
       CAST(w.w1 - w.w0 + 1 - w.busy AS BIGINT) AS idle_windows
FROM (SELECT ticker, count(*) AS ticks, min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival
      FROM tick_history GROUP BY ticker) t JOIN w USING (ticker)
"""


def watermark_drop_count_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.watermark_drops(_history(spark, folder), (0, 10, 60, 3600))


WATERMARK_DROP_COUNT_SQL = """
WITH e AS (
  SELECT arrival_time, "timestamp" AS ev, CAST(volume AS BIGINT) AS volume
  FROM tick_history WHERE "timestamp" BETWEEN 0 AND 253402300799
), inst AS (
  SELECT arrival_time, max(ev) AS m FROM e GROUP BY arrival_time
), seen AS (
  SELECT arrival_time, max(m) OVER (ORDER BY arrival_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM inst
)
SELECT CAST(d AS INTEGER) AS delay_seconds,
       count(*) FILTER (WHERE seen IS NOT NULL AND (floor(ev / 5) + 1) * 5 <= seen - d) AS dropped_rows,
       CAST(coalesce(sum(volume) FILTER (WHERE seen IS NOT NULL AND (floor(ev / 5) + 1) * 5 <= seen - d), 0) AS BIGINT)
         AS dropped_volume
FROM e JOIN seen USING (arrival_time), (VALUES (0), (10), (60), (3600)) AS ds(d)
GROUP BY d
"""


def render_tick_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    return M.tick_lines(_history(spark, folder))


def approx_volume_quantiles_report(spark: SparkSession, folder: str) -> DataFrame:
    from ticklake.operators.sketches import volume_quantiles

    return volume_quantiles(_history(spark, folder))


def ticker_ohlc_bars_report(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute candlestick bars of stored ticks."""
    return PRICES.ohlc_bars(read_table(spark, folder, "tick_history"))


TICKER_OHLC_BARS_SQL = """
WITH t AS (SELECT *, floor(epoch_us(arrival_time) / 60000000) AS m,
                  CASE WHEN price <> 0 THEN {'a': arrival_time, 't': "timestamp", 'p': price} END AS place FROM tick_history)
SELECT ticker, to_timestamp(m * 60) AS bucket, min(place).p AS open, max(place.p) AS high, min(place.p) AS low, max(place).p AS close,
       count(*) AS ticks, CAST(sum(volume) AS BIGINT) AS total_volume
FROM t GROUP BY ticker, m
"""


def trade_vs_vwap_report(spark: SparkSession, folder: str) -> DataFrame:
    """What each ticker's trades paid against the latest VWAP stored at the time, per hour."""
    return PRICES.trades_against_vwap(read_table(spark, folder, "tick_history"), read_table(spark, folder, "vwap_metrics"))


TRADE_VS_VWAP_SQL = """
WITH b AS (
  SELECT ticker, time, max({'e': window_end, 'v': vwap}).v AS benchmark FROM vwap_metrics
  WHERE time IS NOT NULL AND vwap IS NOT NULL AND window_start IS NOT NULL AND window_end IS NOT NULL AND ticker IS NOT NULL AND total_volume > 0
  GROUP BY ticker, time
),
t AS (
  SELECT h.ticker, floor(epoch_us(h.arrival_time) / 3600000000) AS hour, h.price * h.volume AS paid, h.volume, b.benchmark
  FROM (SELECT * FROM tick_history WHERE price > 0 AND volume > 0) h
  ASOF LEFT JOIN b ON h.ticker = b.ticker AND h.arrival_time >= b.time
)
SELECT ticker, to_timestamp(hour * 3600) AS hour, count(*) AS trades, count(*) FILTER (WHERE benchmark IS NULL) AS unmatched_trades,
       sum(paid) FILTER (WHERE benchmark IS NOT NULL) AS notional, sum(benchmark * volume) AS benchmark_notional,
       CASE WHEN sum(benchmark * volume) <> 0 THEN sum(paid) FILTER (WHERE benchmark IS NOT NULL) / sum(benchmark * volume) END AS price_ratio
FROM t GROUP BY ticker, t.hour
"""
