"""Reports over stored window metrics, the stored rollup and stored partials."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.operators import metrics as M
from ticklake.operators import prices as PRICES
from ticklake.operators import rollup as R
from ticklake.operators import vwap as V
from ticklake.sources.tables import read_table

# Metric rows storage accepts: no column is null.
COMPLETE_ROWS_SQL = (
    "time IS NOT NULL AND ticker IS NOT NULL AND vwap IS NOT NULL AND total_volume IS NOT NULL "
    "AND window_start IS NOT NULL AND window_end IS NOT NULL"
)


def _minute(col: str, seconds: int = 60) -> str:
    return f"to_timestamp(floor(epoch_us({col}) / {seconds * 1_000_000}) * {seconds})"


def _metrics(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vwap_metrics")


def busiest(df: DataFrame) -> str:
    """The ticker with the most rows (ties: smallest in code-point order); one value to the driver."""
    row = df.where(F.col("ticker").isNotNull()).groupBy("ticker").count().orderBy(F.desc("count"), F.asc("ticker")).select("ticker").first()
    if row is None:
        raise ValueError("the table has no rows")
    return row[0]


def rollup_metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.rollup_metrics(_metrics(spark, folder), 60)


def _rollup_sql(seconds: int) -> str:
    return f"""
SELECT {_minute('time', seconds)} AS bucket, ticker, avg(vwap) AS avg_vwap,
       CAST(sum(total_volume) AS BIGINT) AS total_volume
FROM vwap_metrics WHERE {COMPLETE_ROWS_SQL} GROUP BY 1, 2
"""


ROLLUP_METRICS_SQL = _rollup_sql(60)


def rollup_hourly_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.rollup_metrics(_metrics(spark, folder), 3600)


ROLLUP_HOURLY_SQL = _rollup_sql(3600)


def weighted_minute_vwap_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.weighted_rollup(_metrics(spark, folder), 60)


WEIGHTED_MINUTE_VWAP_SQL = f"""
SELECT {_minute('time')} AS bucket, ticker, count(*) AS windows,
       CAST(sum(total_volume) AS BIGINT) AS total_volume,
       CASE WHEN sum(total_volume) > 0 THEN sum(vwap * total_volume) / sum(total_volume) ELSE 0.0 END AS vwap
FROM vwap_metrics WHERE {COMPLETE_ROWS_SQL} GROUP BY 1, 2
"""


def rollup_reconcile_report(spark: SparkSession, folder: str) -> DataFrame:
    stored = read_table(spark, folder, "rollup_minutes")
    return R.reconcile(stored, R.rollup_metrics(_metrics(spark, folder), 60))


ROLLUP_RECONCILE_SQL = f"""
WITH c AS ({_rollup_sql(60)}),
j AS (
  SELECT coalesce(s.bucket, c.bucket) AS bucket, coalesce(s.ticker, c.ticker) AS ticker,
         s.avg_vwap AS stored_avg_vwap, s.total_volume AS stored_total_volume,
         c.avg_vwap AS computed_avg_vwap, c.total_volume AS computed_total_volume
  FROM rollup_minutes s FULL OUTER JOIN c ON s.bucket = c.bucket AND s.ticker = c.ticker
)
SELECT bucket, ticker,
       CASE WHEN stored_total_volume IS NULL THEN 'missing'
            WHEN computed_total_volume IS NULL THEN 'stale' ELSE 'differs' END AS status,
       stored_avg_vwap, stored_total_volume, computed_avg_vwap, computed_total_volume
FROM j
WHERE stored_total_volume IS NULL OR computed_total_volume IS NULL
   OR stored_total_volume <> computed_total_volume
   OR abs(stored_avg_vwap - computed_avg_vwap) > 1e-9 * greatest(abs(stored_avg_vwap), abs(computed_avg_vwap))
"""

ROLLUP_SERIES_RANGE = (
    datetime(2026, 3, 2, 22, 0, tzinfo=timezone.utc),
    datetime(2026, 3, 3, 2, 0, tzinfo=timezone.utc),
)


def rollup_series_report(spark: SparkSession, folder: str) -> DataFrame:
    rollup = read_table(spark, folder, "rollup_minutes")
    return R.rollup_series(rollup, busiest(rollup), *ROLLUP_SERIES_RANGE)


ROLLUP_SERIES_SQL = """
WITH t AS (SELECT ticker FROM rollup_minutes GROUP BY ticker ORDER BY count(*) DESC, ticker LIMIT 1)
SELECT bucket, ticker, avg_vwap, total_volume FROM rollup_minutes
WHERE ticker = (SELECT ticker FROM t)
  AND bucket >= TIMESTAMPTZ '2026-03-02 22:00:00+00' AND bucket < TIMESTAMPTZ '2026-03-03 02:00:00+00'
ORDER BY bucket
"""


def metrics_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    return M.dedup_metrics(_metrics(spark, folder))


METRICS_DEDUP_SQL = f"""
WITH c AS (SELECT * FROM vwap_metrics WHERE {COMPLETE_ROWS_SQL}),
k AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, window_start ORDER BY time, vwap, total_volume, window_end) AS n
  FROM c WHERE window_start < window_end
)
SELECT time, ticker, vwap, total_volume, window_start, window_end FROM k WHERE n = 1
UNION ALL
SELECT DISTINCT * FROM c WHERE NOT (window_start < window_end)
"""


def metric_insert_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    return M.insert_lag(_metrics(spark, folder))


METRIC_INSERT_LAG_SQL = f"""
SELECT ticker, count(*) AS rows,
       count(*) FILTER (WHERE (epoch_us(time) - epoch_us(window_end)) / 1e6 > 60) AS late_rows,
       max((epoch_us(time) - epoch_us(window_end)) / 1e6) AS max_lag_seconds,
       avg((epoch_us(time) - epoch_us(window_end)) / 1e6) AS mean_lag_seconds
FROM vwap_metrics WHERE {COMPLETE_ROWS_SQL} AND window_start < window_end GROUP BY ticker
"""


def ticker_latest_vwap_report(spark: SparkSession, folder: str) -> DataFrame:
    return M.latest_per_ticker(_metrics(spark, folder))


TICKER_LATEST_VWAP_SQL = f"""
SELECT time, ticker, vwap, total_volume, window_start, window_end FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker
                               ORDER BY time DESC, window_end DESC, vwap DESC, total_volume DESC) AS n
  FROM vwap_metrics WHERE {COMPLETE_ROWS_SQL}
) WHERE n = 1
"""


def validate_metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    return M.null_columns(_metrics(spark, folder))


VALIDATE_METRICS_SQL = """
SELECT *, nullif(concat_ws(',',
    CASE WHEN time IS NULL THEN 'time' END, CASE WHEN ticker IS NULL THEN 'ticker' END,
    CASE WHEN vwap IS NULL THEN 'vwap' END, CASE WHEN total_volume IS NULL THEN 'total_volume' END,
    CASE WHEN window_start IS NULL THEN 'window_start' END, CASE WHEN window_end IS NULL THEN 'window_end' END), '')
  AS error
FROM vwap_metrics
"""


def render_result_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    return M.result_lines(_metrics(spark, folder))


def merge_vwap_partials_report(spark: SparkSession, folder: str) -> DataFrame:
    partials = read_table(spark, folder, "vwap_partials")
    return V.merge_vwap_partials(partials, ["ticker", "window_start", "window_end"])


MERGE_VWAP_PARTIALS_SQL = """
SELECT ticker, window_start, window_end, sum(notional) AS notional, CAST(sum(total_volume) AS BIGINT) AS total_volume,
       CASE WHEN sum(total_volume) > 0 THEN sum(notional) / sum(total_volume) ELSE 0.0 END AS vwap
FROM vwap_partials GROUP BY 1, 2, 3
"""


def vwap_band_alerts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Window results outside three standard deviations around the mean of the hour before."""
    return PRICES.band_alerts(_metrics(spark, folder))


VWAP_BAND_ALERTS_SQL = f"""
WITH r AS (SELECT * FROM ({METRICS_DEDUP_SQL}) WHERE total_volume > 0),
h AS (
  SELECT *, count(*) OVER b AS history_rows, avg(vwap) OVER b AS mean, stddev_samp(vwap) OVER b AS deviation FROM r
  WINDOW b AS (PARTITION BY ticker ORDER BY epoch_us(window_end) RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING)
)
SELECT time, ticker, vwap, window_start, window_end, history_rows, mean - 3 * deviation AS lower, mean + 3 * deviation AS upper,
       CASE WHEN vwap < mean THEN 'below' ELSE 'above' END AS side
FROM h WHERE history_rows >= 10 AND abs(vwap - mean) > 3 * deviation + 0.000001 * mean
"""
