"""Explicit schemas of every record the jobs read or write.

Sources are always read with these schemas, never with inference, so a
malformed file fails fast instead of silently changing types.
"""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One record of the tick topic as landed from the broker.
MESSAGE = StructType(
    [
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)

# A decoded tick; ``timestamp`` is the producer's epoch second.
TICK = StructType(
    [
        StructField("ticker", StringType()),
        StructField("price", DoubleType()),
        StructField("volume", IntegerType()),
        StructField("timestamp", LongType()),
    ]
)

# A stored tick kept for replay, with the broker arrival time.
TICK_HISTORY = StructType(TICK.fields + [StructField("arrival_time", TimestampType())])

# One window result as stored: insert time first, then the result.
METRIC = StructType(
    [
        StructField("time", TimestampType()),
        StructField("ticker", StringType()),
        StructField("vwap", DoubleType()),
        StructField("total_volume", LongType()),
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
    ]
)
METRIC_COLUMNS = [f.name for f in METRIC.fields]

ROLLUP = StructType(
    [
        StructField("bucket", TimestampType()),
        StructField("ticker", StringType()),
        StructField("avg_vwap", DoubleType()),
        StructField("total_volume", LongType()),
    ]
)

PARTIAL = StructType(
    [
        StructField("partial_id", LongType()),
        StructField("shard", IntegerType()),
        StructField("ticker", StringType()),
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("notional", DoubleType()),
        StructField("total_volume", LongType()),
    ]
)

SEND_ATTEMPT = StructType(
    [
        StructField("attempt_id", LongType()),
        StructField("sent_at", TimestampType()),
        StructField("ticker", StringType()),
        StructField("ok", BooleanType()),
        StructField("error", StringType()),
    ]
)

PRODUCER_SETTING = StructType(
    [
        StructField("setting_id", LongType()),
        StructField("tickers", StringType()),
        StructField("target_msgs_per_sec", StringType()),
        StructField("window_seconds", StringType()),
        StructField("topic", StringType()),
    ]
)

TABLE_SCHEMAS = {
    "tick_messages": MESSAGE,
    "tick_history": TICK_HISTORY,
    "vwap_metrics": METRIC,
    "rollup_minutes": ROLLUP,
    "vwap_partials": PARTIAL,
    "send_attempts": SEND_ATTEMPT,
    "producer_settings": PRODUCER_SETTING,
}
