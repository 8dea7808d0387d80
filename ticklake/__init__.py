"""ticklake: market-tick analytics on Spark.

Reads tick messages (a Kafka topic or its landed copy), decodes them into typed
ticks, computes volume-weighted average prices (VWAP) over tumbling, sliding
and cumulative windows, stores window metrics in day-partitioned tables, keeps
a per-minute rollup current, and reports on topic, producer and data quality.
Every operator is a function from DataFrame to DataFrame, so the same code
runs over a batch table, a replay or a live stream.
"""

__version__ = "0.1.0"
