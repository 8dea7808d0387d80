"""Connector options and the rows a JDBC append would send."""

from __future__ import annotations

import os

from ticklake.schemas import METRIC
from ticklake.sources import jdbc, topic


def test_kafka_options():
    read = topic.kafka_read_options("broker:9092", "market.ticks")
    assert read["subscribe"] == "market.ticks" and read["startingOffsets"] == "latest"
    write = topic.kafka_write_options("broker:9092", "market.ticks")
    assert write["kafka.acks"] == "1" and write["kafka.linger.ms"] == "5"
    assert write["kafka.batch.size"] == "65536" and write["kafka.compression.type"] == "lz4"


def test_jdbc_sends_complete_result_columns(spark, odd):
    metrics = spark.read.schema(METRIC).parquet(os.path.join(odd, "vwap_metrics.parquet"))
    sent = jdbc.rows_to_send(metrics)
    assert sent.columns == ["ticker", "vwap", "total_volume", "window_start", "window_end"]
    want = metrics.dropna(subset=sent.columns).count()
    assert sent.count() == want
    assert jdbc.jdbc_options("jdbc:postgresql://db/metrics", "vwap_metrics")["batchsize"] == "100"
