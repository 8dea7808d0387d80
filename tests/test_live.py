"""The live processor, the offset ledger and the restart run: every record counts once."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from ticklake.sources import topic as T
from ticklake.streaming import runs as SR
from ticklake.streaming.__main__ import arguments
from ticklake.streaming.ledger import OffsetLedger
from ticklake.streaming.processor import JobPaths


def volumes(rows):
    column = "total_volume" if "total_volume" in rows.columns else "volume"
    return {r.ticker: r.v for r in rows.groupBy("ticker").agg(F.sum(F.col(column).cast("long")).alias("v")).collect()}


def test_ledger_lets_each_record_pass_once(spark, tmp_path):
    pick, seen = random.Random(1), set()
    ledger = OffsetLedger(str(tmp_path / "ledger"), merge_every=3)
    for batch in range(7):
        places = lambda: pick.choice([pick.randrange(60), 32768 + pick.randrange(-9, 9), 10**12 + pick.randrange(50)])
        rows = [(pick.randrange(3), places(), "x") for _ in range(120)]
        table = spark.createDataFrame(rows, "partition int, offset long, text string")
        for _ in range(2 if batch % 3 == 0 else 1):  # a batch may run again after a failure
            got = [(r.partition, r.offset) for r in ledger.first_seen(table, batch).collect()]
            assert len(got) == len(set(got)) and set(got) == {r[:2] for r in rows} - seen
        seen |= {r[:2] for r in rows}


def test_topic_batches_have_a_file_for_every_core(spark, tmp_path):
    made_up = spark.range(4000).select(F.lit("AAA").alias("key"), F.lit("{}").alias("value"), F.lit("ticks").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.current_timestamp().alias("timestamp"))
    SR.topic_in_batches(spark, made_up, str(tmp_path / "topic"))
    assert len(spark.read.parquet(str(tmp_path / "topic")).inputFiles()) == SR.TOPIC_BATCHES * spark.sparkContext.defaultParallelism


def test_addresses_and_arguments():
    assert T.kafka_address("kafka://a:1,b:2/market.ticks") == ("a:1,b:2", "market.ticks")
    assert T.kafka_address("/data/topic") is None
    with pytest.raises(ValueError):
        T.kafka_address("kafka://a:1")
    args = arguments(["process", "/data/topic", "/data/job", "--window-seconds", "3"])
    assert (args.topic, args.folder, args.window_seconds, args.lines) == ("/data/topic", "/data/job", 3, None)
