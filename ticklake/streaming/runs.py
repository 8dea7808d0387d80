"""Streaming jobs run over a folder of source tables read as file streams.

Each function streams one table of the folder (an explicit schema and a
file-name filter), runs the job until the input is drained and its windows
are closed, and returns the job's output table read back. Job folders
(tables, checkpoints, control streams) live in a fresh run folder under the
shared checkpoint root.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.plans.tick_reports import replay_sql
from ticklake.schemas import MESSAGE, METRIC_COLUMNS
from ticklake.session import run_folder
from ticklake.sources.tables import read_table, stream_table
from ticklake.streaming import processor as P
from ticklake.streaming.live import LiveProcessor
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

EVENT_TICK = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("ticker", StringType()),
        StructField("price", DoubleType()),
        StructField("volume", IntegerType()),
        StructField("event_time", TimestampType()),
    ]
)


FILES_PER_BATCH = 64


def missing_tasks(table: DataFrame) -> int | None:
    """The number of cores if the table's files make fewer tasks than that; None if they keep all cores busy."""
    cores = table.sparkSession.sparkContext.defaultParallelism
    return cores if table.rdd.getNumPartitions() < cores else None


def tick_stream_vwap_run(spark: SparkSession, folder: str) -> DataFrame:
    """The processor over all topic records; returns its metric rows.

    Only a topic in few files is dealt out before decoding: it takes a shuffle of all message bodies.
    """
    paths = P.JobPaths(run_folder(spark, "tick_stream_vwap"))
    messages = stream_table(spark, folder, "tick_messages", FILES_PER_BATCH)
    spread_to = missing_tasks(read_table(spark, folder, "tick_messages"))
    P.await_all(P.start_tick_processor(spark, messages, paths, {"availableNow": True}, spread_to=spread_to))
    return P.publish_metrics(spark, paths, lines_to=paths.lines)


#: Micro-batches in which the restart run reads the topic.
TOPIC_BATCHES = 6


def topic_in_batches(spark: SparkSession, messages: DataFrame, folder: str) -> DataFrame:
    """Store records as a topic in ``folder`` and stream it in a few micro-batches, each with a file for every core."""
    cores = spark.sparkContext.defaultParallelism
    messages.repartition(TOPIC_BATCHES * cores).write.parquet(folder)
    return spark.readStream.schema(MESSAGE).option("maxFilesPerTrigger", cores).parquet(folder)


def _stop_after_first_batch(query) -> None:
    """Stop a query once it has finished a micro-batch, whatever it is doing by then."""
    while query.isActive and not query.recentProgress:
        time.sleep(0.02)
    query.stop()


def tick_stream_vwap_restart_run(spark: SparkSession, folder: str) -> DataFrame:
    """The processor stopped partway through the topic and restarted, beside an uninterrupted run.

    The topic is read in several micro-batches, so windows and copies of records straddle them. ``matches`` says that a window is stored once and alike by both runs.
    """
    root = run_folder(spark, "tick_stream_vwap_restart")
    topic = topic_in_batches(spark, read_table(spark, folder, "tick_messages"), f"{root}/topic")
    whole, stopped = P.JobPaths(f"{root}/whole"), P.JobPaths(f"{root}/stopped")
    _stop_after_first_batch(P.start_decoder(spark, topic, stopped, {"processingTime": "0 seconds"})[0])
    _stop_after_first_batch(P.start_windowing(spark, stopped, {"processingTime": "0 seconds"})[0])
    for paths in (stopped, whole):
        P.await_all(P.start_tick_processor(spark, topic, paths, {"availableNow": True}))
    key = ["ticker", "window_start", "window_end"]
    once = P.publish_metrics(spark, whole, lines_to=whole.lines).select(*key, "total_volume", "vwap")
    again = P.publish_metrics(spark, stopped, lines_to=stopped.lines).groupBy(*key).agg(
        F.count("*").alias("restart_rows"), F.first("total_volume").alias("restart_total_volume"), F.first("vwap").alias("restart_vwap")
    )
    near = F.abs(F.col("vwap") - F.col("restart_vwap")) <= F.abs("vwap") * 1e-9
    same = (F.col("restart_rows") == 1) & (F.col("total_volume") == F.col("restart_total_volume")) & near
    return once.join(again, key, "full").withColumn("matches", F.coalesce(same, F.lit(False)))


def live_tick_processor_run(spark: SparkSession, folder: str) -> DataFrame:
    """The live processor over all topic records: 5-second windows on the wall clock; returns its metric rows."""
    paths = P.JobPaths(run_folder(spark, "live_tick_processor"))
    cores = spark.sparkContext.defaultParallelism
    processor = LiveProcessor(spark, stream_table(spark, folder, "tick_messages", FILES_PER_BATCH), paths, lines_to=paths.lines, spread_to=cores)
    processor.run_until_idle()
    return processor.results()


TICK_TOPIC_LANDING_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", CAST(timezone('UTC', "timestamp") AS DATE) AS day
FROM tick_messages
"""


def tick_replay_vwap_run(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ticks replayed as a stream on arrival time; returns the stored metric rows."""
    paths = P.JobPaths(run_folder(spark, "tick_replay_vwap"))
    P.await_all(P.start_replay(spark, stream_table(spark, folder, "tick_history", FILES_PER_BATCH), paths, {"availableNow": True}))
    return P.publish_replay(spark, paths).select(*METRIC_COLUMNS)


TICK_REPLAY_VWAP_SQL = replay_sql("TRUE")


def tick_topic_landing_run(spark: SparkSession, folder: str) -> DataFrame:
    """Raw topic records landed by day; returns the landed rows."""
    paths = P.JobPaths(run_folder(spark, "tick_topic_landing"))
    P.await_all(P.start_landing(stream_table(spark, folder, "tick_messages"), paths, {"availableNow": True}))
    return spark.read.schema(StructType([*MESSAGE.fields, StructField("day", DateType())])).parquet(paths.landed)


def streaming_minute_rollup_run(spark: SparkSession, folder: str) -> DataFrame:
    """The per-minute rollup kept from the metrics stream."""
    paths = P.JobPaths(run_folder(spark, "streaming_minute_rollup"))
    P.await_all(P.start_minute_rollup(spark, stream_table(spark, folder, "vwap_metrics", FILES_PER_BATCH), paths, {"availableNow": True}))
    return P.publish_minute_rollup(spark, paths)


def event_time_vwap_stream_run(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time 5-second VWAP over the topic with a one-minute watermark."""
    paths = P.JobPaths(run_folder(spark, "event_time_vwap_stream"))

    def start(trigger: dict):
        return P.start_event_time_vwap(spark, stream_table(spark, folder, "tick_messages", FILES_PER_BATCH), paths, trigger)

    P.close_and_drain(spark, start, paths.control, EVENT_TICK, "event_time")
    return spark.read.schema(P.WINDOW_RESULTS).parquet(paths.results)


def _iso_micros(text: str) -> int:
    from datetime import datetime

    return int(datetime.fromisoformat(text.replace("Z", "+00:00")).timestamp() * 1_000_000)


def wait_for_closed_windows(query, seconds: int, idle: float = 300.0, poll: float = 0.5) -> None:
    """Block until the ticks are drained and the window of the last data batch has been emitted.

    ``processAllAvailable`` never returns while a ``rate`` heartbeat keeps
    adding rows, so this follows the query's progress instead: once the tick
    source reports no new rows, it waits for the watermark to pass the end
    of the last data batch's window and for one further batch, which emits it.
    The first micro-batch takes all ticks there are; if it had none, no window will come.
    It gives up only when no micro-batch has ended for ``idle`` seconds.
    """
    moved, batch = time.time(), None
    data_seen = last_window_end = None
    while time.time() < moved + idle or query.status["isTriggerActive"]:
        if (query.lastProgress or {}).get("batchId") != batch:
            moved, batch = time.time(), query.lastProgress["batchId"]
        if query.exception() is not None:
            raise query.exception()
        recent = query.recentProgress
        for p in recent:
            ticks_in = p["sources"][0]["numInputRows"]
            if ticks_in > 0:
                data_seen = p["batchId"]
                batch_time = _iso_micros(p["eventTime"]["max"])
                width = seconds * 1_000_000
                last_window_end = (batch_time // width + 1) * width
        if recent and data_seen is None:
            return
        progress = query.lastProgress
        if data_seen is not None and progress and progress["batchId"] > data_seen:
            wm = progress.get("eventTime", {}).get("watermark")
            if progress["sources"][0]["numInputRows"] == 0 and wm and _iso_micros(wm) >= last_window_end:
                emitted_in = progress["batchId"] + 1
                while query.isActive and (query.lastProgress or {}).get("batchId", -1) < emitted_in:
                    time.sleep(poll)
                return
        time.sleep(poll)
    raise TimeoutError(f"no micro-batch ended for {idle} seconds")


def processing_time_vwap_run(spark: SparkSession, folder: str, seconds: int = 5) -> DataFrame:
    """Stored ticks windowed on the wall clock; waits for the last window to close."""
    paths = P.JobPaths(run_folder(spark, "processing_time_vwap"))
    (query,) = P.start_processing_time_vwap(spark, stream_table(spark, folder, "tick_history"), paths, seconds)
    try:
        wait_for_closed_windows(query, seconds)
    finally:
        query.stop()
    return spark.read.schema(P.WINDOW_RESULTS).parquet(paths.results)
