"""The streaming jobs.

* ``start_tick_processor``: topic records -> a records table of decoded
  ticks and quarantined failures (``start_decoder``) -> sums per ticker and
  5-second window of arrival time (``start_windowing``); ``publish_metrics``
  makes validated metric rows in the day-partitioned table of them, and one
  text line per result. ``live`` has the processor on the wall clock.
* ``start_producer``: random ticks published at a fixed rate.
* ``start_replay``: stored ticks replayed with ``arrival_time`` as the clock.
* ``start_landing``: raw topic records landed unchanged by day.
* ``start_processing_time_vwap``: windows on the wall clock at which the job
  sees each tick, closed on time even while the input is idle.
* ``start_minute_rollup``: the per-minute rollup kept current from the
  metrics stream.
* ``start_event_time_vwap``: 5-second VWAP on the ticks' own timestamps,
  discarding ticks behind the watermark.

Every job checkpoints to its own folder, so a stopped job restarts where it
stopped. ``trigger`` is passed to ``DataStreamWriter.trigger``; replays use
``{"availableNow": True}``. Only the event-time job drops late ticks, which is
what it is for; ``close_and_drain`` flushes its last windows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake.functions.timecols import utc_date
from ticklake.operators import decode as D
from ticklake.operators import metrics as M
from ticklake.operators import vwap as V
from ticklake.operators.rollup import ROLLUP_COLUMNS
from ticklake.plans.table_jobs import read_metrics_table, replace_days
from ticklake.schemas import METRIC_COLUMNS
from ticklake.session import ensure_folder
from ticklake.streaming import batches, closing
from ticklake.streaming.ledger import OffsetLedger

#: Result lines printed at once where no folder is named for them.
CONSOLE_LINES = 1000
#: Columns of the sums that the processor and the replay store for each micro-batch.
WINDOW_SUMS = "ticker string, window_start timestamp, window_end timestamp, notional double, total_volume long"
#: Columns of the sums that the per-minute rollup stores for each micro-batch.
MINUTE_SUMS = "bucket timestamp, ticker string, vwaps double, n long, total_volume long"
#: Columns of ``keyed_window_vwap``.
WINDOW_RESULTS = "ticker string, vwap double, total_volume long, window_start timestamp, window_end timestamp"


@dataclass(frozen=True)
class JobPaths:
    """Folders of one streaming job under a shared root."""

    root: str

    def __getattr__(self, name: str) -> str:
        if name.startswith("_"):
            raise AttributeError(name)
        return f"{self.root}/{name}"


def keyed_window_vwap(rows: DataFrame, time: str, seconds: int) -> DataFrame:
    """5-second-style VWAP per ticker and window, leaving out groups without a ticker.

    Marker and heartbeat rows have no ticker; they must reach the watermark,
    so they are not filtered before the aggregation (Catalyst would push such
    a filter below the watermark). Their group is dropped by a test on an
    aggregate, which cannot move below the aggregation.
    """
    window = F.window(F.col(time), f"{seconds} seconds")
    agg = rows.groupBy("ticker", window.alias("w")).agg(*V.vwap_sums(), F.count("ticker").alias("_n"))
    return (
        V.with_vwap(agg)
        .where(F.col("_n") > 0)
        .select(
            "ticker",
            "vwap",
            "total_volume",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
        )
    )


def _start(df: DataFrame, checkpoint: str, trigger: dict, **writer) -> StreamingQuery:
    w = df.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)
    if "foreach_batch" in writer:
        return w.foreachBatch(writer["foreach_batch"]).start()
    out = w.outputMode(writer.get("mode", "append")).format("parquet")
    if writer.get("partition_by"):
        out = out.partitionBy(*writer["partition_by"])
    return out.start(writer["path"])


RECORD_COLUMNS = ["partition", "offset", "arrival_time", "ticker", "price", "volume", "timestamp", "value", "error"]


def decoded_record_schema():
    """Schema of the processor's records table: decoded fields, raw text of failures, outcome and day."""
    from pyspark.sql.types import DateType, StringType, StructField, StructType

    return StructType(
        D.TICK_RECORD.fields
        + [
            StructField("value", StringType()),
            StructField("error", StringType()),
            StructField("outcome", StringType()),
            StructField("day", DateType()),
        ]
    )


def start_decoder(
    spark: SparkSession, messages: DataFrame, paths: JobPaths, trigger: dict, spread_to: int | None = None
) -> list[StreamingQuery]:
    """Stage one of the processor: decode every topic record once, keeping no state.

    Each record is written to the records table at ``paths.records`` with its
    typed tick or its raw text and rejection reason, partitioned by outcome
    (``ok`` or ``quarantine``) and UTC day of arrival. Spark's file sink
    commits each micro-batch exactly once and keeps a log of its files, so
    the windowing stage reads new files from that log instead of listing
    the folder. ``spread_to`` round-robins records over that many tasks
    before decoding, for sources with fewer partitions than cores (for
    Kafka prefer the source's ``minPartitions``).
    """
    if spread_to:
        messages = messages.repartition(spread_to)
    counted = messages.observe("topic_records", F.count(F.lit(1)).alias("records"))
    classified = D.classify_records(counted)
    ok = F.col("error").isNull()
    records = classified.select(
        *[c for c in RECORD_COLUMNS if c != "value"],
        F.when(~ok, F.col("value")).alias("value"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("quarantine")).alias("outcome"),
        utc_date(F.col("arrival_time")).alias("day"),
    ).select(*[f.name for f in decoded_record_schema().fields])
    return [_start(records, paths.decoder_checkpoint, trigger, path=paths.records, partition_by=["outcome", "day"])]


def decoded_ticks_stream(spark: SparkSession, paths: JobPaths) -> DataFrame:
    """Stream of decoded ticks from the records table (the ``outcome=ok`` partitions)."""
    ensure_folder(spark, paths.records)  # the decoder may not have committed its first batch yet
    records = spark.readStream.schema(decoded_record_schema()).parquet(paths.records)
    return records.where(F.col("outcome") == "ok").select(*D.TICK_COLUMNS)


def quarantine_table(spark: SparkSession, paths: JobPaths) -> DataFrame:
    """Records that failed decoding, with raw text and reason, read from the records table."""
    records = spark.read.schema(decoded_record_schema()).parquet(paths.records)
    return records.where(F.col("outcome") == "quarantine").select(*D.QUARANTINE_COLUMNS, "day")


def records_per_second(query: StreamingQuery) -> float | None:
    """Topic records the decoder read per second in its latest micro-batch (from observed metrics)."""
    progress = query.lastProgress
    if not progress:
        return None
    observed = progress["observedMetrics"] if "observedMetrics" in progress else {}
    took = progress["durationMs"]["triggerExecution"] / 1000.0
    if "topic_records" not in observed or took <= 0:
        return None
    return observed["topic_records"]["records"] / took


def start_windowing(spark: SparkSession, paths: JobPaths, trigger: dict, seconds: int = 5) -> list[StreamingQuery]:
    """Stage two: sums per ticker and 5-second window of the decoded ticks, stored for each micro-batch.

    A batch reads its own records only. The ledger tells which of them an earlier batch had,
    so a copy that comes with another file adds nothing, and a tick may arrive at any time.
    ``publish_metrics`` adds the sums up.
    """
    ledger = OffsetLedger(paths.ledger)

    def write(ticks: DataFrame, batch_id: int) -> None:
        ticks = ticks.persist()
        try:
            sums = V.tumbling_partials(ledger.first_seen(ticks, batch_id), "arrival_time", seconds)
            batches.put_batch(sums, paths.partials, batch_id)
        finally:
            ticks.unpersist()

    return [_start(decoded_ticks_stream(spark, paths), paths.checkpoint, trigger, foreach_batch=write)]


def publish_metrics(
    spark: SparkSession,
    paths: JobPaths,
    lines_to: str | None = None,
    extra_sinks: list[Callable[[DataFrame, int], None]] | None = None,
) -> DataFrame:
    """Store the metric rows of all ticks processed so far by day, print them, and return them.

    Rows with a null are kept apart. Each result becomes one line of text, in the folder
    ``lines_to`` or on the console. ``extra_sinks`` receive the rows too, for example
    ``sources.jdbc.jdbc_sink``. The results are computed once and persisted for the table and
    all sinks. More ticks may follow: publishing again replaces the days' rows.
    """
    sums = V.merge_vwap_partials(batches.read_batches(spark, paths.partials, WINDOW_SUMS), ["ticker", "window_start", "window_end"])
    rows = M.null_columns(M.metric_rows(sums, F.current_timestamp())).persist()
    try:
        good = rows.where(F.col("error").isNull()).drop("error")
        replace_days(spark, M.with_day(good), [], paths.metrics, staging_root=None)
        rows.where(F.col("error").isNotNull()).write.mode("overwrite").parquet(paths.metrics_quarantine)
        send_results(good, 0, lines_to, extra_sinks)
    finally:
        rows.unpersist()
    return read_metrics_table(spark, paths.metrics).select(*METRIC_COLUMNS)


def send_results(rows: DataFrame, batch_id: int, lines_to: str | None, extra_sinks: list[Callable[[DataFrame, int], None]] | None) -> None:
    """One line of text for each metric row, in a folder or on the console, and the rows to all other sinks."""
    lines = M.result_lines(rows)
    if lines_to is None:
        lines.write.format("console").option("truncate", "false").option("numRows", CONSOLE_LINES).save()
    else:
        lines.write.mode("overwrite").text(f"{lines_to}/batch={batch_id}")
    for sink in extra_sinks or []:
        sink(rows, batch_id)


def start_tick_processor(
    spark: SparkSession,
    messages: DataFrame,
    paths: JobPaths,
    trigger: dict,
    seconds: int = 5,
    spread_to: int | None = None,
) -> list[StreamingQuery]:
    """The processor job over a stream of topic records; returns its two queries.

    The decoder and the windowing stage run side by side: each body is
    parsed once, and windowing reads narrow typed ticks. With an
    ``availableNow`` trigger the decoder drains first, so the windowing run
    sees every decoded tick.
    """
    decoder = start_decoder(spark, messages, paths, trigger, spread_to)
    if trigger.get("availableNow"):
        await_all(decoder)
    return decoder + start_windowing(spark, paths, trigger, seconds)


def start_replay(spark: SparkSession, ticks: DataFrame, paths: JobPaths, trigger: dict, seconds: int = 5) -> list[StreamingQuery]:
    """Replay stored ticks with ``arrival_time`` as the clock, in any order and any number of files.

    Each micro-batch stores its sums per ticker and window under its id;
    ``publish_replay`` adds them up, so nothing is ever too late.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batches.put_batch(V.tumbling_partials(batch, "arrival_time", seconds), paths.partials, batch_id)

    return [_start(ticks, paths.checkpoint, trigger, foreach_batch=write)]


def publish_replay(spark: SparkSession, paths: JobPaths) -> DataFrame:
    """Store the metric rows of everything replayed so far, stamped at window end, and return them.

    More ticks may follow: publishing again replaces the days' rows.
    """
    sums = V.merge_vwap_partials(batches.read_batches(spark, paths.partials, WINDOW_SUMS), ["ticker", "window_start", "window_end"])
    rows = M.with_day(M.complete_rows(M.metric_rows(sums, F.col("window_end"))))
    days = [r["day"] for r in rows.select("day").distinct().collect()]
    replace_days(spark, rows, days, paths.metrics, paths.root)
    return read_metrics_table(spark, paths.metrics)


def start_landing(messages: DataFrame, paths: JobPaths, trigger: dict) -> list[StreamingQuery]:
    """Land every record unchanged, partitioned by the UTC day of its broker timestamp."""
    rows = messages.withColumn("day", utc_date(F.col("timestamp")))
    return [_start(rows, paths.checkpoint, trigger, path=paths.landed, partition_by=["day"])]


def start_processing_time_vwap(
    spark: SparkSession,
    ticks: DataFrame,
    paths: JobPaths,
    seconds: int = 5,
    every: str = "1 second",
) -> list[StreamingQuery]:
    """Windows on the wall clock at which each micro-batch runs.

    A ``rate`` source adds one heartbeat row per second, so the watermark
    (processing time, zero delay) keeps moving while the ticks are idle and
    each window is emitted shortly after it ends. Heartbeat rows have no
    ticker and are dropped after the aggregation.
    """
    beats = (
        spark.readStream.format("rate")
        .option("rowsPerSecond", 1)
        .load()
        .select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in ticks.schema.fields])
    )
    seen = ticks.unionByName(beats).withColumn("seen", F.current_timestamp()).withWatermark("seen", "0 seconds")
    results = keyed_window_vwap(seen, "seen", seconds)
    return [_start(results, paths.checkpoint, {"processingTime": every}, path=paths.results)]


def start_minute_rollup(spark: SparkSession, metrics: DataFrame, paths: JobPaths, trigger: dict) -> list[StreamingQuery]:
    """Sums for the per-minute rollup of a stream of metric rows, stored for each micro-batch under its id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        bucket = F.window("time", "60 seconds")["start"].alias("bucket")
        sums = M.complete_rows(batch).groupBy(bucket, "ticker").agg(
            F.sum("vwap").alias("vwaps"), F.count("*").alias("n"), F.sum("total_volume").alias("total_volume")
        )
        batches.put_batch(sums, paths.partials, batch_id)

    return [_start(metrics, paths.checkpoint, trigger, foreach_batch=write)]


def publish_minute_rollup(spark: SparkSession, paths: JobPaths) -> DataFrame:
    """Store the rollup of all metric rows streamed so far and return it; later rows can still join their bucket."""
    sums = batches.read_batches(spark, paths.partials, MINUTE_SUMS).groupBy("bucket", "ticker")
    rollup = sums.agg((F.sum("vwaps") / F.sum("n")).alias("avg_vwap"), F.sum("total_volume").alias("total_volume"))
    rows = rollup.select(*ROLLUP_COLUMNS).withColumn("day", utc_date(F.col("bucket")))
    days = [r["day"] for r in rows.select("day").distinct().collect()]
    replace_days(spark, rows, days, paths.rollup, paths.root, [F.col("day"), F.col("ticker"), F.col("bucket")])
    return spark.read.schema(rows.schema).parquet(paths.rollup).select(*ROLLUP_COLUMNS)


def start_event_time_vwap(
    spark: SparkSession,
    messages: DataFrame,
    paths: JobPaths,
    trigger: dict,
    seconds: int = 5,
    watermark: str = "60 seconds",
) -> list[StreamingQuery]:
    """5-second VWAP on the ticks' own epoch seconds; ticks behind the watermark are discarded."""
    ticks = V.event_time(D.decoded_records(D.classify_records(messages)))
    ticks = ticks.select("partition", "offset", "ticker", "price", "volume", "event_time")
    markers = closing.control_stream(spark, paths.control, ticks.schema)
    timed = (
        ticks.unionByName(markers)
        .withWatermark("event_time", watermark)
        .dropDuplicates(["partition", "offset", "event_time"])
    )
    results = keyed_window_vwap(timed, "event_time", seconds)
    return [_start(results, paths.checkpoint, trigger, path=paths.results)]


def start_producer(
    spark: SparkSession,
    symbols: list[str],
    paths: JobPaths,
    rows_per_second: int = 10000,
    seed: int = 1,
    topic: str | None = None,
) -> list[StreamingQuery]:
    """Publish random ticks at a fixed rate, keyed by ticker, to Kafka or a topic folder.

    ``topic`` is an address ``kafka://host:port/name`` or the folder in which
    messages land, ``paths.topic`` if not given. A failed send fails the query.
    """
    from ticklake.operators.producer import encode_ticks, tick_stream
    from ticklake.sources.topic import kafka_address, kafka_write_options, landed_records

    messages = encode_ticks(tick_stream(spark, rows_per_second, symbols, seed))
    w = messages.writeStream.option("checkpointLocation", paths.producer_checkpoint)
    kafka = kafka_address(topic or "")
    if kafka is not None:
        return [w.format("kafka").options(**kafka_write_options(*kafka)).start()]

    def land(batch: DataFrame, batch_id: int) -> None:
        batches.put_batch(landed_records(batch, "ticks", batch_id), topic or paths.topic, batch_id)

    return [w.foreachBatch(land).start()]


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def close_and_drain(
    spark: SparkSession, start: Callable[[dict], list[StreamingQuery]], control: str, schema, time_column: str
) -> None:
    """Run a finite input to its end, then close it so every window is emitted.

    First run: all available input. Then an end marker goes to the control
    folder, and a second run from the same checkpoints (a restart) moves the
    watermark past every window.
    """
    await_all(start({"availableNow": True}))
    closing.write_end_marker(spark, control, schema, time_column)
    await_all(start({"availableNow": True}))


