"""Reports over landed topic records: dedup, retries, offsets, skew and rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.timecols import floor_to, seconds_between
from ticklake.operators.metrics import complete_rows

MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per (partition, offset); copies of a record are identical rows."""
    return messages.select(*MESSAGE_COLUMNS).distinct()


def record_positions(messages: DataFrame) -> DataFrame:
    """Distinct (partition, offset, timestamp, key): the narrow view most reports need."""
    return messages.select("partition", "offset", "timestamp", "key").distinct()


def retry_duplicates(messages: DataFrame, within_seconds: float = 1.0, chunk_offsets: int = 1_000_000) -> DataFrame:
    """Records written twice by a producer retry: same partition, key and body within a second.

    Bodies are compared through their SHA-256 digest, so the shuffle carries
    32 bytes per record instead of the body text. Each record's predecessor
    in its (partition, key, body) group is found within chunks of
    ``chunk_offsets`` offsets, so a group of many retries never lands in one
    task. The first record of a chunk takes the last record of the nearest
    earlier chunk of its group. Only records whose time comes near that of
    another chunk are looked at again for this, few where time rises with the
    offset.
    """
    chunk = F.floor(F.col("offset") / F.lit(chunk_offsets)).alias("chunk")
    digest = F.unhex(F.sha2("value", 256)).alias("digest")
    recs = messages.where(F.col("value").isNotNull()).select("partition", "offset", "timestamp", "key", digest, chunk)
    group = ["partition", "key", "digest"]
    inner = Window.partitionBy(*group, "chunk").orderBy("offset")
    whole = inner.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    linked = recs.withColumns(
        {
            "prev_offset": F.lag("offset").over(inner),
            "prev_time": F.lag("timestamp").over(inner),
            "last": F.col("offset") == F.max("offset").over(whole),
        }
    )
    first = F.col("prev_offset").isNull()
    linked = linked.where(first | (F.col("prev_offset") < F.col("offset")))  # copies of a record follow it
    close = F.abs(seconds_between(F.col("timestamp"), F.col("prev_time"))) <= within_seconds
    times = _times_around(messages.select("partition", "timestamp", chunk)).alias("t")
    # Null partitions are equal to each other here, as in the windows.
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"t.{c}")) for c in ("partition", "chunk")]
    after = F.col("earlier").isNull() | (seconds_between(F.col("timestamp"), F.col("earlier")) > within_seconds)
    before = F.col("later").isNull() | (seconds_between(F.col("later"), F.col("timestamp")) > within_seconds)
    # A record apart from all other chunks has no retry there, nor does it stand between two records that are close.
    apart = F.coalesce(after & before, F.lit(False))
    edge = first | F.col("last")
    # One row for each chunk of a partition, a millionth of the topic.
    kept = linked.alias("r").join(F.broadcast(times), same).where(close | (edge & ~apart)).select("r.*")
    across = Window.partitionBy(*group, F.when(~edge, F.col("chunk"))).orderBy("offset")
    pairs = kept.withColumns(
        {
            "prev_offset": F.coalesce("prev_offset", F.lag(F.when(F.col("last"), F.col("offset"))).over(across)),
            "prev_time": F.coalesce("prev_time", F.lag(F.when(F.col("last"), F.col("timestamp"))).over(across)),
        }
    )
    return pairs.where(F.col("prev_offset").isNotNull() & close).select(
        "partition",
        "offset",
        F.col("prev_offset").alias("original_offset"),
        "key",
        "timestamp",
    )


def _times_around(records: DataFrame) -> DataFrame:
    """For each chunk of a partition, the latest time of all earlier chunks and the earliest time of all later ones."""
    spans = records.groupBy("partition", "chunk").agg(F.min("timestamp").alias("low"), F.max("timestamp").alias("high"))
    order = Window.partitionBy("partition").orderBy("chunk")
    return spans.select(
        "partition",
        "chunk",
        F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.min("low").over(order.rowsBetween(1, Window.unboundedFollowing)).alias("later"),
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Per partition: offset range, distinct records, offsets missing inside the range, time span."""
    recs = messages.select("partition", "offset", "timestamp").distinct()
    agg = recs.groupBy("partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    missing = F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")
    return agg.select(
        "partition", "min_offset", "max_offset", "records", missing.alias("missing"), "first_time", "last_time"
    )


def partition_skew(messages: DataFrame) -> DataFrame:
    """Per partition: records, share of all records, distinct keys and the busiest key."""
    per_key = record_positions(messages).groupBy("partition", "key").agg(F.count(F.lit(1)).alias("n"))
    top = F.min(F.when(F.col("key").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("key").alias("k"))))
    per_part = per_key.groupBy("partition").agg(
        F.sum("n").alias("records"),
        F.count("key").alias("distinct_keys"),
        top.alias("top"),
    )
    # One row per topic partition: the grand total is a window over a table
    # whose size is the partition count, not the data.
    total = F.sum("records").over(Window.partitionBy())
    return per_part.select(
        "partition",
        "records",
        (F.col("records") / total).alias("share"),
        "distinct_keys",
        F.col("top.k").alias("top_key"),
        F.coalesce(-F.col("top.neg"), F.lit(0).cast("long")).alias("top_key_records"),
    )


def message_rate(messages: DataFrame, seconds: int = 60) -> DataFrame:
    """Distinct records per partition and epoch-aligned bucket, and the per-second rate."""
    recs = messages.select("partition", "offset", "timestamp").distinct()
    agg = recs.groupBy("partition", floor_to(F.col("timestamp"), seconds).alias("bucket")).agg(
        F.count(F.lit(1)).alias("records")
    )
    return agg.withColumn("per_second", F.col("records") / F.lit(float(seconds)))


def consumer_lag(messages: DataFrame, ticks: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per partition and minute, how far stored results trail the newest record, as seen at the minute's end.

    ``ticks`` are the decoded records: they tell which tickers a partition holds. What was
    stored by a minute's end is a running maximum over the minutes, and the records behind it
    are a difference of running counts. Only the minute in which the stored results end is
    looked at record by record.
    """
    records = messages.select("partition", "offset", "timestamp").distinct()
    minutes = records.groupBy("partition", floor_to(F.col("timestamp"), 60).alias("bucket")).agg(F.count("*").alias("n"), F.max("timestamp").alias("newest"))
    reached = complete_rows(metrics).groupBy("ticker", floor_to(F.col("time"), 60).alias("bucket")).agg(F.max("window_end").alias("reach"))
    reached = reached.join(ticks.select("partition", "ticker").distinct(), "ticker").groupBy("partition", "bucket").agg(F.max("reach").alias("reach"))
    line = minutes.unionByName(reached, allowMissingColumns=True).groupBy("partition", "bucket").agg(*[f(c).alias(c) for f, c in ((F.sum, "n"), (F.max, "newest"), (F.max, "reach"))])
    upto = Window.partitionBy("partition").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    seen = line.withColumns({"stored_until": F.max("reach").over(upto), "upto": F.sum("n").over(upto)}).where("n is not null")
    # Records before the stored results end: those of earlier minutes, and some of that minute.
    marks = seen.select("partition", "stored_until").where("stored_until is not null").distinct().withColumn("bucket", floor_to(F.col("stored_until"), 60))
    earlier = Window.partitionBy("partition").orderBy(F.unix_micros("bucket")).rangeBetween(Window.unboundedPreceding, -1)
    counted = marks.unionByName(minutes.select("partition", "bucket", "n"), allowMissingColumns=True).withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    own = records.withColumn("bucket", floor_to(F.col("timestamp"), 60)).join(marks, ["partition", "bucket"]).where(F.col("timestamp") < F.col("stored_until"))
    own = own.groupBy("partition", "stored_until").agg(F.count("*").alias("within"))
    done = counted.where("stored_until is not null").select("partition", "stored_until", "before").join(own, ["partition", "stored_until"], "left")
    behind = F.greatest(F.col("upto") - F.coalesce(F.col("before") + F.coalesce("within", F.lit(0)), F.lit(0)), F.lit(0))
    return seen.join(done, ["partition", "stored_until"], "left").select(
        "partition",
        "bucket",
        F.col("newest").alias("newest_record"),
        "stored_until",
        seconds_between(F.col("newest"), F.col("stored_until")).alias("lag_seconds"),
        behind.alias("records_behind"),
    )
