"""Counting every topic record once, however often and whenever it is delivered.

The ledger keeps one bit for each offset that a job has seen, in bitmaps of 32,768 offsets of
one partition. A micro-batch reads only its own records and the bitmaps that they fall in. It
writes the bits it adds under its own id, so a batch that runs again finds the ledger as it
was the first time. From time to time the bitmaps are merged, so that few files are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from ticklake.streaming.batches import put_batch

BITS = StructType([StructField("partition", IntegerType()), StructField("bucket", LongType()), StructField("bits", BinaryType())])
#: After this many batches, what they and all before have seen is merged into one table.
MERGE_EVERY = 50


class OffsetLedger:
    """The offsets that the batches of one streaming query have seen, in tables under ``folder``."""

    def __init__(self, folder: str, merge_every: int = MERGE_EVERY) -> None:
        self.added, self.merged, self.merge_every = f"{folder}/added", f"{folder}/merged", merge_every

    def _seen_before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """Bitmaps of all earlier batches; one offset may lie in several."""
        start = batch_id // self.merge_every * self.merge_every
        if start and start == batch_id:
            whole = self._tables(spark, start - self.merge_every, batch_id).groupBy("partition", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
            put_batch(whole.repartitionByRange("bucket", "partition").sortWithinPartitions("bucket", "partition"), self.merged, start)
        return self._tables(spark, start, batch_id) if batch_id else None

    def _tables(self, spark: SparkSession, start: int, end: int) -> DataFrame:
        """What was merged before batch ``start``, and what the batches from there to ``end`` (exclusive) added."""
        paths = [f"{self.merged}/batch={start}"] * (start > 0) + [f"{self.added}/batch={k}" for k in range(start, end)]
        return spark.read.schema(BITS).parquet(*paths)

    def skip(self, spark: SparkSession, batch_id: int) -> None:
        """Note that a batch had no records."""
        put_batch(spark.createDataFrame([], BITS), self.added, batch_id)

    def first_seen(self, records: DataFrame, batch_id: int) -> DataFrame:
        """The batch's records whose ``partition`` and ``offset`` no earlier batch had, each once.

        Copies of a record must be equal in all columns given. The records are read twice, so
        persist them if they are costly.
        """
        spark = records.sparkSession
        bucket, position = F.bitmap_bucket_number("offset").alias("bucket"), F.bitmap_bit_position("offset").alias("position")
        own = records.select("partition", bucket, position).groupBy("partition", "bucket").agg(F.bitmap_construct_agg("position").alias("bits"))
        put_batch(own, self.added, batch_id)
        before = self._seen_before(spark, batch_id)
        if before is None:
            return records.distinct()
        reach = spark.read.schema(BITS).parquet(f"{self.added}/batch={batch_id}").agg(F.min("bucket").alias("low"), F.max("bucket").alias("high")).first()
        near = before.where(F.col("bucket").between(F.lit(reach["low"]), F.lit(reach["high"])))  # row groups elsewhere are skipped
        known = near.groupBy("partition", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
        placed = records.distinct().withColumns({"bucket": F.bitmap_bucket_number("offset"), "position": F.bitmap_bit_position("offset")})
        byte = F.conv(F.hex(F.substring("bits", F.floor(F.col("position") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        new = F.col("bits").isNull() | (F.floor(byte / F.pow(F.lit(2), F.col("position") % 8)) % 2 == 0)
        return placed.join(known, ["partition", "bucket"], "left").where(new).select(*records.columns)
