"""The tick topic: Kafka when a broker is named, or a landed folder of records.

Kafka needs the ``spark-sql-kafka`` package on the cluster; the option
builders are separate from ``load``/``save`` so they can be checked without
a broker. A folder topic holds the same columns as the broker's records and
is what replays and tests use.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.schemas import MESSAGE

# Producer settings of the tick producer: acknowledged by the leader only,
# 5 ms linger, 64 KiB batches, lz4 compression.
PRODUCER_OPTIONS = {
    "kafka.acks": "1",
    "kafka.linger.ms": "5",
    "kafka.batch.size": "65536",
    "kafka.compression.type": "lz4",
}


def kafka_read_options(servers: str, topic: str, starting_offsets: str = "latest") -> dict[str, str]:
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "groupIdPrefix": "ticklake-processor",
        "failOnDataLoss": "true",
    }


def kafka_write_options(servers: str, topic: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": servers, "topic": topic, **PRODUCER_OPTIONS}


def read_tick_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest") -> DataFrame:
    """Stream the topic's records with the landed-record columns (text key and value)."""
    raw = spark.readStream.format("kafka").options(**kafka_read_options(servers, topic, starting_offsets)).load()
    return raw.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )


def write_tick_topic(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish ``key``/``value`` messages in one batch; a failed send fails the job."""
    messages.select("key", "value").write.format("kafka").options(**kafka_write_options(servers, topic)).save()


#: Offsets that one publication may use in each partition.
_OFFSETS = 1 << 50


def landed_records(messages: DataFrame, topic: str, publication: int, partitions: int = 8) -> DataFrame:
    """Messages as the broker's records: spread by key hash, with offsets after those of earlier publications.

    Offsets are unique and rise from one publication to the next, but have
    gaps; the landing time is the records' timestamp.
    """
    part = F.when(F.col("key").isNull(), F.lit(0)).otherwise(F.pmod(F.hash("key"), F.lit(partitions)))
    return messages.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        part.cast("int").alias("partition"),
        (F.monotonically_increasing_id() + F.lit(publication * _OFFSETS)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )


def land_messages(messages: DataFrame, folder: str, topic: str, partitions: int = 8) -> None:
    """Append messages to a folder topic, so that the processor can read the folder like the topic.

    Offsets go on after the largest one in the folder; one publisher appends at a time.
    """
    spark = messages.sparkSession
    try:
        last = read_landed_topic(spark, folder).agg(F.max("offset")).first()[0]
    except AnalysisException:  # the first publication makes the folder
        last = None
    publication = 0 if last is None else last // _OFFSETS + 1
    landed_records(messages, topic, publication, partitions).write.mode("append").parquet(folder)


def read_landed_topic(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MESSAGE).parquet(folder)


def kafka_address(where: str) -> tuple[str, str] | None:
    """Bootstrap servers and topic of ``kafka://host:port[,host:port]/topic``; None for any other address."""
    if not where.startswith("kafka://"):
        return None
    servers, _, topic = where[len("kafka://") :].partition("/")
    if not servers or not topic:
        raise ValueError("a Kafka topic reads kafka://host:port/topic")
    return servers, topic


def open_topic(spark: SparkSession, where: str, starting_offsets: str = "latest") -> DataFrame:
    """Stream a topic by its address: a Kafka topic or a folder of landed records."""
    kafka = kafka_address(where)
    if kafka is not None:
        return read_tick_topic(spark, *kafka, starting_offsets)
    return spark.readStream.schema(MESSAGE).option("recursiveFileLookup", "true").parquet(where)
