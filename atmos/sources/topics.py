"""Message topics: Kafka in production, a folder of message files as a stand-in.

Both give rows of (key, value, topic, partition, offset, timestamp)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from atmos.schemas import MESSAGE_SCHEMA


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting: str = "latest",
    max_offsets_per_trigger: int | None = None,
    fmt: str = "kafka",
) -> DataFrame:
    """Subscribe to one topic as a stream.  Lost offsets are tolerated
    (``failOnDataLoss=false``), as a feed that is replayed by hand expects."""
    reader = (
        spark.readStream.format(fmt)
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("failOnDataLoss", "false")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def read_topic_files(
    spark: SparkSession,
    folder: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A topic stand-in: Parquet files of messages in ``folder``, read as a stream."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def write_topic(
    df: DataFrame, servers: str, topic: str, checkpoint: str, fmt: str = "kafka", trigger: dict | None = None
) -> StreamingQuery:
    """Publish ``key`` and ``value`` columns of a stream to a topic."""
    writer = (
        df.writeStream.format(fmt)
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


def write_topic_files(df: DataFrame, folder: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Stand-in publisher: append each micro-batch as Parquet message files."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
