"""Collection and topic writers through file formats standing in for the services."""

import os
from atmos.sources.files import read_table_stream
from atmos.sources.topics import read_topic_files, write_topic_files
from atmos.schemas import MESSAGE_SCHEMA


def test_topic_files_round_trip(spark, small_tables, scratch_dir):
    source = read_table_stream(spark, small_tables, "feed_messages", MESSAGE_SCHEMA)
    topic = os.path.join(scratch_dir, "topic")
    write_topic_files(source, topic, os.path.join(scratch_dir, "ck"), trigger={"availableNow": True}).awaitTermination()
    back = read_topic_files(spark, topic)
    q = back.writeStream.format("memory").queryName("topic_back").trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.table("topic_back").count() == spark.read.parquet(f"{small_tables}/feed_messages.parquet").count()


def test_table_stream_reads_a_folder_table(spark, small_tables, scratch_dir):
    messages = spark.read.parquet(f"{small_tables}/reading_messages.parquet")
    messages.repartition(3).write.parquet(os.path.join(scratch_dir, "reading_messages.parquet"))
    stream = read_table_stream(spark, scratch_dir, "reading_messages", MESSAGE_SCHEMA, max_files_per_trigger=1)
    q = stream.writeStream.format("memory").queryName("folder_table").trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.table("folder_table").count() == messages.count()
    assert len([p for p in q.recentProgress if p.numInputRows]) == 3
