"""Ready-to-run stream jobs over a folder of tables.

Each function takes a session and the folder holding ``reading_messages`` or
``feed_messages`` (``<name>.parquet``), runs the job as a real Structured Streaming
query over that table (read as a file stream standing in for the topic) until all
available messages are processed, and returns what the job wrote to its sink.
Checkpoints and sinks go to a fresh folder under ``spark.checkpoint.dir``.

Jobs whose outcome depends on messages arriving one per trigger are computed with
the exact batch replay of ``atmos.streaming.windows``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atmos.plans.cleaning import decode_readings, encode_readings, flatten_feed
from atmos.schemas import MESSAGE_SCHEMA, READING_SCHEMA
from atmos.session import new_run_folder
from atmos.sources.collections import append_once
from atmos.sources.files import read_table, read_table_stream
from atmos.sources.topics import read_topic_files
from atmos.streaming import alerts, history, incidents, monitoring
from atmos.streaming.runner import drain, fan_out, finish, state_partitions
from atmos.streaming.windows import mark_late, replay_per_message, windowed_mean

READING_MESSAGES = "reading_messages"
FEED_MESSAGES = "feed_messages"


def _clean_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The clean topic as a stream of messages."""
    return read_table_stream(spark, folder, READING_MESSAGES, MESSAGE_SCHEMA)


def readings_stream(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    """Decoded readings of the clean topic, as a stream."""
    return decode_readings(_clean_topic(spark, folder), keep=keep)


def publish_readings(readings: DataFrame) -> DataFrame:
    """Clean-topic messages for flattened readings, in the topic's column layout
    (the position columns are carried for the file stand-in)."""
    encoded = encode_readings(readings, keep=("partition", "offset", "log_time"))
    return encoded.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit("feed.clean").alias("topic"),
        "partition",
        "offset",
        F.col("log_time").alias("timestamp"),
    )


def _run(spark: SparkSession, stream: DataFrame, name: str, schema=None) -> DataFrame:
    run = new_run_folder(spark, name)
    drain(stream, f"{run}/checkpoint", "parquet", f"{run}/out")
    reader = spark.read.schema(schema or stream.schema)
    return reader.parquet(f"{run}/out")


def _alert_job(spark: SparkSession, folder: str, fn, name: str) -> DataFrame:
    return _run(spark, fn(readings_stream(spark, folder)), name)


def aqi_spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean reading whose AQI exceeds 10."""
    return _alert_job(spark, folder, alerts.aqi_spikes, "aqi_spike_alerts")


def high_temperature_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean reading warmer than 30 degrees Celsius."""
    return _alert_job(spark, folder, alerts.high_temperature, "high_temperature_alerts")


def low_humidity_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean reading with relative humidity below 30 percent."""
    return _alert_job(spark, folder, alerts.low_humidity, "low_humidity_alerts")


def strong_wind_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean reading with wind above 15 metres per second."""
    return _alert_job(spark, folder, alerts.strong_wind, "strong_wind_alerts")


def alert_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    """The four alerts fed from one clean topic, each alert row tagged with its rule's name.

    One query decodes the topic and logs every alert under its rule; one consumer per
    rule, with a checkpoint and a collection of its own, reads that log."""
    run = new_run_folder(spark, "alert_fan_out")
    tagged = alerts.tagged_alerts(readings_stream(spark, folder, keep=("offset", "partition")))
    drain(tagged, f"{run}/log/checkpoint", "parquet", f"{run}/log/alerts", partition_by=["alert"])
    log = spark.readStream.schema(tagged.schema).parquet(f"{run}/log/alerts")
    queries = fan_out(
        log,
        {rule: lambda rows, rule=rule: rows.where(F.col("alert") == rule) for rule in alerts.RULES},
        f"{run}/checkpoints",
        sink_root=f"{run}/alerts",
        trigger={"availableNow": True},
    )
    finish(*queries.values())
    # Read one by one: only a collection read on its own is read by its commit log.
    collections = [spark.read.schema(tagged.schema).parquet(f"{run}/alerts/{rule}") for rule in alerts.RULES]
    return reduce(DataFrame.union, collections).select(*tagged.columns)


def _windowed(spark: SparkSession, folder: str, size: str, name: str) -> DataFrame:
    return _run(spark, windowed_mean(readings_stream(spark, folder), size=size), name)


def windowed_state_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """Average AQI per state over 10-minute event-time windows, 10 minutes of
    allowed lateness, each window emitted once when the watermark passes it."""
    return _windowed(spark, folder, "10 minutes", "windowed_state_aqi")


def windowed_state_aqi_30s(spark: SparkSession, folder: str) -> DataFrame:
    """The windowed state AQI with 30-second windows."""
    return _windowed(spark, folder, "30 seconds", "windowed_state_aqi_30s")


def _logged_readings(spark: SparkSession, folder: str) -> DataFrame:
    messages = read_table(spark, folder, READING_MESSAGES).withColumnRenamed("timestamp", "log_time")
    return decode_readings(messages, keep=("offset", "partition", "log_time"))


def windowed_state_aqi_per_message(spark: SparkSession, folder: str) -> DataFrame:
    """The windowed state AQI as a stream fed one message per trigger in log order
    emits it: late readings dropped by the watermark of the trigger before."""
    return replay_per_message(_logged_readings(spark, folder))


def late_readings_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Readings the one-message-per-trigger windowed average drops as too late."""
    marked = mark_late(_logged_readings(spark, folder))
    return marked.filter("late").select(
        "offset", "partition", "state", "timestamp", "aqi", "window_end", "watermark"
    )


def _publish_feed(spark: SparkSession, folder: str, run: str) -> str:
    """Flatten the raw feed as a stream and publish it to a clean-topic stand-in; returns its folder."""
    raw = read_table_stream(spark, folder, FEED_MESSAGES, MESSAGE_SCHEMA).withColumnRenamed(
        "timestamp", "log_time"
    )
    flat = flatten_feed(raw, keep=("partition", "offset", "log_time"))
    drain(publish_readings(flat), f"{run}/publish/checkpoint", "parquet", f"{run}/topic")
    return f"{run}/topic"


def _through_clean_topic(spark: SparkSession, folder: str, name: str) -> tuple[DataFrame, str]:
    """The raw feed's readings as a stream from the clean topic, and the run's folder."""
    run = new_run_folder(spark, name)
    return decode_readings(read_topic_files(spark, _publish_feed(spark, folder, run)), keep=()), run


def raw_feed_spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feed flattened, passed through the clean topic, then AQI spike alerts."""
    readings, run = _through_clean_topic(spark, folder, "raw_feed_spike_alerts")
    alerts_df = alerts.aqi_spikes(readings)
    drain(alerts_df, f"{run}/alerts/checkpoint", "parquet", f"{run}/alerts/out")
    return spark.read.schema(alerts_df.schema).parquet(f"{run}/alerts/out")


def raw_feed_windowed_aqi(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feed flattened, passed through the clean topic, then the windowed state AQI."""
    readings, run = _through_clean_topic(spark, folder, "raw_feed_windowed_aqi")
    windows = windowed_mean(readings)
    drain(windows, f"{run}/windows/checkpoint", "parquet", f"{run}/windows/out")
    return spark.read.schema(windows.schema).parquet(f"{run}/windows/out")


def live_feed_monitoring(spark: SparkSession, folder: str) -> DataFrame:
    """The whole live side: the raw feed flattened and published, then four alerts and the windowed
    average fed from the clean topic, each into its own collection."""
    run = new_run_folder(spark, "live_feed_monitoring")
    topic = _publish_feed(spark, folder, run)
    cores = spark.sparkContext.defaultParallelism
    finish(*monitoring.monitor(spark, topic, f"{run}/checkpoints", f"{run}/collections", trigger={"availableNow": True}, partitions=cores).values())
    return monitoring.collected(spark, f"{run}/collections")


def alert_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts as incidents: one row per place and rule from the first alerting reading until the all-clear."""
    run = new_run_folder(spark, "alert_incidents")
    found = incidents.alert_incidents(readings_stream(spark, folder))
    with state_partitions(spark, spark.sparkContext.defaultParallelism):
        finish(append_once(found, f"{run}/checkpoint", f"{run}/incidents", {"availableNow": True}))
    return spark.read.schema(found.schema).parquet(f"{run}/incidents/batch=*")


def live_daily_history(spark: SparkSession, folder: str) -> DataFrame:
    """AQI per place and day of the live feed, from a store that holds every reading once."""
    run = new_run_folder(spark, "live_daily_history")
    feed = read_table_stream(spark, folder, FEED_MESSAGES, MESSAGE_SCHEMA)
    finish(history.keep_history(feed, f"{run}/readings", f"{run}/set-aside", f"{run}/checkpoint", {"availableNow": True}))
    return history.daily_summary(spark, f"{run}/readings")


def live_aqi_against_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each live state average beside what the state's monitoring sites recorded in that month over the years."""
    run = new_run_folder(spark, "live_aqi_against_history")
    history.usual_aqi(read_table(spark, folder, "site_days")).write.parquet(f"{run}/usual")
    found = history.against_history(windowed_mean(readings_stream(spark, folder)), spark.read.parquet(f"{run}/usual"))
    with state_partitions(spark, spark.sparkContext.defaultParallelism):
        finish(append_once(found, f"{run}/checkpoint", f"{run}/windows", {"availableNow": True}))
    return spark.read.schema(found.schema).parquet(f"{run}/windows/batch=*")
