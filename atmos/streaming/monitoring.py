"""The consumers of the clean topic side by side: four threshold alerts and the windowed average.

Every consumer is a query of its own, with its own checkpoint and its own collection, and
reads the topic for itself.  One can be stopped, restarted or left behind without the
others noticing.  A collection keeps each micro-batch once, however often it is delivered."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from atmos.plans.cleaning import decode_readings
from atmos.sources.collections import append_once
from atmos.sources.topics import read_topic_files
from atmos.streaming.alerts import RULES, alert
from atmos.streaming.runner import state_partitions
from atmos.streaming.windows import windowed_mean

COLLECTED = "state string, city string, time timestamp, value double"


def alert_documents(rule: str, readings: DataFrame) -> DataFrame:
    """What a rule's collection stores of a reading: its place, its time and the value that broke the rule."""
    measure = F.col(RULES[rule][0]).cast("double")
    return alert(readings, rule).select("state", "city", F.col("timestamp").alias("time"), measure.alias("value"))


def window_documents(readings: DataFrame) -> DataFrame:
    """What the windowed average's collection stores: a state, the window's start and its average."""
    return windowed_mean(readings).select("state", F.lit(None).cast("string").alias("city"), F.col("window_start").alias("time"), F.col("avg_aqi").alias("value"))


CONSUMERS: dict[str, Callable[[DataFrame], DataFrame]] = {**{rule: partial(alert_documents, rule) for rule in RULES}, "windowed_aqi": window_documents}


def monitor(
    spark: SparkSession,
    topic: str,
    checkpoints: str,
    collections: str,
    consumers: Iterable[str] = tuple(CONSUMERS),
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> dict[str, StreamingQuery]:
    """Start ``consumers`` of the clean topic at ``topic``, or resume them from their checkpoints."""
    queries = {}
    for name in consumers:
        readings = decode_readings(read_topic_files(spark, topic, max_files_per_trigger=max_files_per_trigger), keep=())
        with state_partitions(spark, partitions):
            queries[name] = append_once(CONSUMERS[name](readings), f"{checkpoints}/{name}", f"{collections}/{name}", trigger)
    return queries


def collected(spark: SparkSession, collections: str, consumers: Iterable[str] = tuple(CONSUMERS)) -> DataFrame:
    """The documents of all collections, with the collection's name."""
    read = spark.read.schema(COLLECTED)
    return reduce(DataFrame.union, [read.parquet(f"{collections}/{name}/batch=*").select(F.lit(name).alias("collection"), "*") for name in consumers])
