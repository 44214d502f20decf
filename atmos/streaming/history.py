"""The live feed's history: every reading stored once, and the live air beside what is usual.

A reading is what one place measured at one time, however often its message comes.  The store
is kept by date.  A micro-batch rewrites the dates it touches from what is there and what is
new, so neither repeated messages nor a batch delivered twice changes it.  Messages that
carry no reading are set aside as they came."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from atmos.plans.cleaning import flatten_feed
from atmos.schemas import AQI_COLUMNS
from atmos.session import new_run_folder
from atmos.sources.collections import write_batch

STORED = "state string, city string, timestamp timestamp, aqi int, date date"
READING = ["state", "city", "timestamp", "date"]


def merge_readings(new: DataFrame, store: str, dates: list) -> None:
    """Bring the stored ``dates`` up to date with ``new`` readings; of equal times the largest AQI stays."""
    old = new.sparkSession.read.schema(STORED).parquet(store).where(F.col("date").isin(dates))
    merged = old.select(*new.columns).union(new).groupBy(*READING).agg(F.max("aqi").alias("aqi"))
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(store)


def keep_history(messages: DataFrame, store: str, set_aside: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store the readings of a raw feed stream, and the messages without a usable one (partition, offset, value)."""

    def keep(batch: DataFrame, number: int) -> None:
        path = new_run_folder(batch.sparkSession, "feed-batch")
        batch.write.parquet(path)  # decoded once, used three times
        batch = batch.sparkSession.read.schema(batch.schema).parquet(path)
        usable = F.col("city").isNotNull() & F.col("timestamp").isNotNull() & F.col("aqi").isNotNull()
        write_batch(batch.where(~usable).select("partition", "offset", "value"), number, set_aside)
        readings = batch.where(usable).select("state", "city", "timestamp", "aqi", F.to_date("timestamp").alias("date"))
        merge_readings(readings, store, [r["date"] for r in readings.select("date").distinct().collect()])

    messages.sparkSession.createDataFrame([], STORED).write.mode("append").partitionBy("date").parquet(store)
    flat = flatten_feed(messages, keep=("partition", "offset", "value"))
    writer = flat.writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def daily_summary(spark: SparkSession, store: str) -> DataFrame:
    """AQI per place and day of the stored readings: their number, mean, maximum and its first hour."""
    peak = F.max(F.struct("aqi", (-F.unix_micros("timestamp")).alias("earliest")))
    return (
        spark.read.schema(STORED).parquet(store)
        .groupBy("state", "city", "date")
        .agg(F.count("*").alias("readings"), F.avg("aqi").alias("aqi_mean"), peak.alias("peak"))
        .select("state", "city", "date", "readings", "aqi_mean", F.col("peak.aqi").alias("aqi_day_max"), F.hour(F.timestamp_micros(-F.col("peak.earliest"))).alias("aqi_hour_max"))
    )


def usual_aqi(daily: DataFrame) -> DataFrame:
    """(state, month, history_days, normal_aqi, counts): the AQI of each state's site-days by calendar month.

    ``counts`` lists each AQI value with its number of site-days: indexes are whole numbers up
    to a few hundred, so the list stays short however many years there are.  A site-day's AQI
    is the largest of its four over all its rows."""
    largest = F.greatest(*[F.nanvl(a, F.lit(None)) for a in AQI_COLUMNS])
    per_day = daily.where("state is not null and date is not null").groupBy("state", "county", "site_num", "date").agg(F.max(largest).alias("aqi")).where("aqi is not null")
    per_value = per_day.groupBy("state", F.month("date").alias("month"), "aqi").agg(F.count("*").alias("n"))
    return per_value.groupBy("state", "month").agg(
        F.sum("n").alias("history_days"), (F.sum(F.col("aqi") * F.col("n")) / F.sum("n")).alias("normal_aqi"), F.collect_list(F.struct("aqi", "n")).alias("counts")
    )


def against_history(windows: DataFrame, usual: DataFrame) -> DataFrame:
    """Windowed state averages (a batch or a stream) with the ``usual_aqi`` of their state and month."""
    below = F.aggregate("counts", F.lit(0).cast("long"), lambda total, x: total + F.when(x["aqi"] < F.col("avg_aqi"), x["n"]).otherwise(0))
    joined = windows.withColumn("month", F.month("window_start")).join(usual, ["state", "month"], "left")
    share = F.when(F.col("avg_aqi").isNotNull(), below / F.col("history_days"))
    return joined.select("window_start", "window_end", "state", "avg_aqi", F.coalesce("history_days", F.lit(0)).alias("history_days"), "normal_aqi", share.alias("share_below"))
