"""Data-quality checks around the cleaners: what the raw inputs hold, what the
cleaners drop or repeat, and how well the live feed covers the polled places."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atmos.functions.columns import is_date_text, is_eligible_export, is_number_text
from atmos.operators.aggregates import dedupe
from atmos.plans.cleaning import decode_readings, feed_status, flatten_feed
from atmos.schemas import DAILY_COLUMNS, DAILY_MEASURE_COLUMNS, RAW_COLUMNS, RAW_MEASURE_COLUMNS
from atmos.sources.landing import CSV_RECORD_PATTERN

SITE_DAY = ("state", "county", "site_num", "date")


def raw_daily_profile(raw: DataFrame) -> DataFrame:
    """Per raw column: how many values are NULL and how many the cleaner cannot
    parse (dates that are not exactly ``yyyy-MM-dd`` and valid, measures that are
    not decimal numbers or ``NaN``; other columns are never invalid).

    One pass: a single aggregate of 56 counters, then unpivoted to one row per
    column."""
    aggs = []
    for c in RAW_COLUMNS:
        col = F.col(c)
        if c == "date_local":
            bad = col.isNotNull() & ~is_date_text(col)
        elif c in RAW_MEASURE_COLUMNS:
            bad = col.isNotNull() & ~is_number_text(col)
        else:
            bad = F.lit(False)
        aggs.append(F.count(F.when(col.isNull(), 1)).alias(f"n_{c}"))
        aggs.append(F.count(F.when(bad, 1)).alias(f"i_{c}"))
    counts = raw.agg(*aggs)
    per_column = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n_{c}").alias("null_count"),
                F.col(f"i_{c}").alias("invalid_count"),
            )
            for c in RAW_COLUMNS
        ]
    )
    return counts.select(F.inline(per_column))


def dedupe_site_days(daily: DataFrame) -> DataFrame:
    """One row per site and day (a site being state, county and number): the smallest
    whole row by the sixteen measures, then address, then city."""
    return dedupe(daily, SITE_DAY, list(DAILY_MEASURE_COLUMNS) + ["address", "city"])


def duplicate_site_days(daily: DataFrame) -> DataFrame:
    """Site-days reported more than once: how many rows, and how many distinct
    versions (whole rows; NULL equals NULL and NaN equals NaN)."""
    return (
        daily.groupBy(*SITE_DAY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*DAILY_COLUMNS)).alias("versions"),
        )
        .filter(F.col("rows") > 1)
    )


def with_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Tag every row with a unique non-negative 64-bit id (increasing within a
    partition, with gaps between partitions); no shuffle."""
    return df.select(F.monotonically_increasing_id().alias(name), *df.columns)


def feed_message_status(messages: DataFrame) -> DataFrame:
    """Raw feed messages counted by reported status; NULL collects the messages that
    are not a JSON object or carry no status."""
    return feed_status(messages).groupBy("status").agg(F.count(F.lit(1)).alias("messages"))


def feed_location_coverage(locations: DataFrame, messages: DataFrame) -> DataFrame:
    """For every polled location, how many usable readings (non-NULL AQI and time)
    the raw feed delivered and the time of the latest.  Names match exactly.

    The feed is aggregated per (city, state) before the join, so only one row per
    place meets the location list; Spark picks the join strategy from the sizes it
    measures at run time."""
    readings = flatten_feed(messages, keep=())
    usable = readings.filter(F.col("aqi").isNotNull() & F.col("timestamp").isNotNull())
    per_place = usable.groupBy("city", "state").agg(
        F.count(F.lit(1)).alias("readings"), F.max("timestamp").alias("last_timestamp")
    )
    return locations.select("city", "state").join(per_place, ["city", "state"], "left").select(
        "city",
        "state",
        F.coalesce(F.col("readings"), F.lit(0)).cast("long").alias("readings"),
        "last_timestamp",
    )


def repeated_polls(messages: DataFrame) -> DataFrame:
    """Readings delivered more than once for the same city, state and measurement
    time, with the number of distinct versions of the measured values."""
    readings = flatten_feed(messages, keep=()).filter(F.col("timestamp").isNotNull())
    values = F.struct(
        "aqi", "pollutant", "temperature", "air_pressure", "humidity", "wind_speed", "wind_direction"
    )
    return (
        readings.groupBy("city", "state", "timestamp")
        .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct(values).alias("versions"))
        .filter(F.col("messages") > 1)
    )


def landing_file_audit(listing: DataFrame) -> DataFrame:
    """Per landed file: whether the ingest takes it, how many data lines it holds
    (non-empty lines after the header; quoted line breaks do not end a line), and
    how many files carry byte-identical content."""
    text = F.decode(F.col("content"), "UTF-8")
    # Counted without materialising the records, so memory stays flat per file.
    records = F.regexp_count(text, F.lit(CSV_RECORD_PATTERN))
    header_is_empty = text.rlike("^\r?\n") | (F.length(text) == 0)
    data_lines = records - F.when(header_is_empty, 0).otherwise(1)
    eligible = is_eligible_export("path")
    # Files are grouped by a digest of their bytes plus their length, so equal
    # contents meet without shuffling the contents themselves.
    digest = F.struct(F.sha2(F.col("content"), 256), F.length("content"))
    audited = listing.select(
        "path",
        eligible.alias("eligible"),
        F.when(eligible, data_lines).cast("long").alias("data_lines"),
        digest.alias("_digest"),
    )
    # Counted over one pass of small rows, so no file is read or hashed twice.
    return audited.withColumn("same_content_paths", F.count(F.lit(1)).over(Window.partitionBy("_digest"))).drop("_digest")


def monitoring_gaps(daily: DataFrame) -> DataFrame:
    """Stretches of days on which a site (state, county, number) reported nothing,
    between two days on which it did.  They distort trends and rolling windows."""
    site = ["state", "county", "site_num"]
    days = daily.select(*site, "date").dropna().distinct()
    following = F.lead("date").over(Window.partitionBy(*site).orderBy("date"))
    gaps = days.select(*site, F.col("date").alias("last_day"), following.alias("next_day"))
    return gaps.withColumn("missing_days", F.date_diff("next_day", "last_day") - 1).where("missing_days > 0")


def sudden_aqi_jumps(readings: DataFrame, rise: int = 10) -> DataFrame:
    """Readings whose AQI is more than ``rise`` points above the same place's reading before.

    Readings of one place and time count once, with their largest AQI.  Each day of a
    place is compared on its own, its first reading with the last of the day before
    that has any, so a busy place is spread over its days."""
    place = ["state", "city"]
    usable = readings.where("city is not null and timestamp is not null and aqi is not null")
    once = usable.groupBy(*place, "timestamp").agg(F.max("aqi").alias("aqi")).withColumn("day", F.to_date("timestamp"))
    reading = F.struct("timestamp", "aqi")
    last = once.groupBy(*place, "day").agg(F.max(reading).alias("last"))
    earlier = last.select(
        F.struct(*place, "day").alias("place_day"), F.lag("last").over(Window.partitionBy(*place).orderBy("day")).alias("earlier")
    )
    before = F.coalesce(F.lag(reading).over(Window.partitionBy(*place, "day").orderBy("timestamp")), "earlier")
    return (
        once.join(earlier, F.struct(*place, "day").eqNullSafe(F.col("place_day")))
        .withColumn("before", before)
        .where(F.col("aqi") - F.col("before.aqi") > rise)
        .select(*place, "timestamp", "aqi", F.col("before.timestamp").alias("previous_timestamp"), F.col("before.aqi").alias("previous_aqi"))
    )


def reading_lateness(messages: DataFrame, allowance_seconds: int = 600) -> DataFrame:
    """How far readings trail their arrival on the clean topic, per state: the
    evidence for choosing the windowed average's lateness allowance.

    Per state (NULL a state of its own), over messages whose reading has a time:
    how many, the average and largest lag in seconds (log time minus reading
    time), and how many trail by more than ``allowance_seconds``."""
    readings = decode_readings(
        messages.withColumnRenamed("timestamp", "log_time"), keep=("log_time",)
    ).filter(F.col("timestamp").isNotNull())
    lag = F.unix_micros("log_time") / F.lit(1_000_000.0) - F.unix_micros("timestamp") / F.lit(1_000_000.0)
    return (
        readings.select("state", lag.alias("lag"))
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("lag").alias("avg_lag_seconds"),
            F.max("lag").alias("max_lag_seconds"),
            F.count(F.when(F.col("lag") > allowance_seconds, 1)).alias("later_than_allowance"),
        )
        .orderBy(F.asc_nulls_first("state"))
    )
