"""The two cleaners.

* ``clean_daily``: raw daily export (all text) -> typed 22-column ``daily`` table.
* ``flatten_feed``: raw feed messages (nested JSON poll responses) -> flat readings,
  and ``encode_readings`` / ``decode_readings`` for the clean topic's JSON payload.

Both are single-stage plans (no shuffle) and run unchanged on batch or streaming
DataFrames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atmos.functions.columns import parse_date, to_number
from atmos.functions.json import decoded_fields, encode_json
from atmos.schemas import (
    FEED_READING_SCHEMA,
    FEED_SCHEMA,
    LOCATION_COLUMNS,
    MEASURES,
    RAW_COLUMNS,
    RAW_MEASURE_COLUMNS,
    READING_COLUMNS,
    READING_SCHEMA,
)


def clean_daily(raw: DataFrame, keep=()) -> DataFrame:
    """Typed daily table from raw export rows, after the columns to ``keep``.

    Rows missing any of the sixteen measures are dropped *before* parsing, so a
    measure that is present but unparsable survives as NULL.  Location text is
    copied exactly; ``date_local`` becomes a date only when it is exactly
    ``yyyy-MM-dd`` and a real day; measures become doubles (``NaN`` stays NaN).
    Repeated rows are kept."""
    return typed_daily(raw.dropna(how="any", subset=list(RAW_MEASURE_COLUMNS)), keep)


def typed_daily(raw: DataFrame, keep=()) -> DataFrame:
    """Every raw export row with the daily table's columns and types, after the columns to ``keep``."""
    return raw.select(
        *keep,
        *[F.col(c) for c in LOCATION_COLUMNS],
        parse_date("date_local").alias("date"),
        *[to_number(r).alias(d) for r, d in MEASURES],
    )


# Where a landed row stands among all landed rows: by its file's time and path, then its line.
LANDING_ORDER = ("modificationTime", "source_path", "line")


def merge_exports(daily: DataFrame, landed: DataFrame) -> DataFrame:
    """The daily table brought up to date with newly landed raw rows, which are parsed from a
    listing with its ``modificationTime`` and ``line`` kept."""
    return merge_cleaned(daily, clean_daily(landed, keep=LANDING_ORDER))


def merge_cleaned(daily: DataFrame, new: DataFrame) -> DataFrame:
    """The daily table brought up to date with cleaned rows that carry their ``LANDING_ORDER``.

    The newest of them for a site-day (latest file, then greatest path, then last
    line) replaces every daily row of that site-day, or is added if there is none.
    Rows with NULL in the site-day's columns match nothing: they are added, or stay."""
    site_day = ["state", "county", "site_num", "date"]
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in site_day])
    newest = F.max_by(F.struct(*daily.columns), F.struct(*LANDING_ORDER))
    corrected = new.where(complete).groupBy(*site_day).agg(newest.alias("row")).select("row.*")
    return (
        daily.join(corrected.select(*site_day), site_day, "left_anti")
        .select(*daily.columns)
        .union(corrected)
        .union(new.where(~complete).select(*daily.columns))
    )


def missing_measures(raw: DataFrame) -> DataFrame:
    """Raw rows the cleaner drops, with how many of the sixteen measures are NULL."""
    nulls = reduce(
        lambda a, b: a + b, [F.col(c).isNull().cast("int") for c in RAW_MEASURE_COLUMNS]
    )
    return raw.select(*RAW_COLUMNS, nulls.alias("missing_measures")).filter(
        F.col("missing_measures") > 0
    )


def flatten_feed(messages: DataFrame, keep=("offset", "partition")) -> DataFrame:
    """One flat reading per raw feed message.

    The payload is decoded once against the poll schema, pruned to the ten leaves
    a reading uses; nothing is
    filtered and the response status is not checked, so an error response or a
    malformed payload becomes an all-NULL reading.  ``keep`` lists message columns
    carried along (the topic position by default)."""
    decoded = decoded_fields(messages, F.col("value"), FEED_READING_SCHEMA, keep)
    d = "data"
    return decoded.select(
        *keep,
        F.col(f"{d}.city").alias("city"),
        F.col(f"{d}.state").alias("state"),
        F.col(f"{d}.current.pollution.ts").alias("timestamp"),
        F.col(f"{d}.current.pollution.aqius").alias("aqi"),
        F.col(f"{d}.current.pollution.mainus").alias("pollutant"),
        F.col(f"{d}.current.weather.tp").alias("temperature"),
        F.col(f"{d}.current.weather.pr").alias("air_pressure"),
        F.col(f"{d}.current.weather.hu").alias("humidity"),
        F.col(f"{d}.current.weather.ws").alias("wind_speed"),
        F.col(f"{d}.current.weather.wd").alias("wind_direction"),
    )


def feed_status(messages: DataFrame) -> DataFrame:
    """The top-level ``status`` text of each raw message (NULL when the payload is
    not a JSON object or has no status)."""
    status_only = T.StructType([FEED_SCHEMA["status"]])
    return decoded_fields(messages, F.col("value"), status_only)


def encode_readings(readings: DataFrame, keep=("offset", "partition")) -> DataFrame:
    """The clean topic's message for each reading: a NULL text key and a compact
    JSON object of the reading's non-NULL fields (an all-NULL reading is ``{}``)."""
    return readings.select(
        *keep,
        F.lit(None).cast("string").alias("key"),
        encode_json([F.col(c) for c in READING_COLUMNS]).alias("value"),
    )


def decode_readings(messages: DataFrame, keep=("offset", "partition")) -> DataFrame:
    """Typed readings from clean-topic messages, as every stream consumer sees them.

    A missing field is NULL; ``{}`` or an undecodable payload gives an all-NULL row,
    which is kept."""
    return decoded_fields(messages, F.col("value"), READING_SCHEMA, keep)
