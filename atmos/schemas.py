"""Pollutant names and the schemas of the raw, clean and streamed tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The four monitored pollutants, in the order every report lists them.
POLLUTANTS = ("NO2", "O3", "SO2", "CO")

# City value the monitoring export uses for sites outside any city.
NOT_IN_A_CITY = "Not in a city"

# Location columns copied verbatim from the raw export into the daily table.
LOCATION_COLUMNS = ("site_num", "address", "state", "county", "city")

# Suffixes of the four per-pollutant measures: raw export name -> daily table name.
MEASURE_SUFFIXES = (
    ("mean", "mean"),
    ("1st_max_value", "day_max"),
    ("1st_max_hour", "hour_max"),
    ("aqi", "AQI"),
)


def raw_measure(pollutant: str, raw_suffix: str) -> str:
    return f"{pollutant.lower()}_{raw_suffix}"


def daily_measure(pollutant: str, daily_suffix: str) -> str:
    return f"{pollutant}_{daily_suffix}"


# (raw column, daily column) for the sixteen measures, in table order.
MEASURES = tuple(
    (raw_measure(p, r), daily_measure(p, d)) for p in POLLUTANTS for r, d in MEASURE_SUFFIXES
)
RAW_MEASURE_COLUMNS = tuple(r for r, _ in MEASURES)
DAILY_MEASURE_COLUMNS = tuple(d for _, d in MEASURES)

# Column names of the raw export after header normalisation (lower case, '_' for ' ').
RAW_COLUMNS = (
    "state_code", "county_code", "site_num", "address", "state", "county", "city", "date_local",
    "no2_units", "no2_mean", "no2_1st_max_value", "no2_1st_max_hour", "no2_aqi",
    "o3_units", "o3_mean", "o3_1st_max_value", "o3_1st_max_hour", "o3_aqi",
    "so2_units", "so2_mean", "so2_1st_max_value", "so2_1st_max_hour", "so2_aqi",
    "co_units", "co_mean", "co_1st_max_value", "co_1st_max_hour", "co_aqi",
)

# The header line of an export file, as the monitoring agency writes it.
EXPORT_HEADER = (
    "State Code", "County Code", "Site Num", "Address", "State", "County", "City", "Date Local",
    "NO2 Units", "NO2 Mean", "NO2 1st Max Value", "NO2 1st Max Hour", "NO2 AQI",
    "O3 Units", "O3 Mean", "O3 1st Max Value", "O3 1st Max Hour", "O3 AQI",
    "SO2 Units", "SO2 Mean", "SO2 1st Max Value", "SO2 1st Max Hour", "SO2 AQI",
    "CO Units", "CO Mean", "CO 1st Max Value", "CO 1st Max Hour", "CO AQI",
)

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

# The 22 columns of the clean daily table.
DAILY_COLUMNS = (
    "site_num", "address", "state", "county", "city", "date",
    "NO2_mean", "NO2_day_max", "NO2_hour_max", "NO2_AQI",
    "O3_mean", "O3_day_max", "O3_hour_max", "O3_AQI",
    "SO2_mean", "SO2_day_max", "SO2_hour_max", "SO2_AQI",
    "CO_mean", "CO_day_max", "CO_hour_max", "CO_AQI",
)
DAILY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in LOCATION_COLUMNS]
    + [T.StructField("date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in DAILY_MEASURE_COLUMNS]
)


def aqi(pollutant: str) -> str:
    return daily_measure(pollutant, "AQI")


AQI_COLUMNS = tuple(aqi(p) for p in POLLUTANTS)

# One poll response of the live feed, as the feed's HTTP API returns it.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField(
            "data",
            T.StructType(
                [
                    T.StructField("city", T.StringType()),
                    T.StructField("state", T.StringType()),
                    T.StructField("country", T.StringType()),
                    T.StructField(
                        "location",
                        T.StructType(
                            [
                                T.StructField("type", T.StringType()),
                                T.StructField("coordinates", T.ArrayType(T.DoubleType())),
                            ]
                        ),
                    ),
                    T.StructField(
                        "current",
                        T.StructType(
                            [
                                T.StructField(
                                    "pollution",
                                    T.StructType(
                                        [
                                            T.StructField("ts", T.TimestampType()),
                                            T.StructField("aqius", T.IntegerType()),
                                            T.StructField("mainus", T.StringType()),
                                            T.StructField("aqicn", T.IntegerType()),
                                            T.StructField("maincn", T.StringType()),
                                        ]
                                    ),
                                ),
                                T.StructField(
                                    "weather",
                                    T.StructType(
                                        [
                                            T.StructField("ts", T.TimestampType()),
                                            T.StructField("tp", T.IntegerType()),
                                            T.StructField("pr", T.IntegerType()),
                                            T.StructField("hu", T.IntegerType()),
                                            T.StructField("ws", T.DoubleType()),
                                            T.StructField("wd", T.IntegerType()),
                                            T.StructField("ic", T.StringType()),
                                        ]
                                    ),
                                ),
                            ]
                        ),
                    ),
                ]
            ),
        ),
    ]
)

# One flat reading on the clean topic; every stream consumer declares this schema.
READING_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("aqi", T.IntegerType()),
        T.StructField("pollutant", T.StringType()),
        T.StructField("temperature", T.IntegerType()),
        T.StructField("air_pressure", T.IntegerType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("wind_direction", T.IntegerType()),
    ]
)
READING_COLUMNS = tuple(f.name for f in READING_SCHEMA.fields)

# Columns of a message as a topic source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Columns of a binary file listing (Spark's ``binaryFile`` source).
FILE_LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def prune(schema: T.StructType, paths) -> T.StructType:
    """The part of a nested struct schema that holds the given dotted paths, in
    schema order.  Decoding against the pruned schema lets the JSON parser skip
    everything else without converting it."""
    wanted = [p.split(".") for p in paths]
    fields = []
    for f in schema.fields:
        subpaths = [p[1:] for p in wanted if p[0] == f.name]
        if not subpaths:
            continue
        if any(len(p) == 0 for p in subpaths) or not isinstance(f.dataType, T.StructType):
            fields.append(f)
        else:
            fields.append(T.StructField(f.name, prune(f.dataType, [".".join(p) for p in subpaths]), f.nullable))
    return T.StructType(fields)


# The leaves of a poll response that become a flat reading.
FEED_READING_PATHS = (
    "data.city",
    "data.state",
    "data.current.pollution.ts",
    "data.current.pollution.aqius",
    "data.current.pollution.mainus",
    "data.current.weather.tp",
    "data.current.weather.pr",
    "data.current.weather.hu",
    "data.current.weather.ws",
    "data.current.weather.wd",
)
FEED_READING_SCHEMA = prune(FEED_SCHEMA, FEED_READING_PATHS)
