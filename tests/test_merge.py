"""Merging newly landed rows into the daily table."""

import datetime as dt

from atmos.plans.cleaning import clean_daily, merge_exports
from atmos.schemas import DAILY_COLUMNS
from pyspark.sql import functions as F
from tests.helpers import daily_rows, raw_rows


def _landed(spark, rows):
    """Raw rows with the file they came from; files and values are made up for the test."""
    frames = [
        raw_rows(spark, [row]).select(
            F.lit(dt.datetime(2026, 1, minute)).alias("modificationTime"), F.lit(path).alias("source_path"), F.lit(line).alias("line"), "*"
        )
        for minute, path, line, row in rows
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out


def test_newest_landed_row_replaces_all_copies(spark):
    landed = _landed(spark, [
        (1, "a.csv", 9, {"no2_aqi": "10"}),
        (2, "a.csv", 1, {"no2_aqi": "20"}),
        (2, "b.csv", 1, {"no2_aqi": "30"}),
        (2, "b.csv", 2, {"no2_aqi": "40"}),
        (3, "c.csv", 1, {"no2_aqi": None}),  # dropped by the cleaner, so it corrects nothing
        (1, "a.csv", 3, {"state": None, "no2_aqi": "50"}),
        (1, "a.csv", 4, {"site_num": "0200", "no2_aqi": "60"}),
    ])
    day = {"site_num": "0100", "state": "S", "county": "C", "date": dt.date(2000, 1, 5)}
    daily = daily_rows(spark, [{**day, "NO2_AQI": 1.0}, {**day, "NO2_AQI": 1.0}, {**day, "state": None, "NO2_AQI": 2.0}, {**day, "date": dt.date(2001, 1, 1), "NO2_AQI": 3.0}])
    merged = merge_exports(daily, landed)
    assert merged.columns == list(DAILY_COLUMNS)
    assert sorted(r.NO2_AQI for r in merged.collect()) == [2.0, 3.0, 40.0, 50.0, 60.0]
    again = merge_exports(merged, landed)
    complete = "state is not null"
    assert sorted(map(str, again.where(complete).collect())) == sorted(map(str, merged.where(complete).collect()))
    assert clean_daily(landed).count() == 6
