"""Streams that keep state or collections over several runs: monitoring, incidents, jumps and audited landing."""

import datetime as dt
import json
import os

import pytest

from atmos.plans.cleaning import decode_readings
from atmos.plans.quality import sudden_aqi_jumps
from atmos.sources.topics import read_topic_files
from atmos.streaming import incidents, monitoring
from atmos.streaming.runner import finish
from tests.test_streaming import _write_files

ONCE = {"availableNow": True}


def _reading(minute, city="C", **measures):
    # Made-up clean-topic payloads for the test.
    time = dt.datetime(2024, 1, 1, 10) + dt.timedelta(minutes=minute)
    return json.dumps({"city": city, "state": "S", "timestamp": time.strftime("%Y-%m-%dT%H:%M:%S.000Z"), **measures})


def _minutes(time):
    return (time - dt.datetime(2024, 1, 1, 10)).total_seconds() / 60


def test_one_consumer_restarts_alone(spark, scratch_dir):
    topic, ck, out = (os.path.join(scratch_dir, x) for x in ("topic", "ck", "out"))

    def run(*consumers):
        finish(*monitoring.monitor(spark, topic, ck, out, *[consumers] if consumers else [], trigger=ONCE, partitions=2).values())
        return sorted((r["collection"], _minutes(r["time"]), r["value"]) for r in monitoring.collected(spark, out).collect())

    _write_files(topic, [[_reading(1, aqi=11, temperature=30, humidity=30), _reading(2, aqi=10, wind_speed=15.5), _reading(31, aqi=1, temperature=31)]])
    first = [("aqi_spike", 1.0, 11.0), ("high_temperature", 31.0, 31.0), ("strong_wind", 2.0, 15.5), ("windowed_aqi", 0.0, 10.5)]
    assert run() == first
    _write_files(topic, [[_reading(40, aqi=12, humidity=29), _reading(3, aqi=99)]], first_offset=3, prefix="late")
    assert run("aqi_spike") == sorted([*first, ("aqi_spike", 40.0, 12.0), ("aqi_spike", 3.0, 99.0)])
    assert run() == sorted([*first, ("aqi_spike", 40.0, 12.0), ("aqi_spike", 3.0, 99.0), ("low_humidity", 40.0, 29.0)])


@pytest.fixture()
def waves(scratch_dir):
    """Readings out of order within the allowed lateness, repeated, and of two places, over three triggers."""
    topic = os.path.join(scratch_dir, "topic")
    _write_files(topic, [
        [_reading(2, aqi=20), _reading(0, aqi=5), _reading(1, aqi=15), _reading(1, aqi=16), _reading(0, "D", aqi=50)],
        [_reading(9, aqi=9), _reading(5, aqi=31), _reading(5, aqi=31), _reading(8, "D", aqi=50, humidity=20), "{}", _reading(6, aqi=None)],
        [_reading(30, aqi=40), _reading(30, "D", aqi=3, humidity=40)],
        [_reading(90, aqi=1), _reading(90, "D", aqi=1)],
    ])
    return topic


def test_history_stores_each_reading_once(spark, scratch_dir):
    from pyspark.sql import functions as F

    from atmos.streaming import history

    def poll(minute, aqi, city="C"):
        # Made-up poll responses of the live feed.
        reading = json.loads(_reading(minute))
        return json.dumps({"data": {"city": city, "state": None, "current": {"pollution": {"ts": reading["timestamp"], "aqius": aqi}}}})

    topic, store, aside, ck = (os.path.join(scratch_dir, x) for x in ("topic", "store", "aside", "ck"))
    _write_files(topic, [[poll(0, 5), poll(70, 9), "{broken"], [poll(0, 7), poll(70, 9), poll(-660, 4), poll(130, 9), poll(1, None)]])
    for _ in range(2):
        finish(history.keep_history(read_topic_files(spark, topic, max_files_per_trigger=1), store, aside, ck, ONCE))
        last = os.path.join(ck, "commits", "1")
        if os.path.exists(last):  # as if the run had failed after writing its last batch
            os.remove(last)
            os.remove(os.path.join(ck, "commits", ".1.crc"))
    got = history.daily_summary(spark, store).orderBy("date").collect()
    assert [tuple(r)[2:] for r in got] == [(dt.date(2023, 12, 31), 1, 4.0, 4, 23), (dt.date(2024, 1, 1), 3, 25 / 3, 9, 11)]
    assert sorted(r["offset"] for r in spark.read.parquet(aside).collect()) == [2, 7]
    usual = spark.createDataFrame([("S", 1, 4, 25.0, [(10.0, 3), (70.0, 1)])], "state string, month int, history_days long, normal_aqi double, counts array<struct<aqi:double,n:long>>")
    windows = spark.createDataFrame([("S", 70.0), ("S", None), ("T", 5.0)], "state string, avg_aqi double").select(
        F.lit(dt.datetime(2024, 1, 1)).alias("window_start"), F.lit(dt.datetime(2024, 1, 1, 0, 10)).alias("window_end"), "state", "avg_aqi"
    )
    assert {tuple(r)[2:] for r in history.against_history(windows, usual).collect()} == {("S", 70.0, 4, 25.0, 0.75), ("S", None, 4, 25.0, None), ("T", 5.0, 0, None, None)}
