"""The topic reader and publisher against a small message source with offsets."""

import json
import os

from atmos.plans.cleaning import decode_readings, encode_readings, flatten_feed
from atmos.sources.topics import read_topic, write_topic
from atmos.streaming.alerts import aqi_spikes
from atmos.streaming.runner import drain
from tests.message_log import MessageLog, published


def _publish(folder, number, messages):
    os.makedirs(os.path.join(folder, "feed.raw"), exist_ok=True)
    with open(os.path.join(folder, "feed.raw", f"{number:08}.json"), "w", encoding="utf-8") as file:
        json.dump(messages, file)


def _poll(city, aqi):
    # A made-up poll response of the live feed.
    return json.dumps({"status": "success", "data": {"city": city, "state": "S", "current": {"pollution": {"ts": "2026-01-09T06:30:00.000Z", "aqius": aqi}}}})


def test_feed_is_flattened_through_topics_without_loss(spark, scratch_dir):
    spark.dataSource.register(MessageLog)
    _publish(scratch_dir, 0, [[None, _poll(f"C{i}", i)] for i in range(7)])

    def flatten_some():
        """One run takes three messages at most, then stops."""
        raw = read_topic(spark, scratch_dir, "feed.raw", starting="earliest", max_offsets_per_trigger=3, fmt="message_log")
        flat = encode_readings(flatten_feed(raw, keep=()), keep=())
        write_topic(flat, scratch_dir, "feed.clean", os.path.join(scratch_dir, "ck"), fmt="message_log", trigger={"availableNow": True}).awaitTermination()
        return [json.loads(value).get("city") for _, value in published(scratch_dir, "feed.clean")]

    assert flatten_some() == ["C0", "C1", "C2"]
    assert flatten_some() == [f"C{i}" for i in range(6)]
    _publish(scratch_dir, 1, [[None, "{broken"], [None, _poll("C8", 50)]])
    assert flatten_some() == [f"C{i}" for i in range(7)] + [None, "C8"]
    assert {key for key, _ in published(scratch_dir, "feed.clean")} == {None}

    readings = decode_readings(read_topic(spark, scratch_dir, "feed.clean", starting="earliest", fmt="message_log"), keep=())
    drain(aqi_spikes(readings), os.path.join(scratch_dir, "ck2"), "parquet", os.path.join(scratch_dir, "spikes"))
    assert [(r["city"], r["aqi"]) for r in spark.read.parquet(os.path.join(scratch_dir, "spikes")).collect()] == [("C8", 50)]


def test_latest_skips_what_was_there_before(spark, scratch_dir):
    spark.dataSource.register(MessageLog)
    _publish(scratch_dir, 0, [[None, _poll("old", 1)]])
    seen = os.path.join(scratch_dir, "seen")

    def run():
        drain(read_topic(spark, scratch_dir, "feed.raw", fmt="message_log").select("offset"), os.path.join(scratch_dir, "ck"), "parquet", seen)
        return [r["offset"] for r in spark.read.schema("offset long").parquet(seen).collect()]

    assert run() == []
    _publish(scratch_dir, 1, [[None, _poll("new", 1)]])
    assert run() == [1]
