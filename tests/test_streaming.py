"""Real Structured Streaming runs on small, test-built message files: late data,
one message per trigger against the batch replay, stop and restart, and ingest."""

import datetime as dt
import json
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from atmos.plans.cleaning import decode_readings
from atmos.sources.topics import read_topic_files
from atmos.streaming import alerts
from atmos.streaming.runner import drain, rows_dropped_by_watermark, start
from atmos.streaming.windows import mark_late, replay_per_message, windowed_mean
from tests.compare import multiset_diff

T0 = dt.datetime(2024, 1, 1, 10, 0)
MSG_SCHEMA = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
    ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")),
])


def _reading(minute, aqi, state="S1"):
    # Made-up clean-topic payloads for the test.
    if minute is None:
        return "{}"
    ts = (T0 + dt.timedelta(minutes=minute)).strftime("%Y-%m-%dT%H:%M:%S.000Z")
    return json.dumps({"city": "C", "state": state, "timestamp": ts, "aqi": aqi})


def _write_files(folder, batches, first_offset=0, prefix="part"):
    """One Parquet file of messages per batch, with rising modification times."""
    os.makedirs(folder, exist_ok=True)
    offset = first_offset
    for i, batch in enumerate(batches):
        rows = []
        for value in batch:
            rows.append({"key": None, "value": value.encode(), "topic": "feed.clean", "partition": 0,
                         "offset": offset, "timestamp": T0 + dt.timedelta(hours=1, seconds=offset)})
            offset += 1
        path = os.path.join(folder, f"{prefix}-{i:05d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, MSG_SCHEMA), path)
        os.utime(path, (1_700_000_000 + first_offset + i, 1_700_000_000 + first_offset + i))


def _window_stream(spark, folder):
    return windowed_mean(decode_readings(read_topic_files(spark, folder, max_files_per_trigger=1), keep=()))


def test_late_reading_dropped_by_previous_trigger_watermark(spark, scratch_dir):
    topic = os.path.join(scratch_dir, "topic")
    _write_files(topic, [
        [_reading(1, 10), _reading(9, 20), _reading(10, 50), _reading(None, 0)],
        [_reading(15, 70), _reading(5, 30)],
        [_reading(31, 5)],
        [_reading(32, 7)],
        [_reading(2, 999)],
    ])
    q = drain(_window_stream(spark, topic), os.path.join(scratch_dir, "ck"), "parquet", os.path.join(scratch_dir, "out"))
    got = sorted((r.window_start, r.avg_aqi) for r in spark.read.parquet(os.path.join(scratch_dir, "out")).collect())
    assert got == [(T0, 20.0), (T0 + dt.timedelta(minutes=10), 60.0)]
    assert rows_dropped_by_watermark(q) == 1


def _random_messages(n, seed):
    rnd = random.Random(seed)
    values = []
    for i in range(n):
        if rnd.random() < 0.1:
            values.append("{}")
        else:
            # Event times drift forward with the log but some arrive far behind.
            minute = i * 3 - (rnd.choice([0, 0, 0, 5, 25, 40]) + rnd.randint(0, 4))
            values.append(_reading(minute, rnd.randint(0, 60), rnd.choice(["S1", "S2", None])))
    return values


def _logged(spark, folder):
    messages = spark.read.parquet(folder).withColumnRenamed("timestamp", "log_time")
    return decode_readings(messages, keep=("offset", "partition", "log_time"))


def test_one_message_per_trigger_matches_replay(spark, scratch_dir):
    topic = os.path.join(scratch_dir, "topic")
    values = _random_messages(36, seed=3)
    _write_files(topic, [[v] for v in values])
    q = drain(_window_stream(spark, topic), os.path.join(scratch_dir, "ck"), "parquet", os.path.join(scratch_dir, "out"))
    streamed = spark.read.parquet(os.path.join(scratch_dir, "out")).collect()
    replayed = replay_per_message(_logged(spark, topic)).collect()
    only_stream, only_replay = multiset_diff(streamed, replayed)
    assert not only_stream and not only_replay
    late = mark_late(_logged(spark, topic)).filter("late").count()
    assert late == rows_dropped_by_watermark(q) and late > 0


def test_replay_blocks_are_seamless(spark, scratch_dir):
    from atmos.streaming.windows import watermark_per_message

    topic = os.path.join(scratch_dir, "topic")
    _write_files(topic, [_random_messages(200, seed=11)])
    logged = _logged(spark, topic)
    small = watermark_per_message(logged, block_rows=7).select("offset", "watermark").collect()
    large = watermark_per_message(logged, block_rows=10_000).select("offset", "watermark").collect()
    assert sorted(small) == sorted(large)
    rows = sorted(logged.collect(), key=lambda r: (r.log_time, r.partition, r.offset))
    best, expected = None, {}
    for i, r in enumerate(rows):
        if i >= 2 and rows[i - 2].timestamp is not None:
            best = max(best or rows[i - 2].timestamp, rows[i - 2].timestamp)
        expected[r.offset] = None if best is None else best - dt.timedelta(minutes=10)
    assert dict(small) == expected


def test_restart_resumes_window_state(spark, scratch_dir):
    topic = os.path.join(scratch_dir, "topic")
    values = _random_messages(30, seed=5)
    _write_files(topic, [[v] for v in values])
    ck, out = os.path.join(scratch_dir, "ck"), os.path.join(scratch_dir, "out")
    first = start(_window_stream(spark, topic), ck, "parquet", out, trigger={"availableNow": True})
    while first.isActive and len(first.recentProgress) < 8:
        first.awaitTermination(0.05)
    first.stop()
    drain(_window_stream(spark, topic), ck, "parquet", out)
    resumed = {tuple(r) for r in spark.read.parquet(out).collect()}
    replayed = {tuple(r) for r in replay_per_message(_logged(spark, topic)).collect()}
    assert resumed == replayed


def test_alert_stream_equals_batch(spark, scratch_dir):
    topic = os.path.join(scratch_dir, "topic")
    # Made-up readings on both sides of, and exactly on, each threshold, plus a broken payload.
    values = [json.dumps({"aqi": a, "temperature": t, "humidity": h, "wind_speed": w})
              for a, t, h, w in [(10, 30, 30, 15.0), (11, 31, 29, 15.5), (None, None, None, None)]]
    _write_files(topic, [[v] for v in values] + [["{bad"]])
    stream = alerts.tagged_alerts(decode_readings(read_topic_files(spark, topic, max_files_per_trigger=1)))
    drain(stream, os.path.join(scratch_dir, "ck"), "parquet", os.path.join(scratch_dir, "out"))
    got = sorted((r.offset, r.alert) for r in spark.read.parquet(os.path.join(scratch_dir, "out")).collect())
    assert got == [(1, "aqi_spike"), (1, "high_temperature"), (1, "low_humidity"), (1, "strong_wind")]
    batch = alerts.tagged_alerts(decode_readings(spark.read.parquet(topic)))
    assert sorted((r.offset, r.alert) for r in batch.collect()) == got


def test_one_trigger_outcome_matches_closed_windows(spark, scratch_dir):
    from atmos.streaming.windows import closed_windows

    topic = os.path.join(scratch_dir, "topic")
    _write_files(topic, [_random_messages(60, seed=17)])
    drain(_window_stream(spark, topic), os.path.join(scratch_dir, "ck"), "parquet", os.path.join(scratch_dir, "out"))
    streamed = spark.read.parquet(os.path.join(scratch_dir, "out")).collect()
    batch = closed_windows(decode_readings(spark.read.parquet(topic), keep=())).collect()
    only_stream, only_batch = multiset_diff(streamed, batch)
    assert not only_stream and not only_batch and streamed


def test_fan_out_consumers_restart_independently(spark, scratch_dir):
    from atmos.streaming.runner import fan_out

    topic = os.path.join(scratch_dir, "topic")
    # Made-up readings: every one breaks both rules.
    _write_files(topic, [[json.dumps({"aqi": 50, "humidity": 5})] * 3])
    consumers = {
        "aqi_spike": lambda r: alerts.alert(r, "aqi_spike"),
        "low_humidity": lambda r: alerts.alert(r, "low_humidity"),
    }
    ck, out = os.path.join(scratch_dir, "ck"), os.path.join(scratch_dir, "out")

    def source():
        return decode_readings(read_topic_files(spark, topic), keep=("offset",))

    for q in fan_out(source(), consumers, ck, sink_root=out, trigger={"availableNow": True}).values():
        q.awaitTermination()
    # More messages arrive; only one consumer is restarted.
    _write_files(topic, [[json.dumps({"aqi": 60, "humidity": 6})] * 2], first_offset=3, prefix="later")
    only = {"aqi_spike": consumers["aqi_spike"]}
    for q in fan_out(source(), only, ck, sink_root=out, trigger={"availableNow": True}).values():
        q.awaitTermination()
    assert spark.read.parquet(os.path.join(out, "aqi_spike")).count() == 5
    assert spark.read.parquet(os.path.join(out, "low_humidity")).count() == 3
