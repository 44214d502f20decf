"""The daily cleaner and the feed codecs on hand-built rows, odd ones included."""

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from atmos.plans import cleaning
from atmos.schemas import DAILY_COLUMNS
from tests.helpers import raw_rows


def test_clean_daily_edge_cases(spark):
    raw = raw_rows(
        spark,
        [
            {"co_aqi": None},  # a missing measure drops the row
            {"no2_mean": "abc", "site_num": "0007"},  # kept, unparsable -> NULL, leading zeros kept
            {"date_local": "2000-13-01"},  # invalid month -> NULL date
            {"date_local": "2003-4-7"},  # unpadded -> NULL date
            {"date_local": "04/25/2009"},
            {"o3_mean": "NaN", "so2_mean": " 12.5 ", "co_1st_max_hour": "7.0", "no2_aqi": "1.5d"},
            {"city": "Port Calder ", "address": None},
        ],
    )
    out = cleaning.clean_daily(raw).collect()
    assert [tuple(r.__fields__) for r in out[:1]] == [DAILY_COLUMNS]
    assert len(out) == 6
    assert out[0].NO2_mean is None and out[0].site_num == "0007"
    assert out[1].date is None and out[2].date is None and out[3].date is None
    r = out[4]
    assert math.isnan(r.O3_mean) and r.SO2_mean == 12.5 and r.CO_hour_max == 7.0 and r.NO2_AQI is None
    assert out[5].city == "Port Calder " and out[5].address is None and out[5].date == dt.date(2000, 1, 5)


def test_dropped_rows_complement_kept_rows(spark):
    raw = raw_rows(spark, [{"co_aqi": None, "no2_mean": None}, {}, {"so2_aqi": None}])
    dropped = cleaning.missing_measures(raw).collect()
    assert [r.missing_measures for r in dropped] == [2, 1]
    assert cleaning.clean_daily(raw).count() + len(dropped) == raw.count()


def _messages(spark, values):
    rows = [(i, 0, None if v is None else v.encode("utf-8")) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "offset long, partition int, value binary")


# A poll response shaped like the feed's API output; all values are made up for the test.
SAMPLE = {
    "status": "success",
    "data": {
        "city": "Port Calder", "state": "Calvera", "country": "Ostria",
        "location": {"type": "Point", "coordinates": [12.5, 41.25]},
        "current": {
            "pollution": {"ts": "2026-01-09T06:30:00.000Z", "aqius": 73, "mainus": "p1", "aqicn": 40, "maincn": "p2"},
            "weather": {"ts": "2026-01-09T07:00:00.000Z", "tp": -4, "pr": 988, "hu": 57, "ws": 6, "wd": 310, "ic": "13d"},
        },
    },
}


def test_flatten_feed(spark):
    typo = json.loads(json.dumps(SAMPLE))
    typo["data"]["current"]["pollution"]["aqius"] = "48"
    # Made-up payloads: the sample, an error response, malformed and cut-off text,
    # a number sent as text, a missing payload and trailing garbage.
    values = [
        json.dumps(SAMPLE),
        '{"status":"fail","data":{"message":"m"}}',
        "{bad",
        json.dumps(SAMPLE)[:120],  # cut off mid-document
        json.dumps(typo),
        None,
        json.dumps(SAMPLE) + " trailing",
        json.dumps(SAMPLE) * 2,
        json.dumps(SAMPLE) + ',"v":{}',
        json.dumps(SAMPLE).replace('"', "'"),
        "[]",
        # Valid, but with a number for the city, a number for a time and text for a number.
        '{"data":{"city":7,"state":"S","current":{"pollution":{"ts":1767940200,"aqius":3},"weather":{"ws":"NaN"}}}}',
        '{"data":{"city":{"x":1},"state":"S"}}',
    ]
    out = cleaning.flatten_feed(_messages(spark, values)).collect()
    first = out[0]
    assert first.timestamp == dt.datetime(2026, 1, 9, 6, 30) and first.wind_speed == 6.0
    assert (first.city, first.aqi, first.pollutant, first.temperature) == ("Port Calder", 73, "p1", -4)
    for r in out[1:4] + out[5:11]:
        assert all(r[c] is None for c in r.__fields__[2:])
    assert out[4].aqi is None and out[4].city == "Port Calder" and out[4].temperature == -4
    assert (out[11].city, out[11].state, out[11].timestamp, out[11].aqi, out[11].wind_speed) == (None, "S", None, 3, None)
    assert (out[12].city, out[12].state) == (None, "S")


def test_encode_and_decode_round_trip(spark):
    flat = cleaning.flatten_feed(_messages(spark, [json.dumps(SAMPLE), "{bad"]))
    encoded = cleaning.encode_readings(flat).collect()
    assert encoded[1].value == "{}" and encoded[0].key is None
    payload = json.loads(encoded[0].value)
    assert payload["timestamp"] == "2026-01-09T06:30:00.000Z"
    assert list(payload) == ["city", "state", "timestamp", "aqi", "pollutant", "temperature",
                             "air_pressure", "humidity", "wind_speed", "wind_direction"]
    assert '"wind_speed":6.0' in encoded[0].value
    messages = spark.createDataFrame([(e.offset, e.partition, e.value.encode()) for e in encoded],
                                     "offset long, partition int, value binary")
    decoded = cleaning.decode_readings(messages).collect()
    assert decoded == flat.collect()


def test_encode_truncates_to_milliseconds(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 0, 123456),)], "timestamp timestamp")
    df = df.select("timestamp", *[F.lit(None).cast(t).alias(c) for c, t in [
        ("city", "string"), ("state", "string"), ("aqi", "int"), ("pollutant", "string"),
        ("temperature", "int"), ("air_pressure", "int"), ("humidity", "int"),
        ("wind_speed", "double"), ("wind_direction", "int")]], F.lit(1).alias("offset"), F.lit(0).alias("partition"))
    value = cleaning.encode_readings(df).first().value
    assert value == '{"timestamp":"2024-01-01T00:00:00.123Z"}'


def test_feed_status(spark):
    from atmos.plans.quality import feed_message_status

    # Made-up payloads, one deliberately malformed.
    msgs = _messages(spark, ['{"status":"success"}', '{"status":"fail"}', "{bad", "{}", '{"status":"fail"}'])
    got = {r.status: r.messages for r in feed_message_status(msgs).collect()}
    assert got == {"success": 1, "fail": 2, None: 2}


def test_declared_columns_agree():
    from atmos import schemas

    assert schemas.DAILY_COLUMNS == schemas.LOCATION_COLUMNS + ("date",) + schemas.DAILY_MEASURE_COLUMNS
    assert [h.lower().replace(" ", "_") for h in schemas.EXPORT_HEADER] == list(schemas.RAW_COLUMNS)
    assert [f.name for f in schemas.DAILY_SCHEMA.fields] == list(schemas.DAILY_COLUMNS)


def test_reading_lateness(spark):
    from atmos.plans.quality import reading_lateness

    log = dt.datetime(2026, 1, 5, 12, 0, 0)

    def msg(i, state, ts):
        body = {"state": state} if state else {}
        if ts:
            body["timestamp"] = ts
        return (i, 0, log, json.dumps(body).encode())

    # Made-up clean-topic messages: lags of 600 s (not over), 601 s, -30 s, and no time.
    rows = [msg(0, "S", "2026-01-05T11:50:00.000Z"), msg(1, "S", "2026-01-05T11:49:59.000Z"),
            msg(2, None, "2026-01-05T12:00:30.000Z"), msg(3, "S", None)]
    df = spark.createDataFrame(rows, "offset long, partition int, timestamp timestamp, value binary")
    got = {r.state: r for r in reading_lateness(df).collect()}
    assert (got["S"].readings, got["S"].max_lag_seconds, got["S"].later_than_allowance) == (2, 601.0, 1)
    assert got["S"].avg_lag_seconds == 600.5
    assert (got[None].readings, got[None].max_lag_seconds, got[None].later_than_allowance) == (1, -30.0, 0)


def test_only_one_whole_object_is_decoded(spark):
    """Payloads that close or continue the list which the decoder reads them in give all NULL."""
    body = '{"data":{"city":"X"},"city":"X"}'
    # Made-up broken payloads: text or objects after the first object, with and without a bracket.
    broken = [body + "] junk", f"{body}],[{body}", body + "]", f"{body},{body}", body + ',{"_end_of_payload":1}]', body + ',{"_end_of_payload":1}],[1', f"[{body}]"]
    messages = _messages(spark, [body, f" {body}\n", *broken])
    for decode in (cleaning.flatten_feed, cleaning.decode_readings):
        assert [r.city for r in decode(messages).orderBy("offset").collect()] == ["X", "X"] + [None] * len(broken)
