"""The command line: clean a raw CSV zone, then run a report over the result."""

import os

from atmos.cli import main, registry
from atmos.sources.files import read_table, write_csv
from atmos import jobs
from tests.compare import multiset_diff


def test_registry_lists_batch_and_stream_jobs():
    names = registry()
    assert "state_average_aqi" in names and "aqi_spike_alerts" in names
    assert not any(n.startswith("_") for n in names)


def test_clean_then_report(spark, small_tables, scratch_dir):
    write_csv(read_table(spark, small_tables, "daily_raw"), os.path.join(scratch_dir, "raw"))
    tables = os.path.join(scratch_dir, "tables")
    main(["clean", "--raw-csv", os.path.join(scratch_dir, "raw"), "--out", os.path.join(tables, "site_days.parquet")])
    out = os.path.join(scratch_dir, "report")
    main(["run", "state_average_aqi", "--tables", tables, "--out", out])
    got = spark.read.parquet(out).collect()
    expected = jobs.raw_state_average_aqi(spark, small_tables).collect()
    only_got, only_expected = multiset_diff(got, expected)
    assert not only_got and not only_expected


def test_flatten_then_consume_through_message_folders(spark, small_tables, scratch_dir):
    from atmos.schemas import MESSAGE_SCHEMA
    from atmos.sources.files import read_table_stream
    from atmos.sources.topics import write_topic_files
    from atmos.streaming import jobs as stream_jobs

    raw_topic = os.path.join(scratch_dir, "raw_topic")
    source = read_table_stream(spark, small_tables, "feed_messages", MESSAGE_SCHEMA)
    write_topic_files(source, raw_topic, os.path.join(scratch_dir, "ck0"), {"availableNow": True}).awaitTermination()
    clean_topic = os.path.join(scratch_dir, "clean_topic")
    main(["flatten", "--source-folder", raw_topic, "--target-folder", clean_topic,
          "--checkpoint", os.path.join(scratch_dir, "ck1"), "--once"])
    alerts_out = os.path.join(scratch_dir, "alerts")
    main(["consume", "aqi_spike_alerts", "--topic-folder", clean_topic,
          "--checkpoint", os.path.join(scratch_dir, "ck2"), "--out", alerts_out, "--once"])
    got = spark.read.parquet(alerts_out).collect()
    expected = stream_jobs.raw_feed_spike_alerts(spark, small_tables).collect()
    only_got, only_expected = multiset_diff(got, expected)
    assert not only_got and not only_expected


def test_consume_one_message_per_trigger_reports_drops(spark, scratch_dir, capsys):
    from tests.test_streaming import _logged, _random_messages, _write_files
    from atmos.streaming.windows import replay_per_message

    topic = os.path.join(scratch_dir, "topic")
    _write_files(topic, [[v] for v in _random_messages(24, seed=9)])
    out = os.path.join(scratch_dir, "windows")
    main(["consume", "windowed_state_aqi", "--topic-folder", topic, "--max-per-trigger", "1",
          "--checkpoint", os.path.join(scratch_dir, "ck"), "--out", out, "--once"])
    got = spark.read.parquet(out).collect()
    expected = replay_per_message(_logged(spark, topic)).collect()
    only_got, only_expected = multiset_diff(got, expected)
    assert not only_got and not only_expected
    assert "rows dropped by the watermark" in capsys.readouterr().out


def test_update_and_refresh_a_stored_daily_table(spark, small_tables, scratch_dir, capsys):
    from atmos.schemas import EXPORT_HEADER

    raw, table, landing, reports = (os.path.join(scratch_dir, x) for x in ("raw", "daily", "landing", "reports"))
    write_csv(read_table(spark, small_tables, "daily_raw"), raw)
    main(["clean", "--raw-csv", raw, "--out", table, "--by-year"])
    os.makedirs(os.path.join(landing, "_arch"))
    values = ["1", "1", "7", "Road", "New State", "C", "X", "2031-05-06"] + ["unit", "1", "2", "3", "4"] * 4
    with open(os.path.join(landing, "_arch", "late.csv"), "w", encoding="utf-8") as file:
        file.write(",".join(EXPORT_HEADER) + "\n" + ",".join(values) + "\n")
    main(["update", "--landing", landing, "--table", table])
    assert "years rewritten: 2031" in capsys.readouterr().out
    for _ in range(2):
        main(["refresh", "--table", table, "--collections", reports])
    sites = spark.read.parquet(os.path.join(reports, "sites_per_state"))
    assert sites.where("state = 'New State'").first()["unique_sites"] == 1
    assert sites.count() == sites.select("state").distinct().count() > 1
