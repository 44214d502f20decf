"""Command line: the batch jobs over a folder of tables, and the operational jobs
(cleaner, landing ingest, feed flattener, stream consumers) over real locations.

    python -m atmos list
    python -m atmos run state_average_aqi --tables /data/tables --out /data/reports/state_average_aqi
    python -m atmos run sites_per_state --tables /data/tables --format mongodb \\
        --option connection.uri=mongodb://host --option database=air --option collection=sites_per_state
    python -m atmos clean --raw-csv /data/raw --out /data/tables/site_days.parquet
    python -m atmos clean --raw-csv /data/raw --out /data/daily --by-year
    python -m atmos update --landing /data/landing --table /data/daily
    python -m atmos refresh --table /data/daily --collections /data/reports
    python -m atmos land --landing /data/landing --raw-zone /data/raw --checkpoint /shared/ckpt/land
    python -m atmos land --landing /data/landing --clean-table /data/tables/site_days.parquet --checkpoint ...
    python -m atmos flatten --servers broker:9092 --source feed.raw --target feed.clean --checkpoint /shared/ckpt/flat
    python -m atmos flatten --source-folder /data/raw_topic --target-folder /data/clean_topic --checkpoint ... --once
    python -m atmos consume aqi_spike_alerts --servers broker:9092 --topic feed.clean \\
        --checkpoint /shared/ckpt/s1 --format mongodb --option connection.uri=... --option collection=alerts

Batch reports replace their output; stream jobs append and resume from their
checkpoint (which must be on storage every node reaches)."""

from __future__ import annotations

import argparse
import inspect


from atmos import jobs
from atmos.plans import refresh
from atmos.plans.cleaning import clean_daily, decode_readings, encode_readings, flatten_feed
from atmos.session import build_session
from atmos.sources.collections import write_collection
from atmos.sources.files import read_csv, write_parquet
from atmos.sources.landing import parse_export_files, read_landing_listing
from atmos.sources.topics import read_topic, read_topic_files, write_topic, write_topic_files
from atmos.streaming import alerts
from atmos.streaming import jobs as stream_jobs
from atmos.streaming.jobs import publish_readings
from atmos.streaming.ingest import clean_exports, land_exports, landing_stream
from atmos.streaming.runner import DroppedRows, start
from atmos.streaming.windows import windowed_mean

# Stream consumers of the clean topic: name -> transformation of decoded readings.
CONSUMERS = {
    "aqi_spike_alerts": alerts.aqi_spikes,
    "high_temperature_alerts": alerts.high_temperature,
    "low_humidity_alerts": alerts.low_humidity,
    "strong_wind_alerts": alerts.strong_wind,
    "windowed_state_aqi": windowed_mean,
    "windowed_state_aqi_30s": lambda readings: windowed_mean(readings, size="30 seconds"),
}


def registry() -> dict:
    """Batch jobs taking (spark, folder)."""
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
                    found[name] = fn
    return found


def _options(pairs) -> dict:
    return dict(p.split("=", 1) for p in pairs)


def _sink_args(p: argparse.ArgumentParser) -> None:
    p.add_argument("--out", help="output path for file formats")
    p.add_argument("--format", default="parquet", help="parquet, csv, json, mongodb, ...")
    p.add_argument("--option", action="append", default=[], help="key=value writer option")


def _topic_args(p: argparse.ArgumentParser, name: str) -> None:
    p.add_argument("--servers", help="Kafka bootstrap servers")
    p.add_argument(name, dest="topic", help="topic name (Kafka)")
    p.add_argument(f"{name}-folder", dest="topic_folder", help="topic as a folder of message files instead")
    p.add_argument("--once", action="store_true", help="process what is there now, then stop")
    p.add_argument("--max-per-trigger", type=int, help="messages (Kafka) or files (folder) per trigger")


def _read_messages(spark, args):
    if args.topic_folder:
        return read_topic_files(spark, args.topic_folder, max_files_per_trigger=args.max_per_trigger)
    return read_topic(spark, args.servers, args.topic, max_offsets_per_trigger=args.max_per_trigger)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="atmos", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")

    run = sub.add_parser("run", help="run one batch job over a folder of tables")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--show", type=int, default=0, help="print the first N rows instead of writing")
    _sink_args(run)

    clean = sub.add_parser("clean", help="raw-zone CSV export to the clean daily Parquet table")
    clean.add_argument("--raw-csv", required=True)
    clean.add_argument("--out", required=True)
    clean.add_argument("--by-year", action="store_true", help="one partition for each year, as update needs")

    update = sub.add_parser("update", help="merge landed export files into a daily table stored by year")
    update.add_argument("--landing", required=True)
    update.add_argument("--table", required=True)

    renew = sub.add_parser("refresh", help="make the ten reports from a stored daily table and replace their collections")
    renew.add_argument("--table", required=True)
    renew.add_argument("--collections", required=True, help="folder with a collection for each report")

    land = sub.add_parser("land", help="land export files from a landing folder into the raw zone")
    land.add_argument("--landing", required=True)
    land.add_argument("--raw-zone", help="raw zone folder for landed CSV rows")
    land.add_argument("--checkpoint", required=True)
    land.add_argument("--files-per-trigger", type=int, default=10)
    land.add_argument("--once", action="store_true", help="process what is there now, then stop")
    land.add_argument("--clean-table", help="clean the landed rows into this daily Parquet table instead")

    flat = sub.add_parser("flatten", help="raw feed topic to the clean reading topic")
    _topic_args(flat, "--source")
    flat.add_argument("--target", help="clean topic name (Kafka)")
    flat.add_argument("--target-folder", help="clean topic as a folder of message files")
    flat.add_argument("--checkpoint", required=True)

    consume = sub.add_parser("consume", help="run one consumer of the clean topic")
    consume.add_argument("job", choices=sorted(CONSUMERS))
    _topic_args(consume, "--topic")
    consume.add_argument("--checkpoint", required=True)
    _sink_args(consume)

    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(registry().items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return

    spark = build_session()
    if args.command == "run":
        result = registry()[args.job](spark, args.tables)
        if args.show:
            result.show(args.show, truncate=False)
            return
        options = _options(args.option)
        if args.out:
            options["path"] = args.out
        write_collection(result, fmt=args.format, **options)
    elif args.command == "clean":
        write = refresh.write_daily_table if args.by_year else write_parquet
        write(clean_daily(read_csv(spark, args.raw_csv)), args.out)
    elif args.command == "update":
        landed = parse_export_files(read_landing_listing(spark, args.landing), keep=("modificationTime", "line"))
        years = refresh.update_daily_table(args.table, landed)
        print("years rewritten:", *years)
    elif args.command == "refresh":
        daily = refresh.read_daily_table(spark, args.table).drop("year")
        refresh.refresh_reports(daily, lambda name, report: write_collection(report, fmt="parquet", path=f"{args.collections}/{name}"))
    elif args.command == "land":
        trigger = {"availableNow": True} if args.once else None
        files = landing_stream(spark, args.landing, args.files_per_trigger)
        if args.clean_table:
            q = clean_exports(files, args.clean_table, args.checkpoint, trigger)
        else:
            q = land_exports(files, args.raw_zone, args.checkpoint, trigger)
        q.awaitTermination()
    elif args.command == "flatten":
        raw = _read_messages(spark, args).withColumnRenamed("timestamp", "log_time")
        flat = flatten_feed(raw, keep=("partition", "offset", "log_time"))
        trigger = {"availableNow": True} if args.once else None
        if args.target_folder:
            query = write_topic_files(publish_readings(flat), args.target_folder, args.checkpoint, trigger)
        else:
            query = write_topic(encode_readings(flat, keep=()), args.servers, args.target, args.checkpoint, trigger=trigger)
        query.awaitTermination()
    elif args.command == "consume":
        readings = decode_readings(_read_messages(spark, args), keep=())
        options = _options(args.option)
        trigger = {"availableNow": True} if args.once else None
        late = DroppedRows()
        spark.streams.addListener(late)
        q = start(CONSUMERS[args.job](readings), args.checkpoint, args.format, args.out, trigger=trigger, **options)
        q.awaitTermination()
        spark.streams.removeListener(late)
        if late.total:
            print(f"rows dropped by the watermark: {late.total}")


if __name__ == "__main__":
    main()
