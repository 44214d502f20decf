"""A topic for tests: a folder of message files behind the options of a message broker.

Messages have offsets in the order of their files.  A trigger takes at most
``maxOffsetsPerTrigger`` of them, as a broker's reader does."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql.datasource import DataSource, DataSourceStreamWriter, SimpleDataSourceStreamReader, WriterCommitMessage

from atmos.schemas import MESSAGE_SCHEMA


def published(folder: str, topic: str) -> list[tuple[str | None, str]]:
    """(key, value) of every message of a topic, in order."""
    path = os.path.join(folder, topic)
    files = sorted(os.listdir(path)) if os.path.isdir(path) else []
    return [tuple(m) for name in files for m in json.load(open(os.path.join(path, name), encoding="utf-8"))]


class Reader(SimpleDataSourceStreamReader):
    def __init__(self, options: dict) -> None:
        self.folder, self.topic = options["kafka.bootstrap.servers"], options["subscribe"]
        self.first = options["startingOffsets"]
        self.most = int(options.get("maxOffsetsPerTrigger", 1 << 30))
        assert options["failOnDataLoss"] == "false"

    def initialOffset(self) -> dict:
        return {"offset": 0 if self.first == "earliest" else len(published(self.folder, self.topic))}

    def read(self, start: dict):
        end = min(start["offset"] + self.most, len(published(self.folder, self.topic)))
        return self.readBetweenOffsets(start, {"offset": end}), {"offset": end}

    def readBetweenOffsets(self, start: dict, end: dict):
        held = published(self.folder, self.topic)
        rows = []
        for offset in range(start["offset"], end["offset"]):
            key, value = held[offset]
            rows.append((key and key.encode(), value.encode(), self.topic, 0, offset, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=offset)))
        return iter(rows)


class Writer(DataSourceStreamWriter):
    """Publishes a micro-batch when all its tasks have ended; the same batch again replaces itself."""

    def __init__(self, options: dict) -> None:
        self.path = os.path.join(options["kafka.bootstrap.servers"], options["topic"])

    def write(self, rows):
        message = WriterCommitMessage()
        message.rows = [(r["key"], r["value"]) for r in rows]
        return message

    def commit(self, messages, batchId) -> None:
        os.makedirs(self.path, exist_ok=True)
        with open(os.path.join(self.path, f"{batchId:08}.json"), "w", encoding="utf-8") as file:
            json.dump([row for m in messages if m for row in m.rows], file)

    def abort(self, messages, batchId) -> None:
        pass


class MessageLog(DataSource):
    @classmethod
    def name(cls) -> str:
        return "message_log"

    def schema(self):
        return MESSAGE_SCHEMA

    def simpleStreamReader(self, schema) -> Reader:
        return Reader(self.options)

    def streamWriter(self, schema, overwrite) -> Writer:
        return Writer(self.options)
