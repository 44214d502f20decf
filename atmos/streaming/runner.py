"""Starting, resuming and draining streaming queries.

A query's progress (source offsets, state, sink commits) lives in its checkpoint
folder; starting it again with the same checkpoint resumes where it stopped, so a
lost driver or executor costs at most the trigger in flight.  Checkpoints must be on
storage every node reaches (see ``atmos.session.checkpoint_root``)."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Queries started inside keep their state in so many partitions (None: the session's own number).

    A query keeps the number of its first start.  Each partition is written at every trigger,
    so state of a few thousand keys is faster in a few of them."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    if partitions:
        spark.conf.set(key, partitions)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def finish(*queries: StreamingQuery) -> None:
    """Wait until queries that process what is available have ended; the first failure is raised."""
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def start(
    df: DataFrame,
    checkpoint: str,
    fmt: str = "parquet",
    path: str | None = None,
    output_mode: str = "append",
    trigger: dict | None = None,
    query_name: str | None = None,
    partition_by: list[str] | None = None,
    **options,
) -> StreamingQuery:
    """Start an append-mode query writing to ``fmt`` (at ``path`` for file sinks)."""
    writer = (
        df.writeStream.format(fmt)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    if path:
        writer = writer.option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for k, v in options.items():
        writer = writer.option(k, v)
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def drain(df: DataFrame, checkpoint: str, fmt: str = "parquet", path: str | None = None, **kw) -> StreamingQuery:
    """Process everything available now (respecting per-trigger limits), then stop."""
    q = start(df, checkpoint, fmt, path, trigger={"availableNow": True}, **kw)
    finish(q)
    return q


def rows_dropped_by_watermark(query: StreamingQuery) -> int:
    """Input rows the query's stateful operators dropped as too late, over the
    progress reports the query still holds."""
    total = 0
    for p in query.recentProgress:
        for op in p.stateOperators:
            total += op.numRowsDroppedByWatermark
    return total


class DroppedRows(StreamingQueryListener):
    """Listener that counts the rows dropped as too late over all triggers of a run."""

    def __init__(self) -> None:
        self.total = 0

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.total += sum(op.numRowsDroppedByWatermark for op in event.progress.stateOperators)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def fan_out(
    source: DataFrame,
    consumers: dict,
    checkpoint_root: str,
    fmt: str = "parquet",
    sink_root: str | None = None,
    trigger: dict | None = None,
) -> dict:
    """Feed one stream to several consumers: ``{name: transform}``.  Each consumer is
    its own query with its own checkpoint and sink, so one can be restarted (or
    fail) without touching the others."""
    queries = {}
    for name, transform in consumers.items():
        queries[name] = start(
            transform(source),
            f"{checkpoint_root}/{name}",
            fmt,
            f"{sink_root}/{name}" if sink_root else None,
            trigger=trigger,
        )
    return queries
