"""Event-time windowed averages with a lateness allowance.

``windowed_mean`` is the streaming job: epoch-aligned tumbling windows, a watermark
of (latest event time seen) - ``delay``, and append output, so each window is
emitted once, after the watermark passes its end, and rows for windows already
closed are dropped.

Because what a stream emits depends on how its input is cut into triggers, two
batch equivalents state the outcome exactly:

* ``closed_windows``: everything arrives in one trigger, so nothing is late, and
  the windows that end at or before (latest time) - ``delay`` are emitted.
* ``replay_per_message``: messages arrive one per trigger in log order; Spark
  drops a row when its window ends at or before the watermark of the trigger
  before, i.e. (latest time among messages 1 .. i-2) - ``delay`` for message i."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atmos.operators.windows import sequence_number


def _window_columns(by) -> list[Column]:
    return [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *[F.col(b) for b in by],
    ]


def with_lateness(df: DataFrame, time: str = "timestamp", delay: str = "10 minutes") -> DataFrame:
    """Track a watermark of (latest ``time`` seen) - ``delay`` for the whole query;
    stateful operators after it drop rows for windows already closed.  Rows with a
    NULL time cannot be placed and are dropped."""
    return df.filter(F.col(time).isNotNull()).withWatermark(time, delay)


def tumbling_mean(
    df: DataFrame,
    time: str = "timestamp",
    size: str = "10 minutes",
    by=("state",),
    value: str = "aqi",
    name: str = "avg_aqi",
) -> DataFrame:
    """Mean of ``value`` per ``by`` group and epoch-aligned ``[start, end)`` window of
    ``size``, with the window flattened into ``window_start`` and ``window_end``.
    In a stream the state is one running (sum, count) per window and group."""
    by = list(by)
    return (
        df.groupBy(F.window(time, size), *by)
        .agg(F.avg(value).alias(name))
        .select(*_window_columns(by), name)
    )


def windowed_mean(
    readings: DataFrame,
    size: str = "10 minutes",
    delay: str = "10 minutes",
    by=("state",),
    value: str = "aqi",
    time: str = "timestamp",
    name: str = "avg_aqi",
) -> DataFrame:
    """Mean of ``value`` per ``by`` group and tumbling event-time window of ``size``,
    tolerating ``delay`` of lateness (``with_lateness`` then ``tumbling_mean``)."""
    return tumbling_mean(with_lateness(readings, time, delay), time, size, by, value, name)


def closed_windows(
    readings: DataFrame,
    size: str = "10 minutes",
    delay: str = "10 minutes",
    by=("state",),
    value: str = "aqi",
    time: str = "timestamp",
    name: str = "avg_aqi",
) -> DataFrame:
    """What ``windowed_mean`` emits when all rows arrive in one trigger: the windows
    ending at or before (latest time) - ``delay``."""
    rows = readings.filter(F.col(time).isNotNull())
    per_window = tumbling_mean(rows, time, size, by, value, name)
    return per_window.filter(F.col("window_end") <= _closing_time(rows, time, delay))


def _closing_time(rows: DataFrame, time: str, delay: str) -> Column:
    """(latest ``time``) - ``delay`` as a scalar subquery, evaluated once."""
    return rows.agg(F.max(time)).scalar() - F.expr(f"INTERVAL {delay}")


def watermark_per_message(
    messages: DataFrame,
    log_order=("log_time", "partition", "offset"),
    time: str = "timestamp",
    delay: str = "10 minutes",
    lag: int = 2,
    bucket: str = "minute",
    block_rows: int = 8192,
) -> DataFrame:
    """Add ``watermark``: the watermark a one-message-per-trigger stream applies to
    each message, (max ``time`` over messages 1 .. i-``lag``) - ``delay``, NULL
    while no earlier time exists; and ``latest_time``, the largest ``time`` of all
    messages.

    Computed without sending the topic through one task: messages are numbered in
    log order (``sequence_number`` over ``bucket``-wide slices of the first log
    column); each message also emits a narrow copy of its time placed ``lag``
    positions later; the running maximum is taken within blocks of ``block_rows``
    positions plus the maximum of all earlier blocks (one small row per block).
    Messages travel with their block, so nothing is joined back by position."""
    order = list(log_order)
    numbered = sequence_number(
        messages.withColumn("_slice", F.date_trunc(bucket, F.col(order[0]))),
        [],
        ["_slice", *order],
        "_pos",
    ).drop("_slice")
    payload = [c for c in numbered.columns if c != "_pos"]
    # Role 1: the message itself, asking for its watermark at its own position.
    # Role 0: its time, which counts from position (its position + lag) on.
    roles = F.array(
        F.struct(F.col("_pos").alias("_at"), F.lit(1).alias("_kind"), F.lit(None).cast("timestamp").alias("_t")),
        F.struct((F.col("_pos") + F.lit(lag)).alias("_at"), F.lit(0).alias("_kind"), F.col(time).alias("_t")),
    )
    both = (
        numbered.select(*payload, F.explode(roles).alias("_r"))
        .select(
            *[F.when(F.col("_r._kind") == 1, F.col(c)).alias(c) for c in payload],
            "_r._at",
            "_r._kind",
            "_r._t",
        )
        .filter((F.col("_kind") == 1) | F.col("_t").isNotNull())
        .withColumn("_block", F.floor(F.col("_at") / F.lit(block_rows)))
    )
    running = Window.partitionBy("_block").orderBy("_at", "_kind").rowsBetween(
        Window.unboundedPreceding, 0
    )
    within = both.withColumn("_run", F.max("_t").over(running)).filter(F.col("_kind") == 1)
    prefix = _prefix_max(both.groupBy("_block").agg(F.max("_t").alias("_bmax")))
    marked = within.join(F.broadcast(prefix), "_block", "left").withColumn(
        "watermark", F.greatest(F.col("_run"), F.col("_before")) - F.expr(f"INTERVAL {delay}")
    )
    return marked.drop("_at", "_t", "_kind", "_block", "_run", "_before")


def _prefix_max(per_block: DataFrame) -> DataFrame:
    """For each block, the maximum over all earlier blocks and over all blocks (one
    row per block; the window runs over this small table only)."""
    w = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return per_block.select(
        "_block", F.max("_bmax").over(w).alias("_before"), F.max("_bmax").over(everything).alias("latest_time")
    )


def mark_late(
    readings: DataFrame,
    size: str = "10 minutes",
    delay: str = "10 minutes",
    log_order=("log_time", "partition", "offset"),
    time: str = "timestamp",
    lag: int = 2,
) -> DataFrame:
    """Add ``window_end``, ``watermark`` and ``late`` to readings carrying their
    message's log position: a reading with a time is late when its window ends at
    or before the watermark in force for its message."""
    marked = watermark_per_message(readings, log_order, time, delay, lag)
    window_end = F.window(time, size).end
    late = F.col(time).isNotNull() & F.col("watermark").isNotNull() & (window_end <= F.col("watermark"))
    return marked.withColumn("window_end", window_end).withColumn("late", F.coalesce(late, F.lit(False)))


def replay_per_message(
    readings: DataFrame,
    size: str = "10 minutes",
    delay: str = "10 minutes",
    by=("state",),
    value: str = "aqi",
    time: str = "timestamp",
    name: str = "avg_aqi",
    log_order=("log_time", "partition", "offset"),
    lag: int = 2,
) -> DataFrame:
    """What ``windowed_mean`` emits when messages arrive one per trigger in log
    order: late readings are dropped, and after the last message the windows
    ending at or before (latest time) - ``delay`` are emitted."""
    by = list(by)
    marked = mark_late(readings, size, delay, log_order, time, lag)
    kept = marked.filter(F.col(time).isNotNull() & ~F.col("late"))
    per_window = kept.groupBy(F.window(time, size), *by).agg(
        F.avg(value).alias(name), F.max("latest_time").alias("_latest")
    )
    closing = F.col("_latest") - F.expr(f"INTERVAL {delay}")
    return per_window.filter(F.col("window.end") <= closing).select(*_window_columns(by), name)
