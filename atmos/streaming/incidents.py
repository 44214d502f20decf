"""Alerts that need to know what came before: sudden jumps, and incidents from first alert to all-clear.

Both follow the readings of one place in the order of their times, though readings arrive late
and out of order.  ``in_time_order`` holds each reading back until the watermark has passed
it, when nothing earlier can come any more, and then hands it to a small step function that
remembers a few numbers per place.  Readings of one place and time count as one, the
largest.  What a place waits for and remembers is kept between triggers and across restarts,
and is forgotten when it has been silent for ``EXPIRY_DAYS``."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from atmos.streaming.alerts import RULES

EXPIRY_DAYS = 60
DAY = 86_400_000_000  # microseconds

HELD = "waiting_at array<bigint>, waiting array<double>, memory array<double>"
JUMP = "at long, aqi int, previous_at long, previous_aqi int"
INCIDENT = "started long, ended long, readings long, peak double"

# From a group's key, what the step remembers of it, a time and a value: what to remember, and a row or None.
Step = Callable[[tuple, list[float], int, float], tuple[list[float], tuple | None]]


def in_time_order(values: DataFrame, by: list[str], step: Step, row: str) -> DataFrame:
    """The rows that ``step`` gives for the values of each group of ``by``, in the order of their times.

    ``values`` is a stream with a watermark on ``timestamp``, and a double ``value``.  ``step``
    remembers nothing at first; its first number must be the time, in microseconds."""

    def settle(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        times, waiting, memory = state.get if state.exists else ([], [], [])
        held, found = dict(zip(times, waiting)), []
        for frame in frames:
            for at, value in frame.groupby("at")["value"].max().items():
                held[at] = max(value, held.get(at, value))
        watermark = state.getCurrentWatermarkMs() * 1000
        for at in sorted(at for at in held if at <= watermark):
            memory, given = step(key, list(memory), int(at), float(held.pop(at)))
            if given:
                found.append((*key, *given))
        expiry = int(memory[0]) + EXPIRY_DAYS * DAY if len(memory) else 0
        if held or expiry > watermark:
            state.update(([*map(int, held)], [*map(float, held.values())], [*map(float, memory)]))
            state.setTimeoutTimestamp(int(min([*held, expiry] if expiry > watermark else held)) // 1000 + 1)
        elif state.exists:
            state.remove()
        yield pd.DataFrame(found, columns=[*by, *(c.split()[0] for c in row.split(", "))])

    keys = ", ".join(f"{c} string" for c in by)
    timed = values.select(*by, "timestamp", F.unix_micros("timestamp").alias("at"), "value")
    return timed.groupBy(*by).applyInPandasWithState(settle, f"{keys}, {row}", HELD, "append", GroupStateTimeout.EventTimeTimeout)


def jump_step(rise: float, _: tuple, memory: list[float], at: int, value: float) -> tuple[list[float], tuple | None]:
    """Remember the last reading; give a row when the next one is more than ``rise`` above it."""
    jumped = len(memory) and value > memory[1] + rise
    return [at, value], (at, int(value), int(memory[0]), int(memory[1])) if jumped else None


def aqi_jumps(readings: DataFrame, rise: int = 10, delay: str = "10 minutes") -> DataFrame:
    """Readings of a stream more than ``rise`` AQI points above the same place's reading before."""
    usable = readings.where("city is not null and timestamp is not null and aqi is not null").withWatermark("timestamp", delay)
    jumps = in_time_order(usable.withColumn("value", F.col("aqi").cast("double")), ["state", "city"], partial(jump_step, rise), JUMP)
    return jumps.select("state", "city", F.timestamp_micros("at").alias("timestamp"), "aqi", F.timestamp_micros("previous_at").alias("previous_timestamp"), "previous_aqi")


# How a rule's values are compared: turned round where low ones are alarming.
SIGN = {rule: 1.0 if comparison == ">" else -1.0 for rule, (_, comparison, _) in RULES.items()}


def incident_step(key: tuple, memory: list[float], at: int, value: float) -> tuple[list[float], tuple | None]:
    """Remember the open incident (last time, start, readings, worst value); give a row when it ends."""
    if value > SIGN[key[0]] * RULES[key[0]][2]:
        start, readings, peak = memory[1:] or (at, 0, value)
        return [at, start, readings + 1, max(peak, value)], None
    return [], (int(memory[1]), at, int(memory[2]), memory[3]) if memory else None


def alert_incidents(readings: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """One row per place and alert rule for each unbroken run of alerting readings, once a later one is clear.

    ``peak`` is the value that broke the rule most."""
    measures = [F.struct(F.lit(rule).alias("alert"), (SIGN[rule] * F.col(measure)).alias("value")) for rule, (measure, _, _) in RULES.items()]
    usable = readings.where("city is not null and timestamp is not null").withWatermark("timestamp", delay)
    values = usable.select("state", "city", "timestamp", F.inline(F.array(*measures))).where("value is not null and not isnan(value)")
    found = in_time_order(values, ["alert", "state", "city"], incident_step, INCIDENT)
    peak = F.col("peak") * F.element_at(F.create_map(*[F.lit(x) for pair in SIGN.items() for x in pair]), F.col("alert"))
    return found.select("alert", "state", "city", F.timestamp_micros("started").alias("started"), F.timestamp_micros("ended").alias("ended"), "readings", peak.alias("peak"))
