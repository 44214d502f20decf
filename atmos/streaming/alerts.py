"""Threshold alerts on clean readings.

Each alert is a stateless filter with a strict comparison: NULL never alerts and
neither does NaN.  The thresholds are the feed's alerting rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmos.operators.filters import threshold
from atmos.schemas import READING_COLUMNS

# Alert rules: name -> (reading field, comparison, threshold).
RULES = {
    "aqi_spike": ("aqi", ">", 10),
    "high_temperature": ("temperature", ">", 30),
    "low_humidity": ("humidity", "<", 30),
    "strong_wind": ("wind_speed", ">", 15.0),
}


def alert(readings: DataFrame, rule: str, value=None) -> DataFrame:
    """Readings that break one rule (optionally with another threshold)."""
    col, op, default = RULES[rule]
    return threshold(readings, col, op, default if value is None else value)


def aqi_spikes(readings: DataFrame, limit: int = 10) -> DataFrame:
    """Readings whose AQI exceeds ``limit``."""
    return alert(readings, "aqi_spike", limit).select(*READING_COLUMNS)


def high_temperature(readings: DataFrame, limit: int = 30) -> DataFrame:
    """Readings warmer than ``limit`` degrees Celsius."""
    return alert(readings, "high_temperature", limit).select(*READING_COLUMNS)


def low_humidity(readings: DataFrame, limit: int = 30) -> DataFrame:
    """Readings with relative humidity below ``limit`` percent."""
    return alert(readings, "low_humidity", limit).select(*READING_COLUMNS)


def strong_wind(readings: DataFrame, limit: float = 15.0) -> DataFrame:
    """Readings with wind faster than ``limit`` metres per second."""
    return alert(readings, "strong_wind", limit).select(*READING_COLUMNS)


def tagged_alerts(readings: DataFrame, keep=("offset", "partition"), rules=None) -> DataFrame:
    """Every (reading, rule) pair where the rule holds, with the rule's name in
    ``alert``: the four alerts of one stream as one frame.  A single pass: each
    reading is expanded once per rule it breaks."""
    rules = list(rules or RULES)
    conds = []
    for r in rules:
        col, op, value = RULES[r]
        c = F.col(col)
        hit = (c > F.lit(value)) if op == ">" else (c < F.lit(value))
        if col == "wind_speed":
            hit = hit & ~F.isnan(c)
        conds.append(F.when(hit, F.lit(r)))
    names = F.filter(F.array(*conds), lambda x: x.isNotNull())
    return readings.select(*keep, F.explode(names).alias("alert"), *READING_COLUMNS)
