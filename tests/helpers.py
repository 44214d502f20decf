"""Builders for small test frames."""

from __future__ import annotations

import datetime as dt

from atmos.schemas import DAILY_COLUMNS, DAILY_SCHEMA, RAW_COLUMNS, RAW_SCHEMA


def daily_rows(spark, rows):
    """A daily frame from dicts; unspecified columns are NULL."""
    data = [tuple(r.get(c) for c in DAILY_COLUMNS) for r in rows]
    return spark.createDataFrame(data, DAILY_SCHEMA)


def raw_rows(spark, rows, base=None):
    """A raw export frame from dicts layered over ``base`` (a complete valid row)."""
    base = base or valid_raw()
    data = [tuple({**base, **r}.get(c) for c in RAW_COLUMNS) for r in rows]
    return spark.createDataFrame(data, RAW_SCHEMA)


def valid_raw():
    row = {c: "1" for c in RAW_COLUMNS}
    row.update(
        state_code="04", county_code="031", site_num="0100", address="1 Main St", state="S",
        county="C", city="X", date_local="2000-01-05",
    )
    for p in ("no2", "o3", "so2", "co"):
        row[f"{p}_units"] = "Parts per billion"
    return row


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)
