"""Joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def outer_merge(frames, on) -> DataFrame:
    """Chain full outer equi-joins on ``on`` with one coalesced key column.

    NULL keys never match, so a NULL-key row of each frame stays a row of its own.
    Spark chooses the physical join (sort-merge or shuffled hash; a full outer join
    cannot broadcast)."""
    on = [on] if isinstance(on, str) else list(on)
    return reduce(lambda a, b: a.join(b, on=on, how="full"), frames)
