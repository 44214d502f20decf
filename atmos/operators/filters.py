"""Row filters."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_OPS = {">": operator.gt, ">=": operator.ge, "<": operator.lt, "<=": operator.le}


def threshold(df: DataFrame, col: str, op: str, value) -> DataFrame:
    """Keep rows where ``col op value`` holds strictly; NULL never matches, and
    neither does NaN (Spark orders NaN above every number)."""
    c = F.col(col)
    cond = _OPS[op](c, F.lit(value))
    if isinstance(df.schema[col].dataType, (T.DoubleType, T.FloatType)):
        cond = cond & ~F.isnan(c)
    return df.filter(cond)


def exclude(df: DataFrame, col: str, sentinel) -> DataFrame:
    """Drop rows whose ``col`` equals ``sentinel`` exactly, and rows where it is NULL."""
    return df.filter(F.col(col) != F.lit(sentinel))


def any_present(df: DataFrame, cols) -> DataFrame:
    """Keep rows where at least one of ``cols`` is not NULL (NaN counts as present)."""
    return df.filter(reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in cols]))
