"""Grouped aggregations.

All of them are plain ``groupBy().agg()`` plans, so Spark aggregates partially on
the map side before the shuffle: a key that holds a large share of the rows is
reduced to one partial row per task before it is exchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atmos.operators.windows import top_per_group


def count_unique(df: DataFrame, by, cols, name: str = "count") -> DataFrame:
    """Distinct combinations of ``cols`` per group of ``by``; NULL counts as a value."""
    by, cols = list(by), list(cols)
    return df.select(*by, *cols).distinct().groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def dedupe(df: DataFrame, keys, order) -> DataFrame:
    """One whole row per distinct ``keys``: the smallest by ``order``, then by the
    remaining columns in table order (NULL first, NaN above every number).

    Implemented as ``min(struct(...))`` per key, which Spark aggregates partially
    before the shuffle, so repeated keys never pile up in one task."""
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    picked = (
        df.groupBy(*keys)
        .agg(F.min(F.struct(*order, *rest)).alias("_kept"))
        .select(*keys, *[F.col(f"_kept.{c}").alias(c) for c in order + rest])
    )
    return picked.select(*df.columns)


def kept_value(c: str) -> Column:
    """Aggregate: the group's value of ``c`` when one copy must be kept by smallest
    value: NULL if any copy is NULL, else the minimum (NaN above numbers)."""
    return F.when(F.count(F.lit(1)) == F.count(F.col(c)), F.min(F.col(c)))


def most_frequent(df: DataFrame, by, col: str, count_name: str = "count") -> DataFrame:
    """Mode of ``col`` per group and its row count; ties go to the smallest value,
    NULL counting below every value.

    Counting per (group, value) is a partially aggregated shuffle; the mode is then
    picked from at most one row per distinct value of each group."""
    by = list(by)
    counted = df.groupBy(*by, col).agg(F.count(F.lit(1)).alias(count_name))
    return top_per_group(counted, by, [F.desc(count_name), F.asc_nulls_first(col)])
