"""Window operators: positions, trailing frames and rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _asc(c: Column | str) -> Column:
    return c if isinstance(c, Column) else F.asc_nulls_first(c)


def sequence_number(df: DataFrame, by, order, name: str = "seq") -> DataFrame:
    """Add ``name``: the 0-based position of each row within its ``by`` group when
    the group is sorted by ``order`` (ascending, NULL first).

    A plain ``row_number()`` over ``partitionBy(by)`` sends a whole group to one
    task, which fails when one group (a hot city) holds a large share of the data.
    Here the position is split into two bounded parts:

    * rows of the group before this row's first order key (``order[0]``), from a
      running sum over per-(group, key) counts -- one small row per key value;
    * the row's rank among rows sharing that key, a window over (group, key).

    The join and the second window share one hash partitioning on a struct key
    (struct equality treats NULL fields as equal), so no extra exchange is added.  The hint
    keeps Spark from broadcasting the rows, whose size it underrates after a parse.
    Rows that tie on every column of ``order`` get distinct, interchangeable
    positions."""
    by, order = list(by), list(order)
    first, rest = order[0], order[1:]
    counts = df.groupBy(*by, first).agg(F.count(F.lit(1)).alias("_n"))
    before = (
        Window.partitionBy(*by)
        .orderBy(F.asc_nulls_first(first))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    base = counts.select(
        F.struct(*by, first).alias("_gk"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"),
    )
    keyed = df.withColumn("_gk", F.struct(*by, first)).join(base.hint("merge"), "_gk")
    within = Window.partitionBy("_gk").orderBy(*[_asc(c) for c in rest] or [F.lit(1)])
    return keyed.withColumn(
        name, (F.col("_base") + F.row_number().over(within) - 1).cast("long")
    ).drop("_gk", "_base")


def rolling_stddev(df: DataFrame, by, order, cols, rows: int = 30, names=None, ranges: int | None = None) -> DataFrame:
    """Trailing sample standard deviation of each of ``cols`` over the current row and
    up to ``rows - 1`` preceding rows of its ``by`` group, in ``order`` (ascending,
    NULL first).  NULLs are ignored; fewer than two values give NULL.  Every input
    row is kept.

    A plain ``partitionBy(by)`` window sends a whole group to one task, which fails
    when one group (a hot city) or one of its days holds a large share of the data.
    Instead the rows are dealt to ``ranges`` of the full order (the session's shuffle
    partitions by default), and the window runs within each range.  The last
    ``rows - 1`` rows of a group in a range are also copied to the ranges after it, as
    read-only context that completes the first frames there."""
    by, order, cols = list(by), list(order), list(cols)
    names = list(names or [f"stddev_{c}" for c in cols])
    key = [_asc(c) for c in by + order]
    dealt = (df.repartitionByRange(ranges, *key) if ranges else df.repartitionByRange(*key)).withColumn("_range", F.spark_partition_id())
    from_end = F.row_number().over(Window.partitionBy("_range", *by).orderBy(*[F.desc_nulls_last(c) for c in order]))
    # Every range on the way holds a row at least, so a row reaches fewer ranges the
    # further it stands from the end.
    reach = F.greatest(F.lit(rows) - from_end, F.lit(0))
    spread = dealt.withColumn("_reach", reach).withColumn("_to", F.explode(F.sequence("_range", F.col("_range") + F.col("_reach"))))
    frame = Window.partitionBy("_to", *by).orderBy(*[_asc(c) for c in order]).rowsBetween(-(rows - 1), 0)
    out = spread.select(
        *df.columns, *[F.stddev_samp(c).over(frame).alias(n) for c, n in zip(cols, names)], (F.col("_to") == F.col("_range")).alias("_home")
    )
    return out.filter("_home").drop("_home")


def nearest_known(df: DataFrame, order: str, value: str, ranges: int = 32) -> DataFrame:
    """``df``, whose ``order`` is never NULL or repeated, with each NULL ``value`` taken from the
    largest smaller ``order`` that has one, else from the smallest larger one.

    The rows are dealt to ``ranges`` of the order, so no task sorts them all.  The first and
    last known value of each range are copied to the ranges before and after it."""
    dealt = df.repartitionByRange(ranges, order).withColumn("_range", F.spark_partition_id())
    known = F.when(F.col(value).isNotNull(), F.col(order))
    in_range = Window.partitionBy("_range")
    reach = F.sequence(
        F.when(F.col(order) == F.min(known).over(in_range), 0).otherwise(F.col("_range")),
        F.when(F.col(order) == F.max(known).over(in_range), ranges - 1).otherwise(F.col("_range")),
    )
    spread = dealt.withColumn("_reach", reach).withColumn("_to", F.explode("_reach"))
    sorted_range = Window.partitionBy("_to").orderBy(order)
    below = F.last(value, ignorenulls=True).over(sorted_range.rowsBetween(Window.unboundedPreceding, 0))
    above = F.first(value, ignorenulls=True).over(sorted_range.rowsBetween(0, Window.unboundedFollowing))
    filled = spread.withColumn("_filled", F.coalesce(below, above)).where(F.col("_to") == F.col("_range"))
    return filled.select(*[F.col("_filled").alias(c) if c == value else F.col(c) for c in df.columns])


def top_k(df: DataFrame, col: str, k: int, tiebreak=()) -> DataFrame:
    """The ``k`` rows with the largest ``col`` (NaN first, NULL last), ties broken by
    ``tiebreak`` ascending.  Spark plans a per-partition top-k followed by a merge
    (``TakeOrderedAndProject``), so no full sort is shuffled."""
    return df.orderBy(F.desc_nulls_last(col), *[F.asc_nulls_first(t) for t in tiebreak]).limit(k)


def top_per_group(df: DataFrame, by, order, n: int = 1) -> DataFrame:
    """The first ``n`` rows of each group by ``order`` (Spark plans a
    ``WindowGroupLimit`` that trims each partition before the shuffle)."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") <= n).drop("_pos")


def _rank_order(col: str, tiebreak, decimals: int | None = None) -> list[Column]:
    # Descending with NaN first (Spark orders NaN above numbers) and NULL last,
    # then the tie-break columns ascending with NULL first.  With ``decimals`` the
    # measure is compared rounded, so values equal in exact arithmetic but apart
    # by summation-order noise (a unit in the last place) count as tied.
    key = F.col(col) if decimals is None else F.round(F.col(col), decimals)
    return [key.desc_nulls_last()] + [F.asc_nulls_first(t) for t in tiebreak]


def rank_overall(df: DataFrame, cols, names, tiebreak, decimals: int | None = None) -> DataFrame:
    """One descending ranking per measure over the whole frame, 1 = largest, NULL last,
    distinct positions with ties broken by ``tiebreak``.

    Meant for report-level frames (one row per city, state or year): the ranking
    window has no partition, so its input must already be aggregated."""
    out = df
    for c, n in zip(cols, names):
        out = out.withColumn(n, F.row_number().over(Window.orderBy(*_rank_order(c, tiebreak, decimals))))
    return out


def rank_within(df: DataFrame, by, cols, names, tiebreak, decimals: int | None = None) -> DataFrame:
    """The same ranking restarted within each group of ``by``."""
    out = df
    for c, n in zip(cols, names):
        w = Window.partitionBy(*by).orderBy(*_rank_order(c, tiebreak, decimals))
        out = out.withColumn(n, F.row_number().over(w))
    return out
