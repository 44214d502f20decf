"""The skew-safe window operators agree with plain single-partition windows."""

import random

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from atmos.operators import rolling_stddev, sequence_number
from tests.compare import multiset_diff


def _skewed(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot group holds most rows; NULL group and NULL order keys included.
        g = "hot" if rnd.random() < 0.7 else rnd.choice(["a", "b", None])
        # Day 7 is crowded (more rows than a range); most days are sparse.
        day = 7 if rnd.random() < 0.2 else rnd.choice([None] + list(range(40)))
        v = rnd.choice([None, float("nan")] + [float(rnd.randint(0, 50)) for _ in range(20)])
        rows.append((g, day, rnd.randint(0, 3), v))
    return spark.createDataFrame(rows, "g string, day int, k int, v double")


def test_sequence_number_is_dense_and_ordered(spark):
    df = _skewed(spark)
    seq = sequence_number(df, ["g"], ["day", "k"], "pos").collect()
    by_group = {}
    for r in seq:
        by_group.setdefault(r.g, []).append(r)
    for rows in by_group.values():
        rows.sort(key=lambda r: r.pos)
        assert [r.pos for r in rows] == list(range(len(rows)))
        keys = [((r.day is not None, r.day or 0), r.k) for r in rows]
        assert keys == sorted(keys)


@pytest.mark.parametrize("ranges", [1, 40, 100, None])
def test_rolling_stddev_matches_plain_window_across_ranges(spark, ranges):
    df = _skewed(spark).repartition(5)
    got = rolling_stddev(df, ["g"], ["day", "k", "v"], ["v"], rows=30, names=["s"], ranges=ranges)
    w = Window.partitionBy("g").orderBy(F.asc_nulls_first("day"), F.asc_nulls_first("k"), F.asc_nulls_first("v")).rowsBetween(-29, 0)
    expected = df.select("*", F.stddev_samp("v").over(w).alias("s"))
    only_got, only_expected = multiset_diff(got.collect(), expected.collect())
    assert not only_got and not only_expected


def test_rolling_stddev_without_broadcast(spark):
    df = _skewed(spark, n=1500, seed=11)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        chunked = rolling_stddev(df, ["g"], ["day", "k", "v"], ["v"], rows=30, names=["s"], ranges=37)
        plan = chunked._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
        got = chunked.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    w = Window.partitionBy("g").orderBy(F.asc_nulls_first("day"), F.asc_nulls_first("k"), F.asc_nulls_first("v")).rowsBetween(-29, 0)
    expected = df.select("*", F.stddev_samp("v").over(w).alias("s")).collect()
    only_got, only_expected = multiset_diff(got, expected)
    assert not only_got and not only_expected
