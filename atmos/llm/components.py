"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmos.llm.frames import joined, written


def _star(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each node's smallest neighbour or itself (a, least), and ``pairs`` (a, b) joined with it.

    The smallest neighbours are written first: Spark can then split the many pairs of
    one node over several tasks of the join."""
    least = written(pairs.groupBy("a").agg(F.min(F.least("a", "b")).alias("least")), "nearest")
    return least, joined(pairs, least, "a")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    A large-star step ties a node's larger neighbours to its smallest one, a small-star
    step ties its smaller neighbours and itself; alternating them leaves stars after a
    number of steps that grows with the logarithm of the component, and never more
    links than at the start.  Links are written after each round."""
    state, before = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"), None
    while True:
        mark = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                state.select("b", "b").distinct()
            )
        before = mark
        both = state.union(state.select("b", "a"))
        _, near = _star(both)
        large = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        least, near = _star(large)
        small = near.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
        state = written(small.where("a != b").distinct(), "links")
