"""Hard negatives for contrastive training, found exactly with cover trees.

An anchor's positives are the rows of its label with the highest inner products.  Its hard
negatives for a positive are the best rows of other labels whose score lies in a window
below the positive's: close enough to teach something, not so close that they may be
unlabelled positives.

Candidates are dealt to shards of bounded size, and each shard becomes a cover tree.  An
extra coordinate lifts all its vectors to one norm, where a higher inner product is a
smaller angle.  A node's children stand at least half its covering radius apart and cover
all that lies below it, so the radius bounds every score there.  A search takes the most
promising node first, scores its children exactly, and never enters nodes that lie
outside every window or below the matches it already has.  Anchors visit the shards in
blocks; the best of all shards are then merged.

Vectors hold whole numbers (``quantized``), so scores are exact and ties are real: the
smaller id comes first.  Defined results: rows without an id or a label, and vectors that are
NULL or hold a NULL or non-finite component, take no part; of rows that share an id the
smallest by label and vector counts; shorter vectors are read as if zeros followed; an
empty table gives no rows.  Columns other than vec_id, label and the vector are never read."""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atmos.llm.frames import written

POSITIVES = 5
NEGATIVES = 3
WINDOW_PERCENT = (50, 95)
SHARD_ROWS = 8192
ANCHOR_ROWS = 2048
LEAF_ROWS = 32

TREE = "shard int, node int, first int, last int, reach double, vec_id long, label int, vector array<bigint>"
MATCH = "anchor_id long, target int, vec_id long, score long"


def quantized(vector: str, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; NULL for a vector with a NULL or non-finite one."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(scale * x.cast("double")).cast("long")))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix of ``width`` columns, filled up with zeros."""
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return rows


def lifted_norm(vectors: np.ndarray) -> float:
    """The length of the longest row (1 at least), to which the extra coordinate lifts the others."""
    return max(1.0, float(np.sqrt((vectors.astype(float) ** 2).sum(axis=1).max())))


def cover_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, children, reach) of a cover tree over the rows of ``vectors``.

    ``order`` lists the rows by node, level by level.  ``children[i]`` is the range of nodes
    below node i, and ``reach[i]`` the largest angle between it and any node further down."""
    points = vectors / lifted_norm(vectors)
    lifted = np.column_stack([points, np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))])
    order, below = [0], [np.arange(1, len(points))]
    children, reach = np.zeros((len(points), 2), np.int64), np.zeros(len(points))
    for node in range(len(points)):
        rest, start = below[node], len(order)
        if len(rest):
            away = np.arccos(np.clip(lifted[rest] @ lifted[order[node]], -1, 1))
            reach[node] = away.max()
            if len(rest) <= LEAF_ROWS or reach[node] == 0:
                order.extend(rest.tolist())
                below.extend([rest[:0]] * len(rest))
                rest = rest[:0]
            near = np.cos(reach[node] / 2)
            while len(rest):
                covered = lifted[rest] @ lifted[rest[0]] >= near
                covered[0] = True
                order.append(int(rest[0]))
                below.append(rest[1:][covered[1:]])
                rest = rest[~covered]
        below[node] = None
        children[node] = start, len(order)
    return np.array(order), children, reach


class Nodes(NamedTuple):
    """A cover tree as arrays over its nodes; ``norm`` is the length that its lifted vectors share."""

    points: np.ndarray
    ids: np.ndarray
    first: np.ndarray
    last: np.ndarray
    reach: np.ndarray
    norm: float


def search(tree: Nodes, query: np.ndarray, allowed: np.ndarray, windows: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(window, id, score) of the ``k`` best ``allowed`` nodes in each of ``windows`` (lowest and highest score)."""
    points, ids, first, last, reach, norm = tree
    radius = norm * np.sqrt((query.astype(float) ** 2).sum())
    best: list[list[tuple[int, int]]] = [[] for _ in windows]
    need, most = windows[:, 0].copy(), windows[:, 1].max()
    ahead = [(-np.inf, 0, 1)]
    while ahead and -ahead[0][0] >= need.min():
        _, a, b = heapq.heappop(ahead)
        scores = (points[a:b] @ query).astype(np.int64)
        fit = np.flatnonzero(allowed[a:b] & (scores >= need.min()) & (scores <= most))
        for w in range(len(windows)) if len(fit) else ():
            here = fit[(scores[fit] >= need[w]) & (scores[fit] <= windows[w, 1])]
            if len(here):
                here = here[np.lexsort([ids[a:b][here], -scores[here]])[:k]]
                best[w] = sorted(best[w] + list(zip((-scores[here]).tolist(), ids[a:b][here].tolist())))[:k]
                if len(best[w]) == k:
                    need[w] = -best[w][-1][0]
        inner = np.flatnonzero(first[a:b] < last[a:b])
        if len(inner):
            angle = np.arccos(np.clip(scores[inner] / max(radius, 1e-300), -1, 1))
            spare = 1e-6 * radius + 1e-6  # more than rounding can take away
            high = radius * np.cos(np.maximum(angle - reach[a:b][inner], 0)) + spare
            low = radius * np.cos(np.minimum(angle + reach[a:b][inner], np.pi)) - spare
            enter = ((high[:, None] >= need) & (low[:, None] <= windows[:, 1])).any(axis=1)
            for bound, i in zip(high[enter].tolist(), (a + inner[enter]).tolist()):
                heapq.heappush(ahead, (-bound, first[i], last[i]))
    return [(w, i, -s) for w, found in enumerate(best) for s, i in found]


def _plant(rows: pd.DataFrame) -> pd.DataFrame:
    """One shard's rows as the nodes of its cover tree."""
    rows = rows.sort_values("vec_id", ignore_index=True)
    order, children, reach = cover_tree(matrix(rows["vector"], int(rows["vector"].map(len).max())))
    nodes = rows.iloc[order].reset_index(drop=True)
    return nodes.assign(node=np.arange(len(nodes)), first=children[:, 0], last=children[:, 1], reach=reach)[[x.split()[0] for x in TREE.split(", ")]]


def best_matches(trees: DataFrame, anchors: DataFrame, same_label: bool, k: int, shards: int) -> DataFrame:
    """(anchor_id, target, vec_id, score): each anchor's ``k`` best rows for each of its ``windows``.

    ``anchors`` has vec_id, label, vector and windows (target, lowest and highest score).  Every
    block of anchors meets every shard in a task of bounded size."""
    blocks = anchors.count() // ANCHOR_ROWS + 1

    def visit(tree: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(tree) and len(asked):
            tree = tree.sort_values("node", ignore_index=True)
            width = int(max(tree["vector"].map(len).max(), asked["vector"].map(len).max()))
            points, queries = matrix(tree["vector"], width), matrix(asked["vector"], width)
            norm = lifted_norm(points)
            if norm * lifted_norm(queries) < 2**52:  # then floats hold every sum exactly
                points, queries = points.astype(float), queries.astype(float)
            labels, ids = tree["label"].to_numpy(), tree["vec_id"].to_numpy()
            nodes = Nodes(points, ids, *(tree[c].to_numpy() for c in ("first", "last", "reach")), norm)
            for anchor, label, query, windows in zip(asked["vec_id"], asked["label"], queries, asked["windows"]):
                allowed = (labels == label) & (ids != anchor) if same_label else labels != label
                limits = np.array([(w["low"], w["high"]) for w in windows], np.int64)
                found += [(anchor, windows[w]["target"], i, score) for w, i, score in search(nodes, query, allowed, limits, k)]
        return pd.DataFrame(found, columns=[x.split()[0] for x in MATCH.split(", ")])

    met = (
        trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .groupBy("shard", "block")
        .cogroup(
            anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
            .groupBy("shard", "block")
        )
        .applyInPandas(visit, MATCH)
    )
    order = Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, window_percent: tuple[int, int] = WINDOW_PERCENT
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``anchor`` holds.

    ``vectors`` has vec_id, label and a vector of whole numbers.  A negative's score lies
    between the two percentages of its positive's score."""
    usable = vectors.where("vec_id is not null and label is not null and vector is not null")
    rows = written(usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"), "vectors")
    shards = rows.count() // SHARD_ROWS + 1
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    trees = written(dealt.groupBy("shard").applyInPandas(_plant, TREE), "cover-trees")

    anchors = rows.where(anchor)
    every_score = F.struct(F.lit(0).alias("target"), F.lit(-(2**62)).alias("low"), F.lit(2**62).alias("high"))
    near = best_matches(trees, anchors.withColumn("windows", F.array(every_score)), True, positives, shards)
    near = written(near.select("anchor_id", F.col("rank").alias("target"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    low, high = (F.lit(p) * F.col("positive_score") for p in window_percent)
    limits = F.struct("target", F.ceil(low / 100).alias("low"), F.floor(high / 100).alias("high"))
    windows = near.withColumn("window", limits).where("window.low <= window.high").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("window").alias("windows"))
    found = best_matches(trees, anchors.join(windows, "vec_id"), False, negatives, shards)
    return found.join(near, ["anchor_id", "target"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
