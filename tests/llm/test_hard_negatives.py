"""Hard negatives against brute force, on vectors made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from atmos.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, embedding array<float>, score string, shard string"


def brute(rows, positives=5, negatives=3):
    """The same rows by scoring every anchor with every row."""
    usable = {}
    for i, label, vector in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            whole = [math.floor(256 * x) for x in vector]
            usable[i] = min(usable.get(i, (label, whole)), (label, whole))
    out = set()
    for a, (label, vector) in usable.items():
        if a % 5:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, own) for i, (own, v) in usable.items() if i != a)
        for p, q, _ in [x for x in scores if x[2] == label][:positives]:
            fit = [(i, -s) for s, i, own in scores if own != label and 50 * -p <= 100 * -s <= 95 * -p]
            out |= {(a, q, r + 1, i, -p, s) for r, (i, s) in enumerate(fit[:negatives])}
    return out


def run(spark, rows):
    vectors = spark.createDataFrame([(*r, "kept", "kept") for r in rows], SCHEMA)
    return mining.hard_negatives(vectors.withColumn("vector", mining.quantized("embedding")), F.col("vec_id") % 5 == 0).collect()


@pytest.mark.parametrize("shard_rows", [8192, 40])
def test_equals_scoring_every_pair(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(mining, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(mining, "ANCHOR_ROWS", 30)
    rnd = np.random.default_rng(4)
    centres = rnd.normal(size=(6, 5))
    rows = [(i, int(rnd.integers(3)), [float(np.float32(x)) for x in centres[i % 6] + rnd.normal(size=5) * 0.2]) for i in range(240)]
    rows += [(i, i % 2, rows[3][2]) for i in range(240, 300)]  # many copies of one vector: ties go to the smaller id
    rows += [
        (300, None, [1.0] * 5), (305, 1, None), (310, 1, [1.0, None, 0.0, 0.0, 0.0]), (315, 1, [float("nan")] + [0.0] * 4), (320, 1, [float("inf")] * 5),
        (325, 1, [0.0] * 5), (330, 0, [1.0, 2.0]), (335, 2, []), (None, 1, [1.0] * 5), rows[10], (11, 0, rows[20][2]),
    ]
    got = [tuple(r) for r in run(spark, rows)]
    assert len(set(got)) == len(got) > 200
    assert set(got) == brute(rows)


def test_no_rows(spark):
    assert run(spark, []) == []
    assert run(spark, [(5, 1, [1.0])]) == []


def test_tree_reaches_cover_all_nodes_below():
    vectors = np.random.default_rng(2).integers(-50, 50, (500, 3))
    order, children, reach = mining.cover_tree(vectors)
    assert sorted(order.tolist()) == list(range(500))
    lifted = np.column_stack([vectors, np.sqrt(np.maximum(mining.lifted_norm(vectors) ** 2 - (vectors**2).sum(axis=1), 0))])[order]
    for node in range(500):
        below = list(range(*children[node]))
        for i in below:
            below += range(*children[i])
        cosines = lifted[below] @ lifted[node] / mining.lifted_norm(vectors) ** 2
        assert not below or np.arccos(np.clip(cosines, -1, 1)).max() <= reach[node] + 1e-6
