"""Quality classifier: histogram gradient-boosted trees over document statistics.

The statistics describe the text alone: character classes, word and line repetition
and how well it compresses.  Trees are grown on the Spark driver from a bounded,
documented sample of labelled rows, then flattened into arrays that every task walks
with numpy, a whole batch of documents at a time.

Defined results: a NULL text counts as empty; an empty text gets a score like any
other; without labelled rows of both classes the score is the share of good labels
(0.5 without labels).  Repeated rows score alike, and other columns are never read."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atmos.llm.frames import documents
from atmos.sources.files import read_table

ACCEPTED_SCORE = 0.7
MAX_LABELLED_ROWS = 16_000

MARKUP = b"#*$%&|<>"
STATISTICS = (
    "log_bytes", "log_words", "lower", "upper", "digits", "non_ascii", "markup", "exclamations",
    "other_punctuation", "blanks", "word_bytes", "distinct_words", "top_word", "same_as_previous",
    "words_with_markup", "log_lines", "repeated_lines", "compressed",
)


def statistics(text: str | None) -> tuple[float, ...]:
    """The numbers named in ``STATISTICS`` for one whole text."""
    data = (text or "").encode()
    size = max(len(data), 1)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = data.split()
    n_words = max(len(words), 1)
    seen = Counter(words)
    lines = [x for x in data.split(b"\n") if x.strip()]
    markup = counts[list(MARKUP)].sum()
    blanks = counts[9:14].sum() + counts[32]
    lower, upper, digits = counts[97:123].sum(), counts[65:91].sum(), counts[48:58].sum()
    non_ascii = counts[128:].sum()
    other = len(data) - lower - upper - digits - non_ascii - markup - blanks - counts[33]
    return (
        np.log1p(len(data)),
        np.log1p(len(words)),
        lower / size,
        upper / size,
        digits / size,
        non_ascii / size,
        markup / size,
        counts[33] / size,
        other / size,
        blanks / size,
        (len(data) - blanks) / n_words,
        len(seen) / n_words,
        max(seen.values(), default=0) / n_words,
        sum(map(bytes.__eq__, words, words[1:])) / n_words,
        markup / n_words,
        np.log1p(len(lines)),
        1 - len(set(lines)) / max(len(lines), 1),
        len(zstandard.compress(data, 1)) / size,
    )


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of one depth, node ``i`` having children ``2i+1`` and ``2i+2``."""

    base: float
    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes); larger values go right
    leaf: np.ndarray  # (trees, leaves)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of a good text for every row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1] if len(self.feature) else 0
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while inner and len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(
    x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, smoothing: float = 2.0
) -> Trees:
    """Boost ``trees`` trees on the logistic loss, splitting on quantile histograms."""
    share = float(y.mean()) if len(y) else 0.5
    empty = Trees(float(np.log((share + 1e-6) / (1 - share + 1e-6))), *(np.zeros((0, 0)) for _ in range(3)))
    if len(np.unique(y)) < 2:
        return empty
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)], axis=1)
    inner = 2**depth - 1
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    total = np.full(len(x), empty.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(x), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            gain = np.full((x.shape[1], width, bins), -np.inf)
            for k in range(x.shape[1]):
                cell = (node - first) * bins + binned[:, k]
                g = np.bincount(cell, gradient, width * bins).reshape(width, bins).cumsum(1)
                w = np.bincount(cell, weight, width * bins).reshape(width, bins).cumsum(1)
                g_all, w_all = g[:, -1:], w[:, -1:]
                gain[k] = g**2 / (w + smoothing) + (g_all - g) ** 2 / (w_all - w + smoothing) - g_all**2 / (w_all + smoothing)
                gain[k][:, len(edges[k]):] = -np.inf
            for j in range(width):
                k, b = np.unravel_index(np.argmax(gain[:, j]), (x.shape[1], bins))
                if gain[k, j, b] > 1e-6:
                    feature[t, first + j], threshold[t, first + j] = k, edges[k][b]
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[t, node]] > threshold[t, node])
        g = np.bincount(node - inner, gradient, inner + 1)
        w = np.bincount(node - inner, weight, inner + 1)
        leaf[t] = rate * g / (w + smoothing)
        total += leaf[t][node - inner]
    return Trees(empty.base, feature, threshold, leaf)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED_ROWS) -> Trees:
    """Fit on ``labels`` (doc_id, quality 0 or 1) joined with the texts of ``docs``.

    At most ``max_rows`` labelled rows are used, the same ones on every run; that
    bound is what makes it safe to broadcast them and to gather their statistics."""
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .select(F.col("doc_id").alias("labelled"), F.col("quality").cast("double").alias("good"))
        .orderBy(F.xxhash64("labelled"), "labelled", "good")
        .limit(max_rows)
    )
    measure = F.pandas_udf(lambda texts: pd.Series([list(map(float, statistics(x))) for x in texts]), T.ArrayType(T.DoubleType()))
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
        .select("doc_id", "good", measure("text").alias("x"))
        .limit(2 * max_rows)  # doc_id repeats only in faulty tables; keep what is gathered bounded
        .collect()
    )
    rows.sort(key=lambda r: (r["doc_id"], r["good"], r["x"]))
    x = np.array([r["x"] for r in rows], float).reshape(len(rows), len(STATISTICS))
    return fit(x, np.array([r["good"] for r in rows], float))


def score(model: Trees, text: str = "text") -> Column:
    """Score of each text, from 0 (poor) to 1 (good)."""

    def scores(texts: pd.Series) -> pd.Series:
        x = np.array([statistics(t) for t in texts], float).reshape(len(texts), len(STATISTICS))
        return pd.Series(model.score(x))

    return F.pandas_udf(scores, T.DoubleType())(F.col(text))


def held_out(doc_id: str = "doc_id") -> Column:
    """Every fourth document by checksum of its id is kept out of training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, having learnt from labelled documents that are not held out."""
    docs = documents(spark, folder)
    model = train(docs, read_table(spark, folder, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED_SCORE).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a classifier learnt from ``labels`` accepts, columns as they were."""
    model = train(docs, labels)
    return docs.where(score(model) >= ACCEPTED_SCORE)
