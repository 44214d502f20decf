"""Find stretches of text that repeat themselves back to back, and cut them to one period.

A run is a stretch of words that agree ``period`` words apart, several periods long, and
that no neighbouring word extends.  Suffixes of the text are put in order; neighbours that
share the longest prefix are united first, then the next (Kruskal's order).  Each class of
suffixes keeps its positions sorted.  When two classes unite at a common prefix of L words,
positions that become neighbours at a distance of d <= L words start a stretch of period d
and length L + d.  A shorter period would have put a position between them before, so d is
the smallest one, and the leftmost such pair gives the whole run, once.

Most texts repeat no passage long enough for a run, which hashes of short windows of words
tell at once.  Each text is handled on its own, whole, in the task that reads it.

Defined results: a NULL or empty text has no runs, and stays NULL or becomes empty; repeated
rows are treated alike; an empty table gives no rows.  Only the text column is read."""

from __future__ import annotations

from bisect import bisect
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_PERIODS = 3

RUN = "start long, length long, period long"
FOUND = f"runs array<struct<{RUN}>>, strongest struct<{RUN}>, collapsed string"

Run = tuple[int, int, int]


def repeats_window(words: list[bytes], size: int) -> bool:
    """Whether some window of ``size`` words, or of the power of two below, occurs twice (by hash)."""
    mixed, width = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), 1
    while 2 * width <= size and len(mixed) > width:
        mixed = (mixed[:-width] * np.uint64(0x9E3779B97F4A7C15)) ^ (mixed[width:] >> np.uint64(7)) + mixed[width:]
        width *= 2
    mixed = np.sort(mixed)
    return bool((mixed[1:] == mixed[:-1]).any())


def ordered_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, shared): positions in the order of the suffixes that begin there, and how many
    words each shares with the next one."""
    n, width, levels = len(words), 1, [words.astype(np.int64)]
    while levels[-1].max() < n - 1:
        after = np.full(n, -1)
        after[: max(n - width, 0)] = levels[-1][width:]
        levels.append(np.unique(levels[-1] * (n + 1) + after + 1, return_inverse=True)[1])
        width *= 2
    order = np.argsort(levels[-1])
    a, b = order[:-1].copy(), order[1:].copy()
    for level, ranks in reversed(list(enumerate(levels))):
        inside = np.flatnonzero(np.maximum(a, b) < n)
        same = inside[ranks[a[inside]] == ranks[b[inside]]]
        a[same] += 1 << level
        b[same] += 1 << level
    return order, a - order[:-1]


def unite(large: list[int], small: list[int]) -> list[tuple[int, int]]:
    """Merge ``small`` into ``large``, both sorted; returns the pairs that become neighbours."""
    places, pairs = [bisect(large, x) for x in small], []
    for i, (x, at) in enumerate(zip(small, places)):
        if at and (i == 0 or places[i - 1] != at):
            pairs.append((large[at - 1], x))
        if at < len(large) and (i + 1 == len(small) or places[i + 1] != at):
            pairs.append((x, large[at]))
    if len(small) > 8:
        large += small
        large.sort()
    else:
        for x, at in zip(reversed(small), reversed(places)):
            large.insert(at, x)
    return pairs


def find_runs(words: list[bytes], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[Run]:
    """(start, length, period) of every run of ``words``, by start and period."""
    least = -(-min_words * (min_periods - 1) // min_periods)  # words that a run shares with itself a period on
    if len(words) < min_words or not repeats_window(words, least):
        return []
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    order, shared = ordered_suffixes(ids)
    pairs = np.flatnonzero(shared >= least)
    pairs = pairs[np.argsort(-shared[pairs], kind="stable")]
    member = {x: [x] for i in pairs.tolist() for x in (int(order[i]), int(order[i + 1]))}
    owner = {x: x for x in member}

    def find(x: int) -> int:
        while owner[x] != x:
            owner[x] = x = owner[owner[x]]
        return x

    runs = []
    for a, b, common in zip(order[pairs].tolist(), order[pairs + 1].tolist(), shared[pairs].tolist()):
        a, b = find(a), find(b)
        if len(member[a]) < len(member[b]):
            a, b = b, a
        owner[b] = a
        for first, second in unite(member[a], member.pop(b)):
            period = second - first
            length = common + period
            if length >= max(min_words, min_periods * period) and (first == 0 or words[first - 1] != words[second - 1]):
                runs.append((first, length, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """``words`` without those that stand in a run after its first period."""
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def strongest(runs: list[Run]) -> Run | None:
    """The run with the most periods; of equal ones the first, then the one of the shortest period."""
    return min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None)


def periodic_runs(text: str, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> Column:
    """Struct column for each whole text: its ``runs``, the ``strongest`` of them, and the text
    ``collapsed``, its words joined by single spaces, with every run cut to one period."""

    def rows(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            words = (text or "").encode().split()
            runs = find_runs(words, min_words, min_periods)
            found.append((runs, strongest(runs), None if text is None else b" ".join(collapse(words, runs)).decode()))
        return pd.DataFrame(found, columns=["runs", "strongest", "collapsed"])

    return F.pandas_udf(rows, FOUND)(F.col(text))
