"""Quality rules: word counts, repetition, and compression bands.

A text is compressed with zstandard, whole and in fixed chunks.  Prose shrinks to a known
share of its size; text that shrinks far more repeats itself, text that hardly shrinks is
noise.  What is normal depends on length, so every length has its own band.

Defined results: a NULL or empty text has zero for every count and fails the base rules.
Repeated rows are judged alike.  Columns other than doc_id and text are never read."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atmos.llm.frames import documents

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Least bytes of a text or chunk, then the lowest and highest share it may compress to.  Longer
# prose shrinks further, so the lowest share falls with length; each stands just below what
# well-written texts of that length reach.
BANDS = (
    (0, 0.0, 9.0),
    (128, 0.55, 1.0),
    (256, 0.53, 1.0),
    (512, 0.49, 0.85),
    (1024, 0.465, 0.85),
    (2048, 0.445, 0.75),
    (4096, 0.425, 0.75),
    (8192, 0.41, 0.75),
    (16384, 0.39, 0.75),
    (65536, 0.35, 0.75),
)
CHUNK_BYTES = 4096
MAX_ODD_CHUNKS = 0.25

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, compressed double, odd_chunks double"


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words covered by a ``window``-word sequence that the text holds more than once."""
    runs = [b" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]
    found, covered, total = Counter(runs), 0, 0
    for i, run in enumerate(runs):
        if found[run] > 1:
            total += i + window - max(i, covered)
            covered = i + window
    return total


def repeated_line_count(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def in_band(data: bytes) -> tuple[float, bool]:
    """The share ``data`` compresses to, and whether that is normal for its length."""
    share = len(zstandard.compress(data, 3)) / max(len(data), 1)
    _, low, high = [band for band in BANDS if band[0] <= len(data)][-1]
    return share, low <= share <= high


def measure(text: str | None) -> tuple[int, int, int, int, int, float, float]:
    """The ``MEASURES`` of one whole text; ``odd_chunks`` is 1 when the whole is out of its band."""
    text = text or ""
    data = text.encode()
    words = data.split()
    share, normal = in_band(data)
    chunks = [in_band(data[i : i + CHUNK_BYTES])[1] for i in range(0, len(data), CHUNK_BYTES)] if len(data) > CHUNK_BYTES else []
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        repeated_line_count(text),
        repeated_words(words),
        share,
        chunks.count(False) / max(len(chunks), 1) if normal else 1.0,
    )


def measures(text: str = "text") -> Column:
    """``measure`` of each text as a struct column."""
    names = [x.split()[0] for x in MEASURES.split(", ")]
    return F.pandas_udf(lambda texts: pd.DataFrame([measure(x) for x in texts], columns=names), MEASURES)(F.col(text))


def judge(docs: DataFrame) -> DataFrame:
    """Every document's measures, whether the base rules fail it, and whether it is kept."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        docs.select("doc_id", measures().alias("m"))
        .select("doc_id", "m.*")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("odd_chunks") <= MAX_ODD_CHUNKS))
    )


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the quality rules to every document."""
    return judge(documents(spark, folder))
