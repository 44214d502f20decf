"""Line deduplication: later copies of repeated runs of lines are removed.

A line goes if it lies in a run of at least ``min_chars`` characters whose lines all
stand, in the same order, at an earlier place in the corpus (smallest doc_id, then
position).  To find all such runs without comparing pairs, every line opens and closes a
window: the shortest stretch of consecutive lines that holds ``min_chars`` characters.
Windows of equal lines share a key, each is compared with the earliest place of its own
key, and the windows inside a repeated run cover all of it.

Defined results: the earliest copy of every line survives, so no content is lost.  A
NULL or empty text has nothing to remove.  Rows that repeat an id and its text are one
document stored twice and are treated alike; rows without an id come last in the order.
Lines are compared by 64-bit hash with outer blanks removed; those without a visible
character do not count.  Other columns pass through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atmos.llm.frames import documents, text_or_empty, written

MIN_CHARS = 200

BLANKS = " \t\r\x0b\x0c"


def line_windows(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, version, low, high, least, digest): every document's windows, from line ``low`` to ``high``.

    The smallest line hash and a digest of all of them tell windows apart."""
    lines = F.transform(
        F.split(text_or_empty("text"), "\n", -1),
        lambda x: F.struct(F.xxhash64(F.btrim(x, F.lit(BLANKS))).alias("hash"), F.length(F.btrim(x, F.lit(BLANKS))).cast("long").alias("chars")),
    )
    once = (
        docs.select("doc_id", F.xxhash64(text_or_empty("text")).alias("version"), lines.alias("lines"))
        .groupBy("doc_id", "version")
        .agg(F.first("lines").alias("lines"))
    )
    in_doc = Window.partitionBy("doc_id", "version")
    placed = (
        once.select("doc_id", "version", F.posexplode("lines").alias("pos", "line"))
        .select("doc_id", "version", "pos", "line.hash", "line.chars")
        .where("chars > 0")
        .withColumn("end", F.sum("chars").over(in_doc.orderBy("pos")))
        .withColumn("start", F.col("end") - F.col("chars"))
    )
    closed = in_doc.orderBy("end").rangeBetween(1 - min_chars, 0)
    opened = in_doc.orderBy("start").rangeBetween(0, min_chars - 1)
    window = lambda low, high, hashes: F.struct(low.alias("low"), high.alias("high"), F.array_min(hashes).alias("least"), F.xxhash64(hashes).alias("digest"))
    return (
        placed.withColumn("closed", F.collect_list("hash").over(closed))
        .withColumn("low", F.min("pos").over(closed))
        .withColumn("opened", F.collect_list("hash").over(opened))
        .withColumn("high", F.max("pos").over(opened))
        .withColumn("reach", F.max("end").over(opened))
        .select(
            "doc_id", "version",
            F.explode(
                F.array(
                    F.when(F.col("end") >= min_chars, window(F.col("low"), F.col("pos"), F.col("closed"))),
                    # One that is too short without its first line is also the window its last line closes.
                    F.when(F.col("reach") - F.col("end") >= min_chars, window(F.col("pos"), F.col("high"), F.col("opened"))),
                )
            ).alias("window"),
        )
        .where("window is not null")
        .select("doc_id", "version", "window.*")
    )


def repeated_runs(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Runs to delete: (doc_id, version, runs), ``runs`` being disjoint (first, last) line positions."""
    windows = written(line_windows(docs, min_chars), "line-windows")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version", "low")
    earliest = windows.groupBy("least", "digest").agg(F.count("*").alias("n"), F.min(place).alias("origin")).where("n > 1").drop("n")
    spans = windows.join(earliest, ["least", "digest"]).where(place != F.col("origin")).select("doc_id", "version", "low", "high")
    in_order = Window.partitionBy("doc_id", "version").orderBy("low", "high")
    reach = F.max("high").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("opens", (F.col("low") > F.coalesce(reach, F.lit(-1))).cast("int"))
        .withColumn("run", F.sum("opens").over(in_order))
        .groupBy("doc_id", "version", "run")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .groupBy("doc_id", "version")
        .agg(F.collect_list(F.struct("low", "high")).alias("runs"))
    )


def remove_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` as (row, text, removed_lines): the row untouched, its text without later copies."""
    found = repeated_runs(docs, min_chars).select(F.col("doc_id").alias("found_id"), F.col("version").alias("found_version"), "runs")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64(text_or_empty("text")).alias("version"))
    joined = rows.join(found, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("version") == F.col("found_version")), "left")
    kept = F.filter(
        F.split(F.col("row.text"), "\n", -1), lambda _, i: ~F.exists("runs", lambda r: i.between(r["low"], r["high"]))
    )
    removed = F.aggregate("runs", F.lit(0), lambda n, r: n + r["high"] - r["low"] + 1)
    return joined.select(
        "row",
        F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(removed, F.lit(0)).alias("removed_lines"),
    )


def dedupe_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the line runs that an earlier document, or an earlier part of it, holds."""
    cleaned = remove_repeated_lines(documents(spark, folder))
    return cleaned.select(
        "row.doc_id", "text", "removed_lines", (F.length(text_or_empty("row.text")) - F.length(text_or_empty("text"))).alias("removed_chars")
    )


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with cleaned texts, columns as they were; documents that were nothing but copies go."""
    cleaned = remove_repeated_lines(docs, min_chars).where((F.col("removed_lines") == 0) | (F.btrim("text", F.lit(BLANKS + "\n")) != ""))
    columns = [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    return cleaned.select(*columns)
