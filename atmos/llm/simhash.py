"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A fingerprint has one bit per position: set when more than half of the hashes of the
text's word shingles have it set.  Similar texts differ in few bits.  Candidates come
from ``2 ** (radius + 1) - 1`` tables, each keeping a fixed mask of the bits.  The masks
are built so that for any ``radius`` differing positions at least one table ignores all
of them: every pair within the radius meets in some table, none is left to chance.

Equal fingerprints are handled once, however many documents share them.  Within a table
entry only a spanning set of links leaves a task, and entries with many distinct
fingerprints are compared block by block, so neither copies nor crowded entries are
multiplied into pairs.

Defined results: a NULL text counts as empty; a text without words has fingerprint zero
and is linked like any other; a text with fewer words than a shingle is one shingle;
repeated rows and rows without an id are linked like others, and a group is named by its
smallest id.  Columns other than doc_id and text are never read."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atmos.llm.components import components
from atmos.llm.frames import documents, joined, text_or_empty, written

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BLOCK = 4096

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text as a signed 64-bit number (A-Z lowered, words split at ASCII white space)."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(len(words) - shingle_words + 1, 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.dtype(">u8"), n)
    ones = np.zeros(64, np.int64)
    for k in range(0, n, 65536):
        ones += np.unpackbits(hashes[k : k + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def covering_masks(radius: int) -> list[int]:
    """64-bit masks such that any ``radius`` bits are all cleared in at least one of them.

    Bit i carries a vector of radius + 1 binary digits and a mask keeps the bits whose
    vector has an odd overlap with the mask's own number.  The vectors of ``radius``
    bits leave a dimension free, so some number overlaps all of them evenly."""
    size = 2 ** (radius + 1)
    vectors = [1 + i % (size - 1) for i in range(64)]
    masks = [sum(1 << i for i, v in enumerate(vectors) if (v & number).bit_count() % 2) for number in range(1, size)]
    return [m - 2**64 if m >= 2**63 else m for m in masks]


def spanning_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links of at most ``radius`` bits that connect all of ``values`` such links connect."""
    rest, links = np.array(sorted(values), np.int64).view(np.uint64), []
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(rest ^ at) <= radius
            found = rest[near]
            if len(found):
                rest = rest[~near]
                reached.extend(found)
                links += [(int(at.view(np.int64)), int(x)) for x in found.view(np.int64)]
    return links


def fingerprint_links(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints of ``prints`` (bits) within ``radius`` bits."""
    entries = prints.select(
        "bits", F.explode(F.array(*[F.struct(F.lit(i).alias("n"), F.col("bits").bitwiseAND(F.lit(m)).alias("kept")) for i, m in enumerate(covering_masks(radius))])).alias("entry")
    )
    shared = entries.groupBy("entry").agg(F.count("*").alias("n")).where("n > 1").select("entry", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    # A crowded entry is cut into blocks of fingerprints; every two blocks meet in one list.
    own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    met = (
        joined(entries, shared, "entry")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy("entry", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.sort_array(F.collect_list("bits")).alias("members"))
        .select("members")
        .where(F.size("members") > 1)
        .distinct()
    )
    pair = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])
    link = F.pandas_udf(lambda lists: pd.Series([[{"a": a, "b": b} for a, b in spanning_links(x, radius)] for x in lists]), T.ArrayType(pair))
    return met.select(F.inline(link("members"))).distinct()


def _version() -> Column:
    """One number for a row's id and text; repeated rows share it."""
    return F.xxhash64(F.col("doc_id").isNull(), "doc_id", text_or_empty("text"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """(doc_id, version, bits, first) per row: ``first`` (unnamed, doc_id, version) is the
    first row of the group linked by at most ``radius`` differing bits."""
    bits = F.pandas_udf(lambda texts: pd.Series([fingerprint(x, shingle_words) for x in texts], dtype="int64"), T.LongType())
    prints = written(docs.select("doc_id", _version().alias("version"), bits("text").alias("bits")), "fingerprints")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version")
    distinct = written(prints.groupBy("bits").agg(F.min(row).alias("first")), "distinct-fingerprints")
    grouped = components(fingerprint_links(distinct, radius)).withColumnRenamed("node", "bits")
    named = joined(distinct, grouped, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    groups = written(named.groupBy("component").agg(F.min("first").alias("first")), "groups")
    return joined(prints, joined(named.drop("first"), groups, "component"), "bits").select("doc_id", "version", "bits", "first")


def as_hex(bits: str = "bits") -> Column:
    return F.lpad(F.lower(F.hex(bits)), 16, "0")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the smallest doc_id of its near-duplicate group."""
    return near_duplicate_groups(documents(spark, folder)).select(
        "doc_id", as_hex().alias("fingerprint"), F.col("first.doc_id").alias("component_id")
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each near-duplicate group, columns as they were.

    The row with the smallest doc_id stays; of repeated rows, one."""
    kept = near_duplicate_groups(docs).select(F.col("first.version").alias("version")).distinct()
    rows = docs.select(F.struct("*").alias("row"), _version().alias("version"))
    return joined(rows, kept, "version", "left_semi").dropDuplicates(["version"]).select("row.*")
