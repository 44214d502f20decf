"""Suffix-array deduplication: bytes inside long strings that an earlier document holds are removed.

A byte goes if some ``LENGTH``-byte string over it also starts in a document with a
smaller id.  To bring equal strings together without sending every suffix through a
shuffle, each string is filed under an anchor: the ``GRAM`` bytes in it with the smallest
hash.  Equal strings have equal anchors, neighbouring strings mostly share one, and an
anchor that a single document holds needs no further look.

A text that an earlier document holds whole goes at once, and only the first copy is
looked at further.  For shared anchors the text around them is collected, sorted by anchor
and read as a stream of shards.  Text that repeats whole is settled by its first document,
and an anchor that only ever has the same text around it needs no more.  The rest of a
shard gets a suffix array (Larsson-Sadakane refinement: order by the first
bytes, then by the rank of what follows, at doubling depth and only within ties), common
prefixes by Kasai's rule, and the smallest document for each group of equal strings.
Shards that share one anchor are merged by binary search in their sorted strings.

An anchor inside a phrase that very many documents use gathers more text than one task
should hold.  Past ``CROWDED_BYTES`` its strings are filed again, each under all of its
bytes, which spreads them over the tasks and still brings equal ones together.

Defined results: a NULL text counts as empty; texts shorter than ``LENGTH`` bytes stay
whole; rows that repeat an id do not shorten each other, nor do rows without an id, which
come last.  Matches never cross documents.  Columns other than doc_id and text are never read."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atmos.llm.frames import documents, text_or_empty, written

LENGTH = 50
GRAM = 16  # a multiple of 8; longer ones need more anchors and part few more texts
SHARD_BYTES = 256 << 10  # small enough for a processor's cache
CROWDED_BYTES = 4 * SHARD_BYTES  # different text around one anchor that a task holds at most
LANES = 8

LAST = 2**63 - 1  # stands for a missing id


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one big-endian number, zeros after the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def anchors(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, start, strings): runs of ``strings`` consecutive ``length``-byte strings filed under one anchor."""
    n = len(data) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    word = _words(data)
    grams = len(data) - GRAM + 1
    mixed = np.zeros(grams, np.uint64)
    for at in range(0, GRAM, 8):
        mixed = (mixed ^ word[at : at + grams]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    mixed >>= np.uint64(16)  # 48 bits tell anchors apart well enough; a chance match costs only a look
    least, width, span = mixed, 1, length - GRAM + 1
    while width < span:  # smallest hash among the grams of each string, by doubling windows
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return least[first].view(np.int64), first, np.diff(np.append(first, n))


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``data`` sorted by the ``depth`` bytes from each on."""
    key = _words(data)
    order = np.argsort(key)
    opens = np.concatenate([[True], key[order[1:]] != key[order[:-1]]])
    rank = np.empty(len(data) + depth, np.int64)
    rank[len(data):] = -1
    sorted_to = 8
    while True:
        start = np.maximum.accumulate(np.where(opens, np.arange(len(order)), 0))
        rank[order] = start
        if sorted_to >= depth:
            return order
        step = min(sorted_to, depth - sorted_to)
        tied = np.flatnonzero(~(opens & np.append(opens[1:], True)))
        if not len(tied):
            return order
        follow = rank[order[tied] + step]
        again = np.argsort(start[tied] * len(rank) + follow + 1)
        order[tied], follow = order[tied][again], follow[again]
        opens[tied[1:]] |= (follow[1:] != follow[:-1]) & (start[tied[1:]] == start[tied[:-1]])
        sorted_to += step


def common_prefixes(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Bytes, up to ``limit``, that each sorted suffix shares with the one before it.

    Kasai's rule: the suffix one byte further on shares at most one byte less.  Every
    ``LANES``-th position starts from nothing, the ones after it from their neighbour.
    Where a neighbour reached ``limit`` its order was settled by position, not by bytes,
    so the rule gives no start there either."""
    n, word = len(data), np.append(_words(data), np.uint64(0))
    before, shared = np.empty(n, np.int64), np.zeros(n, np.int64)
    before[order[0]], before[order[1:]] = -1, order[:-1]
    for lane in range(LANES):
        at = np.arange(lane, n, LANES)
        if lane:
            left = shared[at - 1]
            shared[at] = np.where(left < limit, np.maximum(left - 1, 0), 0)
        at = at[before[at] >= 0]
        while len(at):
            other = before[at]
            differ = word[np.minimum(at + shared[at], n)] ^ word[np.minimum(other + shared[at], n)]
            same = sum((differ < np.uint64(1 << bits)).astype(np.int64) for bits in range(8, 64, 8))
            same = np.where(differ == 0, 8, same)
            shared[at] = np.minimum(np.minimum(shared[at] + same, limit), n - np.maximum(at, other))
            at = at[(same == 8) & (shared[at] < limit) & (shared[at] < n - np.maximum(at, other))]
    return shared[order]


def sorted_strings(pieces: list[bytes], owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, positions, group, smallest): the ``length``-byte strings inside ``pieces`` in order.

    ``group`` numbers equal strings and ``smallest`` is each group's smallest owner."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    inside = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes) <= np.repeat(sizes, sizes) - length
    order = suffix_order(data, length)
    group = np.cumsum(common_prefixes(data, order, length) < length) - 1
    whole = inside[order]  # a string that runs on into the next piece is none
    order, group = order[whole], group[whole]
    opens = np.concatenate([[True], group[1:] != group[:-1]])
    owner = np.repeat(owners, sizes)
    return data, order, np.cumsum(opens) - 1, np.minimum.reduceat(owner[order], np.flatnonzero(opens))


def smallest_owners(pieces: list[bytes], owners: np.ndarray, length: int = LENGTH, shard_bytes: int = SHARD_BYTES) -> np.ndarray:
    """For every position in the joined ``pieces``, the smallest owner of the ``length``-byte
    string there; the largest number where a piece has none."""
    ends = np.cumsum([len(p) for p in pieces])
    cuts = np.flatnonzero(np.diff(ends // shard_bytes)) + 1
    bounds = [0, *cuts.tolist(), len(pieces)]
    shards = [sorted_strings(pieces[a:b], owners[a:b], length) for a, b in zip(bounds, bounds[1:])]
    if len(shards) > 1:
        texts = []
        for data, order, group, _ in shards:
            heads = order[np.concatenate([[True], group[1:] != group[:-1]])]
            texts.append(np.lib.stride_tricks.sliding_window_view(data, length)[heads].copy().view(f"S{length}").ravel())
        for i, mine in enumerate(texts):
            for j in range(i):
                at = np.minimum(np.searchsorted(texts[j], mine), len(texts[j]) - 1)
                same = texts[j][at] == mine
                least = np.minimum(shards[i][3][same], shards[j][3][at[same]])
                shards[i][3][same], shards[j][3][at[same]] = least, least
        for i in range(len(texts) - 1, -1, -1):  # what a later shard learnt from another goes back
            for j in range(i):
                at = np.minimum(np.searchsorted(texts[j], texts[i]), len(texts[j]) - 1)
                same = texts[j][at] == texts[i]
                shards[j][3][at[same]] = np.minimum(shards[j][3][at[same]], shards[i][3][same])
    found = []
    for data, order, group, smallest in shards:
        least = np.full(len(data), LAST)
        least[order] = smallest[group]
        found.append(least)
    return np.concatenate(found)


def _order_key() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST))


def _file_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for owner, version, text in zip(batch["owner"].to_pylist(), batch["version"].to_pylist(), batch["text"]):
            if version:
                key = np.unique(anchors(np.frombuffer(text.as_py().encode(), np.uint8))[0])
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(np.full(len(key), owner))], ["anchor", "owner"])


def _collect_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each run of strings, with the anchor it is filed under."""
    names = ["anchor", "piece", "owner", "version", "start"]
    for batch in batches:
        for owner, version, text, shared in zip(*(batch[c] for c in ("owner", "version", "text", "anchors"))):
            if not version.as_py():
                continue
            data = text.as_py().encode()
            key, start, strings = anchors(np.frombuffer(data, np.uint8))
            held = np.isin(key, shared.values.to_numpy())
            key, start, end = key[held], start[held], (start + strings)[held] + LENGTH - 1
            pieces = [data[a:b] for a, b in zip(start.tolist(), end.tolist())]
            same = lambda x: pa.array(np.full(len(key), x.as_py(), np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(pieces, pa.binary()), same(owner), same(version), pa.array(start)], names)


def _find_repeats(batches: Iterator[pa.RecordBatch], crowded_bytes: int = CROWDED_BYTES) -> Iterator[pa.RecordBatch]:
    """Byte ranges to remove, from pieces sorted by anchor, bytes and owner.

    Ranges with a ``piece`` are not settled: they hold the text around a crowded anchor."""
    rows: list[tuple[int, int, int, int, bytes | None]] = []
    pieces: list[bytes] = []
    waiting: list[tuple[int, int, int]] = []
    held, last, first_owner = 0, (None, None), 0
    opened, kinds, around = 0, 0, 0  # of the latest anchor: where its pieces begin, how many differ, and their bytes

    def drop() -> None:
        nonlocal held
        held -= sum(map(len, pieces[opened:]))
        del pieces[opened:], waiting[opened:]

    def close() -> None:
        nonlocal opened, kinds, around
        if kinds == 1:
            drop()
        opened, kinds, around = len(pieces), 0, 0

    def hold(piece: bytes, owner: int, version: int, start: int) -> None:
        nonlocal held, around
        pieces.append(piece)
        waiting.append((owner, version, start))
        held += len(piece)
        around += len(piece)
        if around > crowded_bytes and kinds > 1:
            rows.extend((o, v, a, a + len(p), p) for p, (o, v, a) in zip(pieces[opened:], waiting[opened:]))
            drop()

    def settle() -> None:
        if not pieces:
            return
        owner, version, start = np.array(waiting, np.int64).T
        size = np.array([len(p) for p in pieces])
        least, first = smallest_owners(pieces, owner), np.cumsum(size) - size
        # Every piece ends in positions without a string, so no run reaches into the next.
        gone = np.diff(np.concatenate([[0], least < np.repeat(owner, size), [0]]))
        low, high = np.flatnonzero(gone == 1), np.flatnonzero(gone == -1)
        piece = np.searchsorted(first, low, side="right") - 1
        shift = start[piece] - first[piece]
        rows.extend(zip(owner[piece].tolist(), version[piece].tolist(), (low + shift).tolist(), (high + shift + LENGTH - 1).tolist(), [None] * len(low)))
        pieces.clear()
        waiting.clear()

    def flush() -> pa.RecordBatch:
        *numbers, texts = zip(*rows) if rows else [[]] * 5
        columns = [*(pa.array(c, pa.int64()) for c in numbers), pa.array(texts, pa.binary())]
        made = pa.RecordBatch.from_arrays(columns, ["owner", "version", "low", "high", "piece"])
        rows.clear()
        return made

    for batch in batches:
        for anchor, piece, owner, version, start in zip(*(batch[c].to_pylist() for c in ("anchor", "piece", "owner", "version", "start"))):
            if anchor != last[0]:
                close()
                if held >= SHARD_BYTES:
                    settle()
                    held = opened = 0
            if (anchor, piece) != last:
                last, first_owner = (anchor, piece), owner
                kinds += 1
                hold(piece, owner, version, start)
            elif owner > first_owner:
                rows.append((owner, version, start, start + len(piece), None))
            else:  # the same document holds the piece again
                hold(piece, owner, version, start)
        yield flush()
    close()
    settle()
    yield flush()


def _refiled(crowded: DataFrame) -> DataFrame:
    """(owner, version, low, high) of the strings in ``crowded`` pieces that an earlier document holds."""
    strings = crowded.select("owner", "version", "low", "piece", F.explode(F.sequence(F.lit(0), F.octet_length("piece") - LENGTH)).alias("at")).select(
        "owner", "version", (F.col("low") + F.col("at")).alias("low"), F.substring("piece", F.col("at") + 1, F.lit(LENGTH)).alias("string")
    )
    first = strings.groupBy("string").agg(F.min("owner").alias("first"), F.max("owner").alias("last")).where("first < last").drop("last")
    return strings.join(first, "string").where("owner > first").select("owner", "version", "low", (F.col("low") + LENGTH).alias("high"))


def repeats(texts: DataFrame, crowded_bytes: int = CROWDED_BYTES) -> DataFrame:
    """(owner, ranges): the byte ranges, by version, of each document's text that earlier ones hold.

    ``texts`` holds whole rows partitioned by owner; those of version 0 are left out."""
    filed = texts.mapInArrow(_file_strings, "anchor long, owner long")
    anchor = Window.partitionBy("anchor")
    shared = (
        filed.withColumn("low", F.min("owner").over(anchor))
        .withColumn("high", F.max("owner").over(anchor))
        .where("low < high")
        .groupBy("owner")
        .agg(F.collect_list("anchor").alias("anchors"))
    )
    pieces = texts.join(shared, "owner").mapInArrow(
        _collect_text, "anchor long, piece binary, owner long, version long, start long"
    )
    found = pieces.repartition("anchor").sortWithinPartitions("anchor", "piece", "owner", "start").mapInArrow(
        lambda batches: _find_repeats(batches, crowded_bytes), "owner long, version long, low long, high long, piece binary"
    )
    found = written(found, "repeated-strings")
    found = found.where("piece is null").drop("piece").union(_refiled(found.where("piece is not null")))
    return found.groupBy("owner").agg(F.collect_list(F.struct("version", "low", "high")).alias("ranges"))


def first_holders(texts: DataFrame) -> DataFrame:
    """(owner, held): digests of the texts that no document before ``owner`` holds whole."""
    first = texts.groupBy("digest").agg(F.min("owner").alias("owner"))
    return first.groupBy("owner").agg(F.sort_array(F.collect_list("digest")).alias("held"))


def cut(data: bytes, ranges: np.ndarray) -> tuple[bytes, int, int]:
    """(bytes left, bytes removed, runs removed) once the union of ``ranges`` is taken out."""
    steps = np.zeros(len(data) + 1, np.int64)
    np.add.at(steps, ranges[:, 0], 1)
    np.add.at(steps, ranges[:, 1], -1)
    gone = np.cumsum(steps[:-1]) > 0
    left = np.frombuffer(data, np.uint8)[~gone].tobytes()
    return left, len(data) - len(left), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))


def remove_repeats(docs: DataFrame, crowded_bytes: int = CROWDED_BYTES) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans): each text's bytes without those earlier documents hold."""
    rows = docs.select("doc_id", _order_key().alias("owner"), F.md5(text_or_empty("text")).alias("digest"), text_or_empty("text").alias("text"))
    # Versions tell apart the texts that share an id; 0 stands for a copy of an earlier document's text.
    version = F.coalesce(F.array_position("held", F.col("digest")), F.lit(0)).cast("long")
    texts = rows.repartition("owner").join(first_holders(rows), "owner", "left").select("doc_id", "owner", version.alias("version"), "text")

    def cuts(text: pd.Series, version: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        made = []
        for t, v, x in zip(text, version, ranges):
            data = t.encode()
            if v:
                own = [(r["low"], r["high"]) for r in x if r["version"] == v] if x is not None else []
            else:
                own = [(0, len(data))] if len(data) >= LENGTH else []
            made.append(cut(data, np.array(own, np.int64)) if own else (data, 0, 0))
        return pd.DataFrame(made, columns=["kept", "n_removed", "n_spans"])

    split = F.pandas_udf(cuts, "kept binary, n_removed long, n_spans long")
    joined = texts.join(repeats(texts, crowded_bytes), "owner", "left").withColumn("c", split("text", "version", "ranges"))
    return joined.select("doc_id", "c.kept", F.octet_length("text").cast("long").alias("n_bytes"), "c.n_removed", "c.n_spans")


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, the bytes and runs removed from it, and a digest of what is left."""
    return remove_repeats(documents(spark, folder)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
