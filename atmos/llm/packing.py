"""Pack tokenized documents into fixed-size training sequences by minimum bin slack.

Texts become token ids of a public byte-level BPE vocabulary, closed by an end token.
The ids are those that the vocabulary's JSON file defines.  ``tiktoken`` finds the same
ones several times faster, except where a text holds an added token such as
``<|endoftext|>`` or a very long run of blanks; those texts go to ``tokenizers``.

Only documents longer than a sequence are cut: into full sequences, after a first piece
that holds the remainder.

Full pieces are sequences by themselves and stay where they are.  For the others, sequences
are planned on the histogram of piece lengths, which has at most one entry per
possible length however many documents there are.  For each sequence a subset-sum over
the lengths still available, kept as the bits of one integer, finds the combination that
leaves the least room; it is used as often as the counts allow, then removed.  Pieces are
then numbered within their length, in salted groups, and each number looks up its place.

Defined results: a NULL or empty text is one piece holding the end token.  Repeated rows,
rows without an id and texts of any length are packed like others; an empty table gives
no sequences.  Columns other than doc_id and text are never read."""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from atmos.llm.frames import documents, written

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
VOCABULARY = "byte_bpe_50k.tiktoken"
ROWS_PER_GROUP = 25_000

# How the vocabulary's texts are split before merging, as published with it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BLANK_RUN = 100_000  # tiktoken's search gives up on runs of about a million

PIECE = "piece int, start long, length long, ids array<int>"


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer of a file of base64 tokens and ranks; loaded once per Python worker."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def full_encoding(path: str) -> tuple[Tokenizer, re.Pattern]:
    """The tokenizer of the JSON file beside ``path``, and what a text holds that only it encodes rightly."""
    tokenizer = Tokenizer.from_file(os.path.splitext(path)[0] + ".json")
    added = [re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()]
    return tokenizer, re.compile("|".join(added) or r"(?!)")


def token_ids(text: str | None, path: str) -> np.ndarray:
    """The ids of ``text`` in the vocabulary at ``path``."""
    text = text or ""
    tokenizer, added = full_encoding(path)
    if added.search(text) or len(text) >= BLANK_RUN and re.search(rf"\s{{{BLANK_RUN}}}", text):
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
    return encoding(path).encode_to_numpy(text, disallowed_special=())


def cut(tokens: int, size: int) -> list[int]:
    """Where the pieces of a document of so many tokens begin, and where the last one ends."""
    first = tokens % size or size
    return [0, *range(min(first, tokens), tokens, size), tokens]


def token_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids): each document's ids cut to fit a sequence."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.append(token_ids(t.as_py(), vocabulary), END_TOKEN).astype(np.int32) for t in batch["text"]]
            edges = [np.array(cut(len(i), size)) for i in ids]
            count = [len(e) - 1 for e in edges]
            start = np.concatenate([e[:-1] for e in edges] or [np.zeros(0, np.int64)])
            length = np.concatenate([np.diff(e) for e in edges] or [np.zeros(0, np.int64)])
            number = np.concatenate([np.arange(n) for n in count] or [np.zeros(0, np.int64)])
            ends = pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32())
            held = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids or [np.zeros(0, np.int32)])))
            doc = batch["doc_id"].take(pa.array(np.repeat(np.arange(len(ids)), count)))
            columns = [doc, pa.array(number, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), held]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(PIECE)])
    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


def fullest(counts: dict[int, int], size: int) -> dict[int, int]:
    """The available lengths, with repeats, whose sum is the largest that fits ``size``.

    The longest piece left is always taken, so none waits for the end.  Bit s of a state
    says that the lengths looked at so far can add up to s."""
    longest = max(counts)
    room = size - longest
    states, chosen = [(0, 0, 1)], {longest: 1}
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left = min(counts[length] - (length == longest), room // length)
        state, step = states[-1][2], 1
        while left > 0 and not state >> room & 1:
            step = min(step, left)
            state |= state << length * step & (2 << room) - 1
            states.append((length, step, state))
            left, step = left - step, step * 2
        if state >> room & 1:
            break
    total = states[-1][2].bit_length() - 1
    for (length, step, _), (_, _, before) in zip(states[:0:-1], states[-2::-1]):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + step
            total -= length * step
    return chosen


def plan(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """Where the pieces of each length go.

    Each row serves the pieces numbered from ``first`` of one ``length``: ``each`` of them
    in every sequence from ``sequence`` on, the first at ``offset``."""
    left, rows, served, sequence = dict(counts), [], dict.fromkeys(counts, 0), 0
    while left:
        chosen = fullest(left, size)
        times, offset = min(left[x] // n for x, n in chosen.items()), 0
        for length, n in chosen.items():
            rows.append((length, served[length], n, sequence, offset))
            served[length] += n * times
            left[length] -= n * times
            offset += n * length
            if not left[length]:
                del left[length]
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "each", "sequence", "offset"]).sort_values(["length", "first"])


def numbered(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``number``, counting from 0 within each length.

    Pieces are dealt to groups by hash, so a length that most documents share is numbered
    by many tasks; each group starts where the counts of those before it end."""
    groups = pieces.count() // ROWS_PER_GROUP + 1
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    held = dealt.groupBy("length", "group").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.withColumn("start_number", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    order = Window.partitionBy("length", "group").orderBy("doc_id", "piece", "start", "ids")
    ranked = dealt.withColumn("rank", F.row_number().over(order) - 1)
    return ranked.join(starts, ["length", "group"]).withColumn("number", F.col("start_number") + F.col("rank")).drop("group", "rank", "start_number")


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the sequence and the offset in it where each is placed.

    Sequences of one full piece have negative numbers."""
    full = pieces.where(F.col("length") == size).select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    pieces = pieces.where(F.col("length") < size)
    places = plan({r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}, size)
    stride = int(places["first"].max()) + 1 if len(places) else 1
    keys = (places["length"] * stride + places["first"]).to_numpy()

    def locate(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        row = places.iloc[np.searchsorted(keys, length * stride + np.minimum(number, stride - 1), side="right") - 1].reset_index(drop=True)
        index = number - row["first"]
        return pd.DataFrame({"sequence_id": row["sequence"] + index // row["each"], "offset": row["offset"] + index % row["each"] * length})

    where = F.pandas_udf(locate, "sequence_id long, offset long")
    return full.union(numbered(pieces).withColumn("at", where("length", "number")).select(*pieces.columns, "at.sequence_id", "at.offset"))


@F.pandas_udf(T.LongType())
def checksum(ids: pd.Series) -> pd.Series:
    """CRC-32 of each list of ids, as little-endian 32-bit numbers."""
    return pd.Series([zlib.crc32(np.asarray(i, "<u4").tobytes()) for i in ids], dtype="int64")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place among the training sequences, its ids as a checksum."""
    pieces = packed(documents(spark, folder))
    return pieces.select("doc_id", "piece", "start", "length", checksum("ids").alias("ids_crc32"), "sequence_id", "offset")


def packed(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """The token ids of ``docs`` in pieces, each with its place; ``tokenizers`` is the folder of vocabularies (default ``TOKENIZER_DIR``)."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack(written(token_pieces(docs, vocabulary), "token-pieces"))
