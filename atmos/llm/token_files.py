"""Token ids of a corpus as compact binary files, which training jobs read without Spark.

Ids of neighbouring tokens have little in common, but their high bytes do.  So ids are cut
into blocks of fixed size, and each block is transposed: first the lowest byte (or bit) of
every id, then the next one, and so on.  Each such plane is compressed with zstandard by
itself; planes that hold only zeros shrink to a few bytes.

A folder of token files holds ``tokens-*.planes`` and ``index.json``, which lists the files in
order of their first document.  A file ends in an index of its own (``FileIndex``): where each
plane begins, and the id and length of each document.  A block can thus be read alone.

``TokenFiles`` is a Spark data source, so tasks write and read the files where the data is.
The index is written last and names only files of tasks that succeeded; when a task runs
again after its executor was lost, what it left behind is never read.  Writing to the same
folder again replaces the index.

Defined results: a NULL or empty text is one end token; documents without an id come first;
repeated rows stay, by text; an empty table gives an index without files.  Columns other than
doc_id and text are never read."""

from __future__ import annotations

import json
import os
import string
import uuid
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from atmos.llm.frames import documents
from atmos.llm.packing import checksum
from atmos.session import new_run_folder

VOCABULARY = "word_bpe_49k.json"
END_TOKEN = 1
BLOCK_IDS = 1 << 16
LEVEL = 3
KNOWN_WORDS = 400_000
# An apostrophe can belong to the letters after it, so it closes nothing.
CLOSING = string.punctuation.replace("'", "")
LAST_LATIN = "\xff"
READ_IDS = 1 << 20

TOKENS = "doc_id long, ids array<int>"
STORED = "doc_id long, start long, ids array<int>"


class WordIds(dict):
    """Token ids of words, as bytes, in a vocabulary whose tokens never span white space.

    Each distinct word is encoded once and remembered.  Beyond ``KNOWN_WORDS`` the later half is
    forgotten: common words come early."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {i: spell(chr(i))[0][0] for i in range(128, ord(LAST_LATIN) + 1)}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        bare = text.rstrip(CLOSING)
        if not bare.isalpha() or max(bare) > LAST_LATIN:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        elif marks := len(text) - len(bare):  # marks after a letter are tokens of their own
            self[word] = both = self[word[:-marks]] + self[word[-marks:]]
            return both
        else:  # the vocabulary lowers Latin letters and spells them by their bytes
            ids = [token.id for token in self.model.tokenize(text.lower().translate(self.spelling))]
        self[word] = held = array("i", ids).tobytes()
        return held

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text."""
        if len(self) > KNOWN_WORDS:
            for word in list(self)[KNOWN_WORDS // 2 :]:
                del self[word]
        return np.frombuffer(b"".join(map(self.__getitem__, (text or "").encode().split())), np.int32)


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One memory of words for each Python worker, kept from task to task."""
    return WordIds(path)


def tokenized(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids): the token ids of each text and an end token."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(vocabulary)
        for batch in batches:
            ids = [np.append(words.encode(text.as_py()), np.int32(END_TOKEN)) for text in batch["text"]]
            ends = np.cumsum([0, *map(len, ids)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, TOKENS)


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """A block of ids as its byte planes (or bit planes), lowest first, each compressed."""
    planes = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4).T
    if bits:
        planes = np.concatenate([np.packbits((plane >> np.arange(8, dtype=np.uint8)[:, None]) & 1, axis=1) for plane in planes])
    return [zstandard.compress(plane.tobytes(), LEVEL) for plane in planes]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids of a block, from 4 byte planes or 32 bit planes."""
    rows = [np.frombuffer(zstandard.decompress(plane), np.uint8) for plane in planes]
    if len(rows) == 32:
        rows = [np.bitwise_or.reduce([np.unpackbits(x, count=n) << np.uint8(i) for i, x in enumerate(rows[k : k + 8])]) for k in range(0, 32, 8)]
    return np.stack(rows, axis=1).reshape(-1).view("<u4")


class FileIndex(NamedTuple):
    """What the last bytes of a token file tell: the size of its blocks, where each plane of
    each block ends, and each document's id and number of tokens."""

    block_ids: int
    planes: int
    ends: list[int]
    doc_ids: list[int | None]
    lengths: list[int]

    def to_bytes(self) -> bytes:
        packed = zstandard.compress(json.dumps(self._asdict()).encode(), LEVEL)
        return packed + len(packed).to_bytes(8, "little")

    @classmethod
    def read(cls, file: pa.NativeFile) -> FileIndex:
        size = file.size()
        file.seek(size - 8)
        length = int.from_bytes(file.read(8), "little")
        file.seek(size - 8 - length)
        return cls(**json.loads(zstandard.decompress(file.read(length))))


def read_block(file: pa.NativeFile, index: FileIndex, block: int) -> np.ndarray:
    """The ids of one block of a token file."""
    first = block * index.planes
    ends = [0, *index.ends][first : first + index.planes + 1]
    file.seek(ends[0])
    planes = [file.read(b - a) for a, b in zip(ends, ends[1:])]
    return from_planes(planes, min(index.block_ids, sum(index.lengths) - block * index.block_ids))


@dataclass
class Written(WriterCommitMessage):
    """One file of a finished task."""

    name: str | None
    first: int | None
    tokens: int


class PlaneWriter(DataSourceArrowWriter):
    """Writes each task's documents, in the order they come, to a token file."""

    def __init__(self, folder: str, block_ids: int, bits: bool) -> None:
        self.folder, self.block_ids, self.bits = folder, block_ids, bits

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        store, root = fs.FileSystem.from_uri(self.folder)
        name = f"tokens-{uuid.uuid4().hex}.planes"
        doc_ids, lengths, ends, rest, file = [], [], [], np.zeros(0, np.int32), None
        for batch in batches:
            if file is None and batch.num_rows:
                store.create_dir(root)
                file = store.open_output_stream(f"{root}/{name}")
            doc_ids += batch["doc_id"].to_pylist()
            lengths += batch["ids"].value_lengths().to_pylist()
            rest = np.concatenate([rest, batch["ids"].flatten().to_numpy()])
            whole = len(rest) // self.block_ids * self.block_ids
            self.append(file, rest[:whole], ends)
            rest = rest[whole:]
        if file is None:
            return Written(None, None, 0)
        self.append(file, rest, ends)
        file.write(FileIndex(self.block_ids, 32 if self.bits else 4, ends, doc_ids, lengths).to_bytes())
        file.close()
        return Written(name, doc_ids[0], sum(lengths))

    def append(self, file: pa.NativeFile, ids: np.ndarray, ends: list[int]) -> None:
        for i in range(0, len(ids), self.block_ids):
            for plane in to_planes(ids[i : i + self.block_ids], self.bits):
                file.write(plane)
                ends.append((ends[-1] if ends else 0) + len(plane))

    def commit(self, messages: list[Written | None]) -> None:
        files = sorted((m for m in messages if m and m.name), key=lambda m: (m.first is not None, m.first))
        store, root = fs.FileSystem.from_uri(self.folder)
        store.create_dir(root)
        with store.open_output_stream(f"{root}/index.json") as index:
            index.write(json.dumps([{"name": m.name, "tokens": m.tokens} for m in files]).encode())


@dataclass
class PlaneFile(InputPartition):
    """A token file and the number of tokens in all files before it."""

    name: str
    start: int


class PlaneReader(DataSourceReader):
    """Reads documents back, one task for each file."""

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def partitions(self) -> list[PlaneFile]:
        store, root = fs.FileSystem.from_uri(self.folder)
        with store.open_input_stream(f"{root}/index.json") as index:
            files = json.loads(index.read())
        starts = np.cumsum([0, *(f["tokens"] for f in files)]).tolist()
        return [PlaneFile(f["name"], start) for f, start in zip(files, starts)]

    def read(self, partition: PlaneFile) -> Iterator[pa.RecordBatch]:
        if not isinstance(partition, PlaneFile):  # Spark asks once without a file when there are none
            return
        store, root = fs.FileSystem.from_uri(self.folder)
        with store.open_input_file(f"{root}/{partition.name}") as file:
            index = FileIndex.read(file)
            ends = np.cumsum(index.lengths)
            first, ids, block = 0, np.zeros(0, np.uint32), 0
            while first < len(ends):
                begin = ends[first - 1] if first else 0
                last = max(int(np.searchsorted(ends, begin + READ_IDS, side="right")), first + 1)
                held = [ids]
                while block * index.block_ids < ends[last - 1]:
                    held.append(read_block(file, index, block))
                    block += 1
                ids = np.concatenate(held)
                edges = np.concatenate([[begin], ends[first:last]])
                lists = pa.ListArray.from_arrays(pa.array(edges - begin, pa.int32()), pa.array(ids[: edges[-1] - begin].astype(np.int32)))
                columns = [pa.array(index.doc_ids[first:last], pa.int64()), pa.array(partition.start + edges[:-1], pa.int64()), lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])
                first, ids = last, ids[edges[-1] - begin :]


class TokenFiles(DataSource):
    """Format ``token_files``: writes (doc_id, ids), reads (doc_id, start, ids).

    Options: ``path``; ``block_ids``, the ids in a block; ``planes``, ``byte`` or ``bit``."""

    @classmethod
    def name(cls) -> str:
        return "token_files"

    def schema(self) -> str:
        return STORED

    def reader(self, schema) -> PlaneReader:
        return PlaneReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> PlaneWriter:
        return PlaneWriter(self.options["path"], int(self.options.get("block_ids", BLOCK_IDS)), self.options.get("planes") == "bit")


def write_token_files(docs: DataFrame, folder: str, tokenizers: str | None = None, **options) -> None:
    """Write the token ids of ``docs`` to ``folder``, documents in ascending order of their ids.

    Texts are dealt to ranges of ids before they become tokens, so each range is one file.
    ``tokenizers`` is the folder of vocabularies (default ``TOKENIZER_DIR``)."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs.sparkSession.dataSource.register(TokenFiles)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    tokenized(ordered, vocabulary).write.format(TokenFiles.name()).options(**options).mode("append").save(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids) of every document in a folder of token files; ``start`` counts the ids before it."""
    spark.dataSource.register(TokenFiles)
    return spark.read.format(TokenFiles.name()).load(folder)


def store_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and tell where each begins, its length and a checksum."""
    stored = new_run_folder(spark, "token-files")
    write_token_files(documents(spark, folder), stored)
    return read_token_files(spark, stored).select("doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), checksum("ids").alias("ids_crc32"))
