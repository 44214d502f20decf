"""Token files: exact round trips, ids equal to encoding whole texts, and reading blocks without Spark."""

import json
import os

import numpy as np
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

from atmos.llm import token_files
from atmos.session import new_run_folder


@pytest.mark.parametrize("bits", [False, True])
def test_planes_round_trip(bits):
    rnd = np.random.default_rng(3)
    for n in (1, 7, 8, 9, 1000):
        ids = rnd.integers(0, 2**32, n).astype(np.uint32)
        assert (token_files.from_planes(token_files.to_planes(ids, bits), n) == ids).all()


# Made-up texts: NULL, empty, blanks only, an added token, a repeated row and id, other scripts, one very long word.
ROWS = [
    (7, "The red Fox's den,  it’s 42 steps\n\naway"), (3, None), (9, ""), (None, "no id"), (5, " \t "), (8, "a <|endoftext|> b"), (7, "same id"),
    (3, None), (12, "ÉTÉ — 東京 é İI x y"), (10, "z" * 20_000), (11, "word " * 3000),
]


@pytest.mark.parametrize("options", [{}, {"block_ids": 100, "planes": "bit"}])
def test_files_hold_the_ids_of_whole_texts(spark, options):
    folder = new_run_folder(spark, "token-files-test")
    docs = spark.createDataFrame([(i, t, 5, "kept") for i, t in ROWS], "doc_id long, text string, start int, ids string").repartition(4)
    token_files.write_token_files(docs, folder, **options)
    got = sorted((r["start"], r["doc_id"], list(r["ids"])) for r in token_files.read_token_files(spark, folder).collect())
    tokenizer, start, expected = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)), 0, []
    for i, text in sorted(ROWS, key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1])):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [token_files.END_TOKEN]
        expected.append((start, i, ids))
        start += len(ids)
    assert got == expected

    store, root = fs.FileSystem.from_uri(folder)
    plain = []
    for listed in json.loads(store.open_input_stream(f"{root}/index.json").read()):
        with store.open_input_file(f"{root}/{listed['name']}") as file:
            index = token_files.FileIndex.read(file)
            for block in range(len(index.ends) // index.planes):
                plain += token_files.read_block(file, index, block).tolist()
    assert plain == [x for _, _, ids in expected for x in ids]


def test_no_documents(spark):
    folder = new_run_folder(spark, "token-files-test")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder)
    assert token_files.read_token_files(spark, folder).collect() == []


def test_a_full_memory_of_words_starts_again(monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 2)
    words = token_files.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))
    texts = ["red green blue", "green yellow", "", "red", "\0 re\0d \0\0 red", "Red, GREEN?! blue's 'tis $, ete. été, Été,"]
    assert [words.encode(t).tolist() for t in texts] == [words.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_single_words_equal_the_vocabulary():
    """Made-up words of all Latin letters, marks and digits, composed or not."""
    words = token_files.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))
    rnd = np.random.default_rng(6)
    signs = [chr(i) for i in [*range(1, 0x180), 0x301, 0x3A3, 0x3C2, 0x2019, 0x4E00]]
    letters = [c for c in signs if c.isalpha() and c <= "\xff"]
    texts = ["".join(rnd.choice(letters, rnd.integers(1, 9))) + "".join(rnd.choice(list("!.,&%$*#|<>()'\"-_"), rnd.integers(0, 3))) for _ in range(3000)]
    texts += ["".join(rnd.choice(signs, rnd.integers(1, 6))) for _ in range(3000)] + ["a<|endoftext|>", "<|endoftext|>.", "don't", "x's.", *signs]
    for text in texts:
        assert words.encode(text).tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)
