"""Document fingerprints that tell how much two versions share: invertible Bloom lookup sketches.

A text is a set of paragraph digests.  Each digest is added to three cells of a small
table; a cell keeps the count, the sum of digests and the sum of their checks.  Equal
paragraphs vanish when one table is subtracted from another, and cells left with a single
digest are peeled off one after another until every differing digest is recovered.  When
a difference is too large for the table, both texts are sketched again at four times the size.
The tables of a whole batch of texts stand side by side and are peeled together.

Paragraphs are lines, the long ones in pieces of ``PIECE_WORDS`` words; a repeated one
counts each time.  Defined results: a NULL text counts as empty; two empty texts are
equal (likeness 1), an empty and a full one share nothing (0).  Only the named columns
are read."""

from __future__ import annotations

import base64
from collections import Counter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE_WORDS = 10
CELLS = 24

PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
CHECK = np.uint64(0xD6E8FEB86659FD93)
HALF = np.uint64(32)
ONE, MINUS = np.uint64(1), np.uint64(2**64 - 1)  # minus one, modulo 2 ** 64


def digests(text: str | None) -> np.ndarray:
    """One 64-bit digest for each paragraph of a whole text, repeats told apart."""
    pieces: list[bytes] = []
    for line in (text or "").encode().split(b"\n"):
        words = line.split()
        pieces += [b" ".join(words[i : i + PIECE_WORDS]) for i in range(0, len(words), PIECE_WORDS)]
    if len(set(pieces)) == len(pieces):
        return np.array([xxhash.xxh3_64_intdigest(x) for x in pieces], np.uint64)
    return np.array([xxhash.xxh3_64_intdigest(x, k) for x, n in Counter(pieces).items() for k in range(n)], np.uint64)


def _check(keys: np.ndarray) -> np.ndarray:
    mixed = (keys ^ keys >> HALF) * CHECK
    return mixed ^ mixed >> HALF


def _cells(keys: np.ndarray, owner: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """The three cells of each key, one in each third of its owner's table; tables stand side by side."""
    third = (cells // 3).astype(np.uint64)[owner]
    start = (np.cumsum(cells) - cells)[owner]
    return (((keys * PLACES[:, None]) >> HALF) % third + np.arange(3, dtype=np.uint64)[:, None] * third).astype(np.int64) + start


def _add(tables: np.ndarray, at: np.ndarray, keys: np.ndarray, sign: np.ndarray) -> None:
    for row, values in zip(tables, (sign, keys * sign, _check(keys) * sign)):
        for cell in at:
            np.add.at(row, cell, values)


def sketch(keys: np.ndarray, owner: np.ndarray, cells: np.ndarray, sign: np.ndarray | None = None) -> np.ndarray:
    """A table of ``cells[i]`` cells for each owner ``i``, side by side, with its keys added, or taken off where ``sign`` is -1.

    The rows are the count, the sum of digests and the sum of checks, all modulo 2 ** 64."""
    tables = np.zeros((3, int(cells.sum())), np.uint64)
    _add(tables, _cells(keys, owner, cells), keys, np.ones_like(keys) if sign is None else sign)
    return tables


def peel(tables: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(found, hidden): how many digests were only in the first (row 0) and only in the second
    text (row 1) of each pair, and whether some stayed hidden."""
    tables, found = tables.copy(), np.zeros((2, len(cells)), np.int64)
    owner_of = np.repeat(np.arange(len(cells)), cells)
    look = np.arange(tables.shape[1])
    while len(look):
        look = look[(tables[0, look] == ONE) | (tables[0, look] == MINUS)]
        sign = tables[0, look]
        keys = tables[1, look] * sign
        alone = tables[2, look] * sign == _check(keys)
        look, sign, keys = look[alone], sign[alone], keys[alone]
        at = _cells(keys, owner_of[look], cells)
        # A digest that is alone in several of its cells is taken from the first of them.
        same = (tables[0, at] == sign) & (tables[1, at] == keys * sign) & (tables[2, at] == _check(keys) * sign)
        first = at[same.argmax(axis=0), np.arange(len(look))] == look
        at, keys, sign, owner = at[:, first], keys[first], sign[first], owner_of[look[first]]
        _add(tables, at, keys, sign * MINUS)
        for side, which in enumerate((ONE, MINUS)):
            found[side] += np.bincount(owner[sign == which], minlength=len(cells))
        look = np.unique(at)
    return found, np.bincount(owner_of[tables.any(axis=0)], minlength=len(cells)) > 0


def likeness(first: list[np.ndarray], second: list[np.ndarray]) -> np.ndarray:
    """Shared digests over all digests of each pair of texts, recovered from their sketches' difference."""
    sizes = np.array([[len(x) for x in first], [len(x) for x in second]], np.int64).reshape(2, -1)
    only = np.zeros_like(sizes)
    pairs = np.arange(len(first))
    cells = np.full(len(pairs), CELLS)
    while (small := cells < abs(sizes[0] - sizes[1])).any():
        cells[small] *= 2
    while len(pairs):
        keys = np.concatenate([side[i] for side in (first, second) for i in pairs])
        owner = np.repeat(np.tile(np.arange(len(pairs)), 2), sizes[:, pairs].ravel())
        sign = np.repeat([ONE, MINUS], sizes[:, pairs].sum(axis=1))
        found, hidden = peel(sketch(keys, owner, cells, sign), cells)
        only[:, pairs] = found
        pairs, cells = pairs[hidden], 4 * cells[hidden]
    union = sizes[0] + only[1]
    return np.where(union > 0, (sizes[0] - only[0]) / np.maximum(union, 1), 1.0)


def as_text(texts: list[np.ndarray]) -> list[str]:
    """The smallest sketch of each text's digests, in base 64."""
    cells = np.full(len(texts), CELLS)
    keys = np.concatenate([np.zeros(0, np.uint64), *texts])
    tables = sketch(keys, np.repeat(np.arange(len(texts)), [len(x) for x in texts]), cells)
    each = tables.reshape(3, len(texts), CELLS).swapaxes(0, 1).astype("<u8")
    return [base64.b64encode(table.tobytes()).decode() for table in each]


def compare(text: str, *others: str) -> Column:
    """Struct column: the fingerprint of ``text``, and for every other column its fingerprint
    (``fingerprint_1``, ...) and its likeness to ``text`` (``likeness_1``, ...)."""
    fields = ["fingerprint string"]
    for i in range(1, len(others) + 1):
        fields += [f"fingerprint_{i} string", f"likeness_{i} double"]

    def rows(own: pd.Series, *rest: pd.Series) -> pd.DataFrame:
        mine = [digests(x) for x in own]
        made = [as_text(mine)]
        for theirs in ([digests(x) for x in other] for other in rest):
            made += [as_text(theirs), likeness(mine, theirs)]
        return pd.DataFrame(dict(zip([x.split()[0] for x in fields], made)))

    return F.pandas_udf(rows, ", ".join(fields))(F.col(text), *map(F.col, others))
