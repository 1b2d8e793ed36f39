"""Document fingerprints that tell which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup table of the text's paragraph digests.
Subtracting two tables cancels what both texts share; cells left with a single digest
are peeled off one after the other until the table is empty, which recovers every
differing digest.  When peeling gets stuck, the next table has room for all
paragraphs of both texts, and twice as much if need be.
All texts of an Arrow batch are worked on together.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from .texts import mix

#: Paragraphs are lines; a line of this many characters or more counts as several pieces.
CUT_FROM = 30
#: A piece ends where a hash of the last characters is lower than at this many places on either side.
REACH = 6
#: Longest piece, for text that repeats itself.
PIECE_CHARS = 128
#: Characters cut at once; a longer single text is still taken whole.
CHUNK_CHARS = 1 << 20
#: Each digest lies in one cell of each row of the table.
ROWS, CELLS = 3, 8


def _pieces(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Digests of the pieces of some texts, and the position of the text each belongs to."""
    # line ends are widened so that no cut depends on another line
    gap = "\n" * REACH
    wide = [text.replace("\n", gap) + gap for text in texts]
    codes = np.frombuffer((gap + "".join(wide)).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    inside = codes != 10
    begins, ends = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1, np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    if not len(begins):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)

    rolled = codes * np.uint32(0x9E3779B1)
    for back, factor in enumerate((0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F), 1):
        rolled[back:] += codes[:-back] * np.uint32(factor)
    rolled = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    rolled = np.where(inside, rolled ^ (rolled >> np.uint32(13)), np.uint32(0xFFFFFFFF))
    lowest = rolled
    for step in (1, 2, 2):
        lowest = np.minimum(lowest[:-step], lowest[step:])
    middle = rolled[REACH:-REACH]
    cuts = np.flatnonzero((middle < lowest[: len(middle)]) & (middle < lowest[REACH + 1 :])) + REACH + 1
    line = np.searchsorted(begins, cuts, side="right") - 1
    cuts = cuts[(cuts < ends[line]) & (ends[line] - begins[line] >= CUT_FROM)]

    starts = np.sort(np.concatenate([begins, cuts]))
    stops = np.minimum(np.append(starts[1:], len(codes)), ends[np.searchsorted(begins, starts, side="right") - 1])
    parts = -(-(stops - starts) // PIECE_CHARS)
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts, stops = np.repeat(starts, parts) + number * PIECE_CHARS, np.repeat(stops, parts)
    sizes = np.minimum(stops - starts, PIECE_CHARS)

    place = np.arange(len(codes)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(codes)]])))
    values = np.where(inside, mix(codes.astype(np.uint64) + (place.astype(np.uint64) + np.uint64(1) << np.uint64(32))), np.uint64(0))
    digests = mix(np.add.reduceat(values, starts) + sizes.astype(np.uint64))
    return np.searchsorted(np.cumsum([len(text) for text in wide]) + REACH, starts, side="right"), digests


def paragraph_digests(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Digests of all paragraphs and the position of the text each belongs to.

    Long lines are cut where their content says so, so an edit changes only the pieces around
    it.  The second of two equal paragraphs in a text has another digest than the first, and so
    on.  Null and empty texts have no paragraphs.
    """
    texts = [text or "" for text in texts]
    found, first, size = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64))], 0, 0
    for last, text in enumerate(texts, 1):
        size += len(text)
        if size >= CHUNK_CHARS or last == len(texts):
            owners, digests = _pieces(texts[first:last])
            found.append((owners + first, digests))
            first, size = last, 0
    owners, digests = (np.concatenate(some) for some in zip(*found, strict=True))
    order = np.lexsort((digests, owners))
    owners, digests = owners[order], digests[order]
    if len(digests):
        first = np.r_[True, (digests[1:] != digests[:-1]) | (owners[1:] != owners[:-1])]
        repeat = np.arange(len(digests)) - np.maximum.accumulate(np.where(first, np.arange(len(digests)), 0))
        digests = mix(digests + repeat.astype(np.uint64))
    return owners, digests


class Tables:
    """Lookup tables of many texts, as flat arrays of counts, digest sums and check sums."""

    def __init__(self, texts: int, cells: int):
        self.cells = cells
        self.counts = np.zeros(texts * ROWS * cells, dtype=np.int32)
        self.digests = np.zeros(texts * ROWS * cells, dtype=np.uint64)
        self.checks = np.zeros(texts * ROWS * cells, dtype=np.uint64)

    def add(self, owners: np.ndarray, digests: np.ndarray, signs: np.ndarray | int = 1) -> None:
        check = mix(digests ^ np.uint64(0xC3A5C85C97CB3127))
        for row in range(ROWS):
            cell = mix(digests + np.uint64(row + 1)) % np.uint64(self.cells)
            at = (owners * ROWS + row) * self.cells + cell.astype(np.int64)
            np.add.at(self.counts, at, signs)
            np.bitwise_xor.at(self.digests, at, digests)
            np.bitwise_xor.at(self.checks, at, check)

    def peel(self) -> np.ndarray:
        """Number of digests recovered for each text, or -1 where peeling got stuck."""
        size = ROWS * self.cells
        found = np.zeros(len(self.counts) // size, dtype=np.int64)
        while True:
            single = np.flatnonzero(np.abs(self.counts) == 1)
            single = single[self.checks[single] == mix(self.digests[single] ^ np.uint64(0xC3A5C85C97CB3127))]
            if not len(single):
                break
            owners, digests = single // size, self.digests[single]
            _, once = np.unique(digests ^ mix(owners.astype(np.uint64)), return_index=True)
            owners, digests, signs = owners[once], digests[once], self.counts[single][once]
            np.add.at(found, owners, 1)
            self.add(owners, digests, -signs)
        left = (self.counts != 0) | (self.digests != 0)
        return np.where(left.reshape(-1, size).any(axis=1), -1, found)


def _fingerprints(texts: int, found: tuple[np.ndarray, np.ndarray]) -> pd.Series:
    """The tables of some texts in base64, from the owners and digests of their paragraphs."""
    tables = Tables(texts, CELLS)
    tables.add(*found)
    size = ROWS * CELLS
    packed = np.empty((texts, size * 16), dtype=np.uint8)
    packed[:, : size * 4] = tables.counts.reshape(-1, size).view(np.uint8)
    packed[:, size * 4 : size * 12] = tables.digests.reshape(-1, size).view(np.uint8)
    packed[:, size * 12 :] = tables.checks.astype(np.uint32).reshape(-1, size).view(np.uint8)
    return pd.Series([base64.b64encode(row.tobytes()).decode() for row in packed])


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """The table of a text in base64.  Equal texts have equal fingerprints."""
    return _fingerprints(len(texts), paragraph_digests(texts))


def _differing(texts: int, one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    (owners, digests), (other_owners, other_digests) = one, other
    total = np.bincount(owners, minlength=texts) + np.bincount(other_owners, minlength=texts)
    result, cells = np.full(texts, -1), np.full(texts, CELLS)
    room = 1 << np.ceil(np.log2(np.maximum(total / 2, CELLS))).astype(np.int64)
    while (result < 0).any():
        size = cells[result < 0].min()
        open_ = np.flatnonzero((result < 0) & (cells == size))
        tables = Tables(len(open_), int(size))
        place = np.full(texts, -1)
        place[open_] = np.arange(len(open_))
        for who, what, sign in ((owners, digests, 1), (other_owners, other_digests, -1)):
            here = place[who] >= 0
            tables.add(place[who[here]], what[here], sign)
        result[open_] = tables.peel()
        cells[open_] = np.maximum(room[open_], 2 * size)
    return result, total


def differing(texts: pd.Series, others: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of texts the number of paragraphs that only one of them has, and of all paragraphs."""
    return _differing(len(texts), paragraph_digests(texts), paragraph_digests(others))


def _alike(apart: np.ndarray, total: np.ndarray) -> np.ndarray:
    return 1 - apart / np.maximum(total, 1)


@F.pandas_udf(DoubleType())
def likeness(texts: pd.Series, others: pd.Series) -> pd.Series:
    """Share of the paragraphs of both texts that they have in common; 1 for two empty texts."""
    return pd.Series(_alike(*differing(texts, others)))


@F.pandas_udf(
    StructType().add("fingerprint", StringType()).add("other_fingerprint", StringType()).add("near_other", DoubleType()).add("near_third", DoubleType())
)
def compare_versions(texts: pd.Series, others: pd.Series, thirds: pd.Series) -> pd.DataFrame:
    """Fingerprints of a text and another version of it, and the text's likeness to that and to a third one.

    The same as ``fingerprint`` and ``likeness`` of each, but every text is cut into paragraphs once.
    """
    rows, (text, other, third) = len(texts), map(paragraph_digests, (texts, others, thirds))
    return pd.DataFrame({
        "fingerprint": _fingerprints(rows, text),
        "other_fingerprint": _fingerprints(rows, other),
        "near_other": _alike(*_differing(rows, text, other)),
        "near_third": _alike(*_differing(rows, text, third)),
    })
