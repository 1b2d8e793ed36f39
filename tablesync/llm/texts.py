"""Vectorised hashing of whole Arrow batches of texts, shared by the text operators.

Words are maximal runs of characters other than space and the control characters
9 to 13; the letters A-Z count as a-z.  Null texts are empty texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: UTF-8 bytes hashed at once; a longer single text is still taken whole.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, CHUNK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if size <= CHUNK_BYTES + 1:
            _powers[base] = table
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> np.uint64(31))


def byte_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of rows: (first row, UTF-8 bytes, row offsets)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + CHUNK_BYTES, side="right")) - 1)
        yield row, data[ends[row] : ends[last]], ends[row : last + 1] - ends[row]
        row = last


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of one chunk, and each row's first word index (plus the end)."""
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    word = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    begins = word.copy()
    begins[1:] &= ~word[:-1] | edge[1:-1]
    stops = word.copy()
    stops[:-1] &= ~word[1:] | edge[1:-1]
    begins, stops = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    with np.errstate(over="ignore"):
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * _power_table(_BASE, len(data)), out=sums[1:])
        hashes = (sums[stops] - sums[begins]) * _power_table(_INVERSE, len(data))[begins]
    return mix(hashes), np.searchsorted(begins, offsets)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words is one shingle as a whole; a text without words has none.
    """
    weights = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    for _, data, offsets in byte_chunks(texts):
        words, first = _word_hashes(data, offsets)
        with np.errstate(over="ignore"):
            runs = sum(
                (words[k : max(0, len(words) - size + 1) + k] * weights[k] for k in range(size)),
                np.zeros(max(0, len(words) - size + 1), dtype=np.uint64),
            )
            runs = mix(runs)
            for begin, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
                if end - begin >= size:
                    yield np.unique(runs[begin : end - size + 1])
                elif end > begin:
                    short = (words[begin:end] * weights[: end - begin]).sum(dtype=np.uint64)
                    yield mix(np.array([short + np.uint64(end - begin)], dtype=np.uint64))
                else:
                    yield np.zeros(0, dtype=np.uint64)


def ngram_presence(texts: Iterable[str | None], sizes: tuple[int, ...], bits: int) -> Iterator[np.ndarray]:
    """For each text which of ``2**bits`` hashed character n-grams occur in it.

    N-grams run over Unicode code points of the lower-cased text, with a space
    before and after it; each length in ``sizes`` adds its own n-grams.
    """
    shift = np.uint32(32 - bits)
    for text in texts:
        seen = np.zeros(1 << bits, dtype=bool)
        codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        for start in range(0, len(codes), CHUNK_BYTES):
            part = codes[start : start + CHUNK_BYTES + max(sizes)]
            rolled = np.full(len(part), 0x9E37, dtype=np.uint32)
            for k in range(max(sizes)):
                rolled = rolled[: len(part) - k] * np.uint32(0x01000193) ^ part[k:]
                if k + 1 in sizes:
                    seen[(rolled * np.uint32(0x9E3779B1)) >> shift] = True
        yield seen
