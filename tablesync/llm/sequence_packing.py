"""Packing tokenised documents into training sequences of a fixed length, in order.

The documents of a task form one token stream, each followed by an end token.  Dynamic
programming chooses where to cut it into windows: every window pays for its padding, and a
cut pays for what it splits (nothing between documents, little between sentences).  The
best earlier cut within reach sits at the head of a monotone queue, so the work grows with
the number of possible cuts.  What is left at the end of a task is cut into powers of two,
lengths that need no padding.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH = 2048
END_ID = 1
#: Cost of a cut between sentences, and within one, in tokens of padding.
SENTENCE_CUT, HARD_CUT = 4, 16
#: Longest stretch without a possible cut.
STRETCH = 32
#: Tokens planned at once.
BLOCK = 128 * LENGTH
#: UTF-8 bytes of the texts tokenised at once.
RUN_BYTES = 4 << 20
#: Words a tokeniser remembers before it starts afresh.
KNOWN_WORDS = 1_000_000
#: New words given to the tokeniser at once, since what it returns is large.
NEW_WORDS = 10_000

PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordTokens:
    """Token ids of texts, remembered by word.

    For tokenisers that never join characters across white space, nor a letter with a comma or
    full stop, and ignore the case of A-Z.  ``sentence_ends`` are the ids of the marks that
    close a sentence.
    """

    _loaded: dict[str, WordTokens] = {}

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.sentence_ends = np.unique([self.tokenizer.encode(mark, add_special_tokens=False).ids[-1] for mark in ".!?"])
        self._forget()

    @classmethod
    def load(cls, path: str) -> WordTokens:
        """The tokeniser of a file, loaded once in each Python process."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def _forget(self) -> None:
        # an Arrow array takes a small part of the memory of a dict
        self.words = pa.array([], pa.large_string())
        self.begins, self.ids = np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.uint32)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, without special tokens."""
        # taken as a copy: lower-casing a slice of an array mixes up its texts
        texts = texts.cast(pa.large_string()).fill_null("").take(pa.array(np.arange(len(texts))))
        words = self._words(texts)
        coded = words.values.dictionary_encode()
        if len(self.words) > KNOWN_WORDS:
            self._forget()
        distinct = coded.dictionary
        new = distinct.filter(pc.is_null(pc.index_in(distinct, value_set=self.words)))
        if len(new):
            ids, sizes = [self.ids], []
            for start in range(0, len(new), NEW_WORDS):
                found = [e.ids for e in self.tokenizer.encode_batch_fast(new.slice(start, NEW_WORDS).to_pylist(), add_special_tokens=False)]
                ids.append(np.fromiter(chain.from_iterable(found), dtype=np.uint32))
                sizes += map(len, found)
            self.words = pa.concat_arrays([self.words, new])
            self.begins = np.concatenate([self.begins, self.begins[-1] + np.cumsum(sizes)])
            self.ids = np.concatenate(ids)
        places = pc.index_in(distinct, value_set=self.words).to_numpy()[coded.indices.to_numpy()]
        begins, sizes = self.begins[places], self.begins[places + 1] - self.begins[places]
        ends = np.append(0, np.cumsum(sizes))
        stream = self.ids[np.arange(ends[-1]) + np.repeat(begins - ends[:-1], sizes)]
        return np.split(stream, ends[words.offsets.to_numpy()[1:-1]])

    @staticmethod
    def _words(texts: pa.Array) -> pa.Array:
        # the names of special tokens keep their case
        lower = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        # a word is the same one before a comma or full stop; rarer white space may stay within a word
        spaced = pc.replace_substring_regex(pc.replace_substring(lower, "\n", " "), r"([a-z])([.,] )", r"\1 \2")
        return pc.split_pattern(spaced, " ")


def _runs(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Cut texts into runs (first, number) of about ``RUN_BYTES``; a longer text is a run of its own."""
    run = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // RUN_BYTES
    first = np.flatnonzero(np.diff(run, prepend=-1))
    return zip(first.tolist(), np.diff(np.append(first, len(texts))).tolist(), strict=True)


def plan_cuts(places: list[int], costs: list[float], length: int = LENGTH) -> list[int]:
    """Where to end windows of at most ``length`` tokens, at the least total of padding and cut costs.

    ``places`` are the possible cuts in rising order, the last one the end of the stream, no
    two further apart than ``length``; ``costs`` are what they cost.  The last window pays
    nothing: it is either continued by the next documents or cut into lengths without padding.
    """
    best, came = [0.0], [-1]
    at = [0, *places]
    queue = deque([(0.0, 0)])
    for j, (place, cost) in enumerate(zip(places, costs, strict=True), 1):
        while at[queue[0][1]] < place - length:
            queue.popleft()
        value, i = queue[0]
        total = value + length - place + cost
        best.append(total)
        came.append(i)
        key = total + place
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    within = range(bisect_left(at, places[-1] - length), len(places))
    cuts, j = [places[-1]], min(within, key=best.__getitem__)
    while j > 0:
        cuts.append(at[j])
        j = came[j]
    return cuts[::-1]


def _possible_cuts(docs: list[np.ndarray], ends: np.ndarray) -> tuple[list[int], list[float]]:
    """Possible cuts of a stream of documents and their costs."""
    stream = np.concatenate(docs)
    kinds = np.full(len(stream) + 1, np.inf)
    kinds[np.flatnonzero(np.isin(stream, ends)) + 1] = SENTENCE_CUT
    kinds[np.cumsum([len(d) for d in docs])] = 0
    soft = np.flatnonzero(np.isfinite(kinds))
    gaps = np.diff(soft, prepend=0)
    for place, gap in zip(soft[gaps > STRETCH].tolist(), gaps[gaps > STRETCH].tolist(), strict=True):
        kinds[place - gap + STRETCH : place : STRETCH] = HARD_CUT
    kinds[0] = np.inf
    places = np.flatnonzero(np.isfinite(kinds))
    return places.tolist(), kinds[places].tolist()


def _pieces(docs: list[tuple], cuts: list[int], first: int) -> tuple[list[dict], list[tuple]]:
    """The pieces of the windows that end at ``cuts``, and the documents or their rests after the last."""
    pieces, begin, doc, used = [], 0, 0, 0
    for number, cut in enumerate(cuts):
        offset = 0
        while begin < cut:
            row, ids, done = docs[doc]
            size = min(cut - begin, len(ids) - used)
            piece = ids[used : used + size]
            pieces.append(row | {
                "start": done + used, "length": size, "ids": piece.tobytes(), "doc_tokens": done + len(ids),
                "sequence_id": first + number, "offset": offset,
            })
            begin, offset, used = begin + size, offset + size, used + size
            if used == len(ids):
                doc, used = doc + 1, 0
    rest = docs[doc:]
    if used:
        row, ids, done = rest[0]
        rest[0] = (row, ids[used:], done + used)
    return pieces, rest


def pack_documents(docs: DataFrame, tokenizer: str, columns: list[str], text: str = "text") -> DataFrame:
    """Every document's pieces: ``columns``, then ``PIECES``.

    ``start`` counts the document's tokens before the piece, ``ids`` are little-endian unsigned
    32-bit numbers, ``doc_tokens`` counts the whole document with its end token, and pieces
    lie gapless from ``offset`` 0 in their sequence.  Null and empty texts are their end token.
    Each Spark partition packs its rows in their order and holds a block of tokens at a time;
    ``tokenizer`` is a file that every executor can open.  Rows repeat in the result as in the
    input.
    """
    rows = docs.select(*columns, F.col(text).alias("_text"))
    schema = docs.select(*columns).schema

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens.load(tokenizer)
        number, held, tokens = TaskContext.get().partitionId() << 32, [], 0
        names = pa.schema([
            ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
            ("sequence_id", pa.int64()), ("offset", pa.int64()),
        ])
        for batch in batches:
            kinds = pa.schema([*batch.schema][:-1] + [*names])
            for first, count in _runs(batch.column("_text")):
                part = batch.slice(first, count)
                found = part.drop_columns("_text").to_pylist()
                for row, ids in zip(found, words.encode(part.column("_text")), strict=True):
                    held.append((row, np.append(ids, np.uint32(END_ID)), 0))
                    tokens += len(ids) + 1
                    if tokens >= BLOCK:
                        cuts = plan_cuts(*_possible_cuts([ids for _, ids, _ in held], words.sentence_ends))[:-1]
                        pieces, held = _pieces(held, cuts, number)
                        number, tokens = number + len(cuts), tokens - cuts[-1]
                        yield pa.RecordBatch.from_pylist(pieces, kinds)
                # processes live on between tasks, and what they don't need is missing elsewhere
                pa.default_memory_pool().release_unused()
        if held:
            cuts = plan_cuts(*_possible_cuts([ids for _, ids, _ in held], words.sentence_ends))
            last = ([0, *cuts])[-2]
            left, cuts = cuts[-1] - last, cuts[:-1]
            while left:
                last += 1 << (left.bit_length() - 1)
                left -= 1 << (left.bit_length() - 1)
                cuts.append(last)
            yield pa.RecordBatch.from_pylist(_pieces(held, cuts, number)[0], kinds)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return rows.mapInArrow(pack, f"{fields}, {PIECES}")
