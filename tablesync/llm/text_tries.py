"""Equal texts of a corpus, found with compressed tries.

Every task first puts its own texts into a trie, so that copies read together are sent on
once.  What is left is dealt out by ranges of text beginnings, as long as it takes to keep
frequent openings apart, and inserted into one trie for each range.  A text's end holds the
smallest id that has the text; walking the trie lists them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text that one task's first trie holds before it is passed on, in bytes.
HELD_BYTES = 64 << 20
#: Lengths of the beginnings that texts are dealt by, in characters.
PREFIXES = (8, 32, 128, 512, 2048)
#: A beginning that holds more than this share of all text is extended to the next length.
LARGEST_SHARE = 1 / 1000


class _Node:
    __slots__ = ("branches", "edge", "least")

    def __init__(self, edge: bytes):
        self.edge, self.branches, self.least = edge, {}, None


def _common(edge: bytes, text: bytes, at: int) -> int:
    """How many bytes ``edge`` and ``text`` share from ``at`` on."""
    low, high = 0, min(len(edge), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if edge[low:middle] == text[at + low : at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """A radix trie of whole texts; the end of each holds its smallest (id, digest)."""

    def __init__(self):
        self.root, self.held = _Node(b""), 0

    def insert(self, text: bytes, entry: tuple) -> None:
        node, at = self.root, 0
        while at < len(text):
            first = text[at]
            branch = node.branches.get(first)
            if branch is None:
                branch = node.branches[first] = _Node(text[at:])
                self.held += len(text) - at
            elif not text.startswith(branch.edge, at):
                shared = _common(branch.edge, text, at)
                fork = _Node(branch.edge[:shared])
                branch.edge = branch.edge[shared:]
                fork.branches[branch.edge[0]] = branch
                branch = node.branches[first] = fork
            at += len(branch.edge)
            node = branch
        if node.least is None or entry < node.least:
            node.least = entry

    def texts(self) -> Iterator[tuple[bytes, tuple]]:
        """Every text with its smallest entry."""
        waiting = [(b"", self.root)]
        while waiting:
            before, node = waiting.pop()
            text = before + node.edge
            if node.least is not None:
                yield text, node.least
            waiting.extend((text, branch) for branch in node.branches.values())


def _entries(batch: pa.RecordBatch) -> Iterator[tuple[bytes, tuple]]:
    ids, digests = batch.column("id").to_pylist(), batch.column("digest").to_pylist()
    return zip(batch.column("text").cast(pa.binary()).to_pylist(), zip(ids, digests, strict=True), strict=True)


def _once_per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct texts among those read together, with their smallest ids."""
    trie = TextTrie()

    def passed_on() -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for text, (number, digest) in trie.texts():
            rows.append((text.decode(), number, digest))
            size += len(text)
            if size > HELD_BYTES // 8:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["text", "id", "digest"])
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["text", "id", "digest"])

    for batch in batches:
        for text, entry in _entries(batch):
            trie.insert(text, entry)
            if trie.held > HELD_BYTES:
                yield from passed_on()
                trie = TextTrie()
    yield from passed_on()


def _first_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie = TextTrie()
    for batch in batches:
        for text, entry in _entries(batch):
            trie.insert(text, entry)
    found = [entry for _, entry in trie.texts()]
    yield pa.RecordBatch.from_arrays(
        [pa.array([e[0] for e in found], pa.int64()), pa.array([e[1] for e in found], pa.int64())], ["first_id", "first_digest"]
    )


def _opening(texts: DataFrame) -> Column:
    """The beginning a text is dealt by: the shortest one that does not hold too much of all text."""
    levels = [F.struct(F.lit(n).alias("length"), F.xxhash64(F.substring("text", 1, n)).alias("opening")) for n in PREFIXES[:-1]]
    sizes = texts.select(F.explode(F.array(*levels)).alias("level"), F.octet_length("text").alias("size"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    large = sizes.groupBy("level").agg(F.sum("size").alias("size")).where(F.col("size") > total * LARGEST_SHARE)
    # at most 1 / LARGEST_SHARE beginnings of each length
    found = [r[0] for r in large.select("level.opening").collect()]
    opening = F.substring("text", 1, PREFIXES[-1])
    for n in reversed(PREFIXES[:-1]):
        short = F.substring("text", 1, n)
        opening = F.when(F.xxhash64(short).isin(found), opening).otherwise(short)
    return opening


def first_of_equal_texts(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """For every distinct text the smallest id that has it: first_id, first_digest (xxhash64 of the text).

    Null texts are empty ones.  Rows with a null id are left out.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.where(F.col(id_col).isNotNull()).select(
        content.alias("text"), F.col(id_col).cast("long").alias("id"), F.xxhash64(content).alias("digest")
    )
    once = rows.mapInArrow(_once_per_task, "text string, id long, digest long")
    # the digest parts texts that share even the longest beginning
    ranges = once.repartitionByRange(_opening(rows), F.col("digest"))
    return ranges.mapInArrow(_first_ids, "first_id long, first_digest long")
