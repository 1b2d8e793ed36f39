"""Groups of near copies: an exact Jaccard join on word shingles by a token-group matrix.

Documents link when enough of their distinct word runs are common.  The join never
compares a document with all others:

* Equal sets of shingles form one class, however many documents share it.
* All shingles have one common order, the rare ones first.  Linked sets have so much in
  common that they share one of their first shingles, which are their tokens.  Passages that
  many documents repeat come last, so they bring nobody together.  The order comes from
  counts in a table of fixed size; whatever they are, no link is lost.
* Classes are put into groups of similar ones.  The matrix holds which tokens occur in
  each group.  A class asks only groups with one of its tokens.
* Every class has a small sketch, which tells how far apart two sets are at least.  Texts
  are fetched, sent and compared only where the sketches leave a link possible.

First every class asks the single class it has most tokens in common with, twice, which
links most copies.  Then classes ask the groups in which they still share a token with
another component.  One link joins two components, so their other pairs stay unopened.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir, remove_staged
from .components import connected_components
from .texts import mix, shingle_sets

#: Classes in a group, and classes that ask it in one task, by their sketches and by their texts, at most about so many.
MEMBERS, SKETCHED_ASKS, ASKS = 512, 4096, 256
#: UTF-8 bytes of a group's texts, and of those that ask it in one task, beyond which they are divided.
GROUP_BYTES = 8 << 20
#: Times that every class first asks a single other one.
ROUNDS = 2
#: Texts that are fetched are first told from the rest by a hash of their key with so many values.
KEY_CELLS = 1 << 21
#: Shingles are counted by so many of their first bits.
COUNTED_BITS = 18


def class_of(shingles: np.ndarray) -> int:
    """A 64-bit name for a set of shingles."""
    return int(mix(mix(shingles + np.uint64(17)).sum(dtype=np.uint64, keepdims=True)).astype(np.int64)[0])


def rarity_order(texts: DataFrame, words: int) -> np.ndarray:
    """The place of every cell of shingles in the common order, cells with few shingles first.

    ``texts`` has one column of texts.  A cell holds the shingles with the same first bits, so
    the result has the same small size for any number of texts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTED_BITS, dtype=np.int64)
        for batch in batches:
            for shingles in shingle_sets(batch.column(0), words):
                np.add.at(counts, (shingles >> np.uint64(64 - COUNTED_BITS)).astype(np.int64), 1)
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(counts[cells])], ["cell", "shingles"])

    found = texts.mapInArrow(count, "cell int, shingles long").groupBy("cell").agg(F.sum("shingles").alias("shingles")).toArrow()
    counts = np.zeros(1 << COUNTED_BITS, dtype=np.int64)
    counts[found["cell"].to_numpy()] = found["shingles"].to_numpy()
    places = np.empty(1 << COUNTED_BITS, dtype=np.uint32)
    places[np.argsort(counts, kind="stable")] = np.arange(1 << COUNTED_BITS, dtype=np.uint32)
    return places


def first_shingles(shingles: np.ndarray, places: np.ndarray, percent: int) -> np.ndarray:
    """The tokens of a set: its first shingles in the common order; two sets that link share one.

    Linked sets have at least ``percent`` of either in common, so all but that share of a set,
    and one more, can't all be missing from the other.
    """
    rest = np.uint64(64 - COUNTED_BITS)
    ordered = places[(shingles >> rest).astype(np.int64)].astype(np.uint64) << rest | shingles & (np.uint64(1) << rest) - np.uint64(1)
    count = len(shingles) - -(-len(shingles) * percent // 100) + 1
    return np.partition(ordered, count - 1)[:count] if count < len(ordered) else ordered


def linked(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have ``percent`` of their union in common."""
    small, large = sorted((one, other), key=len)
    if len(small) * 100 < len(large) * percent:
        return False
    places = np.minimum(np.searchsorted(large, small), len(large) - 1)
    common = int((large[places] == small).sum())
    return 100 * common >= percent * (len(one) + len(other) - common)


def parity_sketch(shingles: np.ndarray) -> bytes:
    """Bits that are set where an odd number of shingles falls; there are at least twice as many bits as shingles."""
    bits = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    places = (shingles & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=bits) & 1).astype(np.uint8), bitorder="little").tobytes()


def may_link(sketches: np.ndarray, sizes: np.ndarray, own: np.ndarray, size: int, percent: int) -> np.ndarray:
    """Which sets of given ``sketches`` (a row of 64-bit words each) and ``sizes`` may link with another one.

    Shingles of both sets cancel out, so each differing bit is a shingle that only one of
    them has.  No link is ruled out; longer sketches are folded to the length of shorter ones.
    """
    words = min(sketches.shape[1], len(own))
    folded = np.bitwise_xor.reduce(sketches.reshape(len(sketches), -1, words), axis=1)
    apart = np.bitwise_count(folded ^ np.bitwise_xor.reduce(own.reshape(-1, words), axis=0)).sum(axis=1, dtype=np.int64)
    return np.maximum(apart, np.abs(sizes - size)) * (100 + percent) <= (sizes + size) * (100 - percent)


def _parts(rows: int) -> Column:
    """Into how many parts to divide texts, by their number and their ``bytes``."""
    return F.ceil(F.greatest(F.count("*") / rows, F.sum("bytes") / GROUP_BYTES))


def _ask_groups(asks: DataFrame, members: DataFrame, texts: DataFrame, held: list[str], rows: int, compare: Callable, schema: str) -> DataFrame:
    """``compare`` the classes that ask a group (ask, own, grp) with its members (cls, component, grp).

    Both sides get the columns ``held`` of their classes; about ``rows`` asking classes come at once.
    """
    parts = asks.join(texts.select(F.col("cls").alias("ask"), "bytes"), "ask").groupBy("grp").agg(_parts(rows).alias("parts"))
    asking = (
        asks.join(parts, "grp")
        .join(texts.select(F.col("cls").alias("ask"), *held), "ask")
        .select(F.col("grp").alias("ask_grp"), F.pmod(F.xxhash64("ask"), "parts").alias("ask_part"), "ask", "own", *(F.col(c).alias(f"ask_{c}") for c in held))
    )
    opened = members.join(parts, "grp").join(texts.select("cls", *held), "cls").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return (
        asking.groupBy("ask_grp", "ask_part")
        .cogroup(opened.select("grp", "part", "cls", "component", *held).groupBy("grp", "part"))
        .applyInPandas(compare, schema)
    )


def _possible_links(asks: DataFrame, members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Both sides of the links that sketches leave possible: (grp, cls, component, asks), whether the class asks or is a member."""

    def compare(ask: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame({"grp": [], "cls": [], "component": [], "asks": []})
        if ask.empty or group.empty:
            return found
        likely = np.zeros(len(group), dtype=bool)
        asking = np.zeros(len(ask), dtype=bool)
        components, sizes = group["component"].to_numpy(), group["size"].to_numpy()
        widths = group["sketch"].str.len().to_numpy()
        alike = [(rows, np.frombuffer(b"".join(group["sketch"].iloc[rows]), np.uint64).reshape(len(rows), -1))
                 for rows in (np.flatnonzero(widths == w) for w in np.unique(widths))]
        for place, (own, size, sketch) in enumerate(zip(ask["own"], ask["ask_size"], ask["ask_sketch"], strict=True)):
            sketch = np.frombuffer(sketch, np.uint64)
            for rows, sketches in alike:
                close = rows[may_link(sketches, sizes[rows], sketch, size, percent) & (components[rows] != own)]
                likely[close] = True
                asking[place] |= len(close) > 0
        sides = [
            pd.DataFrame({"grp": group["grp"], "cls": group["cls"], "component": group["component"], "asks": False})[likely],
            pd.DataFrame({"grp": ask["ask_grp"], "cls": ask["ask"], "component": ask["own"], "asks": True})[asking],
        ]
        return pd.concat(sides) if asking.any() else found

    return _ask_groups(asks, members, texts, ["size", "sketch"], SKETCHED_ASKS, compare, "grp long, cls long, component long, asks boolean")


def _possible_pairs(asks: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The ``asks`` (ask, own, grp, theirs) of single classes that sketches let link with the class ``grp``."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sides = zip(batch["ask_sketch"], batch["ask_size"], batch["sketch"], batch["size"], strict=True)
            close = [
                bool(may_link(np.frombuffer(a, np.uint64)[None], np.array([n]), np.frombuffer(b, np.uint64), m, percent)[0]) for a, n, b, m in sides
            ]
            yield batch.loc[close, ["ask", "own", "grp", "theirs"]]

    asking = texts.select(F.col("cls").alias("ask"), F.col("size").alias("ask_size"), F.col("sketch").alias("ask_sketch"))
    asked = texts.select(F.col("cls").alias("grp"), "size", "sketch")
    return asks.join(asking, "ask").join(asked, "grp").mapInPandas(compare, "ask long, own long, grp long, theirs long")


def _open_groups(asks: DataFrame, members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) of classes that ask a group (ask, own, grp) with its members (cls, component, grp).

    Members of the asking class's own component stay closed, and of every other component
    the first member that links is enough.
    """

    def compare(ask: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        if ask.empty or group.empty:
            return pd.DataFrame({"a": [], "b": []})
        sets = list(shingle_sets(pa.array(group["text"], pa.large_string()), words))
        members = list(zip(group["cls"], group["component"], sets, strict=True))
        union = np.unique(np.concatenate(sets))
        asking = shingle_sets(pa.array(ask["ask_text"], pa.large_string()), words)
        links = []
        for name, own, asked in zip(ask["ask"], ask["own"], asking, strict=True):
            covered = union[np.minimum(np.searchsorted(union, asked), len(union) - 1)] == asked
            if 100 * int(covered.sum()) < percent * len(asked):
                continue
            joined = {own}
            for member, component, held in members:
                if component not in joined and linked(asked, held, percent):
                    joined.add(component)
                    links.append((name, member))
        return pd.DataFrame(links, columns=["a", "b"])

    return _ask_groups(asks, members, texts, ["text"], ASKS, compare, "a long, b long")


def link_documents(
    spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every row's key, n_shingles (distinct runs of ``words`` words) and component_id.

    Two texts link when ``percent`` of the union of their shingles is common to both; the
    component_id is the smallest key that links lead to.  A text with fewer words is one
    shingle.  Null texts and texts without words have none and link with nothing, so their
    component is their own key.  Words are compared without regard to the case of A-Z.
    """
    folder = new_work_dir(spark, "near-copies")
    # joined by class several times, so kept in buckets of it that no join shuffles again
    kept_sketches = folder.rpartition("/")[2].replace("-", "_")
    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, sizes, names, found, sketches = set(), [], [], [], []
            for shingles in shingle_sets(batch.column("text"), words):
                name = class_of(shingles) if len(shingles) else None
                sizes.append(len(shingles))
                names.append(name)
                # copies in a batch need no tokens of their own
                new = name is not None and name not in seen
                found.append(first_shingles(shingles, places, percent).astype(np.int64) if new else np.zeros(0, np.int64))
                sketches.append(parity_sketch(shingles) if new else None)
                seen.add(name)
            lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)], dtype=np.int32), np.concatenate([*found, np.zeros(0, np.int64)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), lists, pa.array(sketches, pa.binary()), pc.binary_length(batch.column("text")).cast(pa.int64())],
                ["key", "n_shingles", "cls", "tokens", "sketch", "bytes"],
            )

    def classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [class_of(shingles) if len(shingles) else None for shingles in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), batch.column("text")], ["cls", "text"])

    def fetch_texts(asks: DataFrame, members: DataFrame, path: str) -> DataFrame:
        """Texts (cls, bytes, text) of the classes on both sides, one each.  No other text is shuffled."""
        wanted = asks.select(F.col("ask").alias("cls")).union(members.select("cls")).distinct()
        cell = F.pmod(F.xxhash64("key"), F.lit(KEY_CELLS)).alias("cell")
        cells = spark.read.parquet(f"{folder}/rows").join(wanted, "cls").groupBy("cls").agg(F.min("key").alias("key")).select(cell).distinct()
        likely = source.select("*", cell).join(F.broadcast(cells), "cell", "left_semi").select("text")
        found = likely.mapInArrow(classes, "cls long, text string").join(wanted, "cls", "left_semi").dropDuplicates(["cls"])
        found.withColumn("bytes", F.octet_length("text")).write.parquet(path)
        return spark.read.parquet(path)

    # tokens that two classes have
    places = rarity_order(source.select("text"), words)
    source.mapInArrow(tokens, "key long, n_shingles long, cls long, tokens array<long>, sketch binary, bytes long").write.parquet(f"{folder}/tokens")
    spark.read.parquet(f"{folder}/tokens").select("key", "n_shingles", "cls").write.parquet(f"{folder}/rows")
    # dealt by token once, for the counts and for the join with them
    held = spark.read.parquet(f"{folder}/tokens").select("cls", F.explode("tokens").alias("token")).repartition("token")
    common = held.groupBy("token").agg(F.min("cls").alias("low"), F.max("cls").alias("high"), F.count("*").alias("rows"))
    held.join(common.where(F.col("low") != F.col("high")), "token").select("token", "cls", "rows").distinct().write.parquet(f"{folder}/common")
    # the original of many copies has the greatest weight, because edits of a copy leave it fewer common tokens
    common = spark.read.parquet(f"{folder}/common")
    common.join(common.groupBy("cls").agg(F.sum("rows").alias("weight")), "cls").select("token", "cls", "weight").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    (
        spark.read.parquet(f"{folder}/tokens").where(F.col("sketch").isNotNull()).select("cls", F.col("n_shingles").alias("size"), "sketch", "bytes")
        .join(shared.select("cls").distinct(), "cls", "left_semi").dropDuplicates(["cls"])
        .write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "cls").option("path", f"{folder}/sketches").saveAsTable(kept_sketches)
    )
    remove_staged(spark, f"{folder}/tokens")
    sketches = spark.table(kept_sketches)

    def open_tokens(named: DataFrame) -> DataFrame:
        """Rows (token, cls, component, weight) of tokens in several components, with the class of most weight as ``hub``."""
        heads = named.groupBy("token").agg(
            F.max(F.struct("weight", "cls", "component")).alias("hub"), F.min("component").alias("low"), F.max("component").alias("high")
        )
        return named.join(heads.where(F.col("low") != F.col("high")).select("token", "hub"), "token")

    rows = open_tokens(shared.withColumn("component", F.col("cls")))
    for turn in range(ROUNDS):
        # every class asks the class it has most tokens in common with, of those with most weight for a token
        far = F.col("component") != F.col("hub.component")
        pairs = rows.where(far).groupBy("cls", "component", F.col("hub.component").alias("theirs"), F.col("hub.cls").alias("hub")).agg(F.count("*").alias("common"))
        if turn:
            pairs = pairs.join(spark.read.parquet(f"{folder}/asks-*").select(F.col("ask").alias("cls"), F.col("grp").alias("hub")), ["cls", "hub"], "left_anti")
        best = F.max_by(F.struct("hub", "theirs"), F.struct("common", "hub"))
        (
            pairs.groupBy(F.col("cls").alias("ask"), F.col("component").alias("own")).agg(best.alias("best"))
            .select("ask", "own", F.col("best.hub").alias("grp"), "best.theirs").write.parquet(f"{folder}/asks-{turn}")
        )
        _possible_pairs(spark.read.parquet(f"{folder}/asks-{turn}"), sketches, percent).write.parquet(f"{folder}/possible-{turn}")
        asks = spark.read.parquet(f"{folder}/possible-{turn}")
        hubs = asks.select("grp", F.col("grp").alias("cls"), F.col("theirs").alias("component")).distinct()
        texts = fetch_texts(asks, hubs, f"{folder}/texts-{turn}")
        _open_groups(asks.drop("theirs"), hubs, texts, words, percent).write.parquet(f"{folder}/links-{turn}")
        links = spark.read.parquet(f"{folder}/links-*")
        joined = connected_components(spark, links, f"{folder}/joined-{turn}").withColumnRenamed("node", "cls")

        # classes of different components that still have a token in common
        component = F.coalesce("component", "cls")
        named = shared.join(joined, "cls", "left").select("token", "cls", "weight", component.alias("component"))
        open_tokens(named).write.parquet(f"{folder}/open-{turn}")
        rows = spark.read.parquet(f"{folder}/open-{turn}")

    # groups: classes that meet the same component most often, a large component's own members among them
    sizes = rows.groupBy("component").agg(F.approx_count_distinct("cls").alias("members"))
    near = rows.groupBy("cls", F.col("hub.component").alias("near")).count().groupBy("cls").agg(F.max_by("near", F.struct("count", "near")).alias("near"))
    weighed = near.join(sketches.select("cls", "bytes", "size"), "cls")
    many = weighed.groupBy("near").agg(_parts(MEMBERS).alias("blocks"))
    # small groups are put together, sets of very different sizes never
    groups = weighed.agg(_parts(MEMBERS)).first()[0] or 1
    group = F.xxhash64(F.pmod(F.xxhash64("near"), F.lit(groups)), F.pmod(F.xxhash64("cls"), F.col("blocks")), F.floor(F.log2("size")))
    (
        rows.join(weighed.join(many, "near").select("cls", "size", group.alias("grp")), "cls").join(sizes, "component")
        .select("token", "cls", "component", "size", "grp", F.struct("members", "component").alias("rank"))
        .write.parquet(f"{folder}/grouped")
    )
    grouped = spark.read.parquet(f"{folder}/grouped")
    # sets that link differ little in size, so the sizes of a group's members that have a token rule out most questions
    matrix = grouped.groupBy("token", "grp").agg(F.max("rank").alias("highest"), F.min("size").alias("least"), F.max("size").alias("most"))
    alike = (F.col("size") * percent <= F.col("most") * 100) & (F.col("least") * percent <= F.col("size") * 100)
    (
        grouped.select("token", F.col("cls").alias("ask"), F.col("component").alias("own"), "size", "rank")
        .join(matrix, "token").where((F.col("rank") < F.col("highest")) & alike).select("ask", "own", "grp").distinct()
        .write.parquet(f"{folder}/asks-{ROUNDS}")
    )
    members = grouped.select("grp", "cls", "component").distinct()
    _possible_links(spark.read.parquet(f"{folder}/asks-{ROUNDS}"), members, sketches, percent).write.parquet(f"{folder}/possible-{ROUNDS}")
    possible = spark.read.parquet(f"{folder}/possible-{ROUNDS}")
    asks = possible.where("asks").select(F.col("cls").alias("ask"), F.col("component").alias("own"), "grp")
    members = possible.where(~F.col("asks")).select("grp", "cls", "component").distinct()
    texts = fetch_texts(asks, members, f"{folder}/texts-{ROUNDS}")
    _open_groups(asks, members, texts, words, percent).write.parquet(f"{folder}/links-{ROUNDS}")
    spark.sql(f"DROP TABLE {kept_sketches}")
    remove_staged(spark, f"{folder}/sketches")
    joined = connected_components(spark, spark.read.parquet(f"{folder}/links-*"), f"{folder}/joined").withColumnRenamed("node", "cls")

    members = spark.read.parquet(f"{folder}/rows").join(joined, "cls", "left").withColumn("component", component)
    lowest = members.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("key").alias("lowest"))
    return members.join(lowest, "component", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("lowest", "key").alias("component_id")
    )
