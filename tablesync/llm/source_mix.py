"""Mixing sources to target weights by a low-discrepancy schedule.

The texts of each source are laid end to end in a shuffled order, starting over when they
are used up, until the source's target is reached.  This run of words is spread evenly over
the whole mix, so that every stretch of the mix holds each source in its share to within
about one document, however small the source, and the copies of a document lie far apart.
Golden-ratio offsets keep the documents of different sources from falling together.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: No source is repeated more often than this.
MOST_REPEATS = 3
#: Rows of one source that a single task orders at once.
RUN_ROWS = 20_000

WORDS = r"[^\x20\x09-\x0D]+"
GOLDEN = (math.sqrt(5) - 1) / 2


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def _running(rows: DataFrame, key: str, run: str, order: list[str], amount: str) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over earlier rows of the same key, by run and then ``order``.

    Each (key, run) is summed on its own and shifted by the total of the key's
    earlier runs, so a key that holds a large part of all rows is still split.
    """
    totals = rows.groupBy(key, run).agg(F.sum(amount).alias("_total"))
    earlier = Window.partitionBy(key).orderBy(run).rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select(
        F.col(key).alias("_key"), F.col(run).alias("_run"), F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_shift")
    )
    within = Window.partitionBy(key, run).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.withColumn("_within", F.coalesce(F.sum(amount).over(within), F.lit(0)))
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col(run) == F.col("_run"))
    return summed.join(shifts, same).withColumn("before", F.col("_within") + F.col("_shift")).drop(
        "_within", "_shift", "_key", "_run"
    )


def target_words(sizes: list[tuple[str | None, int]], weights: tuple[int, ...] = (1, 2, 3)) -> list[float]:
    """Targets of sources given as (name, words) in order: all words shared out by weight.

    Sources take ``weights`` in turn.  A target stops at ``MOST_REPEATS`` times its source's
    words, and the excess is shared by weight among the others until no target is above.
    """
    shares = [weights[k % len(weights)] for k in range(len(sizes))]
    limits = [float(MOST_REPEATS * words) for _, words in sizes]
    left, free, targets = float(sum(words for _, words in sizes)), sum(shares), [0.0] * len(sizes)
    # the source that reaches its limit first is the one with the least limit per weight
    for k in sorted(range(len(sizes)), key=lambda k: limits[k] / shares[k]):
        targets[k] = min(limits[k], left * shares[k] / free)
        left, free = left - targets[k], free - shares[k]
    return targets


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    columns: list[str],
    text: str = "text",
    source: str = "source",
    weights: tuple[int, ...] = (1, 2, 3),
) -> DataFrame:
    """How much of each document the mix takes, and where.

    Returns ``columns`` of ``docs``, then size (words), source_size, target (words the mix
    wants of the source), taken (words of this document in the mix, repeats counted), copies
    (how often the mix begins the document) and slots (for each copy its place in the mix, in
    words from the mix's beginning).  The words taken of a source add up to its target, rounded;
    its last copy may be taken in part.  No document is taken more than ``MOST_REPEATS`` times.
    Null texts, empty ones and texts of white space have size 0 and are never taken; a null
    source is a source of its own.  One number per source is held by the driver.  The shuffled
    order depends on the first of ``columns``, so reruns agree; rows that are alike in all
    ``columns`` and in size are interchangeable.
    """
    sized = docs.select(
        F.struct(*columns).alias("row"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("words")).collect()
    sizes = sorted(((r["source"], r["words"]) for r in totals), key=lambda s: (s[0] is None, s[0] or ""))
    wanted = target_words(sizes, weights)
    known = spark.createDataFrame(
        [
            (name, words, target, round(target), k * GOLDEN % 1.0)
            for k, ((name, words), target) in enumerate(zip(sizes, wanted, strict=True))
        ],
        "_source string, source_size long, target double, goal long, offset double",
    )
    rows = docs.count()
    runs = max(1, rows // RUN_ROWS)
    laid = sized.withColumn("shuffled", F.xxhash64(F.col(f"row.{columns[0]}"))).withColumn(
        "run", F.pmod(F.col("shuffled"), F.lit(runs))
    )
    laid = _running(laid, "source", "run", ["shuffled", "size", "row"], "size").withColumnRenamed("before", "begin")
    laid = laid.join(known, F.col("source").eqNullSafe(F.col("_source")))

    def words_of(copy: Column) -> Column:
        """Words that the mix takes of one copy, the first being copy 0."""
        return F.greatest(F.lit(0), F.least(F.col("size"), F.col("goal") - F.col("begin") - copy * F.col("source_size")))

    def slot(copy: Column) -> Column:
        reached = F.col("begin") + copy * F.col("source_size") + F.col("offset") * words_of(copy)
        return F.floor(reached / F.col("goal") * sum(map(round, wanted))).cast("long")

    copies = F.filter(F.array(*(F.lit(k).cast("long") for k in range(MOST_REPEATS))), lambda copy: words_of(copy) > 0)
    return laid.select(
        "row.*",
        "size",
        "source_size",
        "target",
        sum((words_of(F.lit(k)) for k in range(MOST_REPEATS)), F.lit(0)).cast("long").alias("taken"),
        F.size(copies).cast("long").alias("copies"),
        F.transform(copies, slot).alias("slots"),
    )
