"""What each quality filter removes, alone and in every order of application.

Filters that fail the same documents hide each other's effect.  The audit finds once which
filters each document fails, counts documents by that set, and derives the effect of every
order of the filters from the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text_tries import first_of_equal_texts

#: The filters by letter: what makes a document fail.
FILTERS = {
    "A": "fewer than 50 words",
    "B": "distinct words are under 65 % of all words",
    "C": "letters A-Z are over 5 % of all characters",
    "D": "holds one of # $ % & * |",
    "E": "an equal text has a smaller id",
}
_CAPITALS, _SIGNS = bytes(range(ord("A"), ord("Z") + 1)), b"#$%&*|"


def failed_filters(text: str | None) -> str:
    """Letters of the filters A to D that a text fails; words end at spaces, tabs and line breaks."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    return (
        ("A" if len(words) < 50 else "")
        + ("B" if 100 * len(set(words)) < 65 * len(words) else "")
        + ("C" if 100 * capitals > 5 * len(text or "") else "")
        + ("D" if len(data.translate(None, _SIGNS)) < len(data) else "")
    )


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fails = pa.array([failed_filters(t) for t in batch.column("text").to_pylist()], pa.string())
        yield batch.drop_columns(["text"]).append_column("fails", fails)


def audit_filters(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", part: str = "source"
) -> DataFrame:
    """Effect of every filter at every step of every order, for each value of ``part``.

    One row per part (null counts as the empty string), filter_order and step, with counts of
    documents: kept after the step, removed by it, redundant (failing its filter, but removed
    before), unique_fails (failing no other filter), good_lost and toxic_lost (removed here
    though labelled of good quality, or rightly as toxic), and shapley (removed by the filter
    over all orders together).  Null texts are empty; a document with a null id is no copy of
    another.  ``labels`` may lack documents.  An empty table gives no rows.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.col(id_col).cast("long").alias("id"), F.xxhash64(content).alias("digest"), content.alias("text"),
    )
    judged = rows.mapInArrow(_judge, "part string, id long, digest long, fails string")
    firsts = first_of_equal_texts(docs, id_col, text)
    known = labels.groupBy(F.col(id_col).alias("label_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    copy = F.col("first_id").isNull() & F.col("id").isNotNull()
    counts = (
        judged.join(firsts, (F.col("id") == F.col("first_id")) & (F.col("digest") == F.col("first_digest")), "left")
        .join(known, F.col("id") == F.col("label_id"), "left")
        .groupBy("part", F.concat("fails", F.when(copy, "E").otherwise("")).alias("fails"))
        .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    )
    orders = F.array(*(F.lit("".join(order)) for order in permutations(FILTERS)))
    steps = counts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    here = F.expr("instr(fails, substring(filter_order, step, 1)) > 0")
    before = F.expr("translate(substring(filter_order, 1, step - 1), fails, '') != substring(filter_order, 1, step - 1)")
    total = len(list(permutations(FILTERS)))

    def count(rows, condition):
        return F.sum(F.when(condition, rows).otherwise(0)).cast("long")

    return steps.groupBy("part", "filter_order", "step").agg(
        count(F.col("n"), ~here & ~before).alias("kept"),
        count(F.col("n"), here & ~before).alias("removed"),
        count(F.col("n"), here & before).alias("redundant"),
        count(F.col("n"), here & (F.length("fails") == 1)).alias("unique_fails"),
        count(F.col("good"), here & ~before).alias("good_lost"),
        count(F.col("toxic"), here & ~before).alias("toxic_lost"),
        # each of the filters a document fails removes it in an equal share of all orders
        count(F.col("n") * F.expr(f"{total} div length(fails)"), here).alias("shapley"),
    )
