"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before left, and the folder of
the corpus tables.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.llm import secret_ledger, sequence_packing, shingle_groups, source_mix, toxic_lexicon
from tablesync.llm.learning import labelled_sample
from tablesync.session import new_work_dir
from tablesync.sources.tables import FolderTables


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is toxic, by a lexicon learned from the labelled ones."""
    labels = FolderTables(spark, folder)("labels").where(F.col("toxic").isin(0, 1))
    lexicon = toxic_lexicon.learn_lexicon(labelled_sample(docs, labels, "doc_id", "toxic", 4000), F.col("doc_id"))
    rows = docs.select("text", F.struct("*").alias("row"))
    return toxic_lexicon.score_toxicity(rows, lexicon, ["row"]).where(F.col("score") < toxic_lexicon.TOXIC_FROM).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest doc_id.

    Near copies have 80 % of their distinct runs of five words in common.  Documents without
    words and rows without a doc_id stay, and so do different texts under one doc_id.
    """
    ids = f"{new_work_dir(spark, 'near-copies')}/ids"
    groups = shingle_groups.link_documents(spark, docs, words=5, percent=80)
    groups.groupBy("doc_id").agg(F.max("component_id").alias("first"), F.count("*").alias("rows")).write.parquet(ids)
    # most rows stay, so those that go and those whose doc_id repeats are the short lists to join with
    known = spark.read.parquet(ids)
    first = docs.join(known.where(F.col("first") < F.col("doc_id")).select("doc_id"), "doc_id", "left_anti")
    repeated = known.where(F.col("rows") > 1).select("doc_id")
    again = first.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return first.join(repeated, "doc_id", "left_anti").unionByName(again).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark; n_chars follows the new text."""
    found = secret_ledger.scan_versions(spark, docs, new_work_dir(spark, "secret-ledger"), "doc_id", "text")
    masked = secret_ledger.mask_secrets(docs, found)
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars"))).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its target share of the words.

    A document comes as often as the mix begins it, at most three times.  The rows are in the
    order of the mix, which keeps the copies of a document apart and every stretch balanced.
    """
    key = F.struct("doc_id", "source", F.xxhash64("text").alias("text"))
    mixed = source_mix.mix_sources(spark, docs.select(key.alias("key"), "text", "source"), ["key"])
    slots = mixed.groupBy("key").agg(F.collect_list("slots").alias("slots"))
    # rows with the same key share out its lists of slots, one list each
    same = Window.partitionBy("key").orderBy(F.lit(1))
    rows = docs.select(key.alias("key"), F.struct("*").alias("row")).withColumn("number", F.row_number().over(same))
    taken = rows.join(slots, "key").select("key", "row", F.explode(F.element_at("slots", F.col("number"))).alias("slot"))
    return taken.orderBy("slot", "key").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences: one row for each piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return sequence_packing.pack_documents(docs, tokenizer, ["doc_id"])


STAGES = [
    ("toxicity", reject_toxic),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``, each one's result written and read again."""
    results = new_work_dir(spark, "corpus")
    docs = FolderTables(spark, folder)("documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{results}/{number}")
        docs = spark.read.parquet(f"{results}/{number}")
    return docs
