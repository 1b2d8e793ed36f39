"""The text operators applied to the tables of a corpus folder.

Every function takes a Spark session and the folder, and returns one row per row of the
table it is about unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.tables import FolderTables
from . import (
    filter_audit,
    language_kernel,
    language_model,
    quality_cotraining,
    secret_ledger,
    sequence_packing,
    shingle_groups,
    source_mix,
    toxic_lexicon,
    zstd_archive,
)
from .learning import labelled_sample


def part_of(key: str, parts: int) -> Column:
    """Which of ``parts`` random parts a row belongs to, by the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string")) % parts


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the three basic kinds, a digest of their spans, and all spans."""
    docs = FolderTables(spark, folder)("documents")
    found = secret_ledger.scan_versions(spark, docs, new_work_dir(spark, "secret-ledger"), "doc_id", "text")
    basic = F.filter("spans", lambda s: s["kind"].isin(secret_ledger.BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in secret_ledger.BASE_KINDS
    ]
    return found.select(
        F.col("path").alias("doc_id"),
        *counts,
        F.sha2(secret_ledger.spans_text(basic), 256).alias("base_sha256"),
        secret_ledger.spans_text(F.col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; ``held_out`` marks the rest."""
    docs = FolderTables(spark, folder)("documents").withColumn("held_out", F.coalesce(part_of("doc_id", 4) == 2, F.lit(False)))
    model = language_kernel.fit_languages(docs.where(~F.col("held_out")), F.col("doc_id"))
    return language_kernel.predict_languages(docs, model, ["doc_id", "held_out"])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; ``held_out`` marks the other rows."""
    docs = FolderTables(spark, folder)("documents").withColumn("held_out", F.coalesce(part_of("doc_id", 3) == 1, F.lit(False)))
    labels = FolderTables(spark, folder)("labels").select("doc_id", "toxic")
    known = labels.where((part_of("doc_id", 3) != 1) & F.col("toxic").isin(0, 1))
    lexicon = toxic_lexicon.learn_lexicon(labelled_sample(docs, known, "doc_id", "toxic", 4000), F.col("doc_id"))
    return toxic_lexicon.score_toxicity(docs, lexicon, ["doc_id", "held_out"]).withColumn(
        "predicted", (F.col("score") >= toxic_lexicon.TOXIC_FROM).cast("int")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels; ``held_out`` marks the other rows."""
    docs = FolderTables(spark, folder)("documents").withColumn("held_out", F.coalesce(part_of("doc_id", 3) == 1, F.lit(False)))
    labels = FolderTables(spark, folder)("labels").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = docs.where(~F.col("held_out")).select("doc_id").join(labels, "doc_id", "left")
    model = quality_cotraining.fit_quality(labelled_sample(docs, known, "doc_id", "quality", 3000), F.col("doc_id"))
    return quality_cotraining.score_quality(docs, model, ["doc_id", "held_out"]).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies each document belongs to: 85 % of distinct runs of four words in common."""
    return shingle_groups.link_documents(spark, FolderTables(spark, folder)("documents"), words=4, percent=85)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return source_mix.mix_sources(spark, FolderTables(spark, folder)("documents"), ["doc_id"])


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document tokenised and packed into training sequences: one row for each piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = sequence_packing.pack_documents(FolderTables(spark, folder)("documents"), tokenizer, ["doc_id"])
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages exported as web archives and read back: what each page's record says."""
    archives = new_work_dir(spark, "archives")
    pages = FolderTables(spark, folder)("pages")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    zstd_archive.write_archives(
        pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("target_uri"), payload.alias("payload")), archives
    )
    return zstd_archive.read_archives(spark, archives).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source in every order of application."""
    tables = FolderTables(spark, folder)
    return filter_audit.audit_filters(tables("documents"), tables("labels"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 likelihood of every document, learned from six sevenths of them; ``held_out`` marks the rest."""
    docs = FolderTables(spark, folder)("documents").withColumn("held_out", F.coalesce(part_of("doc_id", 7) == 2, F.lit(False)))
    return language_model.score_documents(spark, docs, F.col("held_out"), ["doc_id", "held_out"], F.col("doc_id"))
