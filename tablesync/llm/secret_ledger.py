"""Secret scanning over every historical version of a set of files.

Versions are addressed by the SHA-256 of their content.  A ledger table keeps,
for each (content, rule version) pair scanned so far, the secrets found in it;
a scan reads only pairs the ledger lacks and joins the findings back to every
path that ever held the content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists

#: Kind, pattern, group holding the secret, its least length.  Letters of `assign` match in either case.
RULES = [
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        8,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
    ("private_key", re.compile(r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"), 0, 1),
    ("github", re.compile(r"gh[pousr]_[A-Za-z0-9]{36,}"), 0, 40),
    ("slack", re.compile(r"xox[abprs]-[A-Za-z0-9-]{10,}"), 0, 15),
    ("web_token", re.compile(r"eyJ[\w-]{10,}\.[\w-]{10,}\.[\w-]{10,}", re.ASCII), 0, 35),
]
#: Counts as new work for every known content when the rules change.
RULE_VERSION = 1
KINDS = [kind for kind, *_ in RULES]
BASE_KINDS = KINDS[:3]

SPANS = "array<struct<start:int,kind:string,end:int>>"


def find_secrets(text: str) -> list[tuple[int, str, int]]:
    """Spans (start, kind, end) in code points, by start and then by the order of the rules."""
    found = [
        (match.start(), order, match.end())
        for order, (_, pattern, group, least) in enumerate(RULES)
        for match in pattern.finditer(text)
        if len(match[group]) >= least
    ]
    return [(start, KINDS[order], end) for start, order, end in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))
    for batch in batches:
        spans = [
            [{"start": s, "kind": k, "end": e} for s, k, e in find_secrets(text)]
            for text in batch.column("content").to_pylist()
        ]
        yield pa.RecordBatch.from_arrays([batch.column("blob"), pa.array(spans, kind)], ["blob", "spans"])


def scan_versions(
    spark: SparkSession, versions: DataFrame, ledger: str, path: str = "path", content: str = "content"
) -> DataFrame:
    """Findings for every row of ``versions``: its path, content address and secret spans.

    ``ledger`` is a folder in shared storage, created by the first scan and extended by
    later ones.  Each distinct content the ledger lacks for the current rules is read
    once, however many rows hold it.  A null content is empty and has no secrets; rows
    are never dropped, repeated ones and null paths included.
    """
    text = F.coalesce(F.col(content), F.lit(""))
    addressed = versions.select(F.col(path).alias("path"), F.sha2(text, 256).alias("blob"), text.alias("content"))
    unseen = addressed.select("blob", "content")
    if path_exists(spark, ledger):
        known = spark.read.parquet(ledger).where(F.col("rule_version") == RULE_VERSION)
        unseen = unseen.join(known.select("blob"), "blob", "left_anti")
    (
        unseen.dropDuplicates(["blob"])
        .mapInArrow(_scan, f"blob string, spans {SPANS}")
        .withColumn("rule_version", F.lit(RULE_VERSION))
        .write.mode("append")
        .parquet(ledger)
    )
    findings = spark.read.parquet(ledger).where(F.col("rule_version") == RULE_VERSION).drop("rule_version")
    return addressed.select("path", "blob").join(findings, "blob", "left").select("path", "blob", "spans")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def mask_secrets(docs: DataFrame, findings: DataFrame, text: str = "text", mask: str = "<secret>") -> DataFrame:
    """``docs`` with each secret span of their text replaced by ``mask``.

    ``findings`` holds (blob, spans).  Overlapping spans are masked as one.
    Texts without secrets, nulls included, stay as they are.
    """
    hits = findings.where(F.size("spans") > 0).select("blob", F.col("spans").alias("_spans")).dropDuplicates(["blob"])

    @F.pandas_udf("string")
    def masked(texts, spans):
        return texts.combine(spans, lambda t, s: t if s is None else _mask(t, s, mask))

    rows = docs.select(F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("blob"), F.struct("*").alias("_row")).join(hits, "blob", "left")
    return rows.select(*(masked(f"_row.{c}", "_spans").alias(c) if c == text else f"_row.{c}" for c in docs.columns))


def _mask(text: str, spans: list, mask: str) -> str:
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += [text[at : span["start"]], mask]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])
