"""Web archives of Zstandard-compressed records: writing and reading.

An archive starts with a skippable frame that holds a compression dictionary; then
every WARC record is a frame of its own, so a reader can open any record alone.
Spark's text writer puts the frames into files, which makes writes atomic and lets
them reach any store that Spark can write to.  It ends each row with a line feed, so
each row closes with the header of a one-byte skippable frame that takes it in.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SKIPPABLE = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D
PADDING = struct.pack("<II", SKIPPABLE[0], 1)
#: Records at the head of a file that make up its dictionary, and the dictionary's most bytes.
SAMPLE_RECORDS, DICTIONARY_BYTES = 16, 32 << 10
LEVEL = 3

READ_BYTES = 1 << 14

SCHEMA = (
    "record_id string, record_type string, target_uri string, payload_digest string, refers_to string, "
    "payload_bytes long, payload binary"
)

FIELDS = [field.split()[0] for field in SCHEMA.split(", ")]


def record_bytes(row: dict) -> bytes:
    """One WARC/1.1 record: headers, a blank line, the block and two line ends."""
    headers = [
        ("WARC-Type", row["record_type"]),
        ("WARC-Record-ID", row["record_id"]),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Target-URI", row["target_uri"]),
        ("WARC-Refers-To", row["refers_to"]),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(row["hash"])).decode()),
        ("WARC-Payload-Length", row["payload_bytes"]),
        ("Content-Length", len(row["payload"])),
    ]
    lines = [f"{name}: {' '.join(str(value).split())}" for name, value in headers if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + row["payload"] + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of a record; ValueError when headers are missing or a length or digest is wrong."""
    head, blank, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines if ": " in line)
    missing = {"WARC-Type", "WARC-Payload-Digest", "Content-Length"} - headers.keys()
    if not blank or not version.startswith("WARC/") or missing:
        raise ValueError(f"not a WARC record, or without {sorted(missing)}")
    payload = rest[:-4]
    if int(headers["Content-Length"]) != len(payload) or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"block of {len(payload)} bytes, Content-Length {headers['Content-Length']}")
    bare = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != bare:
        raise ValueError(f"payload does not have the digest {bare}")
    return {
        "record_id": headers.get("WARC-Record-ID"),
        "record_type": headers["WARC-Type"],
        "target_uri": headers.get("WARC-Target-URI"),
        "payload_digest": bare,
        "refers_to": headers.get("WARC-Refers-To"),
        "payload_bytes": int(headers.get("WARC-Payload-Length", len(payload))),
        "payload": payload,
    }


def _frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = None
    for batch in batches:
        records = [record_bytes(row) for row in batch.to_pylist()]
        frames = []
        if records and compressor is None:
            sample = b"".join(records[:SAMPLE_RECORDS])[:DICTIONARY_BYTES]
            dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary)
            frames.append(struct.pack("<II", DICTIONARY_MAGIC, len(sample)) + sample + PADDING)
        frames += [compressor.compress(record) + PADDING for record in records]
        yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["value"])


def read_records(archive: bytes) -> Iterator[dict]:
    """The records of one archive file, each from its own frame."""
    decompressor, at, view = zstandard.ZstdDecompressor(), 0, memoryview(archive)
    while at < len(archive):
        if at + 8 > len(archive):
            raise ValueError(f"{len(archive) - at} stray bytes at the end")
        magic, size = struct.unpack_from("<II", archive, at)
        if magic in SKIPPABLE:
            if at + 8 + size > len(archive):
                raise ValueError(f"skippable frame at byte {at} is cut off")
            if magic == DICTIONARY_MAGIC and at == 0:
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(view[8 : 8 + size].tobytes()))
            at += 8 + size
            continue
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if at >= len(archive):
                raise ValueError("the last frame is cut off")
            piece = view[at : at + READ_BYTES]
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield parse_record(b"".join(parts))


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64() if f == "payload_bytes" else pa.binary() if f == "payload" else pa.string() for f in FIELDS]
    schema = pa.schema(list(zip(FIELDS, kinds, strict=True)))
    for batch in batches:
        for archive in batch.column("content"):
            rows = read_records(archive.as_py())
            while some := list(itertools.islice(rows, 500)):
                yield pa.RecordBatch.from_pylist(some, schema)


def write_archives(records: DataFrame, folder: str) -> None:
    """Write ``records`` (record_id, target_uri, payload) as archive files in a new folder.

    Of records with equal payloads the one with the smallest record_id is a response and
    holds the payload; the others are revisits that refer to it.  Rows that share the
    record_id too are of one type.  A null payload is empty; a null record_id or
    target_uri has no header.  The size of a file is that of a Spark partition.
    """
    payload = F.coalesce(F.col("payload"), F.lit(b""))
    addressed = records.select("record_id", "target_uri", payload.alias("payload"), F.sha1(payload).alias("hash"))
    firsts = addressed.groupBy("hash").agg(F.min("record_id").alias("first"))
    revisit = ~F.col("record_id").eqNullSafe(F.col("first"))
    (
        addressed.join(firsts, "hash")
        .select(
            F.col("record_id").cast("string"),
            F.when(revisit, "revisit").otherwise("response").alias("record_type"),
            "target_uri",
            F.when(revisit, F.col("first").cast("string")).alias("refers_to"),
            "hash",
            F.length("payload").alias("payload_bytes"),
            F.when(revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
        )
        .mapInArrow(_frames, "value binary")
        .select(F.col("value").cast("string"))
        .write.text(folder)
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, see ``SCHEMA``; the payload of a revisit is empty.

    Stops with an error at a record whose headers, length or digest are wrong.
    """
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(_records, SCHEMA)
