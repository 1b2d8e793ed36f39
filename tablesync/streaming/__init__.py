"""Structured Streaming syncs: append with quarantine, keyed merges, latest per key."""

from tablesync.streaming.audit_stream import (
    append_with_quarantine,
    await_all,
    compact_to_latest,
    latest_per_key_stream,
    merge_latest_into,
    read_sink,
    read_source_stream,
    upsert_stream,
)

__all__ = [
    "append_with_quarantine",
    "await_all",
    "compact_to_latest",
    "latest_per_key_stream",
    "merge_latest_into",
    "read_sink",
    "read_source_stream",
    "upsert_stream",
]
