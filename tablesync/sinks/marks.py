"""Stored high-water marks in shared storage.

Each mark is a folder of numbered versions; a version is a small text file
holding the mark text.  Writing adds the next version and never replaces a
file, so a crash while storing leaves the previous mark readable, and the
history of a job's progress stays inspectable.  A job can keep its own
progress on a shared starting mark through ``scope``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.session import list_names, read_text, write_text_new

_NAME = re.compile(r"[A-Za-z0-9_.\-]+")


class MarkStore:
    """Marks stored under ``folder``; ``initial`` is a marks table (``mark_name``,
    ``mark_text``) that answers for marks never stored here."""

    def __init__(self, spark: SparkSession, folder: str, initial: DataFrame | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.initial = initial

    def _dir(self, name: str) -> str:
        if not _NAME.fullmatch(name):
            raise ValueError(f"unusable mark name {name!r}")
        return f"{self.folder}/{name}"

    def _versions(self, name: str) -> list[str]:
        return sorted(n for n in list_names(self.spark, self._dir(name)) if n.isdigit())

    def read(self, name: str, scope: str | None = None) -> str | None:
        """Latest text of a mark (the job-scoped one first), None when there is none."""
        for key in ([f"{scope}.{name}"] if scope else []) + [name]:
            versions = self._versions(key)
            if versions:
                return read_text(self.spark, f"{self._dir(key)}/{versions[-1]}")
        if self.initial is not None:
            found = self.initial.where(F.col("mark_name") == name).select("mark_text").collect()
            return found[0][0] if found else None
        return None

    def write(self, name: str, text: str, scope: str | None = None) -> None:
        """Store a new version of a mark."""
        key = f"{scope}.{name}" if scope else name
        versions = self._versions(key)
        number = int(versions[-1]) + 1 if versions else 1
        write_text_new(self.spark, f"{self._dir(key)}/{number:012d}", text)

    def seed(self, marks: DataFrame, name_col: str = "mark_name", text_col: str = "mark_text") -> None:
        """Store the first version of every mark in a small marks table.

        Marks whose text is NULL are left absent: a job with no stored mark
        reads its whole source.
        """
        for row in marks.select(name_col, text_col).collect():
            if row[1] is not None and not self._versions(row[0]):
                self.write(row[0], row[1])
