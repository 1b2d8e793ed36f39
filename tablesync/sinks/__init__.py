"""Sinks: catalog target tables and the stored high-water marks."""

from tablesync.sinks.marks import MarkStore
from tablesync.sinks.table import TargetTable, sql_literal

__all__ = ["MarkStore", "TargetTable", "sql_literal"]
