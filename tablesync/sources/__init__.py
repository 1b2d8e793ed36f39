"""Sources: folder and catalog tables, extracts, sliced JDBC reads, member files."""

from tablesync.sources.extract import (
    apply_select_list,
    full_extract,
    incremental_extract,
    lowercase_columns,
    resolve_column,
    select_newer,
)
from tablesync.sources.jdbc import extract_in_slices, read_jdbc, slice_predicates
from tablesync.sources.tables import FolderTables, read_catalog_table

__all__ = [
    "FolderTables",
    "apply_select_list",
    "extract_in_slices",
    "full_extract",
    "incremental_extract",
    "lowercase_columns",
    "read_catalog_table",
    "read_jdbc",
    "resolve_column",
    "select_newer",
    "slice_predicates",
]
