"""Column expressions: mark parsing and selection rules, dates, raw text fields."""

from tablesync.functions.dates import datestamp, normalize_partition_value, seconds_text
from tablesync.functions.marks import (
    RULES,
    MarkError,
    day_bound,
    mark_as_double,
    mark_as_long,
    mark_as_timestamp,
    month_bound,
    newer_than,
    parse_mark,
)
from tablesync.functions.text import safe_long, split_fields, strip_one_cr

__all__ = [
    "RULES",
    "MarkError",
    "datestamp",
    "day_bound",
    "mark_as_double",
    "mark_as_long",
    "mark_as_timestamp",
    "month_bound",
    "newer_than",
    "normalize_partition_value",
    "parse_mark",
    "safe_long",
    "seconds_text",
    "split_fields",
    "strip_one_cr",
]
