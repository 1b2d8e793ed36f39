"""Partition-value and timestamp-text expressions.

A day partition is always ``yyyy-MM-dd`` (in pattern letters ``MM`` is the
month and ``mm`` the minute).  On ``timestamp_ntz`` columns no time zone shifts
any value, whatever the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FORMAT = "yyyy-MM-dd"
SECONDS_FORMAT = "yyyy-MM-dd HH:mm:ss"


def datestamp(ts: Column) -> Column:
    """Day of a timestamp as ``yyyy-MM-dd`` text; NULL stays NULL.

    Written as casts rather than a format pattern: formatting converts a
    zone-free timestamp through the session time zone, which can move wall
    clock times that fall into a daylight-saving gap.
    """
    return F.to_date(ts).cast("string")


def seconds_text(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` text (fraction dropped); NULL stays NULL."""
    return F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 19)


def instant_text(instant: datetime) -> Column:
    """A fixed run instant as ``yyyy-MM-dd HH:mm:ss`` text, the same on every row."""
    return F.lit(instant.strftime("%Y-%m-%d %H:%M:%S"))


def empty_as_null(value: Column) -> Column:
    """NULL for empty partition text, the way a partitioned file table stores it; all else unchanged."""
    return F.when(value.cast("string") != "", value)


def normalize_partition_value(value: Column) -> Column:
    """NULL for NULL, empty or blank partition text; other text unchanged."""
    return F.when(F.trim(value, F.lit(" \t\r\n")) != "", value)
