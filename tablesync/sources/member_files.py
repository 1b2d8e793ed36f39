"""Headerless comma-separated member files: reading, parsing and rejecting lines.

Lines come from CRLF files, so each may end in one carriage return.  Fields are
split on every comma (quotes carry no meaning), in the order
``usrname, id, brand, viplevel, vipstartdate, vipstatus, datestamp``.  The id
becomes a 64-bit integer, or 0 when it is not a number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.marks import INTEGER_TEXT
from tablesync.functions.text import (
    MEMBER_FIELDS,
    field,
    is_seconds_timestamp,
    safe_long,
    split_fields,
    strip_one_cr,
)


def read_member_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw lines of member files as ``file_name, line``, carriage returns kept."""
    raw = spark.read.option("lineSep", "\n").text(paths)
    return raw.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def _fields(lines: DataFrame, line_col: str) -> DataFrame:
    text = strip_one_cr(F.col(line_col))
    return lines.withColumn("__text", text).withColumn("__fields", split_fields(F.col("__text")))


def _member_columns():
    columns = []
    for position, name in enumerate(MEMBER_FIELDS, start=1):
        value = field(F.col("__fields"), position)
        columns.append((safe_long(value) if name == "id" else value).alias(name))
    return columns


def parse_member_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One member row per non-empty line; missing fields are NULL, extra ones ignored."""
    parsed = _fields(lines, line_col).where(F.col("__text") != "")
    return parsed.select(*_member_columns())


def accepted_member_rows(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Member rows of the lines fit to load: non-empty with at least seven fields."""
    parsed = _fields(lines, line_col).where(
        (F.col("__text") != "") & (F.size("__fields") >= len(MEMBER_FIELDS))
    )
    return parsed.select(*_member_columns())


def short_member_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Non-empty lines with fewer than seven fields, which a load sets aside."""
    parsed = _fields(lines, line_col).where(
        (F.col("__text") != "") & (F.size("__fields") < len(MEMBER_FIELDS))
    )
    return parsed.drop("__text", "__fields")


def member_ids(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every line with its id field read as a 64-bit integer, 0 when not a number."""
    parsed = _fields(lines, line_col)
    return parsed.withColumn("id", safe_long(field(F.col("__fields"), 2))).drop("__text", "__fields")


def reject_reason():
    """The first failed check of a split line, NULL when the line is valid."""
    text, fields = F.col("__text"), F.col("__fields")
    return (
        F.when(text == "", F.lit("empty"))
        .when(F.size(fields) != len(MEMBER_FIELDS), F.lit("field_count"))
        .when(~F.coalesce(field(fields, 2).rlike(INTEGER_TEXT), F.lit(False)), F.lit("bad_id"))
        .when(~is_seconds_timestamp(field(fields, 5)), F.lit("bad_time"))
    )


def rejected_member_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that cannot become valid member rows, with the first failing check."""
    checked = _fields(lines, line_col).withColumn("reason", reject_reason())
    return checked.where(F.col("reason").isNotNull()).drop("__text", "__fields")
