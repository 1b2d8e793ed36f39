"""Column expressions for raw delimited member lines and safe number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablesync.functions.marks import INTEGER_TEXT

# The seven fields of a member line, in file order.
MEMBER_FIELDS = ("usrname", "id", "brand", "viplevel", "vipstartdate", "vipstatus", "datestamp")

# An optional sign, digits with an optional decimal point, an optional exponent.
DECIMAL_TEXT = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# yyyy-MM-dd HH:mm:ss exactly, no fraction.
SECONDS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def strip_one_cr(line: Column) -> Column:
    """Remove one trailing carriage return, as left by CRLF files."""
    return F.regexp_replace(line, "\r\\z", "")


def split_fields(line: Column) -> Column:
    """Split on every comma, keeping empty trailing fields; quotes mean nothing."""
    return F.split(line, ",", -1)


def field(fields: Column, position: int) -> Column:
    """Field ``position`` (1-based) of a split line, NULL when the line is shorter."""
    return F.get(fields, position - 1)


def safe_long(text: Column) -> Column:
    """The text as a 64-bit integer when it is an optional minus and digits that fit, else 0."""
    return F.coalesce(F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint")), F.lit(0).cast("bigint"))


def safe_double(text: Column) -> Column:
    """The text, without spaces, tabs and line breaks around it, as a double when it is a decimal number, else 0.0."""
    number = F.trim(text, F.lit(" \t\r\n"))
    return F.coalesce(F.when(number.rlike(DECIMAL_TEXT), number.try_cast("double")), F.lit(0.0))


def is_seconds_timestamp(text: Column) -> Column:
    """True when the text is a real date and time written as yyyy-MM-dd HH:mm:ss."""
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.coalesce(text.rlike(SECONDS_TEXT) & parsed.isNotNull(), F.lit(False))
