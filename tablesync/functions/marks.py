"""High-water marks: parsing stored mark text and the six selection rules.

A mark is the first line of a small text file (or a row of a marks table).  The
selection rules compare the source's update column with it:

* ``timestamp``: strictly after the mark (fractional seconds kept);
* ``int``: strictly greater as a 64-bit integer;
* ``double``: strictly greater as a double;
* ``string``: strictly greater in code-point order, nothing trimmed;
* ``day``: strictly after the midnight that starts the mark's day minus one
  second, so the whole day of the mark is read again;
* ``month``: strictly after the first midnight of the month holding the day
  before the mark, minus one second, so a whole month is read again.

Rows whose update value is NULL never qualify.  Bounds are built as Spark
expressions over a literal; Catalyst folds them to one constant, which is then
pushed into the source scan.
"""

from __future__ import annotations

import math
import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Selection rule names, compared case-sensitively.
RULES = ("timestamp", "int", "double", "string", "day", "month")

# yyyy-MM-dd HH:mm:ss with an optional fraction of up to six digits.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
# An optional minus sign followed by digits.
INTEGER_TEXT = r"^-?[0-9]+\z"
# An optional minus sign, digits and an optional fraction.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"

# Characters trimmed from both ends of a stored mark: spaces, tabs, line breaks.
_TRIM = r"^[ \t\r\n]+|[ \t\r\n]+\z"

_PY_TIMESTAMP = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?")
_PY_INTEGER = re.compile(r"-?[0-9]+")
_PY_DECIMAL = re.compile(r"-?[0-9]+(\.[0-9]+)?(E-?[0-9]+)?")
_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1


class MarkError(ValueError):
    """A stored mark or a selection rule cannot be used; the job must stop."""


# ---------------------------------------------------------------- columns


def trim_mark(text: Column) -> Column:
    """Trim spaces, tabs and line breaks from both ends of a mark text."""
    return F.regexp_replace(text, _TRIM, "")


def mark_as_timestamp(text: Column) -> Column:
    """The trimmed text as ``timestamp_ntz`` when it has the timestamp shape, else NULL."""
    t = trim_mark(text)
    return F.when(t.rlike(TIMESTAMP_TEXT), t.try_cast("timestamp_ntz"))


def mark_as_long(text: Column) -> Column:
    """The trimmed text as a 64-bit integer when it is digits that fit, else NULL."""
    t = trim_mark(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def mark_as_double(text: Column) -> Column:
    """The trimmed text as a double when it is a plain decimal number, else NULL."""
    t = trim_mark(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def day_bound(ts: Column) -> Column:
    """Midnight starting the day of ``ts``, minus one second (``timestamp_ntz``)."""
    return F.to_date(ts).cast("timestamp_ntz") - F.expr("INTERVAL 1 SECOND")


def month_bound(ts: Column) -> Column:
    """First midnight of the month holding ``ts`` minus one day, minus one second."""
    day_before = F.date_sub(F.to_date(ts), 1)
    return F.trunc(day_before, "month").cast("timestamp_ntz") - F.expr("INTERVAL 1 SECOND")


# ---------------------------------------------------------------- scalars


def check_rule(rule: str) -> str:
    if rule not in RULES:
        raise MarkError(f"unknown selection rule {rule!r}; expected one of {', '.join(RULES)}")
    return rule


def parse_mark(text: str | None, rule: str):
    """Parse stored mark text into the typed value the rule compares with.

    Returns None when there is no mark (the extract then reads everything).
    Raises :class:`MarkError` for text the rule cannot read; a malformed mark
    never turns into 0.
    """
    check_rule(rule)
    if text is None:
        return None
    value = text.strip(" \t\r\n")
    if rule in ("timestamp", "day", "month"):
        if not _PY_TIMESTAMP.fullmatch(value):
            raise MarkError(f"mark {text!r} is not a timestamp")
        try:
            return datetime.fromisoformat(_six_digit_fraction(value))
        except ValueError as exc:
            raise MarkError(f"mark {text!r} is not a valid timestamp") from exc
    if rule == "int":
        if not _PY_INTEGER.fullmatch(value):
            raise MarkError(f"mark {text!r} is not an integer")
        number = int(value)
        if not _LONG_MIN <= number <= _LONG_MAX:
            raise MarkError(f"mark {text!r} does not fit 64 bits")
        return number
    if rule == "double":
        if not _PY_DECIMAL.fullmatch(value):
            raise MarkError(f"mark {text!r} is not a decimal number")
        return float(value)
    return text


def _six_digit_fraction(value: str) -> str:
    if "." in value:
        head, frac = value.split(".", 1)
        return f"{head}.{frac.ljust(6, '0')}"
    return value


def mark_literal(value, rule: str) -> Column:
    """A typed literal for a parsed mark; timestamps are ``timestamp_ntz``."""
    if rule in ("timestamp", "day", "month"):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    if rule == "int":
        return F.lit(value).cast("bigint")
    if rule == "double":
        return F.lit(value).cast("double")
    return F.lit(value).cast("string")


def selection_bound(value, rule: str) -> Column:
    """The literal bound a row's update value must strictly exceed."""
    mark = mark_literal(value, rule)
    if rule == "day":
        return day_bound(mark)
    if rule == "month":
        return month_bound(mark)
    return mark


def newer_than(update: Column, value, rule: str, update_type: str | None = None) -> Column:
    """Predicate ``update > bound`` for a parsed mark; NULL updates never pass.

    The bare column is compared with a folded literal so the predicate reaches
    the source scan.  ``update_type`` is ``timestamp`` for a zoned column, so the
    bound is cast to it rather than the column, and ``number`` for a whole number.
    """
    bound = selection_bound(value, check_rule(rule))
    if rule == "double":
        exact = update.cast("double") > bound
        if update_type != "number":
            return exact
        # a looser bound on the bare column reaches the scan
        return (update >= F.lit(math.floor(value - 1 - abs(value) * 1e-15)).cast("decimal(38,0)")) & exact
    if rule in ("timestamp", "day", "month") and update_type == "timestamp":
        return update > bound.cast("timestamp")
    return update > bound


def format_mark(value, rule: str) -> str:
    """Text to store for a mark value, readable again by :func:`parse_mark`."""
    if isinstance(value, datetime):
        text = value.isoformat(sep=" ")
        return text if value.microsecond else text + ".0"
    return str(value).replace("e+", "E").replace("e", "E") if isinstance(value, float) else str(value)


def newest_text(update: Column, rule: str) -> Column:
    """The greatest update value as mark text, built by Spark so that no other time zone shifts it.

    Timestamps are wall-clock times of the session's zone; a fractional number under the
    ``int`` rule is rounded down, so its row is read again rather than lost.
    A NaN is no progress and never becomes the mark.
    """
    newest = F.max(update)
    if rule in ("int", "double"):
        newest = F.max(F.when(~F.isnan(update.cast("double")), update))
    if rule in ("timestamp", "day", "month"):
        text = newest.cast("timestamp_ntz").cast("string")
        return F.when(text.contains("."), text).otherwise(F.concat(text, F.lit(".0")))
    if rule == "int":
        return F.floor(newest).cast("string")
    if rule == "double":
        return newest.cast("double").cast("string")
    return F.collate(newest.cast("string"), "UTF8_BINARY")
