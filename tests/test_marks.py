"""Selection rules and mark parsing."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablesync.functions.marks import (
    MarkError,
    day_bound,
    format_mark,
    mark_as_double,
    mark_as_long,
    mark_as_timestamp,
    month_bound,
    parse_mark,
)
from tablesync.sources.extract import select_newer


def test_parse_timestamp_marks():
    assert parse_mark("2017-03-15 10:00:00.0", "timestamp") == datetime(2017, 3, 15, 10)
    assert parse_mark(" 2017-03-15 10:00:00.5\n", "timestamp") == datetime(2017, 3, 15, 10, 0, 0, 500000)
    assert parse_mark("2017-03-15 10:00:00", "day") == datetime(2017, 3, 15, 10)
    with pytest.raises(MarkError):
        parse_mark("2017-02-30 10:00:00", "timestamp")
    with pytest.raises(MarkError):
        parse_mark("yesterday", "month")


def test_parse_numeric_marks_never_default_to_zero():
    assert parse_mark("3000000500", "int") == 3000000500
    assert parse_mark("3000001200.5", "double") == 3000001200.5
    with pytest.raises(MarkError):
        parse_mark("30009x0000", "int")
    with pytest.raises(MarkError):
        parse_mark("9223372036854775808", "int")
    with pytest.raises(MarkError):
        parse_mark("1.5e3", "double")


def test_string_mark_is_data_and_missing_mark_is_none():
    assert parse_mark("mi'lo", "string") == "mi'lo"
    assert parse_mark(None, "timestamp") is None
    with pytest.raises(MarkError):
        parse_mark("x", "Timestamp")


def test_format_round_trips():
    for value, rule in [(datetime(2017, 3, 15, 10), "timestamp"), (datetime(2017, 1, 1, 0, 0, 0, 5), "day"), (42, "int")]:
        assert parse_mark(format_mark(value, rule), rule) == value


# Boundaries of the day and month re-read rules.
BOUNDS = [
    ("2017-03-15 10:00:00", "2017-03-14 23:59:59", "2017-02-28 23:59:59"),
    ("2017-03-02 00:00:00", "2017-03-01 23:59:59", "2017-02-28 23:59:59"),
    ("2017-03-01 10:00:00", "2017-02-28 23:59:59", "2017-01-31 23:59:59"),
    ("2017-01-01 00:00:00", "2016-12-31 23:59:59", "2016-11-30 23:59:59"),
    ("2016-03-31 00:00:00", "2016-03-30 23:59:59", "2016-02-29 23:59:59"),
]


def test_day_and_month_bounds(spark):
    df = spark.createDataFrame([(m,) for m, _, _ in BOUNDS], "m string").select(
        "m",
        F.date_format(day_bound(F.col("m").cast("timestamp_ntz")), "yyyy-MM-dd HH:mm:ss").alias("d"),
        F.date_format(month_bound(F.col("m").cast("timestamp_ntz")), "yyyy-MM-dd HH:mm:ss").alias("mo"),
    )
    got = {r["m"]: (r["d"], r["mo"]) for r in df.collect()}
    assert got == {m: (d, mo) for m, d, mo in BOUNDS}


def _python_bounds(mark: datetime):
    day = datetime.combine(mark.date(), datetime.min.time()) - timedelta(seconds=1)
    first = (mark - timedelta(days=1)).date().replace(day=1)
    return day, datetime.combine(first, datetime.min.time()) - timedelta(seconds=1)


@settings(max_examples=30, deadline=None)
@given(st.dates(min_value=date(1971, 1, 1), max_value=date(2049, 12, 31)), st.integers(0, 86399))
def test_bounds_agree_with_calendar_arithmetic(spark, day, seconds):
    mark = datetime.combine(day, datetime.min.time()) + timedelta(seconds=seconds)
    row = spark.range(1).select(
        day_bound(F.lit(mark.isoformat(sep=" ")).cast("timestamp_ntz")).alias("d"),
        month_bound(F.lit(mark.isoformat(sep=" ")).cast("timestamp_ntz")).alias("m"),
    ).first()
    assert (row["d"], row["m"]) == _python_bounds(mark)


def test_mark_columns_parse_odd_text(spark):
    # Odd stored marks, made up for the test.
    texts = ["2017-03-15 10:00:00.0", " 2017-03-15 10:00:00.0\n", "3000000500", "3000001200.5", "mi'lo",
             "30009x0000", "2017-13-01 00:00:00", None, "-12", "99999999999999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", mark_as_timestamp(F.col("t")).alias("ts"), mark_as_long(F.col("t")).alias("l"),
        mark_as_double(F.col("t")).alias("d"))
    got = {r["t"]: (r["ts"], r["l"], r["d"]) for r in df.collect()}
    assert got["2017-03-15 10:00:00.0"] == (datetime(2017, 3, 15, 10), None, None)
    assert got[" 2017-03-15 10:00:00.0\n"][0] == datetime(2017, 3, 15, 10)
    assert got["3000000500"] == (None, 3000000500, 3000000500.0)
    assert got["3000001200.5"] == (None, None, 3000001200.5)
    assert got["mi'lo"] == (None, None, None)
    assert got["30009x0000"] == (None, None, None)
    assert got["2017-13-01 00:00:00"] == (None, None, None)
    assert got[None] == (None, None, None)
    assert got["-12"] == (None, -12, -12.0)
    assert got["99999999999999999999"][1] is None


def test_selection_is_strict_and_skips_null(spark):
    df = spark.createDataFrame(
        [(1, "2017-03-15 10:00:00"), (2, "2017-03-15 10:00:00.5"), (3, None), (4, "2017-03-14 23:59:59"),
         (5, "2017-03-14 23:59:59.5"), (6, "2017-01-31 23:59:59"), (7, "2017-02-01 00:00:00")],
        "id int, u string",
    ).withColumn("u", F.col("u").cast("timestamp_ntz"))

    def ids(selected):
        return sorted(r["id"] for r in selected.collect())

    assert ids(select_newer(df, "U", "timestamp", "2017-03-15 10:00:00.0")) == [2]
    assert ids(select_newer(df, "u", "day", "2017-03-15 10:00:00")) == [1, 2, 5]
    assert ids(select_newer(df, "u", "month", "2017-03-01 10:00:00")) == [1, 2, 4, 5, 7]
    assert ids(select_newer(df, "u", "timestamp", None)) == [1, 2, 3, 4, 5, 6, 7]


def test_int_and_string_rules(spark):
    df = spark.createDataFrame([(3000000499, "mi'lo"), (3000000501, "mi'lp"), (None, "Milo"), (5, " zed")],
                               "id bigint, name string")
    assert [r["id"] for r in select_newer(df, "id", "int", "3000000500").collect()] == [3000000501]
    assert [r["name"] for r in select_newer(df, "name", "string", "mi'lo").collect()] == ["mi'lp"]
    with pytest.raises(MarkError):
        select_newer(df, "id", "int", "30009x0000")


def test_mark_filter_reaches_parquet_scan(spark, sf001):
    source = spark.read.parquet(f"{sf001}/audit_source.parquet")
    plan = select_newer(source, "CREATED", "month", "2017-03-01 10:00:00")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(CREATED), GreaterThan(CREATED,2017-01-31T23:59:59)]" in plan


def test_partition_text_ignores_session_time_zone(spark):
    from tablesync.functions.dates import datestamp, seconds_text

    saved = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2017-03-12 02:30:00.25",), ("2016-12-31 23:59:59",), (None,)], "t string")
        ts = F.col("t").cast("timestamp_ntz")
        got = [(r[0], r[1]) for r in df.select(datestamp(ts), seconds_text(ts)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)
    assert got == [("2017-03-12", "2017-03-12 02:30:00"), ("2016-12-31", "2016-12-31 23:59:59"), (None, None)]


def test_text_marks_in_the_order_of_the_source(spark):
    names = ["mi'lo", "MI'LO", "mi'lo ", " zz", "mi", "mi9", "mia", "MÍ'lo", "Z", "ä", None, "_z"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    found = {r["name"] for r in select_newer(df, "name", "string", "mi'lo", collation="UNICODE_CI").collect()}
    # spaces and punctuation come before digits, digits before letters
    assert found == {"mi'lo ", "mi9", "mia", "MÍ'lo", "Z"}
