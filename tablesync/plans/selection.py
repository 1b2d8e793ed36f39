"""Extract queries: the selection rules, mark parsing and plain extracts.

Each query takes a Spark session and the folder holding the tables.  The
``*_SQL`` constants state the same results in plain SQL over the tables
registered as views under their names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.dates import datestamp
from tablesync.functions.marks import (
    day_bound,
    mark_as_double,
    mark_as_long,
    mark_as_timestamp,
    month_bound,
    newer_than,
    parse_mark,
)
from tablesync.plans.common import audit_rows, stored_mark, tables
from tablesync.sources.extract import full_extract as extract_all
from tablesync.sources.extract import lowercase_columns, select_newer
from tablesync.sources.jdbc import extract_balanced, extract_in_slices

# ------------------------------------------------------------------ rules


def since_timestamp(spark: SparkSession, data_dir: str, mark_name: str = "audit_ts") -> DataFrame:
    """Audit source rows changed strictly after a timestamp mark."""
    t = tables(spark, data_dir)
    return select_newer(t("audit_source"), "CREATED", "timestamp", stored_mark(t, mark_name))


SINCE_TIMESTAMP_SQL = """
SELECT * FROM audit_source
WHERE CREATED > (SELECT CAST(trim(mark_text) AS TIMESTAMP) FROM sync_marks WHERE mark_name = 'audit_ts')
"""


def since_int(spark: SparkSession, data_dir: str, mark_name: str = "audit_id_int") -> DataFrame:
    """Audit source rows whose id exceeds a 64-bit integer mark."""
    t = tables(spark, data_dir)
    return select_newer(t("audit_source"), "AUDIT_ID", "int", stored_mark(t, mark_name))


SINCE_INT_SQL = """
SELECT * FROM audit_source
WHERE AUDIT_ID > (SELECT CAST(trim(mark_text) AS BIGINT) FROM sync_marks WHERE mark_name = 'audit_id_int')
"""


def since_double(spark: SparkSession, data_dir: str, mark_name: str = "audit_id_double") -> DataFrame:
    """Audit source rows whose id, as a double, exceeds a decimal mark."""
    t = tables(spark, data_dir)
    return select_newer(t("audit_source"), "AUDIT_ID", "double", stored_mark(t, mark_name))


SINCE_DOUBLE_SQL = """
SELECT * FROM audit_source
WHERE CAST(AUDIT_ID AS DOUBLE) >
      (SELECT CAST(trim(mark_text) AS DOUBLE) FROM sync_marks WHERE mark_name = 'audit_id_double')
"""


def since_string(spark: SparkSession, data_dir: str, mark_name: str = "vip_name") -> DataFrame:
    """VIP source rows whose handle sorts after a text mark, in code-point order."""
    t = tables(spark, data_dir)
    return select_newer(t("vip_source"), "USRNAME", "string", stored_mark(t, mark_name))


SINCE_STRING_SQL = """
SELECT * FROM vip_source
WHERE USRNAME > (SELECT mark_text FROM sync_marks WHERE mark_name = 'vip_name')
"""


def since_string_source_order(spark: SparkSession, data_dir: str, mark_name: str = "vip_name") -> DataFrame:
    """Audit source rows whose handle sorts after a text mark in linguistic order, case ignored."""
    t = tables(spark, data_dir)
    return select_newer(t("audit_source"), "USERNAME", "string", stored_mark(t, mark_name), collation="UNICODE_CI")


def since_day(spark: SparkSession, data_dir: str, mark_name: str = "audit_day") -> DataFrame:
    """Audit rows from the whole day of the mark onward."""
    t = tables(spark, data_dir)
    return select_newer(t("audit_source"), "CREATED", "day", stored_mark(t, mark_name))


SINCE_DAY_SQL = """
SELECT * FROM audit_source
WHERE CREATED > (SELECT CAST(CAST(CAST(trim(mark_text) AS TIMESTAMP) AS DATE) AS TIMESTAMP) - INTERVAL 1 SECOND
                 FROM sync_marks WHERE mark_name = 'audit_day')
"""


def since_month(spark: SparkSession, data_dir: str, mark_name: str = "audit_month") -> DataFrame:
    """Audit rows from the start of the month holding the day before the mark."""
    t = tables(spark, data_dir)
    return select_newer(t("audit_source"), "CREATED", "month", stored_mark(t, mark_name))


SINCE_MONTH_SQL = """
SELECT * FROM audit_source
WHERE CREATED > (SELECT CAST(date_trunc('month', CAST(CAST(trim(mark_text) AS TIMESTAMP) AS DATE) - INTERVAL 1 DAY)
                             AS TIMESTAMP) - INTERVAL 1 SECOND
                 FROM sync_marks WHERE mark_name = 'audit_month')
"""


def since_without_mark(spark: SparkSession, data_dir: str, mark_name: str = "empty") -> DataFrame:
    """Incremental extract whose stored mark is missing: every row is read."""
    t = tables(spark, data_dir)
    return select_newer(t("audit_source"), "CREATED", "timestamp", stored_mark(t, mark_name))


SINCE_WITHOUT_MARK_SQL = "SELECT * FROM audit_source"

# ------------------------------------------------------------------ marks

_MARK_TRIM = r"regexp_replace(mark_text, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')"


def parse_mark_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored mark read as a timestamp, a 64-bit integer and a double."""
    marks = tables(spark, data_dir)("sync_marks")
    text = F.col("mark_text")
    return marks.select(
        "mark_name",
        mark_as_timestamp(text).alias("as_timestamp"),
        mark_as_long(text).alias("as_long"),
        mark_as_double(text).alias("as_double"),
    )


PARSE_MARK_TEXT_SQL = f"""
WITH m AS (SELECT mark_name, {_MARK_TRIM} AS t FROM sync_marks)
SELECT mark_name,
       CASE WHEN regexp_matches(t, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?$')
            THEN TRY_CAST(t AS TIMESTAMP) END AS as_timestamp,
       CASE WHEN regexp_matches(t, '^-?[0-9]+$') THEN TRY_CAST(t AS BIGINT) END AS as_long,
       CASE WHEN regexp_matches(t, '^-?[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST(t AS DOUBLE) END AS as_double
FROM m
"""


def selection_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day and month re-read bounds of every stored timestamp mark."""
    marks = tables(spark, data_dir)("sync_marks")
    parsed = marks.select("mark_name", mark_as_timestamp(F.col("mark_text")).alias("mark"))
    return parsed.where(F.col("mark").isNotNull()).select(
        "mark_name", "mark", day_bound(F.col("mark")).alias("day_bound"), month_bound(F.col("mark")).alias("month_bound")
    )


SELECTION_BOUNDS_SQL = f"""
WITH m AS (SELECT mark_name, {_MARK_TRIM} AS t FROM sync_marks),
     p AS (SELECT mark_name,
                  CASE WHEN regexp_matches(t, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?$')
                       THEN TRY_CAST(t AS TIMESTAMP) END AS mark
           FROM m)
SELECT mark_name, mark,
       CAST(CAST(mark AS DATE) AS TIMESTAMP) - INTERVAL 1 SECOND AS day_bound,
       CAST(date_trunc('month', CAST(mark AS DATE) - INTERVAL 1 DAY) AS TIMESTAMP) - INTERVAL 1 SECOND AS month_bound
FROM p WHERE mark IS NOT NULL
"""

# Marks advanced by the incremental jobs: mark, source table, update column, rule.
ADVANCED_MARKS = (
    ("audit_ts", "audit_source", "CREATED", "timestamp"),
    ("audit_day", "audit_source", "CREATED", "day"),
    ("audit_month", "audit_source", "CREATED", "month"),
    ("vip_ts", "vip_source", "VIPSTARTDATE", "timestamp"),
)


def advance_mark(spark: SparkSession, data_dir: str, marks=ADVANCED_MARKS) -> DataFrame:
    """New high-water mark of each incremental job after loading its batch.

    The greatest update value among rows past the mark's bound, never below
    the old mark.  Each source table is scanned once for all its marks.
    """
    t = tables(spark, data_dir)
    by_source: dict[str, list] = {}
    for name, table, column, rule in marks:
        by_source.setdefault(table, []).append((name, column, rule, parse_mark(stored_mark(t, name), rule)))
    parts = []
    for table, specs in by_source.items():
        source = t(table)
        newest = []
        for name, column, rule, value in specs:
            passing = newer_than(F.col(column), value, rule)
            old = F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
            best = F.greatest(F.max(F.when(passing, F.col(column))), old)
            newest.append(F.struct(F.lit(name).alias("mark_name"), best.alias("mark_value")))
        parts.append(source.agg(F.array(*newest).alias("m")).select(F.explode("m").alias("m")).select("m.*"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


ADVANCE_MARK_SQL = """
WITH m AS (SELECT mark_name, CAST(trim(mark_text) AS TIMESTAMP) AS ts FROM sync_marks
           WHERE mark_name IN ('audit_ts', 'audit_day', 'audit_month', 'vip_ts')),
b AS (
  SELECT mark_name, ts,
         CASE mark_name
           WHEN 'audit_day' THEN CAST(CAST(ts AS DATE) AS TIMESTAMP) - INTERVAL 1 SECOND
           WHEN 'audit_month' THEN CAST(date_trunc('month', CAST(ts AS DATE) - INTERVAL 1 DAY) AS TIMESTAMP) - INTERVAL 1 SECOND
           ELSE ts END AS bound
  FROM m),
n AS (
  SELECT b.mark_name, b.ts,
         CASE WHEN b.mark_name = 'vip_ts'
              THEN (SELECT max(VIPSTARTDATE) FROM vip_source WHERE VIPSTARTDATE > b.bound)
              ELSE (SELECT max(CREATED) FROM audit_source WHERE CREATED > b.bound) END AS newest
  FROM b)
SELECT mark_name, CASE WHEN newest IS NOT NULL AND newest > ts THEN newest ELSE ts END AS mark_value FROM n
"""

# ------------------------------------------------------------------ extracts


def full_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every audit source row as the loader shapes it, day partition derived."""
    return audit_rows(extract_all(spark, tables(spark, data_dir)("audit_source")))


FULL_EXTRACT_SQL = """
SELECT AUDIT_ID AS audit_id, USERNAME AS username, CREATED AS created, CREATED_BY AS created_by,
       INTERNAL_MESSAGE AS internal_message, EXTERNAL_MESSAGE AS external_message,
       LOCKED_UNTIL AS locked_until, CATEGORY AS category, UNLOCK_BY AS unlock_by, BRAND AS brand,
       AUDIT_CREATED_BY_MODULE AS audit_created_by_module, strftime(CREATED, '%Y-%m-%d') AS datestamp
FROM audit_source
"""


def parallel_range_extract(
    spark: SparkSession, data_dir: str, slices: int = 8, lower: int | None = None, upper: int | None = None
) -> DataFrame:
    """The whole audit source read as range slices of AUDIT_ID.

    Without explicit bounds they are taken from the id range, so the slices
    are of similar width; rows outside the bounds and NULL ids still land in
    the first or last slice.
    """
    source = tables(spark, data_dir)("audit_source")
    if lower is None or upper is None:
        low, high = source.agg(F.min("AUDIT_ID"), F.max("AUDIT_ID")).first()
        lower = low if lower is None else lower
        upper = (high + 1) if upper is None and high is not None else upper
    if lower is None or upper is None:
        return source
    return extract_in_slices(source, "AUDIT_ID", lower, upper, slices)


PARALLEL_RANGE_EXTRACT_SQL = "SELECT * FROM audit_source"


def balanced_range_extract(spark: SparkSession, data_dir: str, slices: int = 16) -> DataFrame:
    """The whole audit source in id ranges of about equal row count; ``slice`` numbers the range."""
    return extract_balanced(tables(spark, data_dir)("audit_source"), "AUDIT_ID", slices)


def preview_first_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """A repeatable preview: the first ``n`` audit source rows by id, then time."""
    source = tables(spark, data_dir)("audit_source")
    return source.orderBy(F.col("AUDIT_ID").asc(), F.col("CREATED").asc_nulls_first()).limit(n)


PREVIEW_FIRST_ROWS_SQL = """
SELECT * FROM audit_source ORDER BY AUDIT_ID, CREATED NULLS FIRST LIMIT 20
"""


def derive_datestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text and date partition values of every audit source row."""
    source = tables(spark, data_dir)("audit_source")
    created = F.col("CREATED")
    return source.select("AUDIT_ID", "CREATED", datestamp(created).alias("datestamp"), F.to_date(created).alias("day"))


DERIVE_DATESTAMP_SQL = """
SELECT AUDIT_ID, CREATED, strftime(CREATED, '%Y-%m-%d') AS datestamp, CAST(CREATED AS DATE) AS day
FROM audit_source
"""


def lowercase_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The VIP source with every column name lower-cased."""
    return lowercase_columns(tables(spark, data_dir)("vip_source"))


LOWERCASE_COLUMN_NAMES_SQL = """
SELECT USRNAME AS usrname, ID AS id, BRAND AS brand, VIPLEVEL AS viplevel,
       VIPSTATUS AS vipstatus, VIPSTARTDATE AS vipstartdate
FROM vip_source
"""

