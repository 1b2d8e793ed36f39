"""VIP membership queries: batch shaping, member files and job settings.

The VIP source keeps its start time as a timestamp and lists the status before
it; the target stores the start as ``yyyy-MM-dd HH:mm:ss`` text, the status
before it, and the day as partition value.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.dates import seconds_text
from tablesync.functions.text import safe_double
from tablesync.operators import merge
from tablesync.operators.transform import align_to_schema, reshape_vip, stamp_rows
from tablesync.plans.common import tables, vip_batch
from tablesync.plans.settings import validate_jobs
from tablesync.sources.extract import lowercase_columns
from tablesync.sources.member_files import member_ids, parse_member_lines, rejected_member_lines

# The VIP batch past the stored mark 'vip_ts', in target layout.
_VIP_BATCH_SQL = """
B AS (
  SELECT USRNAME AS usrname, ID AS id, BRAND AS brand, VIPLEVEL AS viplevel,
         strftime(VIPSTARTDATE, '%Y-%m-%d %H:%M:%S') AS vipstartdate, VIPSTATUS AS vipstatus,
         strftime(VIPSTARTDATE, '%Y-%m-%d') AS datestamp
  FROM vip_source
  WHERE VIPSTARTDATE > (SELECT CAST(trim(mark_text) AS TIMESTAMP) FROM sync_marks WHERE mark_name = 'vip_ts'))
"""


#: Table of all membership versions and the period each was valid.
HISTORY_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in ("usrname", "brand", "viplevel", "vipstatus")]
    + [T.StructField(name, T.TimestampNTZType()) for name in ("valid_from", "valid_to")]
    + [T.StructField("is_current", T.BooleanType())]
)


def membership_versions(members: DataFrame) -> DataFrame:
    """Membership rows of the source or the target as versions that begin with the membership's start.

    A start that is no time of the form ``yyyy-MM-dd HH:mm:ss`` gives NULL.
    """
    rows = lowercase_columns(members)
    start = F.col("vipstartdate")
    if not isinstance(rows.schema["vipstartdate"].dataType, T.StringType):
        start = seconds_text(start)
    valid = F.when(start.rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"), start.try_cast("timestamp_ntz"))
    return rows.select("id", "usrname", "brand", "viplevel", "vipstatus", valid.alias("valid_from"))


def cast_transform_vip_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole VIP source reshaped into the target's column order and types."""
    return reshape_vip(tables(spark, data_dir)("vip_source"))


CAST_TRANSFORM_VIP_BATCH_SQL = """
SELECT USRNAME AS usrname, ID AS id, BRAND AS brand, VIPLEVEL AS viplevel,
       strftime(VIPSTARTDATE, '%Y-%m-%d %H:%M:%S') AS vipstartdate, VIPSTATUS AS vipstatus,
       strftime(VIPSTARTDATE, '%Y-%m-%d') AS datestamp
FROM vip_source
"""


def align_batch_to_target_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The VIP source bound to the target's columns by name and converted to its types."""
    t = tables(spark, data_dir)
    return align_to_schema(lowercase_columns(t("vip_source")), t("vip_target").schema)


ALIGN_BATCH_TO_TARGET_SCHEMA_SQL = """
SELECT USRNAME AS usrname, ID AS id, BRAND AS brand, VIPLEVEL AS viplevel,
       strftime(VIPSTARTDATE, '%Y-%m-%d %H:%M:%S') AS vipstartdate, VIPSTATUS AS vipstatus,
       CAST(NULL AS VARCHAR) AS datestamp
FROM vip_source
"""


def append_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """The VIP table with the incremental batch appended; all rows kept."""
    t = tables(spark, data_dir)
    return merge.append(t("vip_target"), vip_batch(t))


APPEND_UNION_SQL = f"""
WITH {_VIP_BATCH_SQL}
SELECT * FROM vip_target UNION ALL SELECT * FROM B
"""

# Run instant stamped on re-stamped VIP rows.
STAMP_INSTANT = datetime(2017, 3, 20, 9, 30, 0)


def stamp_batch_rows(spark: SparkSession, data_dir: str, instant: datetime = STAMP_INSTANT) -> DataFrame:
    """VIP table rows re-stamped with the run's time as their start."""
    target = tables(spark, data_dir)("vip_target")
    return stamp_rows(target, ["usrname", "id", "brand", "viplevel", "vipstatus"], "vipstartdate", instant)


STAMP_BATCH_ROWS_SQL = """
SELECT usrname, id, brand, viplevel, vipstatus, '2017-03-20 09:30:00' AS vipstartdate FROM vip_target
"""

# ------------------------------------------------------------------ member files

_LINE_FIELDS_SQL = """
L AS (SELECT file_name, line, regexp_replace(line, '\\r$', '') AS text FROM vip_member_lines),
S AS (SELECT *, string_split(text, ',') AS f FROM L)
"""


def safe_to_int_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw member line with its id field as a 64-bit integer, 0 when not a number."""
    return member_ids(tables(spark, data_dir)("vip_member_lines"))


SAFE_TO_INT_IDS_SQL = f"""
WITH {_LINE_FIELDS_SQL}
SELECT file_name, line,
       coalesce(CASE WHEN regexp_matches(f[2], '^-?[0-9]+$') THEN TRY_CAST(f[2] AS BIGINT) END, 0) AS id
FROM S
"""


def safe_to_double_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """VIP levels, which the source keeps as text, as numbers; 0 where the text is none."""
    return tables(spark, data_dir)("vip_source").select("ID", "VIPLEVEL", safe_double(F.col("VIPLEVEL")).alias("level"))


SAFE_TO_DOUBLE_LEVELS_SQL = """
SELECT ID, VIPLEVEL, coalesce(CASE WHEN regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t AS DOUBLE) END, 0.0) AS level
FROM (SELECT ID, VIPLEVEL, regexp_replace(VIPLEVEL, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS t FROM vip_source)
"""


def parse_vip_member_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw member lines parsed into the seven member columns."""
    return parse_member_lines(tables(spark, data_dir)("vip_member_lines"))


PARSE_VIP_MEMBER_LINES_SQL = f"""
WITH {_LINE_FIELDS_SQL}
SELECT f[1] AS usrname,
       coalesce(CASE WHEN regexp_matches(f[2], '^-?[0-9]+$') THEN TRY_CAST(f[2] AS BIGINT) END, 0) AS id,
       f[3] AS brand, f[4] AS viplevel, f[5] AS vipstartdate, f[6] AS vipstatus, f[7] AS datestamp
FROM S WHERE text <> ''
"""


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw member lines that cannot become valid rows, with the reason."""
    rejected = rejected_member_lines(tables(spark, data_dir)("vip_member_lines"))
    return rejected.select("file_name", "line", "reason")


QUARANTINE_INVALID_ROWS_SQL = f"""
WITH {_LINE_FIELDS_SQL},
C AS (
  SELECT file_name, line,
         CASE WHEN text = '' THEN 'empty'
              WHEN len(f) <> 7 THEN 'field_count'
              WHEN NOT coalesce(regexp_matches(f[2], '^-?[0-9]+$'), false) THEN 'bad_id'
              WHEN NOT coalesce(regexp_matches(f[5], '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
                                AND try_strptime(f[5], '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) THEN 'bad_time'
         END AS reason
  FROM S)
SELECT * FROM C WHERE reason IS NOT NULL
"""

# ------------------------------------------------------------------ settings


def validate_job_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every configured job with whether it may run and the first failed check."""
    return validate_jobs(tables(spark, data_dir)("sync_jobs"))


VALIDATE_JOB_SETTINGS_SQL = """
WITH c AS (
  SELECT job_name,
    CASE
      WHEN selection_rule IS NULL OR selection_rule NOT IN ('timestamp', 'int', 'double', 'string', 'day', 'month')
        THEN 'selection_rule'
      WHEN overwrite_flag IS NULL OR lower(overwrite_flag) NOT IN ('true', 'false') THEN 'overwrite_flag'
      WHEN partition_flag IS NULL OR lower(partition_flag) NOT IN ('true', 'false') THEN 'partition_flag'
      WHEN lower(partition_flag) = 'true'
           AND (coalesce(trim(primary_key), '') = '' OR coalesce(trim(partition_column), '') = '')
        THEN 'partition_settings'
      WHEN lower(overwrite_flag) = 'false' AND coalesce(trim(update_column), '') = '' THEN 'update_column'
    END AS reason
  FROM sync_jobs)
SELECT job_name, reason IS NULL AS valid, reason FROM c
"""
