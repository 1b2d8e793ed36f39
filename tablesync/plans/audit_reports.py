"""Audit table reports: what an incremental load would change, and how the
analytical table differs from the source.

The incremental batch is the audit source past the stored mark ``audit_ts``,
with lower-case names and the day partition derived from ``created``.  The
table after an upsert, R, is the audit table less every row whose key
arrives, plus the whole batch.  Empty partition text counts as NULL and NULL
is one partition value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.functions.dates import normalize_partition_value
from tablesync.functions.marks import newer_than, parse_mark
from tablesync.operators import checks, merge
from tablesync.plans.common import AUDIT_KEY, PARTITION, audit_batch, audit_target, stored_mark, tables
from tablesync.plans.vip import membership_versions

# The incremental audit batch in SQL: rows past the stored mark, shaped for the target.
_BATCH_SQL = """
B AS (
  SELECT AUDIT_ID AS audit_id, USERNAME AS username, CREATED AS created, CREATED_BY AS created_by,
         INTERNAL_MESSAGE AS internal_message, EXTERNAL_MESSAGE AS external_message,
         LOCKED_UNTIL AS locked_until, CATEGORY AS category, UNLOCK_BY AS unlock_by, BRAND AS brand,
         AUDIT_CREATED_BY_MODULE AS audit_created_by_module, strftime(CREATED, '%Y-%m-%d') AS datestamp
  FROM audit_source
  WHERE CREATED > (SELECT CAST(trim(mark_text) AS TIMESTAMP) FROM sync_marks WHERE mark_name = 'audit_ts')),
T AS (SELECT * REPLACE (NULLIF(datestamp, '') AS datestamp) FROM audit_target),
R AS (SELECT * FROM T WHERE NOT EXISTS (SELECT 1 FROM B WHERE B.audit_id = T.audit_id)
      UNION ALL SELECT * FROM B)
"""


def upsert_inputs(spark: SparkSession, data_dir: str, mark_name: str = "audit_ts"):
    t = tables(spark, data_dir)
    return audit_target(t), audit_batch(t, mark_name)


def affected_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target partitions holding any key that arrives in the incremental batch."""
    target, batch = upsert_inputs(spark, data_dir)
    return merge.affected_partitions(target, batch, [AUDIT_KEY], PARTITION)


AFFECTED_PARTITIONS_SQL = f"""
WITH {_BATCH_SQL}
SELECT DISTINCT datestamp FROM T WHERE audit_id IN (SELECT audit_id FROM B)
"""


def emptied_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partitions the incremental upsert leaves with no rows."""
    target, batch = upsert_inputs(spark, data_dir)
    return merge.emptied_partitions(target, batch, [AUDIT_KEY], PARTITION)


EMPTIED_PARTITIONS_SQL = f"""
WITH {_BATCH_SQL}
SELECT DISTINCT datestamp FROM T
WHERE NOT EXISTS (SELECT 1 FROM R WHERE R.datestamp IS NOT DISTINCT FROM T.datestamp)
"""


def partition_counts_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per partition before and after the incremental upsert."""
    target, batch = upsert_inputs(spark, data_dir)
    after = merge.upsert(target, batch, [AUDIT_KEY])
    return merge.partition_counts(target, after, PARTITION)


PARTITION_COUNTS_BEFORE_AFTER_SQL = f"""
WITH {_BATCH_SQL},
before_counts AS (SELECT datestamp, count(*) AS n FROM T GROUP BY datestamp),
after_counts AS (SELECT datestamp, count(*) AS n FROM R GROUP BY datestamp)
SELECT coalesce(x.datestamp, y.datestamp) AS datestamp,
       coalesce(x.n, 0) AS rows_before, coalesce(y.n, 0) AS rows_after
FROM before_counts x FULL OUTER JOIN after_counts y ON x.datestamp IS NOT DISTINCT FROM y.datestamp
"""


def moved_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose incremental update moves them to another partition."""
    target, batch = upsert_inputs(spark, data_dir)
    return merge.moved_rows(target, batch, [AUDIT_KEY], PARTITION)


MOVED_ROWS_REPORT_SQL = f"""
WITH {_BATCH_SQL}
SELECT DISTINCT T.audit_id, T.datestamp AS old_datestamp, B.datestamp AS new_datestamp
FROM T JOIN B ON T.audit_id = B.audit_id
WHERE T.datestamp IS DISTINCT FROM B.datestamp
"""


def purge_superseded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target rows whose key does not arrive in the incremental batch."""
    t = tables(spark, data_dir)
    return merge.purge_superseded(t("audit_target"), audit_batch(t), [AUDIT_KEY])


PURGE_SUPERSEDED_SQL = f"""
WITH {_BATCH_SQL}
SELECT * FROM audit_target t WHERE NOT EXISTS (SELECT 1 FROM B WHERE B.audit_id = t.audit_id)
"""


def purge_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target rows whose (audit_id, brand) pair does not arrive in the batch."""
    t = tables(spark, data_dir)
    return merge.purge_superseded(t("audit_target"), audit_batch(t), ["audit_id", "brand"])


PURGE_COMPOSITE_KEY_SQL = f"""
WITH {_BATCH_SQL}
SELECT * FROM audit_target t
WHERE NOT EXISTS (SELECT 1 FROM B WHERE B.audit_id = t.audit_id AND B.brand = t.brand)
"""


def batch_landed_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every batch row is in the table after the upsert, by key and update time."""
    target, batch = upsert_inputs(spark, data_dir)
    after = merge.upsert(target, batch, [AUDIT_KEY])
    return checks.batch_landed(after, batch, [AUDIT_KEY], "created")


BATCH_LANDED_CHECK_SQL = f"""
WITH {_BATCH_SQL},
s AS (SELECT count(*) AS batch_rows,
             count(*) FILTER (WHERE EXISTS (SELECT 1 FROM R WHERE R.audit_id = B.audit_id AND R.created = B.created))
               AS landed_rows
      FROM B)
SELECT batch_rows, landed_rows, batch_rows = landed_rows AS passed FROM s
"""

# ------------------------------------------------------------------ table health


def key_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows against exact distinct keys of the audit table."""
    return checks.key_uniqueness(tables(spark, data_dir)("audit_target"), [AUDIT_KEY], dense=True)


KEY_UNIQUENESS_CHECK_SQL = """
SELECT count(*) AS rows, count(DISTINCT audit_id) AS distinct_keys,
       count(*) = count(DISTINCT audit_id) AS "unique"
FROM audit_target
"""


def approx_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-pass estimate of whether the audit table's key is unique."""
    return checks.approx_key_uniqueness(tables(spark, data_dir)("audit_target"), AUDIT_KEY)


def approx_distinct_keys_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and estimated distinct accounts per partition."""
    target = tables(spark, data_dir)("audit_target")
    return checks.approx_distinct_per_partition(target, PARTITION, "username", "approx_accounts")


def duplicate_keys_in_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys stored more than once, with their number of distinct versions."""
    return checks.duplicate_keys(tables(spark, data_dir)("audit_target"), AUDIT_KEY)


DUPLICATE_KEYS_IN_TARGET_SQL = """
WITH v AS (
  SELECT audit_id, username, created, created_by, internal_message, external_message, locked_until,
         category, unlock_by, brand, audit_created_by_module, datestamp, count(*) AS n
  FROM audit_target GROUP BY ALL)
SELECT audit_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions
FROM v GROUP BY audit_id HAVING sum(n) > 1
"""


def deleted_at_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys the audit table still holds that the source no longer has."""
    t = tables(spark, data_dir)
    return checks.deleted_at_source(t("audit_target"), t("audit_source"), AUDIT_KEY, "AUDIT_ID")


DELETED_AT_SOURCE_SQL = """
SELECT audit_id, count(*) AS rows FROM audit_target t
WHERE NOT EXISTS (SELECT 1 FROM audit_source s WHERE s.AUDIT_ID = t.audit_id)
GROUP BY audit_id
"""


def reconcile_source_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every audit key classified as missing, extra, same or stale."""
    t = tables(spark, data_dir)
    return checks.reconcile(t("audit_source"), t("audit_target"), AUDIT_KEY)


_AUDIT_COLUMNS = (
    "audit_id, username, created, created_by, internal_message, external_message, locked_until, "
    "category, unlock_by, brand, audit_created_by_module"
)

RECONCILE_SOURCE_TARGET_SQL = f"""
WITH s AS (SELECT {_AUDIT_COLUMNS}, 1 AS fs, 0 AS ft FROM audit_source),
t AS (SELECT {_AUDIT_COLUMNS}, 0 AS fs, 1 AS ft FROM audit_target),
v AS (SELECT {_AUDIT_COLUMNS}, sum(fs) AS fs, sum(ft) AS ft FROM (SELECT * FROM s UNION ALL SELECT * FROM t)
      GROUP BY {_AUDIT_COLUMNS}),
k AS (SELECT audit_id, CAST(sum(fs) AS BIGINT) AS source_rows, CAST(sum(ft) AS BIGINT) AS target_rows,
             sum(CASE WHEN fs > 0 AND ft = 0 THEN 1 ELSE 0 END) AS only_s,
             sum(CASE WHEN ft > 0 AND fs = 0 THEN 1 ELSE 0 END) AS only_t
      FROM v GROUP BY audit_id)
SELECT audit_id,
       CASE WHEN target_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'extra'
            WHEN only_s = 0 AND only_t = 0 THEN 'same' ELSE 'stale' END AS status,
       source_rows, target_rows
FROM k
"""


def missed_late_rows(spark: SparkSession, data_dir: str, mark_name: str = "audit_ts") -> DataFrame:
    """Source rows at or before the mark (or undated) that the table lacks."""
    t = tables(spark, data_dir)
    source = t("audit_source")
    mark = parse_mark(stored_mark(t, mark_name), "timestamp")
    late = source.where(~F.coalesce(newer_than(F.col("CREATED"), mark, "timestamp"), F.lit(False)))
    return checks.rows_missing_from(late, t("audit_target"))


MISSED_LATE_ROWS_SQL = """
SELECT * FROM audit_source s
WHERE (s.CREATED IS NULL OR s.CREATED <= (SELECT CAST(trim(mark_text) AS TIMESTAMP) FROM sync_marks
                                          WHERE mark_name = 'audit_ts'))
  AND NOT EXISTS (
    SELECT 1 FROM audit_target t
    WHERE t.audit_id IS NOT DISTINCT FROM s.AUDIT_ID AND t.username IS NOT DISTINCT FROM s.USERNAME
      AND t.created IS NOT DISTINCT FROM s.CREATED AND t.created_by IS NOT DISTINCT FROM s.CREATED_BY
      AND t.internal_message IS NOT DISTINCT FROM s.INTERNAL_MESSAGE
      AND t.external_message IS NOT DISTINCT FROM s.EXTERNAL_MESSAGE
      AND t.locked_until IS NOT DISTINCT FROM s.LOCKED_UNTIL AND t.category IS NOT DISTINCT FROM s.CATEGORY
      AND t.unlock_by IS NOT DISTINCT FROM s.UNLOCK_BY AND t.brand IS NOT DISTINCT FROM s.BRAND
      AND t.audit_created_by_module IS NOT DISTINCT FROM s.AUDIT_CREATED_BY_MODULE)
"""


def normalize_partition_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each stored partition text maps to a partition value, with row counts."""
    target = tables(spark, data_dir)("audit_target")
    counts = target.groupBy(F.col(PARTITION).alias("raw_datestamp")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "raw_datestamp", normalize_partition_value(F.col("raw_datestamp")).alias(PARTITION), "rows"
    )


NORMALIZE_PARTITION_VALUES_SQL = """
SELECT datestamp AS raw_datestamp,
       CASE WHEN regexp_matches(datestamp, '^[ \t\r\n]*$') THEN NULL ELSE datestamp END AS datestamp,
       count(*) AS rows
FROM audit_target GROUP BY datestamp
"""

# Partition values read by the partition filter report; None is the NULL partition.
FILTER_PARTITIONS = ("2017-02-28", "2017-03-01", None)


def partition_filter(spark: SparkSession, data_dir: str, values=FILTER_PARTITIONS) -> DataFrame:
    """Rows of the named partitions only, the NULL partition included."""
    target = tables(spark, data_dir)("audit_target")
    return merge.partition_filter(target, PARTITION, list(values))


PARTITION_FILTER_SQL = """
SELECT * REPLACE (NULLIF(datestamp, '') AS datestamp) FROM audit_target
WHERE datestamp IN ('2017-02-28', '2017-03-01') OR datestamp IS NULL OR datestamp = ''
"""


def keep_latest_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows holding the newest update time of their account, all ties kept."""
    return merge.keep_latest(tables(spark, data_dir)("audit_source"), "USERNAME", "CREATED")


KEEP_LATEST_PER_GROUP_SQL = """
SELECT * EXCLUDE (m) FROM (
  SELECT *, max(CREATED) OVER (PARTITION BY USERNAME) AS m FROM audit_source)
WHERE CREATED = m
"""


# ------------------------------------------------------------------ summaries and joins


def daily_summary(audit: DataFrame) -> DataFrame:
    """Rows, distinct accounts and newest entry for each day, brand and category of the audit table."""
    return audit.groupBy(PARTITION, "brand", "category").agg(
        F.count("*").alias("rows"), F.count_distinct("username").alias("accounts"), F.max("created").alias("newest")
    )


def audit_with_vip_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each audit entry with the VIP membership its account held at that time.

    Handles match without outer spaces and with A-Z as a-z.  The newest
    membership start at or before the entry counts; of several with one start
    the greatest id, status and level.  Memberships become periods that do not
    overlap, so each entry meets at most one of them and none is repeated.
    """
    t = tables(spark, data_dir)

    def handle(name):
        return F.translate(F.trim(name), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    members = membership_versions(t("vip_target")).where(F.col("valid_from").isNotNull() & F.col("usrname").isNotNull())
    best = members.groupBy(handle("usrname").alias("handle"), "valid_from").agg(
        F.max(F.struct("id", "vipstatus", "viplevel")).alias("vip")
    )
    until = F.lead("valid_from").over(Window.partitionBy("handle").orderBy("valid_from"))
    periods = best.withColumn("until", until)
    entries = t("audit_target").select("audit_id", "username", "created", "category")
    held = (
        (handle("username") == F.col("handle")) & (F.col("created") >= F.col("valid_from"))
        & (F.col("until").isNull() | (F.col("created") < F.col("until")))
    )
    return entries.join(periods, held, "left").select(
        *entries.columns, F.col("vip.id").alias("vip_id"), F.col("valid_from").alias("vip_since"), "vip.vipstatus", "vip.viplevel"
    )


AUDIT_WITH_VIP_STATUS_SQL = """
WITH V AS (
  SELECT translate(trim(usrname), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS handle, id, vipstatus, viplevel,
         TRY_CAST(vipstartdate AS TIMESTAMP) AS since
  FROM vip_target WHERE regexp_full_match(vipstartdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
A AS (SELECT *, row_number() OVER () AS n, translate(trim(username), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS handle
      FROM audit_target),
J AS (SELECT A.*, V.id, V.since, V.vipstatus, V.viplevel,
        row_number() OVER (PARTITION BY n ORDER BY since DESC NULLS LAST, id DESC, vipstatus DESC NULLS LAST, viplevel DESC NULLS LAST) AS place
      FROM A LEFT JOIN V ON A.handle = V.handle AND V.since <= A.created)
SELECT audit_id, username, created, category, id AS vip_id, since AS vip_since, vipstatus, viplevel FROM J WHERE place = 1
"""
