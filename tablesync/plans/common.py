"""Shared inputs of the audit and VIP jobs over a folder of tables.

The audit log source ``audit_source`` feeds the day-partitioned table
``audit_target``; the VIP membership source ``vip_source`` feeds
``vip_target``.  Stored marks live in ``sync_marks`` and job settings in
``sync_jobs``.  Sources carry upper-case column names, as a JDBC read returns
them; the loader lower-cases them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.dates import datestamp
from tablesync.operators.merge import with_normalized_partition
from tablesync.operators.transform import reshape_vip
from tablesync.sources.extract import lowercase_columns, select_newer
from tablesync.sources.tables import FolderTables

# Source and target names the job settings use, and the tables holding them.
TABLE_ALIASES = {
    "crm.account_audit": "audit_source",
    "crm.vip_member": "vip_source",
    "dwh.audit_target": "audit_target",
    "dwh.vip_target": "vip_target",
}

AUDIT_KEY = "audit_id"
PARTITION = "datestamp"


def tables(spark: SparkSession, data_dir: str) -> FolderTables:
    return FolderTables(spark, data_dir, TABLE_ALIASES)


def stored_mark(t: FolderTables, name: str) -> str | None:
    """Text of one stored mark (the marks table holds each name once)."""
    rows = t("sync_marks").where(F.col("mark_name") == name).select("mark_text").collect()
    if not rows:
        raise KeyError(f"no stored mark named {name!r}")
    return rows[0][0]


def job_setting(t: FolderTables, job_name: str, setting: str) -> str | None:
    rows = t("sync_jobs").where(F.col("job_name") == job_name).select(setting).collect()
    if not rows:
        raise KeyError(f"no job named {job_name!r}")
    return rows[0][0]


def audit_rows(source: DataFrame) -> DataFrame:
    """Audit source rows as the loader shapes them: lower-case names plus the day."""
    return lowercase_columns(source).withColumn(PARTITION, datestamp(F.col("created")))


def audit_batch(t: FolderTables, mark_name: str = "audit_ts", rule: str = "timestamp") -> DataFrame:
    """Incremental audit batch: rows past the stored mark, shaped for the target."""
    selected = select_newer(t("audit_source"), "CREATED", rule, stored_mark(t, mark_name))
    return audit_rows(selected)


def audit_target(t: FolderTables) -> DataFrame:
    """The audit table with empty partition text read as NULL, as a table stores it."""
    return with_normalized_partition(t("audit_target"), PARTITION)


def vip_batch(t: FolderTables, mark_name: str = "vip_ts", rule: str = "timestamp", update: str = "VIPSTARTDATE") -> DataFrame:
    """Incremental VIP batch: rows past the stored mark in the target layout."""
    return reshape_vip(select_newer(t("vip_source"), update, rule, stored_mark(t, mark_name)))
