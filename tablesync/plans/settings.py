"""Sync job settings: one job per row of a jobs table, validated before any write."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.marks import RULES

# Flag values accepted for overwrite and partition flags, compared ignoring case.
FLAG_VALUES = ("true", "false")


class SettingsError(ValueError):
    """A job's settings are invalid; nothing of the job may run."""


#: Characters around a column name that do not belong to it.
SPACES = " \t\r\n"


def key_columns(text: str | None) -> list[str]:
    """The non-blank column names of a comma-separated key."""
    return [name.strip(SPACES) for name in (text or "").split(",") if name.strip(SPACES)]


@dataclass
class SyncJob:
    """What one sync run does.

    ``mode`` is ``incremental`` (rows past the stored mark) or ``full`` (every
    row).  With ``partition_col`` the target is partitioned: incremental runs
    upsert by ``keys``, full runs reload the partitions the batch covers.
    Without it, incremental runs append and keep the newest rows (per
    ``group_by`` when given, else exactly one per key, or every row of a job
    with neither) and full runs replace the table.  With ``add_columns`` the
    table gains the columns that the source has gained; columns that the source
    has lost stay, and hold NULL in new rows.  ``collation`` names the order in
    which the source sorts a text update column.  ``keep_record`` keeps what an
    upsert brought and removed, for :mod:`tablesync.plans.load_records`.
    """

    name: str
    source_table: str
    target_table: str
    mode: str = "incremental"
    keys: list[str] = field(default_factory=list)
    partition_col: str | None = None
    update_col: str | None = None
    rule: str = "timestamp"
    select: str | None = None
    transform: str | None = None
    mark_name: str | None = None
    group_by: str | None = None
    storage_format: str = "parquet"
    dedupe_batch: bool = False
    add_columns: bool = False
    collation: str | None = None
    keep_record: bool = False

    def validate(self) -> SyncJob:
        if self.rule not in RULES:
            raise SettingsError(f"{self.name}: unknown selection rule {self.rule!r}")
        if self.mode not in ("incremental", "full"):
            raise SettingsError(f"{self.name}: mode must be incremental or full, not {self.mode!r}")
        if self.partition_col is not None:
            if not self.partition_col or not self.keys:
                raise SettingsError(f"{self.name}: a partitioned target needs a key and a partition column")
        if self.mode == "incremental" and not self.update_col:
            raise SettingsError(f"{self.name}: an incremental job needs an update column")
        if self.keep_record and (self.mode != "incremental" or self.partition_col is None):
            raise SettingsError(f"{self.name}: only an upsert into a partitioned target keeps a record")
        return self


def rejection_reason(row: dict) -> str | None:
    """Why a jobs-table row cannot run, or None when it may run."""
    if row.get("selection_rule") not in RULES:
        return "selection_rule"
    for flag in ("overwrite_flag", "partition_flag"):
        value = row.get(flag)
        if value is None or value.lower() not in FLAG_VALUES:
            return flag
    if row["partition_flag"].lower() == "true" and (not key_columns(row.get("primary_key")) or not row.get("partition_column")):
        return "partition_settings"
    if row["overwrite_flag"].lower() == "false" and not row.get("update_column"):
        return "update_column"
    return None


def rejection_reason_column():
    """:func:`rejection_reason` as a column expression over a jobs table."""
    def empty(name):
        return F.coalesce(F.col(name) == "", F.lit(True))

    def bad_flag(name):
        return ~F.coalesce(F.lower(F.col(name)).isin(*FLAG_VALUES), F.lit(False))

    named = F.exists(F.split("primary_key", ","), lambda name: F.trim(name, F.lit(SPACES)) != "")
    no_key = ~F.coalesce(named, F.lit(False))
    return (
        F.when(~F.coalesce(F.col("selection_rule").isin(*RULES), F.lit(False)), "selection_rule")
        .when(bad_flag("overwrite_flag"), "overwrite_flag")
        .when(bad_flag("partition_flag"), "partition_flag")
        .when((F.lower("partition_flag") == "true") & (no_key | empty("partition_column")), "partition_settings")
        .when((F.lower("overwrite_flag") == "false") & empty("update_column"), "update_column")
    )


def validate_jobs(jobs: DataFrame) -> DataFrame:
    """Every job with ``valid`` and the first failed check as ``reason``."""
    reason = rejection_reason_column()
    return jobs.select("job_name", reason.isNull().alias("valid"), reason.alias("reason"))


def job_from_row(row: dict, group_by_key: bool = True) -> SyncJob:
    """Build a :class:`SyncJob` from a valid jobs-table row.

    An unpartitioned incremental job without a key keeps the latest rows of each
    value of its partition column.
    """
    overwrite = row["overwrite_flag"].lower() == "true"
    partitioned = row["partition_flag"].lower() == "true"
    keys = key_columns(row.get("primary_key"))
    partition_col = row.get("partition_column") if partitioned else None
    group_by = None
    if not partitioned and not overwrite and not (group_by_key and keys):
        group_by = (row.get("partition_column") or "").strip(SPACES) or None
    return SyncJob(
        name=row["job_name"],
        source_table=row["source_table"],
        target_table=row["target_table"],
        mode="full" if overwrite else "incremental",
        keys=keys,
        partition_col=partition_col.strip(SPACES) if partition_col else None,
        update_col=(row.get("update_column") or None),
        rule=row["selection_rule"],
        select=row.get("select_columns"),
        transform=row.get("transform_sql"),
        mark_name=row.get("mark_name"),
        group_by=group_by,
        storage_format=row.get("storage_format") or "parquet",
    )
