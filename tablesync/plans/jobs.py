"""Run every configured sync job of a jobs table, one at a time.

All jobs are validated before the first one runs, so an invalid setting or an
unreadable stored mark can never surface after another job has already
written.  Jobs then run in job-name order; each writes its target by its mode
and advances its own mark after its write.  Stored marks are read without the
spaces around them.  The report has one row per job: ``loaded`` with the number
of source rows the job selected, or ``rejected`` with no count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

from tablesync.functions.marks import MarkError, parse_mark
from tablesync.operators.merge import with_normalized_partition
from tablesync.operators.transform import apply_transform
from tablesync.plans.settings import SettingsError, SyncJob, job_from_row, rejection_reason
from tablesync.plans.sync import SyncRun
from tablesync.sinks.marks import MarkStore
from tablesync.sinks.table import TargetTable
from tablesync.sources.extract import apply_select_list, lowercase_columns

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("job_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("batch_rows", T.LongType()),
    ]
)


def _late_problem(row: dict, marks: MarkStore) -> str | None:
    """Why a job with well-formed settings cannot run: blank column names, or a mark its rule cannot read."""
    try:
        job = job_from_row(row).validate()
    except SettingsError:
        return "columns"
    if job.mode != "incremental" or not job.mark_name:
        return None
    try:
        parse_mark(marks.read(job.mark_name, job.name), job.rule)
    except MarkError:
        return "mark"
    return None


def create_configured_targets(
    spark: SparkSession, jobs: DataFrame, sources: Callable[[str], DataFrame], place: Callable[[SyncJob], tuple[str, str]]
) -> DataFrame:
    """First run in an empty warehouse: create and fill one table for every valid job.

    Each table has the job's storage format and partitioning and takes the whole
    source, whatever the stored marks.  ``place`` names the table and its
    location.  Invalid jobs create nothing.  One row per table: storage_format,
    partition_column and rows.
    """
    valid = [row for row in map(Row.asDict, jobs.orderBy("job_name").collect()) if rejection_reason(row) is None]
    report = []
    for job in [job_from_row(row).validate() for row in valid]:
        batch = lowercase_columns(apply_select_list(spark, sources(job.source_table), job.select))
        batch = apply_transform(spark, batch, job.transform)
        partition = job.partition_col.lower() if job.partition_col else None
        if partition is not None:
            batch = with_normalized_partition(batch, partition)
        name, location = place(job)
        target = TargetTable.create(spark, name, batch.schema, location, partition, job.storage_format)
        target.append(batch)
        report.append((job.name, target.storage_format, target.partition_col, target.read().count()))
    return spark.createDataFrame(report, "job_name string, storage_format string, partition_column string, rows bigint")


def run_configured_jobs(
    spark: SparkSession,
    jobs: DataFrame,
    sources: Callable[[str], DataFrame],
    targets: Callable[[str, object, DataFrame], TargetTable],
    marks: MarkStore,
    staging_root: str,
) -> DataFrame:
    """Validate and run all jobs; returns the per-job report.

    ``sources`` resolves a source table name to a DataFrame.  ``targets``
    resolves a target table name to a :class:`TargetTable`, given the job and
    a sample of its shaped batch so that a missing table can be created.
    """
    rows = [r.asDict() for r in jobs.orderBy("job_name").collect()]
    checked = [(row, rejection_reason(row) or _late_problem(row, marks)) for row in rows]
    runnable = {row["job_name"]: job_from_row(row) for row, reason in checked if reason is None}
    report = []
    for row, reason in checked:
        if reason is not None:
            report.append((row["job_name"], "rejected", None))
            continue
        job = runnable[row["job_name"]]
        source = sources(row["source_table"])
        target = targets(row["target_table"], job, source)
        run = SyncRun(spark, job, source, target, staging_root, marks, mark_scope=job.name, trim_mark=True)
        result = run.run()
        report.append((job.name, "loaded", result.batch_rows))
    return spark.createDataFrame(report, REPORT_SCHEMA)
