"""Catch up a long-idle target one calendar month at a time.

A target that has not been synced for a long time would otherwise take its
whole backlog in one batch.  Each round loads the rows past the mark up to the
end of the earliest calendar month that holds any, then moves the mark to that
month's end; rounds stop when a round finds no rows.  Only the month's first
row value travels to the Spark driver between rounds.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.marks import parse_mark
from tablesync.plans.settings import SettingsError, SyncJob
from tablesync.plans.sync import SyncResult, SyncRun
from tablesync.sinks.marks import MarkStore
from tablesync.sinks.table import TargetTable
from tablesync.sources.extract import resolve_column, select_newer


def month_end(instant: datetime) -> datetime:
    """The last microsecond of the calendar month holding ``instant``."""
    first = instant.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    following = (first + timedelta(days=32)).replace(day=1)
    return following - timedelta(microseconds=1)


def catch_up_by_month(
    spark: SparkSession,
    job: SyncJob,
    source: DataFrame,
    target: TargetTable,
    staging_root: str,
    marks: MarkStore,
) -> list[SyncResult]:
    """Run monthly incremental rounds until the source holds no newer rows."""
    if job.rule != "timestamp" or job.mode != "incremental":
        raise SettingsError("catching up by month needs an incremental job with the timestamp rule")
    results = []
    column = resolve_column(source, job.update_col)
    while True:  # every round moves the mark forward
        pending = select_newer(source, job.update_col, job.rule, marks.read(job.mark_name))
        first = pending.agg(F.min(column).cast("timestamp_ntz").cast("string")).first()[0]
        if first is None:
            return results
        end = month_end(parse_mark(first, "timestamp"))
        run = SyncRun(spark, job, source, target, staging_root, marks, until=end, mark_after=end)
        results.append(run.run())
