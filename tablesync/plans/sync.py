"""One sync run: extract, stage, merge, publish, advance the mark.

Life of a run:

1. Validate the job and parse the stored mark; a malformed mark stops the run
   before anything is read or written.
2. Finish what an earlier run on the same target, of this or any other job,
   had begun to publish, and store its mark.
3. Stage the selected source rows once, then the shaped batch once (select
   list, lower-case names, user transform, binding to the target schema), so
   every later step sees the same rows and partition values.
4. Stage the rows that stay in the partitions the load touches, reading only
   those partitions of the target.
5. Publish: note in the target's journal that publishing begins, write both
   staged parts to new partition folders and switch the touched partitions to
   them, or overwrite an unpartitioned table.  Refresh.
6. Store the new mark, never moving it backwards, and remove the journal entry.

A run that stops before it publishes has changed nothing; the next one stages
again from the source and target as they are then.  A run that stops later is
finished by the next run on its target before anything else is written there,
so no job's rows are lost, unless :meth:`SyncRun.undo_stopped` takes back what
it had published.  All jobs of a target share one staging root and do
not run at the same time.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.marks import format_mark, mark_literal, newest_text, parse_mark
from tablesync.operators import merge
from tablesync.operators.transform import align_to_schema, apply_transform
from tablesync.plans.settings import SPACES, SyncJob
from tablesync.session import list_names, path_exists, read_text, remove_staged, session_conf, stage_rows, write_text_new
from tablesync.sinks.marks import MarkStore
from tablesync.sinks.table import FEW_KEYS, IN_FILTER, TargetTable
from tablesync.sources.extract import apply_select_list, lowercase_columns, resolve_column, select_newer

DONE_MARKER = "_DONE"


@dataclass
class SyncResult:
    job: str
    batch_rows: int
    touched: list
    emptied: list
    old_mark: str | None
    new_mark: str | None
    resumed: bool
    run_dir: str
    attempt: str


class SyncRun:
    """A single run of a :class:`SyncJob` against a source and a target table."""

    def __init__(
        self,
        spark: SparkSession,
        job: SyncJob,
        source: DataFrame,
        target: TargetTable,
        staging_root: str,
        marks: MarkStore | None = None,
        mark_scope: str | None = None,
        until: datetime | None = None,
        mark_after: datetime | None = None,
        trim_mark: bool = False,
    ):
        self.spark = spark
        self.job = job.validate()
        self.source = source
        self.target = target
        self.marks = marks
        self.mark_scope = mark_scope
        self.until = until
        self.mark_after = mark_after
        self.trim_mark = trim_mark
        self.target_dir = f"{staging_root.rstrip('/')}/{target.name}"
        self.run_dir = f"{self.target_dir}/{job.name}"
        self.journal = f"{self.target_dir}/publishing"
        self._entries: set[str] = set()
        self._read_mark()

    def _read_mark(self) -> None:
        incremental = self.job.mode == "incremental"
        self.mark_text = None
        if incremental and self.job.mark_name and self.marks is not None:
            self.mark_text = self.marks.read(self.job.mark_name, self.mark_scope)
            if self.trim_mark and self.mark_text is not None:
                self.mark_text = self.mark_text.strip(SPACES)
        self.mark_value = parse_mark(self.mark_text, self.job.rule) if incremental else None

    # ------------------------------------------------------------ extract

    def selected_source(self) -> DataFrame:
        """Source rows this run loads: past the mark (and up to ``until``)."""
        if self.job.mode == "full":
            return self.source
        rows = select_newer(self.source, self.job.update_col, self.job.rule, self.mark_text, self.job.collation)
        if self.until is not None:
            column = resolve_column(self.source, self.job.update_col)
            rows = rows.where(F.col(column) <= mark_literal(self.until, "timestamp"))
        return rows

    def shape_batch(self, raw: DataFrame) -> DataFrame:
        """Select list, lower-case names, user transform, target binding."""
        job = self.job
        batch = lowercase_columns(apply_select_list(self.spark, raw, job.select))
        batch = apply_transform(self.spark, batch, job.transform)
        if job.dedupe_batch:
            batch = merge.keep_one_latest(batch, job.keys, job.update_col.lower())
        if job.add_columns:
            self.target.add_columns(batch.schema)
        batch = align_to_schema(batch, self.target.schema)
        if job.partition_col:
            batch = merge.with_normalized_partition(batch, job.partition_col)
        return batch

    # ------------------------------------------------------------ stage

    def stopped_attempts(self) -> list[str]:
        """Attempts of this job that neither finished nor were given up."""
        attempts = [f"{self.run_dir}/{n}" for n in list_names(self.spark, self.run_dir) if n.startswith("attempt-")]
        return [a for a in attempts if not path_exists(self.spark, f"{a}/{DONE_MARKER}")]

    def stage(self) -> str:
        """Stage the batch and the rows that stay beside it; returns the attempt folder."""
        name = f"attempt-{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"
        attempt = f"{self.run_dir}/{name}"
        spark, job = self.spark, self.job
        stage_rows(self.selected_source(), f"{attempt}/raw")
        raw = spark.read.parquet(f"{attempt}/raw")
        stage_rows(self.shape_batch(raw), f"{attempt}/batch")
        batch = spark.read.parquet(f"{attempt}/batch")
        self.target.refresh()
        stored = self.target.read()
        touched: list = []
        rows = None
        if job.partition_col:
            p = job.partition_col
            keys = merge.batch_keys(batch, job.keys)
            holders = merge.partition_values(self.target.holding_keys(keys, job.keys), p)
            filled = merge.partition_values(batch, p).withColumn("filled", F.lit(True))
            values = holders.withColumn("filled", F.lit(False)).union(filled).groupBy(p).agg(F.max("filled").alias("filled"))
            with session_conf(spark, {IN_FILTER: str(FEW_KEYS)}):
                found = values.select(p, F.col(p).cast("string").alias("text"), "filled").collect()
            touched = [r["text"] for r in found]
            # a full load replaces the partitions it fills, so their rows are not even read
            kept = [r[p] for r in found if job.mode == "incremental" or not r["filled"]]
            held = stored.where(merge.in_partitions(F.col(p), kept))
            rows = merge.purge(held, keys, job.keys)
            if job.keep_record:
                held.join(keys, on=job.keys, how="left_semi").select(*stored.columns).write.parquet(f"{attempt}/removed")
        elif job.mode == "incremental" and job.group_by:
            rows = merge.keep_latest(stored.unionByName(batch), job.group_by, job.update_col.lower())
        elif job.mode == "incremental" and job.keys:
            rows = merge.merge_keep_latest(stored, batch, job.keys, job.update_col.lower())
        elif job.mode == "incremental":
            # written over the table as a whole, so that publishing twice adds nothing twice
            rows = stored.unionByName(batch)
        if rows is not None:
            stage_rows(rows, f"{attempt}/rows")
        batch_rows, newest = self._batch_stats(raw)
        info = {
            "batch_rows": batch_rows,
            "touched": touched,
            "parts": [part for part, used in (("rows", rows is not None), ("batch", job.partition_col or rows is None)) if used],
            "mark_name": job.mark_name,
            "mark_scope": self.mark_scope,
            "mark": self._mark_candidate(newest),
        }
        write_text_new(spark, f"{attempt}/info.json", json.dumps(info))
        return attempt

    def _batch_stats(self, raw: DataFrame):
        """Row count and greatest update value, as mark text, of the staged rows in one pass."""
        if not self.job.update_col:
            return raw.count(), None
        column = resolve_column(raw, self.job.update_col)
        stats = raw.agg(F.count(F.lit(1)), newest_text(self._sorted(F.col(column)), self.job.rule)).first()
        return stats[0], stats[1]

    def _sorted(self, update: Column) -> Column:
        """The update column in the order its source sorts text."""
        return F.collate(update, self.job.collation) if self.job.collation and self.job.rule == "string" else update

    def _mark_candidate(self, newest: str | None) -> str | None:
        job = self.job
        if job.mode != "incremental" or not job.mark_name:
            return None
        if self.mark_after is not None:
            return format_mark(self.mark_after, "timestamp")
        if newest is None:
            return None
        # in a collation, all selected rows are past the mark, whatever their code points
        if self.mark_value is not None and not job.collation and parse_mark(newest, job.rule) <= self.mark_value:
            return None
        return newest

    # ------------------------------------------------------------ publish

    def publish(self, attempt: str, partitions: list | None = None) -> list:
        """Write staged rows into the target; returns partitions cleared.

        ``partitions`` limits a partitioned publish to some touched partitions,
        for rewriting them again from the staged rows.
        """
        info = json.loads(read_text(self.spark, f"{attempt}/info.json"))
        entry = f"{self.journal}/{attempt.rsplit('/', 1)[-1]}"
        if not path_exists(self.spark, entry):
            write_text_new(self.spark, entry, attempt)
            self._entries.add(entry)
        parts = [self.spark.read.parquet(f"{attempt}/{part}") for part in info["parts"]]
        rows = reduce(DataFrame.unionByName, parts)
        emptied: list = []
        if self.target.partition_col:
            touched = self.target.partition_values(info["touched"])
            if partitions is not None:
                touched = [v for v in touched if v in partitions]
                rows = rows.where(merge.in_partitions(F.col(self.target.partition_col), touched))
            emptied = self.target.switch_partitions(rows, touched, label=attempt.rsplit("/", 1)[-1])
        else:
            self.target.overwrite(rows)
        self.target.refresh()
        return emptied

    def commit_mark(self, attempt: str) -> str | None:
        """Store the attempt's new mark and close its journal entry."""
        info = json.loads(read_text(self.spark, f"{attempt}/info.json"))
        if info["mark"] is not None and self.marks is not None:
            self.marks.write(info["mark_name"], info["mark"], info["mark_scope"])
        write_text_new(self.spark, f"{attempt}/{DONE_MARKER}", "done")
        entry = f"{self.journal}/{attempt.rsplit('/', 1)[-1]}"
        if entry in self._entries:
            remove_staged(self.spark, entry)
        return info["mark"]

    def undo_stopped(self) -> list:
        """Take back what stopped runs had begun to publish; returns the partitions restored.

        Their marks were not stored, so the next run selects their rows again.
        """
        restored: list = []
        for name in list_names(self.spark, self.journal):
            attempt = read_text(self.spark, f"{self.journal}/{name}")
            if self.target.partition_col and not path_exists(self.spark, f"{attempt}/{DONE_MARKER}"):
                restored += self.target.undo_switch(name)
                write_text_new(self.spark, f"{attempt}/{DONE_MARKER}", "taken back")
        return restored

    def finish_publishing(self) -> None:
        """Publish again what any job had begun to publish into the target when it stopped."""
        for name in list_names(self.spark, self.journal):
            attempt = read_text(self.spark, f"{self.journal}/{name}")
            if not path_exists(self.spark, f"{attempt}/{DONE_MARKER}"):
                self.publish(attempt)
                self.commit_mark(attempt)

    def run(self) -> SyncResult:
        stopped = self.stopped_attempts()
        self.finish_publishing()
        for attempt in stopped:
            if not path_exists(self.spark, f"{attempt}/{DONE_MARKER}"):
                write_text_new(self.spark, f"{attempt}/{DONE_MARKER}", "given up before publishing")
        self._read_mark()
        attempt = self.stage()
        emptied = self.publish(attempt)
        new_mark = self.commit_mark(attempt)
        info = json.loads(read_text(self.spark, f"{attempt}/info.json"))
        for staged in ("raw", "rows") if self.job.keep_record else ("raw", "rows", "batch"):
            remove_staged(self.spark, f"{attempt}/{staged}")
        return SyncResult(
            job=self.job.name,
            batch_rows=info["batch_rows"],
            touched=self.target.partition_values(info["touched"]) if self.target.partition_col else [],
            emptied=emptied,
            old_mark=self.mark_text,
            new_mark=new_mark if new_mark is not None else self.mark_text,
            resumed=bool(stopped),
            run_dir=self.run_dir,
            attempt=attempt,
        )


def run_sync(
    spark: SparkSession,
    job: SyncJob,
    source: DataFrame,
    target: TargetTable,
    staging_root: str,
    marks: MarkStore | None = None,
    **options,
) -> SyncResult:
    """Run one sync job to completion, after finishing what stopped runs had begun to publish."""
    return SyncRun(spark, job, source, target, staging_root, marks, **options).run()
