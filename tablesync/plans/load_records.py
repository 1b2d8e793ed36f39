"""What later jobs can do with the record of a load.

An upsert with ``keep_record`` keeps the rows it brought and the rows it removed.
From these, without reading the table again:

* :func:`change_feed` lists the rows the table gained and lost;
* :func:`refresh_summary` recalculates a summary only where the load changed it;
* :func:`undo_load` takes one load back out while keeping the loads after it;
* :func:`remove_loaded_keys` keeps another table, such as an archive, free of the
  keys a load brought.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators import merge
from tablesync.plans.sync import SyncResult
from tablesync.sinks.table import TargetTable


@dataclass
class LoadRecord:
    """Rows that one upsert brought and removed."""

    brought: DataFrame
    removed: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, result: SyncResult) -> LoadRecord:
        """The record of a finished run whose job has ``keep_record``."""
        return cls(spark.read.parquet(f"{result.attempt}/batch"), spark.read.parquet(f"{result.attempt}/removed"))


def change_feed(record: LoadRecord) -> DataFrame:
    """Distinct rows that the load made more or less frequent in the table, and by how much (``copies``).

    A row replaced by an equal one does not appear.
    """
    both = record.brought.withColumn("copies", F.lit(1)).unionByName(record.removed.withColumn("copies", F.lit(-1)))
    return both.groupBy(*record.brought.columns).agg(F.sum("copies").alias("copies")).where("copies != 0")


def refresh_summary(
    table: TargetTable, summary: TargetTable, record: LoadRecord, summarise: Callable[[DataFrame], DataFrame]
) -> list:
    """Recalculate ``summary`` for the partitions the load changed; returns them.

    Both tables have the same partition column, and ``summarise`` treats each
    partition by itself.  Groups that the load left without rows go.
    """
    partition = table.partition_col
    changed = [r[0] for r in change_feed(record).select(partition).distinct().collect()]
    if changed:
        rows = table.read().where(merge.in_partitions(F.col(partition), changed))
        summary.switch_partitions(summarise(rows), changed, label="summary")
    return changed


def _replace_keys(table: TargetTable, keys: DataFrame, names: list[str], rows: DataFrame | None) -> list:
    """Remove every row with one of ``keys`` and add ``rows``, touching only the partitions concerned."""
    partition = table.partition_col
    holders = table.read().select(*names, partition).join(keys, on=names, how="left_semi").select(partition)
    touched = [r[0] for r in (holders if rows is None else holders.union(rows.select(partition))).distinct().collect()]
    if touched:
        left = merge.purge(table.read().where(merge.in_partitions(F.col(partition), touched)), keys, names)
        table.switch_partitions(left if rows is None else left.unionByName(rows), touched)
    return touched


def undo_load(table: TargetTable, record: LoadRecord, later: list[LoadRecord], keys: list[str]) -> list:
    """Leave the table as if the load had never run; returns the partitions rewritten.

    Rows that the load had replaced return, unless one of the ``later`` loads
    brought their key: all of these must be given.
    """
    undone = merge.batch_keys(record.brought, keys)
    for other in later:
        undone = undone.join(merge.batch_keys(other.brought, keys), on=keys, how="left_anti")
    returning = record.removed.join(undone, on=keys, how="left_semi").select(*record.removed.columns)
    return _replace_keys(table, undone, keys, returning)


def archive_partitions(live: TargetTable, archive: TargetTable, values: list) -> None:
    """Move partitions from one table to another; they leave the first once the second holds them.

    The archive must not hold these partitions yet, or only from a move that was stopped.
    """
    if values:
        moving = live.read().where(merge.in_partitions(F.col(live.partition_col), values))
        archive.switch_partitions(moving, values, label="archived")
        live.clear_partitions(values)


def remove_loaded_keys(table: TargetTable, record: LoadRecord, keys: list[str]) -> list:
    """Remove the rows of every key that a load brought to another table; returns the partitions rewritten."""
    return _replace_keys(table, merge.batch_keys(record.brought, keys), keys, None)
