"""Continuous sync with Structured Streaming.

Three stream shapes:

* **append with quarantine**: source rows with an update time go to the
  day-partitioned target, rows without one to a quarantine folder.  Both are
  file sinks, which commit each micro-batch exactly once through their
  metadata log, so a stream stopped anywhere and restarted from its checkpoint
  neither loses nor repeats rows.
* **keep latest by key**: each micro-batch is merged into a partitioned
  catalog table with :func:`merge_latest_into`; the table itself is the state.
  The merge keeps, per key, the row with the greatest update value (NULL
  lowest, incoming rows winning ties), so the result does not depend on
  arrival order or batch split, and replaying a micro-batch changes nothing.
* **latest per key**: each micro-batch is first reduced to its newest row per
  key and then merged the same way, so no state is kept beside the table.

Micro-batches are staged under a folder named after the checkpoint's own id and
the batch id before the table is touched; a batch replayed after a crash
republishes its staged rows, and a batch already published (``_DONE``) is
skipped.  A new checkpoint has a new id, so all its batches are loaded.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tablesync.operators import checks, merge
from tablesync.operators.transform import align_to_schema
from tablesync.session import path_exists, read_text, remove_staged, stage_rows, write_text_new
from tablesync.sinks.table import TargetTable

STAGED_MARKER = "_STAGED"
DONE_MARKER = "_DONE"


def read_source_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet folder read as a stream of new files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def append_with_quarantine(
    stream: DataFrame,
    shape: Callable[[DataFrame], DataFrame],
    update_col: str,
    partition_col: str,
    target_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the append stream and its quarantine stream; returns both queries.

    ``shape`` turns source rows into target rows (names, derived partition).
    Rows whose ``update_col`` is NULL are written unchanged to the quarantine.
    """
    good = shape(stream.where(F.col(update_col).isNotNull()))
    bad = stream.where(F.col(update_col).isNull())
    target = _trigger(
        good.writeStream.format("parquet")
        .partitionBy(partition_col)
        .option("checkpointLocation", f"{checkpoint}/target")
        .outputMode("append"),
        available_now,
    ).start(target_path)
    quarantine = _trigger(
        bad.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/quarantine").outputMode("append"),
        available_now,
    ).start(quarantine_path)
    return [target, quarantine]


def read_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows a file sink committed; the schema keeps partition values as written."""
    return spark.read.schema(schema).parquet(path)


def await_all(queries: list[StreamingQuery]) -> None:
    for query in queries:
        query.awaitTermination()


# ------------------------------------------------------------------ keyed merge


def compact_to_latest(spark: SparkSession, target: TargetTable, keys: list[str], update_col: str, staging: str) -> bool:
    """Reduce a keyed table to one newest row per key, if any key repeats.

    Returns whether the table was rewritten.  The reduced rows are staged
    before the table is overwritten.
    """
    stored = target.read()
    if checks.key_uniqueness(stored, keys).first()["unique"]:
        return False
    compacted = f"{staging}/compacted-{uuid.uuid4().hex[:12]}"
    stage_rows(merge.keep_one_latest(stored, keys, update_col), compacted)
    rows = spark.read.parquet(compacted)
    partition = target.partition_col
    if partition is None:
        target.overwrite(rows)
    else:
        touched = [r[0] for r in stored.select(partition).distinct().collect()]
        target.overwrite_partitions(rows, touched)
    target.refresh()
    remove_staged(spark, compacted)
    return True


def merge_latest_into(
    spark: SparkSession,
    target: TargetTable,
    rows: DataFrame,
    keys: list[str],
    update_col: str,
    staging: str,
) -> list:
    """Merge rows into a keyed partitioned table keeping the newest row per key.

    Only partitions holding an arriving key or receiving a winning row are
    read and rewritten.  Returns the touched partitions.
    """
    marker = f"{staging}/{STAGED_MARKER}"
    done = f"{staging}/{DONE_MARKER}"
    if path_exists(spark, done):
        return []
    partition = target.partition_col
    staged_here = not path_exists(spark, marker)
    if staged_here:
        attempt = f"{staging}/attempt-{uuid.uuid4().hex[:12]}"
        stage_rows(rows, f"{attempt}/incoming")
        incoming = align_to_schema(spark.read.parquet(f"{attempt}/incoming"), target.schema)
        incoming = merge.with_normalized_partition(incoming, partition)
        keys_df = merge.batch_keys(incoming, keys)
        stored = target.read()
        # the whole table is read for its keys only
        affected = [r[0] for r in merge.affected_partitions(stored, incoming, keys, partition).collect()]
        holders = stored.where(merge.in_partitions(F.col(partition), affected)).join(keys_df, on=keys, how="left_semi")
        stage_rows(merge.merge_keep_latest(holders.select(*stored.columns), incoming, keys, update_col), f"{attempt}/winners")
        winners = spark.read.parquet(f"{attempt}/winners")
        filled = [r[0] for r in merge.partition_values(winners, partition).collect()]
        touched = list(dict.fromkeys([*affected, *filled]))
        current = stored.where(merge.in_partitions(F.col(partition), touched))
        merged = merge.purge(current, keys_df, keys).unionByName(winners)
        stage_rows(merged, f"{attempt}/rows")
        write_text_new(spark, f"{attempt}/touched.json", json.dumps(target.partition_texts(touched)))
        write_text_new(spark, marker, attempt.rsplit("/", 1)[-1])
    else:
        attempt = f"{staging}/{read_text(spark, marker).strip()}"
    touched = target.partition_values(json.loads(read_text(spark, f"{attempt}/touched.json")))
    target.overwrite_partitions(spark.read.parquet(f"{attempt}/rows"), touched)
    target.refresh()
    write_text_new(spark, done, "done")
    if staged_here:
        remove_staged(spark, attempt)
    return touched


def checkpoint_id(spark: SparkSession, checkpoint: str) -> str:
    """The id Spark gave a checkpoint when its first stream started; restarts keep it."""
    return json.loads(read_text(spark, f"{checkpoint}/metadata"))["id"]


def upsert_stream(
    stream: DataFrame,
    shape: Callable[[DataFrame], DataFrame],
    target: TargetTable,
    keys: list[str],
    update_col: str,
    checkpoint: str,
    staging_root: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a stream that merges every micro-batch into ``target`` by key."""
    spark = stream.sparkSession

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        staging = f"{staging_root}/{checkpoint_id(spark, checkpoint)}/batch-{batch_id}"
        merge_latest_into(spark, target, shape(batch), keys, update_col, staging)

    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def latest_per_key_stream(
    stream: DataFrame,
    key: str,
    update_col: str,
    shape: Callable[[DataFrame], DataFrame],
    target: TargetTable,
    keys: list[str],
    target_update_col: str,
    checkpoint: str,
    staging_root: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the newest source row per key of the stream in the table.

    Of a micro-batch's rows with the same key the greatest ``update_col`` wins (NULL
    lowest), further ties being broken by the other columns, so every run picks the
    same row.  The result is merged into the table by key; the table is the state.
    """
    others = [c for c in stream.columns if c not in (key, update_col)]
    best = F.max(
        F.struct(F.col(update_col).isNotNull().alias("__dated"), F.col(update_col).alias(update_col), *others)
    ).alias("__best")

    def newest(batch: DataFrame) -> DataFrame:
        reduced = batch.groupBy(key).agg(best)
        return shape(reduced.select(key, *[F.col(f"__best.{c}").alias(c) for c in [update_col] + others]))

    return upsert_stream(stream, newest, target, keys, target_update_col, checkpoint, staging_root, available_now)
