"""Upkeep of a partitioned table: repair days that differ from the source, merge small files.

Both rewrite only the partitions that need it, in new folders, and switch the
catalog to them once they are complete.  A second run finds nothing to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.dates import empty_as_null
from tablesync.operators.checks import differing_partitions
from tablesync.operators.merge import in_partitions
from tablesync.operators.transform import align_to_schema
from tablesync.sinks.table import TargetTable

#: Size up to which a partition lies in one file.
FILE_BYTES = 128 << 20


def _report(spark: SparkSession, target: TargetTable, rows: list, names: list[str], types: list[T.DataType]) -> DataFrame:
    partition = T.StructField(target.partition_col, target.schema[target.partition_col].dataType)
    return spark.createDataFrame(rows, T.StructType([partition, *map(T.StructField, names, types)]))


def repair_partitions(spark: SparkSession, source: DataFrame, target: TargetTable) -> DataFrame:
    """Make ``target`` hold exactly the rows of ``source``, rewriting only partitions that differ.

    ``source`` has the target's columns, in any order and case.  Unlike a load by
    mark, this also brings rows that arrived late and removes rows deleted at
    the source.  One row per partition: action (kept, rewritten, or cleared when
    the source has no row for it), rows_before and rows_after.
    """
    partition = target.partition_col
    wanted = align_to_schema(source, target.schema).withColumn(partition, empty_as_null(F.col(partition)))
    report, differing = [], []
    for value, after, before, same in differing_partitions(wanted, target.read(), partition).collect():
        report.append((value, "kept" if same else "rewritten" if after else "cleared", before, after))
        if not same:
            differing.append(value)
    if differing:
        target.switch_partitions(wanted.where(in_partitions(F.col(partition), differing)), differing, label="repair")
    return _report(spark, target, report, ["action", "rows_before", "rows_after"], [T.StringType(), T.LongType(), T.LongType()])


def partition_files(target: TargetTable) -> DataFrame:
    """Data files and their bytes for each partition that holds rows."""
    partition = target.partition_col
    files = target.read().select(partition, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"))
    return files.distinct().groupBy(partition).agg(F.count("*").alias("files"), F.sum("size").alias("bytes"))


def compact_partitions(spark: SparkSession, target: TargetTable, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge small files: a partition that fits one file of ``file_bytes`` gets one, others as many as they need.

    No row changes.  A partition's old files stay in use until its new ones are
    complete.  One row per partition: files_before and files_after.
    """
    partition = target.partition_col
    found = {value: (files, size) for value, files, size in partition_files(target).collect()}
    before = {value: files for value, (files, _) in found.items()}
    while True:
        needed = {value: -(-size // file_bytes) for value, (files, size) in found.items() if files > -(-size // file_bytes)}
        if not needed:
            break
        sizes = _report(spark, target, list(needed.items()), ["__files"], [T.LongType()])
        rows = target.read().where(in_partitions(F.col(partition), list(needed)))
        # one row per partition, so at most as many as the table has folders
        dealt = rows.join(F.broadcast(sizes.withColumnRenamed(partition, "__p")), F.col(partition).eqNullSafe(F.col("__p")))
        place = F.pmod(F.monotonically_increasing_id(), "__files")
        target.switch_partitions(dealt.withColumn("__place", place).repartition(partition, "__place"), list(needed), "compact", dealt=True)
        # compression changes with the files, so a merged partition may fit fewer
        found = {value: (files, size) for value, files, size in partition_files(target).collect()}
    rows = [(value, files, found[value][0]) for value, files in before.items()]
    return _report(spark, target, rows, ["files_before", "files_after"], [T.LongType(), T.LongType()])
