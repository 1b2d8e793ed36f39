"""Load checks and reconciliation reports.

Each returns a DataFrame; nothing is collected.  Aggregations run in two
phases (partial per task, final per key), so repeated rows and hot keys are
reduced where they are read; no report pairs all rows of one key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.dates import empty_as_null
from tablesync.operators.merge import key_list


def batch_landed(result: DataFrame, batch: DataFrame, keys, update_col: str) -> DataFrame:
    """One row: batch rows, batch rows found in the result by key and update value, passed."""
    keys = key_list(keys)
    match_cols = keys + [update_col]
    found = result.select(*match_cols).distinct().withColumn("__found", F.lit(1))
    joined = batch.select(*match_cols).join(found, on=match_cols, how="left")
    summary = joined.agg(
        F.count(F.lit(1)).alias("batch_rows"), F.count("__found").alias("landed_rows")
    )
    return summary.withColumn("passed", F.col("landed_rows") == F.col("batch_rows"))


def distinct_whole_numbers(table: DataFrame, key: str) -> DataFrame:
    """One row: all rows, and the exact number of distinct values of a whole-number column.

    Every run of 32,768 numbers is a bitmap of 4 KB, merged where it is read, so
    keys that lie close together, such as ascending ids, are never shuffled one
    by one.  Keys spread far apart are better counted by :func:`key_uniqueness`.
    """
    number = F.col(key).cast("bigint")
    bitmaps = table.groupBy(F.bitmap_bucket_number(number)).agg(
        F.count(F.lit(1)).alias("rows"), F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("seen")
    )
    return bitmaps.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.bitmap_count("seen")), F.lit(0)).alias("distinct_keys"),
    )


def key_uniqueness(table: DataFrame, keys, dense: bool = False) -> DataFrame:
    """One row: all rows, exact distinct non-NULL keys, and whether they are equal.

    ``dense`` says that the key is one column of whole numbers that lie close together.
    """
    keys = key_list(keys)
    if dense:
        return distinct_whole_numbers(table, keys[0]).withColumn("unique", F.col("rows") == F.col("distinct_keys"))
    summary = table.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(*[F.col(k) for k in keys]).alias("distinct_keys")
    )
    return summary.withColumn("unique", F.col("rows") == F.col("distinct_keys"))


def approx_key_uniqueness(table: DataFrame, key: str, rsd: float = 0.01, threshold: float = 0.95) -> DataFrame:
    """One row: exact rows, a HyperLogLog estimate of distinct keys, likely unique.

    The estimate keeps a fixed-size sketch per task and merges sketches, so it
    costs one pass with no shuffle of keys however large the table.
    """
    summary = table.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(key, rsd).cast("double").alias("approx_distinct_keys"),
    )
    return summary.withColumn(
        "likely_unique", F.col("approx_distinct_keys") >= F.lit(threshold) * F.col("rows")
    )


def approx_distinct_per_partition(
    table: DataFrame, partition_col: str, value_col: str, name: str, rsd: float = 0.01
) -> DataFrame:
    """Per partition: exact rows and an estimate of distinct non-NULL values."""
    p = empty_as_null(F.col(partition_col)).alias(partition_col)
    return table.groupBy(p).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(value_col, rsd).cast("double").alias(name)
    )


def duplicate_keys(table: DataFrame, key: str) -> DataFrame:
    """Keys stored more than once, with row count and number of distinct versions.

    Versions compare every column, NULL equal to NULL.
    """
    versions = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_key = versions.groupBy(key).agg(
        F.sum("__n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.where(F.col("rows") > 1)


def deleted_at_source(target: DataFrame, source: DataFrame, target_key: str, source_key: str) -> DataFrame:
    """Target keys absent from the source, with their target row counts."""
    counts = target.where(F.col(target_key).isNotNull()).groupBy(target_key).agg(F.count(F.lit(1)).alias("rows"))
    source_keys = source.select(F.col(source_key).alias(target_key))
    return counts.join(source_keys, on=target_key, how="left_anti")


def reconcile(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Classify every key by how the target's rows differ from the source's.

    Both sides are compared over the source's columns, matched by name
    ignoring case.  Per key the sets of distinct rows decide the status:
    ``missing`` (source only), ``extra`` (target only), ``same`` or ``stale``.
    Row counts include repeats.
    """
    columns = [c.lower() for c in source.columns]
    by_target = {c.lower(): c for c in target.columns}
    src = source.select(*[F.col(c).alias(c.lower()) for c in source.columns])
    tgt = target.select(*[F.col(by_target[c]).alias(c) for c in columns])
    tagged = src.withColumn("__s", F.lit(1)).withColumn("__t", F.lit(0)).unionByName(
        tgt.withColumn("__s", F.lit(0)).withColumn("__t", F.lit(1))
    )
    versions = tagged.groupBy(*columns).agg(F.sum("__s").alias("__s"), F.sum("__t").alias("__t"))
    only_source = F.when((F.col("__s") > 0) & (F.col("__t") == 0), 1).otherwise(0)
    only_target = F.when((F.col("__t") > 0) & (F.col("__s") == 0), 1).otherwise(0)
    per_key = versions.groupBy(key.lower()).agg(
        F.sum("__s").cast("bigint").alias("source_rows"),
        F.sum("__t").cast("bigint").alias("target_rows"),
        F.sum(only_source).alias("__only_s"),
        F.sum(only_target).alias("__only_t"),
    )
    status = (
        F.when(F.col("target_rows") == 0, "missing")
        .when(F.col("source_rows") == 0, "extra")
        .when((F.col("__only_s") == 0) & (F.col("__only_t") == 0), "same")
        .otherwise("stale")
    )
    return per_key.select(key.lower(), status.alias("status"), "source_rows", "target_rows")


def differing_partitions(source: DataFrame, target: DataFrame, partition_col: str) -> DataFrame:
    """Compare two tables partition by partition: rows of each, and whether they are the same.

    A partition is the same when both tables hold the same rows for it equally
    often, over all of ``source``'s columns (NULL equal to NULL, empty partition
    text as NULL).  Each row adds two 64-bit hashes to its partition's sums, or
    takes them off again, so neither the order of rows nor their file matters,
    and only one small row per partition and task is shuffled.
    """
    partition = empty_as_null(F.col(partition_col))
    columns = [partition if c == partition_col else F.col(c) for c in source.columns]
    # Spark's hash skips NULLs, so which values are NULL is hashed as well
    content = [*columns, *[c.isNull() for c in columns]]

    def hashed(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(
            partition.alias(partition_col), F.lit(sign).alias("__side"),
            *[(F.xxhash64(F.lit(seed), *content).cast("decimal(38,0)") * sign).alias(f"__h{seed}") for seed in (1, 2)],
        )

    both = hashed(source, 1).unionByName(hashed(target, -1))
    compared = both.groupBy(partition_col).agg(
        F.count_if(F.col("__side") == 1).alias("source_rows"),
        F.count_if(F.col("__side") == -1).alias("target_rows"),
        (F.sum("__h1") == 0).alias("__same1"), (F.sum("__h2") == 0).alias("__same2"),
    )
    same = F.col("__same1") & F.col("__same2") & (F.col("source_rows") == F.col("target_rows"))
    return compared.select(partition_col, "source_rows", "target_rows", same.alias("same"))


def rows_missing_from(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Rows with no equal row in ``table`` over their columns (names case-insensitive,
    NULL equal to NULL); repeats kept."""
    by_table = {c.lower(): c for c in table.columns}
    other = table.select(*[F.col(by_table[c.lower()]).alias(f"__o{i}") for i, c in enumerate(rows.columns)])
    condition = reduce(
        lambda a, b: a & b, [rows[c].eqNullSafe(other[f"__o{i}"]) for i, c in enumerate(rows.columns)]
    )
    return rows.join(other, condition, "left_anti")
