"""Merge operators: purge, upsert, reload, partition overwrites and keep-latest.

All are pure ``DataFrame -> DataFrame`` functions; the sinks decide how the
result is written.  Keys compare with plain equality, so a NULL key never
matches.  Partition values compare NULL-safely after empty text is read as
NULL, the way a partitioned file table stores them.

Scale notes.  Joins against the batch only ever need the batch's key columns.
Adaptive execution measures the shuffled key side at run time, switches to a
broadcast join only below the broadcast threshold, and splits skewed keys
of the target side.  Reports that pair target and batch rows by key
first reduce each side to distinct ``(key, partition)`` pairs, so a hot key
never multiplies into all pairs of its rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.functions.dates import empty_as_null


def key_list(keys: str | list[str]) -> list[str]:
    """Key columns from a list or a comma-separated text, trimmed, empties dropped."""
    if isinstance(keys, str):
        keys = keys.split(",")
    names = [k.strip() for k in keys if k and k.strip()]
    if not names:
        raise ValueError("a key needs at least one column")
    return names


def batch_keys(batch: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct non-NULL keys of the batch."""
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return batch.select(*keys).where(present).distinct()


def purge(target: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key equals no key of ``keys_df``; columns keep their order."""
    return target.join(keys_df, on=keys, how="left_anti").select(*target.columns)


def purge_superseded(target: DataFrame, batch: DataFrame, keys) -> DataFrame:
    """Target rows whose key does not arrive in the batch; repeats kept."""
    keys = key_list(keys)
    return purge(target, batch_keys(batch, keys), keys)


def upsert(target: DataFrame, batch: DataFrame, keys) -> DataFrame:
    """Partitioned upsert result: purge every arriving key, then add the whole batch.

    Versions are not compared: an older incoming row still wins and a key
    repeated in the batch lands repeatedly.  Rows may change partition.
    """
    return purge_superseded(target, batch, keys).unionByName(batch)


def partition_values(df: DataFrame, partition_col: str) -> DataFrame:
    """Distinct partition values, empty text read as NULL."""
    return df.select(empty_as_null(F.col(partition_col)).alias(partition_col)).distinct()


def affected_partitions(target: DataFrame, batch: DataFrame, keys, partition_col: str) -> DataFrame:
    """Target partitions holding any key that arrives in the batch."""
    keys = key_list(keys)
    holders = target.select(*keys, partition_col).join(batch_keys(batch, keys), on=keys, how="left_semi")
    return partition_values(holders, partition_col)


def touched_partitions(target: DataFrame, batch: DataFrame, keys, partition_col: str) -> DataFrame:
    """Partitions an upsert rewrites: those losing a row plus those the batch fills."""
    return affected_partitions(target, batch, keys, partition_col).union(
        partition_values(batch, partition_col)
    ).distinct()


def in_partitions(partition: Column, values: list) -> Column:
    """Membership in a list of partition values; ``None`` in the list selects NULL."""
    concrete = [v for v in values if v is not None]
    condition = partition.isin(concrete) if concrete else F.lit(False)
    if any(v is None for v in values):
        condition = condition | partition.isNull()
    return condition


def partition_filter(table: DataFrame, partition_col: str, values: list) -> DataFrame:
    """Rows of the named partitions; empty stored values count as the NULL partition.

    On a partitioned table the condition becomes a ``PartitionFilters`` entry and
    only the named folders are listed and read.
    """
    value = empty_as_null(F.col(partition_col))
    concrete = [v for v in values if v is not None]
    condition = F.col(partition_col).isin(concrete) if concrete else F.lit(False)
    if len(concrete) < len(values):
        condition = condition | value.isNull()
    return table.where(condition).withColumn(partition_col, value)


def drop_partitions(rows: DataFrame, partitions: DataFrame, partition_col: str) -> DataFrame:
    """Rows whose partition (NULL equal to NULL) is not among ``partitions``."""
    normalized = rows.withColumn("__p", empty_as_null(F.col(partition_col)))
    other = partitions.select(F.col(partition_col).alias("__q"))
    kept = normalized.join(other, normalized["__p"].eqNullSafe(other["__q"]), "left_anti")
    return kept.drop("__p")


def reload(target: DataFrame, batch: DataFrame, keys, partition_col: str) -> DataFrame:
    """Partitioned reload result: purge arriving keys everywhere, then the batch
    replaces every partition it covers.  Partitions absent from the batch keep
    their unmatched rows."""
    survivors = purge_superseded(target, batch, keys)
    return drop_partitions(survivors, partition_values(batch, partition_col), partition_col).unionByName(batch)


def dynamic_overwrite(target: DataFrame, batch: DataFrame, partition_col: str) -> DataFrame:
    """Replace exactly the partitions present in the batch; no key purge."""
    return drop_partitions(target, partition_values(batch, partition_col), partition_col).unionByName(batch)


def append(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Bag union: every existing row plus every batch row."""
    return target.unionByName(batch)


def keep_latest(rows: DataFrame, group_cols, update_col: str) -> DataFrame:
    """Rows holding the greatest update value of their group, all ties kept.

    NULL update values never stay; NULL group values form one group.  Written
    as ``rank() == 1`` so the planner inserts a per-task group limit before
    the shuffle and a hot group is cut down where it is read.
    """
    groups = [group_cols] if isinstance(group_cols, str) else list(group_cols)
    window = Window.partitionBy(*groups).orderBy(F.col(update_col).desc())
    ranked = rows.where(F.col(update_col).isNotNull()).withColumn("__rank", F.rank().over(window))
    return ranked.where(F.col("__rank") == 1).drop("__rank")


def keep_one_latest(rows: DataFrame, keys, update_col: str, priority_col: str | None = None) -> DataFrame:
    """Exactly one row per key: greatest update value, NULL lowest.

    ``priority_col`` breaks ties, higher first (a batch row beats a stored
    row); remaining ties keep any one row.  A NULL key names no row, so it
    stops the query with an error.
    """
    keys = key_list(keys)
    unnamed = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    rows = rows.where(F.when(unnamed, F.raise_error(F.lit(f"NULL in key {keys}")).cast("boolean")).otherwise(True))
    order = [F.col(update_col).desc_nulls_last()]
    if priority_col is not None:
        order.append(F.col(priority_col).desc())
    window = Window.partitionBy(*keys).orderBy(*order)
    ranked = rows.withColumn("__row", F.row_number().over(window))
    return ranked.where(F.col("__row") == 1).drop("__row")


def merge_keep_latest(target: DataFrame, batch: DataFrame, keys, update_col: str) -> DataFrame:
    """One row per key over stored and incoming rows; incoming wins ties."""
    tagged = target.withColumn("__incoming", F.lit(0)).unionByName(batch.withColumn("__incoming", F.lit(1)))
    return keep_one_latest(tagged, keys, update_col, "__incoming").drop("__incoming")


def moved_rows(target: DataFrame, batch: DataFrame, keys, partition_col: str) -> DataFrame:
    """Distinct ``(key, old partition, new partition)`` where an arriving key changes partition."""
    keys = key_list(keys)
    old = target.select(*keys, empty_as_null(F.col(partition_col)).alias("old_" + partition_col)).distinct()
    new = batch.select(*keys, empty_as_null(F.col(partition_col)).alias("new_" + partition_col)).distinct()
    pairs = old.join(new, on=keys, how="inner")
    return pairs.where(~F.col("old_" + partition_col).eqNullSafe(F.col("new_" + partition_col)))


def emptied_partitions(target: DataFrame, batch: DataFrame, keys, partition_col: str) -> DataFrame:
    """Partitions with target rows that hold none after the upsert."""
    keys = key_list(keys)
    survivors = purge_superseded(target.select(*keys, partition_col), batch, keys)
    remaining = partition_values(survivors, partition_col).union(partition_values(batch, partition_col))
    return partition_values(target, partition_col).subtract(remaining)


def partition_counts(before: DataFrame, after: DataFrame, partition_col: str) -> DataFrame:
    """Row counts per partition before and after a change, 0 where absent."""
    p = empty_as_null(F.col(partition_col)).alias(partition_col)
    tagged = before.select(p, F.lit(1).alias("b"), F.lit(0).alias("a")).unionByName(
        after.select(p, F.lit(0).alias("b"), F.lit(1).alias("a"))
    )
    return tagged.groupBy(partition_col).agg(
        F.sum("b").cast("bigint").alias("rows_before"), F.sum("a").cast("bigint").alias("rows_after")
    )


def with_normalized_partition(df: DataFrame, partition_col: str) -> DataFrame:
    """Store empty partition text as NULL."""
    return df.withColumn(partition_col, empty_as_null(F.col(partition_col)))
