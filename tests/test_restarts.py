"""Runs that stop, other jobs in between, and targets with typed partitions."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F
from table_rows import rows

from tablesync.operators import merge
from tablesync.plans.settings import SyncJob, rejection_reason
from tablesync.plans.sync import SyncRun, run_sync
from tablesync.session import new_work_dir
from tablesync.sinks.marks import MarkStore
from tablesync.sinks.table import TargetTable


def table(spark, schema, data, partition="p", storage="parquet"):
    root = new_work_dir(spark, "restarts")
    seed = spark.createDataFrame(data, schema)
    target = TargetTable.create(spark, f"r_{uuid.uuid4().hex[:10]}.t", seed.schema, f"{root}/t", partition, storage)
    target.append(seed)
    marks = MarkStore(spark, f"{root}/marks")
    return target, marks, f"{root}/staging"


def job(target, name, **settings):
    values = dict(name=name, source_table="s", target_table=target.name, keys=["k"], partition_col="p", update_col="u",
                  rule="int", mark_name=name)
    return SyncJob(**(values | settings))


SCHEMA = "k bigint, u bigint, p string"


@pytest.mark.parametrize("published", [False, True])
def test_other_jobs_rows_survive_a_restart(spark, published):
    target, marks, staging = table(spark, SCHEMA, [(1, 1, "a"), (2, 1, "a")])
    first = spark.createDataFrame([(3, 5, "a")], SCHEMA)
    second = spark.createDataFrame([(4, 6, "a")], SCHEMA)
    stopped = SyncRun(spark, job(target, "one"), first, target, staging, marks)
    attempt = stopped.stage()
    if published:
        stopped.publish(attempt)
    run_sync(spark, job(target, "two"), second, target, staging, marks)
    assert run_sync(spark, job(target, "one"), first, target, staging, marks).resumed != published
    assert rows(target.read(), ["k"]) == [(1,), (2,), (3,), (4,)]
    assert marks.read("one") == "5"


def test_restarted_full_load_takes_the_current_source(spark):
    target, marks, staging = table(spark, SCHEMA, [(1, 1, "a")], partition=None)
    full = job(target, "full", mode="full", partition_col=None, mark_name=None)
    SyncRun(spark, full, spark.createDataFrame([(7, 1, "old")], SCHEMA), target, staging, marks).stage()
    run_sync(spark, full, spark.createDataFrame([(8, 2, "new")], SCHEMA), target, staging, marks)
    assert rows(target.read(), ["k"]) == [(8,)]


@pytest.mark.parametrize("kind, old, new", [
    ("date", "2017-01-01", "2017-02-01"), ("decimal(10,2)", "1.50", "2.25"), ("int", "7", "8"), ("boolean", "true", "false"),
])
def test_typed_partitions_move_and_empty(spark, kind, old, new):
    root = new_work_dir(spark, "typed")

    def typed(data):
        return spark.createDataFrame(data, SCHEMA).withColumn("p", F.col("p").cast(kind))

    seed = typed([(1, 1, old), (2, 1, None)])
    target = TargetTable.create(spark, f"r_{uuid.uuid4().hex[:10]}.t", seed.schema, f"{root}/t", "p")
    target.append(seed)
    result = run_sync(spark, job(target, "typed", mark_name=None), typed([(1, 2, new)]), target, f"{root}/staging")
    assert rows(target.read().select("k", F.col("p").cast("string"))) == [(1, new), (2, None)]
    assert len(result.emptied) == 1


def test_transform_is_evaluated_once(spark):
    target, marks, staging = table(spark, "k bigint, u bigint, p string", [(1, 1, "0"), (2, 1, "1")])
    # the partition differs each time the transform runs
    random = "select k, u, cast(cast(rand() * 1000000 as int) as string) as p from"
    run_sync(spark, job(target, "r", transform=random), spark.createDataFrame([(1, 5, "x"), (9, 5, "x")], SCHEMA), target, staging, marks)
    assert rows(target.read(), ["k"]) == [(1,), (2,), (9,)]


def test_null_keys_stop_the_load_before_it_writes(spark):
    target, marks, staging = table(spark, SCHEMA, [(1, 1, "a")], partition=None)
    batch = spark.createDataFrame([(None, 5, "a"), (None, 6, "b")], SCHEMA)
    with pytest.raises(Exception, match="NULL in key"):
        run_sync(spark, job(target, "n", partition_col=None), batch, target, staging, marks)
    assert rows(target.read()) == [(1, 1, "a")]
    with pytest.raises(Exception, match="NULL in key"):
        merge.keep_one_latest(batch, ["k"], "u").collect()


def test_marks_of_zoned_times_and_numbers(spark):
    target, marks, staging = table(spark, SCHEMA, [(1, 1, "a")])
    source = spark.sql("select 1L as k, timestamp'2017-01-01 10:00:00' as u, 'a' as p")
    shaped = "select k, 1L as u, p from"
    run_sync(spark, job(target, "z", rule="timestamp", transform=shaped), source, target, staging, marks)
    assert marks.read("z") == "2017-01-01 10:00:00.0"
    for kind, rule, text in (("decimal(38,10)", "int", "5"), ("double", "double", "1.0E16")):
        value = "5.5" if rule == "int" else "1e16"
        source = spark.sql(f"select 1L as k, cast('{value}' as {kind}) as u, 'a' as p")
        for _ in range(2):
            run_sync(spark, job(target, rule, rule=rule, transform=shaped), source, target, staging, marks)
        assert marks.read(rule) == text


def test_key_of_commas_names_no_column():
    row = dict(selection_rule="int", overwrite_flag="true", partition_flag="true", primary_key=" , ", partition_column="p")
    assert rejection_reason(row) == "partition_settings"
