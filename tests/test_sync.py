"""Sync runs against real partitioned and unpartitioned catalog tables."""

from __future__ import annotations

import os
import uuid

import pytest
from table_rows import rows
from goldens import CASES, SCHEMA, seed_rows
from pyspark.sql import functions as F

from tablesync.functions.marks import MarkError
from tablesync.plans.settings import SettingsError, SyncJob
from tablesync.plans.sync import SyncRun, run_sync
from tablesync.session import new_work_dir
from tablesync.sinks.marks import MarkStore
from tablesync.sinks.table import TargetTable

TRANSFORM = (
    "select usrname, id, brand, viplevel, date_format(vipstartdate, 'yyyy-MM-dd HH:mm:ss') as vipstartdate, "
    "vipstatus, cast(to_date(vipstartdate) as string) as datestamp from"
)
SOURCE_SCHEMA = "USRNAME string, ID bigint, BRAND string, VIPLEVEL string, VIPSTATUS string, VIPSTARTDATE timestamp_ntz"


def source_of(spark, member_rows):
    """Member rows in the source layout: upper-case names, status before start."""
    data = [(r[0], r[1], r[2], r[3], r[5], r[4]) for r in member_rows]
    df = spark.createDataFrame(data, SOURCE_SCHEMA.replace("timestamp_ntz", "string"))
    return df.withColumn("VIPSTARTDATE", F.col("VIPSTARTDATE").cast("timestamp_ntz"))


class Env:
    def __init__(self, spark, partitioned=True, mark="2016-06-01 00:00:00"):
        self.spark = spark
        self.root = new_work_dir(spark, "test")
        self.db = f"t_{uuid.uuid4().hex[:10]}"
        self.marks = MarkStore(spark, f"{self.root}/marks")
        if mark is not None:
            self.marks.write("m", mark)
        seed = spark.createDataFrame(seed_rows(), SCHEMA)
        self.target = TargetTable.create(
            spark, f"{self.db}.vip", seed.schema, f"{self.root}/vip", "datestamp" if partitioned else None
        )
        self.target.append(seed)
        self.staging = f"{self.root}/staging"

    def job(self, **kw):
        base = dict(name="vip", source_table="src", target_table=self.target.name, keys=["id"],
                    partition_col="datestamp", update_col="vipstartdate", rule="timestamp",
                    transform=TRANSFORM, mark_name="m")
        base.update(kw)
        return SyncJob(**base)

    def counts(self):
        r = self.target.read().agg(F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("k")).first()
        return (r["n"], r["k"])


MODES = {
    "upsert": dict(mode="incremental"),
    "reload": dict(mode="full"),
    "latest_by_key": dict(mode="incremental", partition_col=None),
    "latest_by_group": dict(mode="incremental", partition_col=None, group_by="datestamp"),
    "replace": dict(mode="full", partition_col=None),
}


@pytest.mark.parametrize("case", ["three_restamped", "move_into_populated", "empty_a_partition", "empty_batch"])
@pytest.mark.parametrize("mode", list(MODES))
def test_load_modes_write_tables(spark, case, mode):
    index = list(MODES).index(mode)
    settings = MODES[mode]
    env = Env(spark, partitioned=settings.get("partition_col", "datestamp") is not None)
    batch, expected = CASES[case]
    run_sync(spark, env.job(**settings), source_of(spark, batch), env.target, env.staging, env.marks)
    assert env.counts() == expected[index]


def test_emptied_partition_is_cleared_and_others_untouched(spark):
    env = Env(spark)
    location = env.target.location.replace("file:", "")
    untouched = f"{location}/datestamp=2017-01-02"
    before = {n: os.path.getmtime(f"{untouched}/{n}") for n in os.listdir(untouched)}
    result = run_sync(spark, env.job(), source_of(spark, CASES["empty_a_partition"][0]), env.target, env.staging, env.marks)
    assert result.emptied == ["2017-01-01"]
    parts = rows(env.target.read().groupBy("datestamp").count())
    assert parts == [("2017-01-02", 7), ("2017-02-01", 6)]
    assert {n: os.path.getmtime(f"{untouched}/{n}") for n in os.listdir(untouched)} == before


@pytest.mark.parametrize("stop", ["after_stage", "after_one_partition", "after_publish"])
def test_resume_after_stop_equals_one_run(spark, stop):
    batch = CASES["move_into_populated"][0] + CASES["empty_a_partition"][0][3:]
    uninterrupted = Env(spark)
    run_sync(spark, uninterrupted.job(), source_of(spark, batch), uninterrupted.target, uninterrupted.staging, uninterrupted.marks)

    env = Env(spark)
    source = source_of(spark, batch)
    first = SyncRun(spark, env.job(), source, env.target, env.staging, env.marks)
    attempt = first.stage()
    if stop == "after_one_partition":
        first.publish(attempt, partitions=["2017-01-01"])
    elif stop == "after_publish":
        first.publish(attempt)
    assert env.marks.read("m") == "2016-06-01 00:00:00"
    result = run_sync(spark, env.job(), source, env.target, env.staging, env.marks)
    assert result.resumed
    assert rows(env.target.read()) == rows(uninterrupted.target.read())
    assert env.marks.read("m") == uninterrupted.marks.read("m") == "2017-02-01 09:30:00.0"


def test_replayed_batch_changes_nothing(spark):
    env = Env(spark)
    source = source_of(spark, CASES["three_restamped"][0] * 2)
    run_sync(spark, env.job(), source, env.target, env.staging, env.marks)
    once = rows(env.target.read())
    replay = MarkStore(spark, f"{env.root}/replay-marks")
    replay.write("m", "2016-06-01 00:00:00")
    run_sync(spark, env.job(), source, env.target, f"{env.staging}-replay", replay)
    assert rows(env.target.read()) == once


def test_mark_advances_only_forward(spark):
    env = Env(spark, mark="2017-01-20 00:00:00")
    job = env.job(rule="month")
    old_rows = CASES["older_incoming"][0]
    run_sync(spark, job, source_of(spark, old_rows), env.target, env.staging, env.marks)
    assert env.marks.read("m") == "2017-01-20 00:00:00"
    newer = CASES["three_restamped"][0]
    result = run_sync(spark, job, source_of(spark, newer), env.target, env.staging, env.marks)
    assert result.new_mark == env.marks.read("m") == "2017-02-01 09:30:00.0"


def test_invalid_settings_and_marks_write_nothing(spark):
    env = Env(spark, mark="30009x0000")
    before = rows(env.target.read())
    source = source_of(spark, CASES["three_restamped"][0])
    with pytest.raises(SettingsError):
        run_sync(spark, env.job(rule="Timestamp"), source, env.target, env.staging, env.marks)
    with pytest.raises(SettingsError):
        run_sync(spark, env.job(keys=[]), source, env.target, env.staging, env.marks)
    with pytest.raises(MarkError):
        run_sync(spark, env.job(rule="int", update_col="id"), source, env.target, env.staging, env.marks)
    assert rows(env.target.read()) == before
    assert not os.path.exists(env.staging)


def test_missing_mark_reads_everything(spark):
    env = Env(spark, mark=None)
    source = source_of(spark, CASES["three_restamped"][0])
    result = run_sync(spark, env.job(), source, env.target, env.staging, env.marks)
    assert result.batch_rows == 3
    assert env.marks.read("m") == "2017-02-01 09:30:00.0"


def test_static_partition_overwrite_and_snapshot(spark):
    env = Env(spark)
    snap = env.target.snapshot(["2017-01-01", None], f"{env.root}/snap")
    assert snap.count() == 6
    env.target.overwrite_partition("2017-01-01", env.spark.createDataFrame([], SCHEMA))
    assert rows(env.target.read().groupBy("datestamp").count()) == [("2017-01-02", 7)]
    env.target.overwrite_partitions(snap, ["2017-01-01"])
    assert env.counts() == (13, 13)


def test_orc_target_and_partition_pruned_reads(spark):
    root = new_work_dir(spark, "test-orc")
    seed = spark.createDataFrame(seed_rows(), SCHEMA)
    target = TargetTable.create(spark, f"o_{uuid.uuid4().hex[:8]}.vip", seed.schema, f"{root}/vip", "datestamp", "orc")
    target.append(seed)
    marks = MarkStore(spark, f"{root}/marks")
    marks.write("m", "2016-06-01 00:00:00")
    job = SyncJob(name="vip", source_table="src", target_table=target.name, keys=["id"], partition_col="datestamp",
                  update_col="vipstartdate", transform=TRANSFORM, mark_name="m")
    run_sync(spark, job, source_of(spark, CASES["empty_a_partition"][0]), target, f"{root}/staging", marks)
    assert rows(target.read().groupBy("datestamp").count()) == [("2017-01-02", 7), ("2017-02-01", 6)]
    from tablesync.operators.merge import partition_filter

    plan = partition_filter(target.read(), "datestamp", ["2017-01-02", None])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "2017-01-02" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_odd_partition_values_survive_upsert_and_clearing(spark):
    root = new_work_dir(spark, "test-odd-parts")
    schema = "k bigint, v string, u string, p string"
    # Partition values chosen to break naive quoting: made up for the test.
    seed = spark.createDataFrame(
        [(1, "a", "1", None), (2, "b", "1", ""), (3, "c", "1", "with space"), (4, "d", "1", "it's"),
         (5, "e", "1", "back\\slash"), (6, "f", "1", "007"), (7, "g", "1", "007"), (8, "h", "1", "x=y/z")],
        schema,
    )
    target = TargetTable.create(spark, f"p_{uuid.uuid4().hex[:8]}.t", seed.schema, f"{root}/t", "p")
    target.append(merge_normalized(seed))
    batch = spark.createDataFrame(
        [(1, "A", "2", "moved"), (2, "B", "2", "moved"), (4, "D", "2", "it's"), (5, "E", "2", "moved"),
         (8, "H", "2", "moved"), (9, "I", "2", None)],
        schema,
    ).withColumn("u", F.col("u").cast("string"))
    source = batch.withColumnRenamed("k", "K")
    marks = MarkStore(spark, f"{root}/marks")
    job = SyncJob(name="odd", source_table="src", target_table=target.name, keys=["k"], partition_col="p",
                  update_col="u", rule="string", mark_name="m")
    marks.write("m", "1")
    result = run_sync(spark, job, source, target, f"{root}/staging", marks)
    assert sorted(result.emptied, key=str) == sorted(["back\\slash", "x=y/z"], key=str)
    got = rows(target.read(), ["k", "v", "p"])
    assert got == [(1, "A", "moved"), (2, "B", "moved"), (3, "c", "with space"), (4, "D", "it's"),
                   (5, "E", "moved"), (6, "f", "007"), (7, "g", "007"), (8, "H", "moved"), (9, "I", None)]
    parts = rows(target.read().groupBy("p").count())
    assert parts == [("007", 2), ("it's", 1), ("moved", 4), ("with space", 1), (None, 1)]


def merge_normalized(df):
    from tablesync.operators.merge import with_normalized_partition

    return with_normalized_partition(df, "p")


def test_integer_and_text_marks_advance_to_greatest_value(spark):
    env = Env(spark, mark="10000003")
    source = source_of(spark, CASES["empty_a_partition"][0])
    result = run_sync(spark, env.job(rule="int", update_col="ID"), source, env.target, env.staging, env.marks)
    assert result.batch_rows == 3
    assert env.marks.read("m") == "10000006"
    text = Env(spark, mark="member03")
    run_sync(spark, text.job(rule="string", update_col="usrname"), source, text.target, text.staging, text.marks)
    assert text.marks.read("m") == "member06"
