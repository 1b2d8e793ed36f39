"""Partition versions, repair, compaction, key buckets and row history on small tables."""

from __future__ import annotations

import os
import uuid

import pytest
from table_rows import rows
from pyspark.sql import functions as F

from tablesync.operators.checks import differing_partitions, distinct_whole_numbers
from tablesync.operators.history import add_versions
from tablesync.operators.merge import merge_keep_latest
from tablesync.plans.maintenance import compact_partitions, partition_files, repair_partitions
from tablesync.plans.settings import SyncJob
from tablesync.plans.sync import SyncRun, run_sync
from tablesync.plans.vip import HISTORY_SCHEMA, membership_versions
from tablesync.session import list_names, new_work_dir
from tablesync.sinks.buckets import BUCKET, BucketedTable
from tablesync.sinks.marks import MarkStore
from tablesync.sinks.table import TargetTable
from tablesync.sources.jdbc import extract_balanced

SCHEMA = "id long, name string, updated double, day string"
DAYS = [(1, "a", 1.0, "d1"), (2, None, 2.0, "d1"), (2, None, 2.0, "d1"), (3, "c", 3.0, "d 2/%"), (4, "d", 4.0, None), (5, "e", 5.0, "d3")]


def table_of(spark, data, schema=SCHEMA, partition="day"):
    root = new_work_dir(spark, "upkeep")
    frame = spark.createDataFrame(data, schema)
    target = TargetTable.create(spark, f"t_{uuid.uuid4().hex[:10]}.t", frame.schema, f"{root}/t", partition)
    target.append(frame)
    return target, root


def files_of(target):
    return {(r[0], r[1]) for r in target.read().select("day", "_metadata.file_path").distinct().collect()}


def test_switched_partitions_can_be_taken_back(spark):
    target, _ = table_of(spark, DAYS)
    new = spark.createDataFrame([(9, "n", 9.0, "d1"), (9, "n", 9.0, "d9")], SCHEMA)
    assert target.switch_partitions(new, ["d1", "d 2/%", None, "d9"], "first") in (["d 2/%", None], [None, "d 2/%"])
    assert rows(target.read()) == rows(spark.createDataFrame([DAYS[5], (9, "n", 9.0, "d1"), (9, "n", 9.0, "d9")], SCHEMA))
    # other writers reach a switched partition where it lies now
    target.append(spark.createDataFrame([(10, "m", 1.0, "d1"), (11, "m", 1.0, None)], SCHEMA))
    target.overwrite_partitions(spark.createDataFrame([(12, "o", 1.0, "d9")], SCHEMA), ["d9"])
    assert {r["id"] for r in target.read().collect()} == {5, 9, 10, 11, 12}
    target.register_partitions()
    assert {r["id"] for r in target.read().collect()} == {5, 9, 10, 11, 12}
    assert set(target.undo_switch("first")) == {"d1", "d 2/%", None, "d9"}
    assert rows(target.read()) == rows(spark.createDataFrame(DAYS, SCHEMA))
    assert {p.rsplit("/", 1)[1] for p in target.unused_versions()} == {"day=d1", "day=d9", "day=__HIVE_DEFAULT_PARTITION__"}


def test_only_differing_partitions_are_repaired(spark):
    target, _ = table_of(spark, DAYS)
    # d1 holds one of two equal rows too few, d3 is gone at the source, d4 is new, NULL and its values swap places
    source = [DAYS[0], DAYS[1], DAYS[3], DAYS[4], (7, "g", None, "d4")]
    before = files_of(target)
    report = {r[0]: tuple(r)[1:] for r in repair_partitions(spark, spark.createDataFrame(source, SCHEMA), target).collect()}
    assert report == {
        "d1": ("rewritten", 3, 2), "d 2/%": ("kept", 1, 1), None: ("kept", 1, 1), "d3": ("cleared", 1, 0), "d4": ("rewritten", 0, 1),
    }
    assert rows(target.read()) == rows(spark.createDataFrame(source, SCHEMA))
    kept = {f for f in before if f[0] in (None, "d 2/%")}
    after = files_of(target)
    assert kept <= after and not {f for f in before - kept} & after
    again = repair_partitions(spark, spark.createDataFrame(source, SCHEMA), target).collect()
    assert {r["action"] for r in again} == {"kept"} and files_of(target) == after


def test_checksums_see_swapped_values_and_repeats(spark):
    schema = "a string, b string, day string"
    cases = [([("x", None)], [(None, "x")]), ([("x", "y")] * 2, [("x", "y")]), ([("x", "y"), ("u", "v")], [("u", "v"), ("x", "y")])]
    for place, (one, other) in enumerate(cases):
        left, right = (spark.createDataFrame([(*r, "d") for r in side], schema) for side in (one, other))
        [found] = differing_partitions(left, right, "day").collect()
        assert found["same"] == (place == 2) and (found["source_rows"], found["target_rows"]) == (len(one), len(other))


def test_small_files_are_merged_once(spark):
    target, _ = table_of(spark, DAYS)
    for _ in range(2):
        target.append(spark.createDataFrame(DAYS[:4], SCHEMA).repartition(3))
    held, before = rows(target.read()), {r["day"]: r["files"] for r in partition_files(target).collect()}
    report = {r[0]: tuple(r)[1:] for r in compact_partitions(spark, target).collect()}
    assert report == {day: (files, 1) for day, files in before.items()} and before["d1"] > 1
    assert rows(target.read()) == held
    after = files_of(target)
    compact_partitions(spark, target)
    assert files_of(target) == after
    # a partition larger than one file never gets more files than it had
    target.append(spark.createDataFrame(DAYS[:4], SCHEMA))
    before = {r["day"]: r["files"] for r in partition_files(target).collect()}
    report = compact_partitions(spark, target, file_bytes=700).collect()
    assert all(r["files_after"] <= r["files_before"] == before[r["day"]] for r in report)


def test_key_buckets_are_rewritten_only_where_a_key_arrives(spark):
    root = new_work_dir(spark, "buckets")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS b_{root[-12:]} LOCATION '{root}/db'")
    first = spark.createDataFrame([(k, "a", 1.0, "d") for k in range(60)], SCHEMA)
    name = f"b_{root[-12:]}.t"
    table = BucketedTable.create(spark, name, first.schema, f"{root}/t", ["id"], buckets=7)

    def latest(stored, arriving):
        return merge_keep_latest(stored, arriving, ["id"], "updated")

    assert table.merge(first, latest) == list(range(7))
    before = {(r[0], r[1]) for r in table.table.read().select(BUCKET, "_metadata.file_path").distinct().collect()}
    batch = spark.createDataFrame([(3, "new", 2.0, "d"), (3, "old", 0.5, "d"), (999, "more", None, None)], SCHEMA)
    touched = BucketedTable.create(spark, name, first.schema, f"{root}/t", ["id"], buckets=99).merge(batch, latest)
    assert 1 <= len(touched) <= 2
    after = {(r[0], r[1]) for r in table.table.read().select(BUCKET, "_metadata.file_path").distinct().collect()}
    assert {b for b, _ in before - after} == set(touched)
    expected = [(k, "a", 1.0, "d") for k in range(60) if k != 3] + [(3, "new", 2.0, "d"), (999, "more", None, None)]
    assert rows(table.read()) == rows(spark.createDataFrame(expected, SCHEMA))


def test_every_version_has_its_period(spark):
    members = spark.createDataFrame(
        [("u", 1, "b", "1", "2017-01-01 00:00:00", "VIP"), ("u", 1, "b", "1", "2017-01-01 00:00:00", "VIP"),
         ("u", 1, "b", None, "2017-01-01 00:00:00", "VIP"), ("u", 1, "b", "2", "2017-02-01 00:00:00", "VIP"),
         ("v", 2, "b", "1", "2017-13-01 00:00:00", "VIP"), ("v", 2, "b", "1", None, "VIP"), ("w", 3, "b", "1", "2017-01-01", "VIP")],
        "USRNAME string, ID long, BRAND string, VIPLEVEL string, VIPSTARTDATE string, VIPSTATUS string",
    )
    later = members.limit(0).union(spark.createDataFrame([("u", 1, "b", "2", "2017-01-15 10:00:00.9", "VIP")], members.schema))
    later = later.withColumn("VIPSTARTDATE", F.col("VIPSTARTDATE").cast("timestamp_ntz"))
    history = spark.createDataFrame([], HISTORY_SCHEMA)
    for arriving in (members, later, members):
        history = add_versions(history, membership_versions(arriving), "id")
    found = sorted((str(r["valid_from"]), str(r["viplevel"]), str(r["valid_to"]), r["is_current"]) for r in history.collect())
    assert found == [
        ("2017-01-01 00:00:00", "1", "2017-01-15 10:00:00", False), ("2017-01-01 00:00:00", "None", "2017-01-15 10:00:00", False),
        ("2017-01-15 10:00:00", "2", "2017-02-01 00:00:00", False), ("2017-02-01 00:00:00", "2", "None", True),
    ]


@pytest.fixture
def loads(spark):
    target, root = table_of(spark, DAYS)
    marks = MarkStore(spark, f"{root}/marks")
    marks.write("m", "2.5")
    job = SyncJob("j", "s", target.name, keys=["id"], partition_col="day", update_col="updated", rule="double", mark_name="m")
    return target, root, marks, job


def test_columns_gained_and_lost_at_the_source(spark, loads):
    target, root, marks, job = loads
    job.add_columns = True
    source = spark.createDataFrame([(3, 9.0, "d3", 7), (8, 8.0, "d8", None)], "ID long, UPDATED double, DAY string, LEVEL int")
    run_sync(spark, job, source, target, f"{root}/staging", marks)
    found = {r["id"]: r.asDict() for r in target.read().collect()}
    assert found[3] == {"id": 3, "name": None, "updated": 9.0, "level": 7, "day": "d3"}
    assert found[1] == {"id": 1, "name": "a", "updated": 1.0, "level": None, "day": "d1"} and len(found) == 6


def test_nan_is_no_mark_and_finished_runs_leave_no_journal(spark, loads):
    target, root, marks, job = loads
    source = spark.createDataFrame([(3, "x", float("nan"), "d3"), (8, "y", 8.0, "d8")], SCHEMA)
    run_sync(spark, job, source, target, f"{root}/staging", marks)
    assert marks.read("m") == "8.0"
    run_sync(spark, job, source, target, f"{root}/staging", marks)
    assert list_names(spark, f"{root}/staging/{target.name}/publishing") == []


def test_a_stopped_run_can_be_taken_back(spark, loads):
    target, root, marks, job = loads
    source = spark.createDataFrame([(1, "x", 7.0, "d3"), (8, "y", 8.0, "d8")], SCHEMA)
    stopped = SyncRun(spark, job, source, target, f"{root}/staging", marks)
    stopped.publish(stopped.stage(), partitions=["d3", "d8"])
    assert rows(target.read()) != rows(spark.createDataFrame(DAYS, SCHEMA))
    restored = SyncRun(spark, job, source, target, f"{root}/staging", marks).undo_stopped()
    assert set(restored) == {"d3", "d8"} and rows(target.read()) == rows(spark.createDataFrame(DAYS, SCHEMA))
    run_sync(spark, job, source, target, f"{root}/staging", marks)
    assert {r["id"] for r in target.read().collect()} == {1, 2, 3, 4, 5, 8} and marks.read("m") == "8.0"


def test_ranges_hold_about_equal_shares(spark):
    ids = [k * k * k for k in range(900)] + [5_000] * 300 + list(range(10**12, 10**12 + 400))
    source = spark.createDataFrame([(k,) for k in ids] + [(None,)], "id long")
    found = extract_balanced(source, "id", 16).collect()
    assert sorted(str(r["id"]) for r in found) == sorted(str(k) for k in [*ids, None])
    parts = {}
    for r in found:
        parts.setdefault(r["slice"], []).append(r["id"])
    assert all(len(p) <= 2 * len(found) / 16 or set(p) == {5_000} for p in parts.values()) and len(parts) <= 16
    ends = [(min(i for i in p if i is not None), max(i for i in p if i is not None)) for _, p in sorted(parts.items())]
    assert all(high < low for (_, high), (low, _) in zip(ends, ends[1:]))


def test_files_lie_where_the_catalog_says(spark):
    target, root = table_of(spark, DAYS)
    target.clear_partitions(["d1"])
    assert os.listdir(f"{root}/t/day=d1") and target.read().where("day = 'd1'").count() == 0


def test_few_keys_are_looked_up_in_bloom_filters(spark):
    root = new_work_dir(spark, "index")
    stored = spark.range(0, 40_000, 2).select("id", F.lit(None).cast("string").alias("name"), F.lit(1.0).alias("updated"),
                                              F.concat(F.lit("d"), (F.col("id") % 10).cast("string")).alias("day"))
    target = TargetTable.create(spark, f"t_{uuid.uuid4().hex[:10]}.t", stored.schema, f"{root}/t", "day", key_index="id")
    target.append(stored)
    target.switch_partitions(stored.where("day = 'd4'"), ["d4"])
    keys = spark.createDataFrame([(14,), (1001,), (20_008,), (39_999,)], "id long")
    found = target.holding_keys(keys, ["id"])
    assert rows(found) == [(14, "d4"), (20_008, "d8")]
    assert target.read().select("id", "day").join(keys, "id", "left_semi").count() == 2
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    # of five partitions with 4,000 rows each, three hold none of the keys
    assert scan.metrics().apply("numOutputRows").value() <= 2 * 4_000
    many = spark.range(3_000).select("id")
    assert target.holding_keys(many, ["id"]).count() == 1_500


def test_distinct_whole_numbers(spark):
    numbers = [0, 1, -1, 32_767, 32_768, 32_769, -32_768, -32_767, -32_769, 3_000_000_500, None, None, 1, 1, -1]
    table = spark.createDataFrame([(n,) for n in numbers], "k long")
    assert tuple(distinct_whole_numbers(table, "k").first()) == (15, 10)
    assert tuple(distinct_whole_numbers(table.limit(0), "k").first()) == (0, 0)
