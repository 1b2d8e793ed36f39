"""What follows from the record of a load, on small tables with hand-written results."""

from __future__ import annotations

import uuid

import pytest
from table_rows import rows
from pyspark.sql import functions as F

from tablesync.plans import load_records
from tablesync.plans.load_records import LoadRecord
from tablesync.plans.settings import SettingsError, SyncJob
from tablesync.plans.sync import run_sync
from tablesync.session import new_work_dir
from tablesync.sinks.marks import MarkStore
from tablesync.sinks.table import TargetTable

SCHEMA = "id long, name string, updated int, day string"
STORED = [(1, "a", 1, "d1"), (1, "a", 1, "d1"), (2, "b", 2, "d1"), (3, "c", 3, "d2"), (4, "d", 4, None)]


class Loads:
    def __init__(self, spark):
        self.spark, self.root = spark, new_work_dir(spark, "records")
        self.db = f"r_{uuid.uuid4().hex[:10]}"
        self.table = self.create("t", STORED)
        self.marks = MarkStore(spark, f"{self.root}/marks")

    def create(self, name, data, schema=SCHEMA):
        frame = self.frame(data, schema)
        table = TargetTable.create(self.spark, f"{self.db}.{name}", frame.schema, f"{self.root}/{name}", "day")
        table.append(frame)
        return table

    def frame(self, data, schema=SCHEMA):
        return self.spark.createDataFrame(data, schema)

    def load(self, data):
        job = SyncJob("j", "s", self.table.name, keys=["id"], partition_col="day", update_col="updated", rule="int", keep_record=True)
        return LoadRecord.of(self.spark, run_sync(self.spark, job, self.frame(data), self.table, f"{self.root}/staging", self.marks))


@pytest.fixture
def loads(spark):
    return Loads(spark)


def test_feed_lists_only_what_changed(loads):
    # 1 loses one of two equal rows, 2 moves, 3 is replaced by itself, 9 is new and repeated
    record = loads.load([(1, "a", 1, "d1"), (2, "b", 9, "d2"), (3, "c", 3, "d2"), (9, None, 9, None), (9, None, 9, None)])
    feed = {(r["id"], r["day"]): r["copies"] for r in load_records.change_feed(record).collect()}
    assert feed == {(1, "d1"): -1, (2, "d1"): -1, (2, "d2"): 1, (9, None): 2}
    again = loads.load([(1, "a", 1, "d1"), (2, "b", 9, "d2"), (3, "c", 3, "d2"), (9, None, 9, None), (9, None, 9, None)])
    assert load_records.change_feed(again).count() == 0


def test_summary_of_unchanged_days_is_not_written(loads):
    def summarise(frame):
        return frame.groupBy("day").agg(F.count("*").alias("n"))

    summary = loads.create("s", [(2, "d1"), (99, "d2"), (1, None)], "n long, day string")
    changed = load_records.refresh_summary(loads.table, summary, loads.load([(1, "a", 5, "d3"), (2, "b", 5, "d3")]), summarise)
    assert set(changed) == {"d1", "d3"}
    assert {r["day"]: r["n"] for r in summary.read().collect()} == {"d2": 99, "d3": 2, None: 1}


def test_one_load_is_undone_beside_a_later_one(loads):
    bad = loads.load([(1, "bad", 5, "d3"), (2, "bad", 5, "d2"), (8, "bad", 5, "d8")])
    good = loads.load([(2, "good", 6, "d1"), (9, "good", 6, "d8")])
    load_records.undo_load(loads.table, bad, [good], ["id"])
    expected = [r for r in STORED if r[0] != 2] + [(2, "good", 6, "d1"), (9, "good", 6, "d8")]
    assert rows(loads.table.read()) == rows(loads.frame(expected))


def test_archived_keys_leave_the_archive_when_they_arrive_again(loads):
    archive = loads.create("a", [])
    load_records.archive_partitions(loads.table, archive, ["d1", None])
    assert rows(archive.read()) == rows(loads.frame([r for r in STORED if r[3] != "d2"]))
    assert rows(loads.table.read()) == rows(loads.frame([STORED[3]]))
    assert load_records.remove_loaded_keys(archive, loads.load([(1, "x", 7, "d9"), (4, "y", 7, "d9")]), ["id"])
    assert rows(archive.read()) == rows(loads.frame([STORED[2]]))


def test_only_upserts_keep_a_record():
    with pytest.raises(SettingsError):
        SyncJob("j", "s", "t", mode="full", keys=["id"], partition_col="p", keep_record=True).validate()
