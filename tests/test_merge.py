"""Merge operators on small tables, against hand-checked goldens."""

from __future__ import annotations

import pytest
from table_rows import rows
from goldens import CASES, SCHEMA, seed_rows
from pyspark.sql import functions as F

from tablesync.operators import merge


def _counts(df):
    r = df.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("k")).first()
    return (r["n"], r["k"])


@pytest.mark.parametrize("case", sorted(CASES))
def test_load_modes(spark, case):
    batch_data, expected = CASES[case]
    target = spark.createDataFrame(seed_rows(), SCHEMA)
    batch = spark.createDataFrame(batch_data, SCHEMA)
    results = [
        merge.upsert(target, batch, ["id"]),
        merge.reload(target, batch, ["id"], "datestamp"),
        merge.merge_keep_latest(target, batch, ["id"], "vipstartdate"),
        merge.keep_latest(target.unionByName(batch), "datestamp", "vipstartdate"),
        batch,
    ]
    assert [_counts(r) for r in results] == expected


def test_older_incoming_row_wins_upsert_but_not_keep_latest(spark):
    target = spark.createDataFrame(seed_rows(), SCHEMA)
    batch = spark.createDataFrame(CASES["older_incoming"][0], SCHEMA)
    up = merge.upsert(target, batch, ["id"]).where("id = 10000007").first()
    latest = merge.merge_keep_latest(target, batch, ["id"], "vipstartdate").where("id = 10000007").first()
    assert up["vipstartdate"] == "2016-12-31 08:00:00"
    assert latest["vipstartdate"] == "2017-01-02 00:00:00"


def test_null_and_composite_keys_never_match(spark):
    schema = "k1 bigint, k2 string, v int, p string"
    target = spark.createDataFrame([(1, "a", 1, "x"), (1, "b", 2, "x"), (None, "a", 3, "y"), (2, None, 4, "y")], schema)
    batch = spark.createDataFrame([(1, "a", 10, "z"), (None, "a", 11, "z"), (2, None, 12, "z"), (1, "a", 13, "z")], schema)
    kept = merge.purge_superseded(target, batch, "k1, k2")
    assert rows(kept, ["v"]) == [(2,), (3,), (4,)]
    assert kept.columns == target.columns
    result = merge.upsert(target, batch, ["k1", "k2"])
    assert sorted(r["v"] for r in result.collect()) == [2, 3, 4, 10, 11, 12, 13]


def test_duplicate_batch_keys_all_land(spark):
    target = spark.createDataFrame(seed_rows(), SCHEMA)
    batch = spark.createDataFrame(CASES["three_restamped"][0] * 2, SCHEMA)
    assert _counts(merge.upsert(target, batch, ["id"])) == (16, 13)


def test_keep_latest_keeps_ties_and_drops_null_updates(spark):
    df = spark.createDataFrame(
        [("g", 1, "2017-01-01"), ("g", 2, "2017-01-01"), ("g", 3, None), ("h", 4, None), (None, 5, "2017-01-02"),
         (None, 6, "2017-01-01"), ("g", 1, "2017-01-01")],
        "g string, id int, u string",
    )
    assert rows(merge.keep_latest(df, "g", "u"), ["id"]) == [(1,), (1,), (2,), (5,)]


def test_keep_one_latest_prefers_priority_on_ties_and_nulls_last(spark):
    df = spark.createDataFrame(
        [(1, None, 0), (1, None, 1), (2, "b", 0), (2, "b", 1), (3, "a", 1), (3, None, 0)], "k int, u string, src int"
    )
    got = rows(merge.keep_one_latest(df, ["k"], "u", "src"))
    assert got == [(1, None, 1), (2, "b", 1), (3, "a", 1)]


def test_partition_reports(spark):
    schema = "id int, v string, datestamp string"
    target = spark.createDataFrame(
        [(1, "a", "d1"), (2, "b", "d1"), (3, "c", "d2"), (4, "d", ""), (5, "e", None), (6, "f", "d3")], schema
    )
    batch = spark.createDataFrame([(1, "A", "d2"), (2, "B", "d2"), (4, "D", "d4"), (7, "G", None)], schema)
    assert rows(merge.affected_partitions(target, batch, ["id"], "datestamp")) == [("d1",), (None,)]
    assert rows(merge.emptied_partitions(target, batch, ["id"], "datestamp")) == [("d1",)]
    moved = rows(merge.moved_rows(target, batch, ["id"], "datestamp"))
    assert moved == [(1, "d1", "d2"), (2, "d1", "d2"), (4, None, "d4")]
    counts = rows(merge.partition_counts(target, merge.upsert(target, batch, ["id"]), "datestamp"))
    assert counts == [("d1", 2, 0), ("d2", 1, 3), ("d3", 1, 1), ("d4", 0, 1), (None, 2, 2)]
    assert rows(merge.dynamic_overwrite(target, batch, "datestamp"), ["id"]) == [(1,), (1,), (2,), (2,), (4,), (6,), (7,)]
    assert rows(merge.partition_filter(target, "datestamp", ["d3", None]), ["id", "datestamp"]) == [
        (4, None), (5, None), (6, "d3")]


def test_keep_latest_plan_uses_group_limit(spark):
    df = spark.range(100).select((F.col("id") % 7).alias("g"), F.col("id").alias("u"))
    plan = merge.keep_latest(df, "g", "u")._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    anti = merge.purge_superseded(df, df.limit(3), ["g"])._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in anti
