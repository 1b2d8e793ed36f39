"""Streams over small landed files: restarts, order independence, latest per key.

Account names and ids are made up for the test.
"""

from __future__ import annotations

import uuid

from table_rows import rows
from pyspark.sql import functions as F

from tablesync.operators import merge
from tablesync.plans.common import audit_rows
from tablesync.session import new_work_dir
from tablesync.sinks.table import TargetTable
from tablesync.streaming import (
    append_with_quarantine,
    await_all,
    compact_to_latest,
    latest_per_key_stream,
    read_sink,
    read_source_stream,
    upsert_stream,
)

SOURCE = "AUDIT_ID bigint, USERNAME string, CREATED string, BRAND string"


def source_rows(spark, data):
    return spark.createDataFrame(data, SOURCE).withColumn("CREATED", F.col("CREATED").cast("timestamp_ntz"))


PARTS = [
    [(1, "a", "2017-01-01 10:00:00", "x"), (2, "b", None, "x"), (3, "c", "2017-01-02 10:00:00", "y")],
    [(1, "a", "2017-01-03 10:00:00", "x"), (4, "d", "2017-01-03 11:00:00", "y"), (4, "d", "2017-01-03 11:00:00", "y")],
    [(5, "e", None, "x"), (3, "c", "2017-01-01 09:00:00", "z"), (6, "f", "2017-01-04 00:00:00", "x")],
]


def test_append_stream_restarts_without_loss_or_repeat(spark):
    root = new_work_dir(spark, "test-stream")
    landing = f"{root}/landing"
    schema = source_rows(spark, PARTS[0]).schema

    def run():
        stream = read_source_stream(spark, landing, schema, max_files_per_trigger=1)
        await_all(append_with_quarantine(stream, audit_rows, "CREATED", "datestamp", f"{root}/t", f"{root}/q", f"{root}/ck"))

    for part in PARTS:
        source_rows(spark, part).coalesce(1).write.mode("append").parquet(landing)
        run()
        run()
    everything = source_rows(spark, [r for p in PARTS for r in p])
    expected = audit_rows(everything.where("CREATED IS NOT NULL"))
    assert rows(read_sink(spark, f"{root}/t", expected.schema)) == rows(expected)
    assert rows(read_sink(spark, f"{root}/q", schema)) == rows(everything.where("CREATED IS NULL"))


def _upsert_with_order(spark, order):
    root = new_work_dir(spark, "test-upsert")
    seed = audit_rows(source_rows(spark, [(1, "a", "2017-01-02 00:00:00", "x"), (7, "g", "2016-12-01 00:00:00", "x"),
                                          (7, "g", "2016-12-02 00:00:00", "x"), (3, "c", "2017-01-01 09:00:00", "q")]))
    target = TargetTable.create(spark, f"u_{uuid.uuid4().hex[:8]}.t", seed.schema, f"{root}/t", "datestamp")
    target.append(seed)
    compact_to_latest(spark, target, ["audit_id"], "created", f"{root}/compact")
    landing = f"{root}/landing"
    schema = source_rows(spark, PARTS[0]).schema
    for index in order:
        source_rows(spark, PARTS[index]).coalesce(1).write.mode("append").parquet(landing)
        stream = read_source_stream(spark, landing, schema, max_files_per_trigger=1)
        upsert_stream(stream, audit_rows, target, ["audit_id"], "created", f"{root}/ck", f"{root}/staging").awaitTermination()
    return rows(target.read()), seed


def test_upsert_stream_does_not_depend_on_arrival_order(spark):
    first, seed = _upsert_with_order(spark, [0, 1, 2])
    second, _ = _upsert_with_order(spark, [2, 0, 1])
    assert first == second
    incoming = audit_rows(source_rows(spark, [r for p in PARTS for r in p]))
    expected = merge.merge_keep_latest(seed, incoming, ["audit_id"], "created")
    assert first == rows(expected)
    assert len({r[0] for r in first}) == len(first)


def test_latest_per_key_stream_matches_batch(spark):
    root = new_work_dir(spark, "test-latest")
    shape = audit_rows
    empty = audit_rows(source_rows(spark, PARTS[0])).limit(0)
    target = TargetTable.create(spark, f"l_{uuid.uuid4().hex[:8]}.t", empty.schema, f"{root}/t", "datestamp")
    landing = f"{root}/landing"
    schema = source_rows(spark, PARTS[0]).schema
    for part in reversed(PARTS):
        source_rows(spark, part).coalesce(1).write.mode("append").parquet(landing)
        stream = read_source_stream(spark, landing, schema, max_files_per_trigger=1)
        latest_per_key_stream(stream, "AUDIT_ID", "CREATED", shape, target, ["audit_id"], "created",
                              f"{root}/ck", f"{root}/staging").awaitTermination()
    everything = audit_rows(source_rows(spark, [r for p in PARTS for r in p]))
    got = rows(target.read())
    assert [r[0] for r in got] == [1, 2, 3, 4, 5, 6]
    expected = rows(merge.keep_one_latest(everything, ["audit_id"], "created"))
    assert got == expected


def test_append_stream_stopped_mid_run_resumes_exactly_once(spark):
    """Streams stopped right after a committed micro-batch, often inside the next one."""
    import time

    root = new_work_dir(spark, "test-stop")
    landing = f"{root}/landing"
    schema = source_rows(spark, PARTS[0]).schema
    for part in PARTS:
        source_rows(spark, part).coalesce(1).write.mode("append").parquet(landing)

    def start(available_now):
        stream = read_source_stream(spark, landing, schema, max_files_per_trigger=1)
        return append_with_quarantine(
            stream, audit_rows, "CREATED", "datestamp", f"{root}/t", f"{root}/q", f"{root}/ck", available_now
        )

    for _ in range(2):
        queries = start(False)
        deadline = time.time() + 120
        while time.time() < deadline and any(q.isActive and q.lastProgress is None for q in queries):
            time.sleep(0.02)
        for query in queries:
            query.stop()
    await_all(start(True))
    everything = source_rows(spark, [r for p in PARTS for r in p])
    expected = audit_rows(everything.where("CREATED IS NOT NULL"))
    assert rows(read_sink(spark, f"{root}/t", expected.schema)) == rows(expected)
