"""Month-by-month catch-up against a brute-force expectation on small rows.

Rows are made up for the test.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from table_rows import rows
from pyspark.sql import functions as F

from tablesync.plans.catch_up import catch_up_by_month, month_end
from tablesync.plans.settings import SyncJob
from tablesync.session import new_work_dir
from tablesync.sinks.marks import MarkStore
from tablesync.sinks.table import TargetTable


def test_month_end():
    assert month_end(datetime(2016, 12, 5, 1)) == datetime(2016, 12, 31, 23, 59, 59, 999999)
    assert month_end(datetime(2016, 2, 29)) == datetime(2016, 2, 29, 23, 59, 59, 999999)
    assert month_end(datetime(2017, 2, 1)) == datetime(2017, 2, 28, 23, 59, 59, 999999)


SOURCE = [
    (1, "a", "2016-10-03 10:00:00"), (2, "b", "2016-10-31 23:59:59.999999"), (1, "a2", "2016-12-01 00:00:00"),
    (3, "c", None), (4, "d", "2017-02-28 12:00:00"), (4, "d2", "2017-02-10 08:00:00"), (2, "b2", "2016-11-01 00:00:00"),
]
TARGET = [(1, "old", "2016-09-01 00:00:00"), (5, "keep", "2016-09-02 00:00:00"), (5, "keep", "2016-09-02 00:00:00")]


def test_catch_up_matches_latest_month_per_key(spark):
    root = new_work_dir(spark, "test-catch-up")
    source = spark.createDataFrame(SOURCE, "ID bigint, V string, U string").withColumn("U", F.col("U").cast("timestamp_ntz"))
    seed = spark.createDataFrame(TARGET, "id bigint, v string, u string").withColumn("u", F.col("u").cast("timestamp_ntz"))
    seed = seed.withColumn("datestamp", F.to_date("u").cast("string"))
    target = TargetTable.create(spark, f"c_{uuid.uuid4().hex[:8]}.t", seed.schema, f"{root}/t", "datestamp")
    target.append(seed)
    marks = MarkStore(spark, f"{root}/marks")
    marks.write("m", "1971-01-01 00:00:00.0")
    job = SyncJob(name="catch", source_table="s", target_table=target.name, keys=["id"], partition_col="datestamp",
                  update_col="u", select="id, v, u, cast(to_date(u) as string) as datestamp", mark_name="m")
    results = catch_up_by_month(spark, job, source, target, f"{root}/staging", marks)
    assert [r.batch_rows for r in results] == [2, 1, 1, 2]
    assert marks.read("m") == "2017-02-28 23:59:59.999999"
    got = rows(target.read(), ["id", "v"])
    assert got == [(1, "a2"), (2, "b2"), (4, "d"), (4, "d2"), (5, "keep"), (5, "keep")]
