"""A stream that starts over with a new checkpoint loads all its rows again."""

from __future__ import annotations

import uuid

from table_rows import rows

from tablesync.session import new_work_dir
from tablesync.sinks.table import TargetTable
from tablesync.streaming import read_source_stream, upsert_stream


def test_new_checkpoint_over_the_same_staging_folder(spark):
    root = new_work_dir(spark, "checkpoint")
    schema = "k bigint, u bigint, p string"
    empty = spark.createDataFrame([], schema)
    target = TargetTable.create(spark, f"c_{uuid.uuid4().hex[:10]}.t", empty.schema, f"{root}/t", "p")
    for number in (1, 2):
        source = spark.createDataFrame([(number, 1, f"part{number}")], schema)
        source.write.parquet(f"{root}/landing-{number}")
        stream = read_source_stream(spark, f"{root}/landing-{number}", source.schema)
        upsert_stream(stream, lambda b: b, target, ["k"], "u", f"{root}/ck-{number}", f"{root}/staging").awaitTermination()
    assert rows(target.read(), ["k"]) == [(1,), (2,)]
