"""Job settings validation and the configured-jobs runner on small tables.

Job names, tables and rows are made up for the test.
"""

from __future__ import annotations

import uuid

from table_rows import rows
from goldens import SCHEMA, seed_rows
from test_sync import TRANSFORM, source_of

from tablesync.plans.jobs import create_configured_targets, run_configured_jobs
from tablesync.plans.settings import job_from_row, rejection_reason, validate_jobs
from tablesync.session import new_work_dir
from tablesync.sinks.marks import MarkStore
from tablesync.sinks.table import TargetTable
from tablesync.sources.extract import lowercase_columns

JOB_COLUMNS = (
    "job_name string, source_table string, select_columns string, primary_key string, partition_column string, "
    "update_column string, update_column_type string, selection_rule string, overwrite_flag string, "
    "partition_flag string, transform_sql string, target_table string, storage_format string, temp_db string, "
    "mark_name string"
)


def job(name, rule="timestamp", overwrite="false", partition="true", key="id", part="datestamp", update="vipstartdate",
        mark="m", target="dwh.members"):
    return (name, "crm.members", None, key, part, update, "timestamp", rule, overwrite, partition, TRANSFORM, target,
            "parquet", "stg", mark)


JOBS = [
    job("a_upsert"),
    job("b_bad_rule", rule="Timestamp"),
    job("c_bad_flag", overwrite="yes"),
    job("d_no_key", key=" "),
    job("e_no_update", update=None),
    job("f_full", overwrite="TRUE", mark=None),
    job("g_latest", partition="False", target="dwh.latest"),
]


def test_validation_reasons(spark):
    jobs = spark.createDataFrame(JOBS, JOB_COLUMNS)
    got = {r["job_name"]: r["reason"] for r in validate_jobs(jobs).collect()}
    assert got == {"a_upsert": None, "b_bad_rule": "selection_rule", "c_bad_flag": "overwrite_flag",
                   "d_no_key": "partition_settings", "e_no_update": "update_column", "f_full": None, "g_latest": None}
    for row in jobs.collect():
        assert rejection_reason(row.asDict()) == got[row["job_name"]]
    composite = job_from_row(dict(zip([c.split()[0] for c in JOB_COLUMNS.split(", ")], job("x", key="id, brand"))))
    assert composite.keys == ["id", "brand"]


def test_run_configured_jobs_reports_and_writes(spark):
    root = new_work_dir(spark, "test-jobs")
    db = f"j_{uuid.uuid4().hex[:8]}"
    marks = MarkStore(spark, f"{root}/marks")
    marks.write("m", "2017-01-01 12:00:00")
    source = source_of(spark, seed_rows()[4:])
    seed = spark.createDataFrame(seed_rows(), SCHEMA)
    members = TargetTable.create(spark, f"{db}.members", seed.schema, f"{root}/members", "datestamp")
    members.append(seed)
    latest = TargetTable.create(spark, f"{db}.latest", seed.schema, f"{root}/latest")
    targets = {"dwh.members": members, "dwh.latest": latest}
    report = run_configured_jobs(
        spark, spark.createDataFrame(JOBS, JOB_COLUMNS), lambda name: source, lambda name, j, s: targets[name], marks,
        f"{root}/staging",
    )
    assert rows(report) == [
        ("a_upsert", "loaded", 7), ("b_bad_rule", "rejected", None), ("c_bad_flag", "rejected", None),
        ("d_no_key", "rejected", None), ("e_no_update", "rejected", None), ("f_full", "loaded", 9),
        ("g_latest", "loaded", 7),
    ]
    assert members.read().count() == 9
    assert latest.read().count() == 7
    assert marks.read("m", scope="a_upsert") == "2017-01-02 00:00:00.0"
    assert marks.read("m") == "2017-01-01 12:00:00"


def test_blank_keys_and_columns(spark):
    """A key needs a name that is not blank; the other columns only need some text."""
    cases = [job("tab", key="\t"), job("spaces", part=" ", update=" "), job("none", part="")]
    jobs = spark.createDataFrame(cases, JOB_COLUMNS)
    got = {r["job_name"]: r["reason"] for r in validate_jobs(jobs).collect()}
    assert got == {"tab": "partition_settings", "spaces": None, "none": "partition_settings"}
    assert {r["job_name"]: rejection_reason(r.asDict()) for r in jobs.collect()} == got


def test_jobs_without_key_append_and_text_marks_are_trimmed(spark):
    root = new_work_dir(spark, "test-append")
    marks = MarkStore(spark, f"{root}/marks")
    marks.write("name", " b \n")
    source = spark.createDataFrame([("a", 1), ("b", 1), ("c", 1), ("c", 1)], "NAME string, ID int")
    plain = dict(key=None, part=None, partition="false", update="name", rule="string")
    cases = [job("append", mark="name", **plain), job("blank_column", part=" ", mark="name")]
    rows_ = [c[:10] + (None,) + c[11:] for c in cases]
    target = TargetTable.create(spark, f"j_{uuid.uuid4().hex[:8]}.t", lowercase_columns(source).schema, f"{root}/t")
    target.append(source.limit(1))
    jobs = spark.createDataFrame(rows_, JOB_COLUMNS)
    report = run_configured_jobs(spark, jobs, lambda name: source, lambda name, j, s: target, marks, f"{root}/staging")
    assert rows(report) == [("append", "loaded", 2), ("blank_column", "rejected", None)]
    assert sorted(r["name"] for r in target.read().collect()) == ["a", "c", "c"]


def test_first_run_creates_one_table_per_valid_job(spark):
    root, db = new_work_dir(spark, "test-first"), f"j_{uuid.uuid4().hex[:8]}"
    source = source_of(spark, seed_rows())
    report = create_configured_targets(
        spark, spark.createDataFrame(JOBS, JOB_COLUMNS), lambda name: source, lambda j: (f"{db}.{j.name}", f"{root}/{j.name}")
    )
    assert rows(report) == [("a_upsert", "parquet", "datestamp", 13), ("f_full", "parquet", "datestamp", 13), ("g_latest", "parquet", None, 13)]
    assert {t.name for t in spark.catalog.listTables(db)} == {"a_upsert", "f_full", "g_latest"}


def test_mark_store_falls_back_to_initial_marks(spark):
    root = new_work_dir(spark, "test-marks")
    initial = spark.createDataFrame([("a", "2017-01-01 00:00:00"), ("b", None)], "mark_name string, mark_text string")
    marks = MarkStore(spark, f"{root}/marks", initial=initial)
    assert marks.read("a") == "2017-01-01 00:00:00"
    assert marks.read("b") is None and marks.read("c") is None
    marks.write("a", "2017-02-01 00:00:00")
    marks.write("a", "2017-03-01 00:00:00", scope="job1")
    assert marks.read("a") == "2017-02-01 00:00:00"
    assert marks.read("a", scope="job1") == "2017-03-01 00:00:00"
    assert marks.read("a", scope="job2") == "2017-02-01 00:00:00"
