"""Batch shaping: binding to a target schema by name, lower-case names, transforms.

Rows below are made up for the test.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.operators.transform import align_to_schema, apply_transform, reshape_vip, stamp_rows
from tablesync.sources.extract import apply_select_list, lowercase_columns

TARGET = T.StructType(
    [
        T.StructField("usrname", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("vipstartdate", T.StringType()),
        T.StructField("vipstatus", T.StringType()),
        T.StructField("datestamp", T.StringType()),
    ]
)


def source(spark):
    df = spark.createDataFrame(
        [("VIP", "2017-01-02 03:04:05.678", 7, "anna", "x"), (None, None, None, "bert", "y")],
        "VIPSTATUS string, VIPSTARTDATE string, ID int, USRNAME string, EXTRA string",
    )
    return df.withColumn("VIPSTARTDATE", F.col("VIPSTARTDATE").cast("timestamp_ntz"))


def test_binding_by_name_never_moves_a_value(spark):
    bound = align_to_schema(source(spark), TARGET)
    assert bound.schema == TARGET
    got = [tuple(r) for r in bound.orderBy("usrname").collect()]
    assert got == [("anna", 7, "2017-01-02 03:04:05", "VIP", None), ("bert", None, None, None, None)]


def test_binding_ignores_source_column_order(spark):
    df = source(spark)
    shuffled = df.select(*reversed(df.columns))
    assert sorted(align_to_schema(df, TARGET).collect()) == sorted(align_to_schema(shuffled, TARGET).collect())


def test_lowercase_is_idempotent_and_keeps_types(spark):
    df = source(spark)
    once = lowercase_columns(df)
    assert once.columns == ["vipstatus", "vipstartdate", "id", "usrname", "extra"]
    assert [f.dataType for f in once.schema] == [f.dataType for f in df.schema]
    assert lowercase_columns(once).columns == once.columns


def test_transform_and_select_list(spark):
    df = lowercase_columns(source(spark))
    out = apply_transform(spark, df, "select usrname, id * 2 as id from")
    assert sorted(tuple(r) for r in out.collect()) == [("anna", 14), ("bert", None)]
    assert apply_transform(spark, df, None) is df
    with pytest.raises(ValueError):
        apply_transform(spark, df, "select usrname")
    listed = apply_select_list(spark, source(spark), "usrname, cast(to_date(vipstartdate) as string) as datestamp")
    assert sorted(tuple(r) for r in listed.collect()) == [("anna", "2017-01-02"), ("bert", None)]


def test_reshape_and_stamp(spark):
    shaped = reshape_vip(source(spark).drop("EXTRA").withColumn("BRAND", F.lit("b")).withColumn("VIPLEVEL", F.lit("null")))
    assert shaped.columns == ["usrname", "id", "brand", "viplevel", "vipstartdate", "vipstatus", "datestamp"]
    row = shaped.where("usrname = 'anna'").first()
    assert (row["vipstartdate"], row["datestamp"], row["viplevel"]) == ("2017-01-02 03:04:05", "2017-01-02", "null")
    stamped = stamp_rows(shaped, ["usrname", "id"], "vipstartdate", datetime(2017, 3, 20, 9, 30))
    assert {r["vipstartdate"] for r in stamped.collect()} == {"2017-03-20 09:30:00"}
