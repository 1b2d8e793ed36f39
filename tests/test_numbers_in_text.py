"""Numbers read from text, with zero for what is not a number."""

from pyspark.sql import functions as F

from tablesync.functions.text import safe_double


def test_text_that_is_no_double_is_zero(spark):
    texts = ["2.5", "-3", " 1e3\t\n", ".5", "", "abc", None, "1,5", "3 4", "null", "1e999x", "-"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = [r[0] for r in table.orderBy("i").select(safe_double(F.col("t"))).collect()]
    assert found == [2.5, -3.0, 1000.0, 0.5] + [0.0] * 8
