"""Tables without a natural partition column, stored in buckets of their key.

The bucket is a hidden partition column.  A load reads and rewrites only the
buckets in which a key arrives, instead of the whole table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.operators.merge import in_partitions
from tablesync.sinks.table import TargetTable, quote_name

BUCKET = "key_bucket"
PROPERTY = "tablesync.buckets"


class BucketedTable:
    """A catalog table dealt into buckets by a hash of ``keys``."""

    def __init__(self, spark: SparkSession, name: str, keys: list[str]):
        self.spark, self.keys = spark, keys
        self.table = TargetTable(spark, name)
        found = spark.sql(f"SHOW TBLPROPERTIES {quote_name(name)}").where(F.col("key") == PROPERTY).collect()
        self.buckets = int(found[0]["value"])

    @classmethod
    def create(
        cls, spark: SparkSession, name: str, schema: T.StructType, location: str, keys: list[str], buckets: int = 64
    ) -> BucketedTable:
        """Create the table unless it exists; the number of buckets is kept with it.

        Choose it so that a bucket is a few hundred megabytes when the table has grown.
        """
        stored = T.StructType([*schema.fields, T.StructField(BUCKET, T.IntegerType())])
        if not spark.catalog.tableExists(name):
            TargetTable.create(spark, name, stored, location, BUCKET)
            spark.sql(f"ALTER TABLE {quote_name(name)} SET TBLPROPERTIES ('{PROPERTY}' = '{buckets}')")
        return cls(spark, name, keys)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def read(self) -> DataFrame:
        return self.table.read().drop(BUCKET)

    def merge(self, arriving: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> list[int]:
        """Replace the rows of every bucket with an arriving key by ``combine(stored, arriving)``.

        ``combine`` must treat each key by itself.  Returns the buckets rewritten.
        """
        touched = sorted(r[0] for r in arriving.select(self._bucket()).distinct().collect())
        if touched:
            stored = self.table.read().where(in_partitions(F.col(BUCKET), touched)).drop(BUCKET)
            self.table.switch_partitions(combine(stored, arriving).withColumn(BUCKET, self._bucket()), touched)
        return touched
