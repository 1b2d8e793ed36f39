"""Reading tables: a folder of Parquet tables, or names in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class FolderTables:
    """Tables stored as ``<folder>/<name>.parquet``.

    ``aliases`` maps the names jobs use for sources and targets (such as
    ``crm.account_audit``) onto table names in the folder.
    """

    def __init__(self, spark: SparkSession, folder: str, aliases: dict[str, str] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.aliases = dict(aliases or {})

    def path(self, name: str) -> str:
        return f"{self.folder}/{self.aliases.get(name, name)}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    __call__ = table


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table read fresh: cached file listings are dropped first."""
    spark.catalog.refreshTable(name)
    return spark.table(name)
