"""Target tables in the session catalog: create, append, overwrite, refresh.

Targets are external file tables (Parquet or ORC) registered in the catalog
with a location in shared storage.  Writes go through the catalog so that
partitions are tracked there:

* partition switch: the new version of every touched partition is written to a
  new folder below ``_versions``, then the catalog is told where each partition
  lies.  Readers see the old version of a partition or the new one, never half
  of it, a partition left without rows needs no write job, and a switch can be
  undone, since the old files stay;
* partition overwrite in place: a dynamic-partition ``insertInto`` replaces
  exactly the partitions present in the rows written, for writers that come too
  often to keep old versions; partitions without rows are switched to an empty
  folder, because a dynamic overwrite leaves them untouched;
* whole-table overwrite and append for unpartitioned tables.

Since partitions may lie anywhere, tables are read through the catalog.
:meth:`TargetTable.unused_versions` lists what no partition uses any more.

``insertInto`` binds columns by position, so every write first selects the
table's own columns by name.  The overwrite mode is session-wide; it is set
around each write and restored afterwards.
"""

from __future__ import annotations

import re
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.session import list_names, make_folder, path_exists, session_conf

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
VERSIONS = "_versions"
#: Parquet setting, completed by a column name, that adds Bloom filters of the column.
BLOOM_FILTER = "parquet.bloom.filter.enabled#"
#: Most keys looked up by value, and the Spark setting that lets as many reach the files.
FEW_KEYS = 2000
IN_FILTER = "spark.sql.parquet.pushdown.inFilterThreshold"
#: Folder name of the partition whose value is NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
#: Characters that folder names hold as % and two hexadecimal digits, besides control characters.
UNSAFE = frozenset("\"#%'*/:=?\\\x7f{[]^")
#: Catalog statements sent at the same time; each is short and waits for the catalog.
CATALOG_CALLS = 8


def quote_name(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def sql_literal(value) -> str:
    """A SQL literal for a partition value; text is quoted and escaped."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def escape(text: str) -> str:
    """A partition value as part of a folder name."""
    return "".join(f"%{ord(c):02X}" if c in UNSAFE or ord(c) < 32 else c for c in text)


class TargetTable:
    """A catalog table that sync runs write into."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self._partition_columns: list[str] | None = None
        self._schema: T.StructType | None = None

    # ------------------------------------------------------------ metadata

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        name: str,
        schema: T.StructType,
        location: str,
        partition_col: str | None = None,
        storage_format: str = "parquet",
        key_index: str | None = None,
    ) -> TargetTable:
        """Create an external table (and its database) unless it exists.

        The partition column is placed last, as file tables store it.
        ``key_index`` names a key column for which every Parquet file written
        into the table holds a Bloom filter, so that looking up a few keys reads
        only the parts of files that may hold them.
        """
        if "." in name:
            database = name.split(".")[0]
            db_location = location.rstrip("/").rsplit("/", 1)[0] + f"/{database}.db"
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(database)} LOCATION {sql_literal(db_location)}")
        fields = [f for f in schema.fields if f.name != partition_col]
        if partition_col is not None:
            fields.append(schema[partition_col])
        columns = ", ".join(f"{quote_name(f.name)} {f.dataType.simpleString()}" for f in fields)
        options = f" OPTIONS ({sql_literal(BLOOM_FILTER + key_index)} 'true')" if key_index else ""
        partitioned = f" PARTITIONED BY ({quote_name(partition_col)})" if partition_col else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {quote_name(name)} ({columns}) USING {storage_format}{options}"
            f"{partitioned} LOCATION {sql_literal(location)}"
        )
        table = cls(spark, name)
        table.register_partitions()
        return table

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    @property
    def partition_columns(self) -> list[str]:
        if self._partition_columns is None:
            columns = self.spark.catalog.listColumns(self.name)
            self._partition_columns = [c.name for c in columns if c.isPartition]
        return self._partition_columns

    @property
    def partition_col(self) -> str | None:
        columns = self.partition_columns
        return columns[0] if columns else None

    @property
    def schema(self) -> T.StructType:
        if self._schema is None:
            self._schema = self.spark.table(self.name).schema
        return self._schema

    def _cast_values(self, values: list, source: str, kind: str) -> list:
        if source == kind or not values:
            return values
        rows = self.spark.createDataFrame(list(enumerate(values)), f"place int, value {source}")
        return [r[1] for r in sorted(rows.select("place", F.col("value").cast(kind)).collect(), key=lambda r: r[0])]

    def partition_texts(self, values: list) -> list:
        """Partition values as text, for files that record them."""
        return self._cast_values(values, self.schema[self.partition_col].dataType.simpleString(), "string")

    def partition_values(self, texts: list) -> list:
        """Partition values from their text, in the type of the partition column."""
        return self._cast_values(texts, "string", self.schema[self.partition_col].dataType.simpleString())

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    @cached_property
    def _details(self) -> dict[str, str]:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(self.name)}")
        wanted = F.col("col_name").isin("Location", "Provider", "Storage Properties")
        return {r[0]: r[1] for r in rows.where(wanted).collect()}

    @property
    def location(self) -> str:
        return self._details["Location"].rstrip("/")

    @property
    def storage_format(self) -> str:
        return self._details["Provider"].lower()

    @cached_property
    def key_index(self) -> str | None:
        """The key column whose Bloom filters the table's files hold."""
        found = re.search(re.escape(BLOOM_FILTER) + r"([^=]+)=true", self._details.get("Storage Properties", ""))
        return found[1] if found else None

    def holding_keys(self, keys: DataFrame, names: list[str]) -> DataFrame:
        """Key and partition columns of the stored rows whose key is among the distinct ``keys``.

        With an index, up to ``FEW_KEYS`` keys are looked up by value, which skips
        every part of a file whose value range or Bloom filter rules them out.
        """
        stored = self.read().select(*names, self.partition_col)
        if names == [self.key_index]:
            few = [r[0] for r in keys.limit(FEW_KEYS + 1).collect()]
            if len(few) <= FEW_KEYS:
                return stored.where(F.col(names[0]).isin(few))
        return stored.join(keys, on=names, how="left_semi")

    def refresh(self) -> None:
        """Drop cached file listings and metadata of the table.

        Writes made through this class register their partitions in the
        catalog, so this is all a load needs afterwards.
        """
        self.spark.catalog.refreshTable(self.name)

    def catalog_partitions(self) -> set[str]:
        """Names (``column=value``, escaped as folders are) of the partitions in the catalog."""
        return {r[0] for r in self.spark.sql(f"SHOW PARTITIONS {quote_name(self.name)}").collect()}

    def partition_folders(self) -> set[str]:
        """Names of the partition folders in the table's own location."""
        prefix = f"{self.partition_col}="
        return {n for n in list_names(self.spark, self.location) if n.startswith(prefix)}

    def register_partitions(self) -> tuple[list, list]:
        """Register partition folders that the catalog does not know.

        Returns the values of the new partitions and of those in the catalog
        whose folder has gone, which stay registered and hold no rows.  Known
        partitions stay where they are.  This lists every partition folder of
        the table, so it is meant for folders that other writers added or
        removed, not for every load.
        """
        if not self.partition_columns:
            self.refresh()
            return [], []
        folders = {unquote(n): n for n in self.partition_folders()}
        known = {unquote(n): n for n in self.catalog_partitions()}
        names = sorted(folders[n] for n in folders.keys() - known.keys())
        new = self.folder_values(names)
        self.add_partitions({v: f"{self.location}/{n}" for v, n in zip(new, names, strict=True)})
        gone = known.keys() - folders.keys()
        for version in self.versions() if gone else []:
            gone -= {unquote(n) for n in list_names(self.spark, f"{self.location}/{VERSIONS}/{version}")}
        self.refresh()
        return new, self.folder_values(sorted(known[n] for n in gone))

    def folder_values(self, names: list[str]) -> list:
        """Partition values of folder names such as ``day=2017-03-01``."""
        texts = [unquote(n.split("=", 1)[1]) for n in names]
        return self.partition_values([None if t == NULL_PARTITION else t for t in texts])

    def add_columns(self, schema: T.StructType) -> list[str]:
        """Add the columns of ``schema`` that the table lacks; stored rows hold NULL there."""
        known = {f.name.lower() for f in self.schema.fields}
        new = [f for f in schema.fields if f.name.lower() not in known]
        if new:
            columns = ", ".join(f"{quote_name(f.name)} {f.dataType.simpleString()}" for f in new)
            self.spark.sql(f"ALTER TABLE {quote_name(self.name)} ADD COLUMNS ({columns})")
            self._schema = None
            self.refresh()
        return [f.name for f in new]

    # ------------------------------------------------------------ partition versions

    def _partition_sql(self, value) -> str:
        return f"PARTITION ({quote_name(self.partition_col)} = {sql_literal(value)})"

    def add_partitions(self, folders: dict) -> None:
        if folders:
            parts = " ".join(f"{self._partition_sql(v)} LOCATION {sql_literal(f)}" for v, f in folders.items())
            self.spark.sql(f"ALTER TABLE {quote_name(self.name)} ADD IF NOT EXISTS {parts}")

    def _set_locations(self, folders: dict) -> None:
        """Tell the catalog where partitions lie, adding those it does not know."""
        known = set(self.folder_values(sorted(self.catalog_partitions())))
        self.add_partitions({v: f for v, f in folders.items() if v not in known})
        statements = [
            f"ALTER TABLE {quote_name(self.name)} {self._partition_sql(v)} SET LOCATION {sql_literal(f)}"
            for v, f in folders.items()
            if v in known
        ]
        with ThreadPoolExecutor(CATALOG_CALLS) as calls:
            list(calls.map(self.spark.sql, statements))
        self.refresh()

    def folder_names(self, values: list) -> dict:
        """Folder name below which each partition value is written."""
        return {v: f"{self.partition_col}={NULL_PARTITION if t is None else escape(t)}" for v, t in zip(values, self.partition_texts(values), strict=True)}

    def versions(self) -> list[str]:
        """Names of all partition versions written so far, oldest first."""
        return list_names(self.spark, f"{self.location}/{VERSIONS}")

    def switch_partitions(self, rows: DataFrame, touched: list, label: str = "", dealt: bool = False) -> list:
        """Make each touched partition hold exactly its share of ``rows``, in a new folder.

        Returns the touched partitions that hold no row any more.  ``label``
        names the switch for :meth:`undo_switch`.  Rows are spread over tasks by
        size, unless they are ``dealt`` to tasks already.
        """
        partition = self.partition_col
        if partition is None:
            raise ValueError(f"{self.name} is not partitioned")
        folder = f"{self.location}/{VERSIONS}/{time.time_ns():020d}-{label or uuid.uuid4().hex[:8]}"
        ordered = self._ordered(rows) if dealt else self._ordered(rows).hint("rebalance", partition)
        writer = ordered.write.format(self.storage_format).partitionBy(partition)
        if self.key_index:
            writer = writer.option(BLOOM_FILTER + self.key_index, "true")
        writer.save(folder)
        names = sorted(n for n in list_names(self.spark, folder) if n.startswith(f"{partition}="))
        filled = dict(zip(self.folder_values(names), names, strict=True))
        emptied = {v: n for v, n in self.folder_names(touched).items() if v not in filled}
        for name in emptied.values():
            make_folder(self.spark, f"{folder}/{name}")
        self._set_locations({v: f"{folder}/{n}" for v, n in (filled | emptied).items()})
        return list(emptied)

    def undo_switch(self, label: str | None = None) -> list:
        """Take back the switches named ``label`` (by default the newest switch); returns the partitions.

        Each partition goes back to where it lay before, even if the switch was
        stopped halfway.  Later switches of the same partitions are lost with it.
        """
        versions = self.versions()
        undone = [v for v in versions if label and v.endswith(f"-{label}")] or versions[-1:] * (label is None)
        if not undone:
            return []
        root = f"{self.location}/{VERSIONS}"
        prefix = f"{self.partition_col}="
        open_ = {n for v in undone for n in list_names(self.spark, f"{root}/{v}") if n.startswith(prefix)}
        before: dict[str, str] = {}
        for version in reversed([v for v in versions if v < undone[0]]):
            if len(before) == len(open_):
                break
            for name in open_.intersection(list_names(self.spark, f"{root}/{version}")) - before.keys():
                before[name] = f"{root}/{version}/{name}"
        for name in open_ - before.keys():
            before[name] = f"{self.location}/{name}"
            if not path_exists(self.spark, before[name]):
                make_folder(self.spark, before[name])
        names = sorted(before)
        values = self.folder_values(names)
        self._set_locations({v: before[n] for v, n in zip(values, names, strict=True)})
        return values

    def unused_versions(self) -> list[str]:
        """Folders of old partition versions that the catalog points to no more, for clearing by hand.

        Undoing a switch needs the version before it.
        """
        used = {r[0].rsplit("/", 1)[0] for r in self.read().select(F.col("_metadata.file_path")).distinct().collect()}
        current = {unquote(path[path.index(f"/{VERSIONS}/") :]) for path in used if f"/{VERSIONS}/" in path}
        found = []
        for version in self.versions():
            for name in list_names(self.spark, f"{self.location}/{VERSIONS}/{version}"):
                folder = f"{self.location}/{VERSIONS}/{version}/{name}"
                unused = name.startswith(f"{self.partition_col}=") and unquote(f"/{VERSIONS}/{version}/{name}") not in current
                # a cleared partition may lie in an empty folder
                if unused and list_names(self.spark, folder):
                    found.append(folder)
        return found

    # ------------------------------------------------------------ writes

    def _ordered(self, rows: DataFrame) -> DataFrame:
        by_name = {c.lower(): c for c in rows.columns}
        missing = [f.name for f in self.schema.fields if f.name.lower() not in by_name]
        if missing:
            raise ValueError(f"rows lack target columns {missing}")
        return rows.select(*[F.col(by_name[f.name.lower()]).alias(f.name) for f in self.schema.fields])

    def append(self, rows: DataFrame) -> None:
        """Add rows; a partitioned table routes each row to its partition."""
        self._write(rows, overwrite=False, mode="static")

    def overwrite(self, rows: DataFrame) -> None:
        """Replace the whole table with ``rows``; no rows empties it."""
        self._write(rows, overwrite=True, mode="static")

    def overwrite_partitions(self, rows: DataFrame, touched: list) -> list:
        """Make each touched partition hold exactly its share of ``rows``.

        Returns the touched partitions that were cleared because no row
        belongs to them any more.
        """
        partition = self.partition_col
        if partition is None:
            raise ValueError(f"{self.name} is not partitioned")
        present = {r[0] for r in rows.select(partition).distinct().collect()}
        if present:
            self._write(rows, overwrite=True, mode="dynamic")
        emptied = [v for v in touched if v not in present]
        self.clear_partitions(emptied)
        return emptied

    def clear_partitions(self, values: list) -> None:
        """Leave each named partition with no rows: the catalog points it to an empty folder."""
        if not values:
            return
        folder = f"{self.location}/{VERSIONS}/{time.time_ns():020d}-cleared"
        folders = {v: f"{folder}/{n}" for v, n in self.folder_names(values).items()}
        for path in folders.values():
            make_folder(self.spark, path)
        self._set_locations(folders)

    def overwrite_partition(self, value, rows: DataFrame) -> None:
        """Replace one named partition with ``rows``; no rows leaves it empty.

        Only the rows' data columns are written; a partition column among them
        is ignored, so every row lands in the named partition.
        """
        partition = self.partition_col
        if partition is None:
            raise ValueError(f"{self.name} is not partitioned")
        by_name = {c.lower(): c for c in rows.columns}
        data_fields = [f for f in self.schema.fields if f.name != partition]
        data = rows.select(*[F.col(by_name[f.name.lower()]).alias(f.name) for f in data_fields])
        view = f"tablesync_rows_{uuid.uuid4().hex}"
        data.createOrReplaceTempView(view)
        try:
            with session_conf(self.spark, {OVERWRITE_MODE: "static"}):
                self.spark.sql(
                    f"INSERT OVERWRITE TABLE {quote_name(self.name)} "
                    f"PARTITION ({quote_name(partition)} = {sql_literal(value)}) SELECT * FROM {view}"
                )
        finally:
            self.spark.catalog.dropTempView(view)
        self.spark.catalog.refreshTable(self.name)

    def snapshot(self, values: list, path: str) -> DataFrame:
        """Copy the named partitions aside to ``path`` and return the copy.

        Only those partitions are listed and read.  The copy keeps the
        partition column and the table's types, so it can rebuild or restore
        them with :meth:`overwrite_partitions`.
        """
        partition = self.partition_col
        concrete = [v for v in values if v is not None]
        condition = F.col(partition).isin(concrete) if concrete else F.lit(False)
        if len(concrete) < len(values):
            condition = condition | F.col(partition).isNull()
        self.read().where(condition).write.parquet(path)
        return self.spark.read.schema(self.schema).parquet(path)

    def _write(self, rows: DataFrame, overwrite: bool, mode: str) -> None:
        ordered = self._ordered(rows)
        partition = self.partition_col
        if partition is not None:
            ordered = ordered.hint("rebalance", partition)
        with session_conf(self.spark, {OVERWRITE_MODE: mode}):
            ordered.write.insertInto(self.name, overwrite=overwrite)
        self.spark.catalog.refreshTable(self.name)
