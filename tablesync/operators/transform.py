"""Batch shaping: user SQL transforms, binding to a target schema, re-stamping."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.dates import SECONDS_FORMAT, datestamp, instant_text, seconds_text
from tablesync.sources.extract import lowercase_columns

# Target layout of the VIP membership table, partition column last.
VIP_COLUMNS = ("usrname", "id", "brand", "viplevel", "vipstartdate", "vipstatus", "datestamp")


def apply_transform(spark: SparkSession, batch: DataFrame, sql_prefix: str | None) -> DataFrame:
    """Run a user ``SELECT ... FROM`` text over the batch; ``None`` keeps it as is.

    The text ends in ``from``: the batch is bound after it as a DataFrame
    argument, so any built-in or registered function is available to cast,
    reorder and derive columns.
    """
    if sql_prefix is None or not sql_prefix.strip():
        return batch
    text = sql_prefix.rstrip()
    if not text.lower().endswith("from"):
        raise ValueError("a transform must be a select text ending in 'from'")
    return spark.sql(f"{text} {{batch}}", batch=batch)


def align_to_schema(batch: DataFrame, schema: T.StructType, timestamp_format: str = SECONDS_FORMAT) -> DataFrame:
    """Bind batch columns to a target schema by name (case ignored), in target order.

    Each target column takes the same-named batch column converted to the
    target type; timestamps bound to text columns are written with
    ``timestamp_format``.  Target columns the batch lacks are NULL, batch
    columns the target lacks are dropped.  A positional insert of the result
    can never move a value into another column.
    """
    by_name = {c.lower(): c for c in batch.columns}
    columns = []
    for target_field in schema.fields:
        source = by_name.get(target_field.name.lower())
        if source is None:
            columns.append(F.lit(None).cast(target_field.dataType).alias(target_field.name))
            continue
        value = F.col(source)
        source_type = batch.schema[source].dataType
        if source_type == target_field.dataType:
            pass
        elif isinstance(target_field.dataType, T.StringType) and isinstance(
            source_type, (T.TimestampType, T.TimestampNTZType)
        ):
            value = seconds_text(value) if timestamp_format == SECONDS_FORMAT else F.date_format(value, timestamp_format)
        else:
            value = value.cast(target_field.dataType)
        columns.append(value.alias(target_field.name))
    return batch.select(*columns)


def reshape_vip(extract: DataFrame) -> DataFrame:
    """VIP extract in target layout: start time as text, day partition derived.

    Values are otherwise copied; text such as ``null`` in the level stays text.
    """
    batch = lowercase_columns(extract)
    start = F.col("vipstartdate")
    return batch.select(
        "usrname",
        "id",
        "brand",
        "viplevel",
        seconds_text(start).alias("vipstartdate"),
        "vipstatus",
        datestamp(start).alias("datestamp"),
    )


def stamp_rows(rows: DataFrame, columns: list[str], name: str, instant: datetime) -> DataFrame:
    """Keep ``columns`` and add ``name`` holding the run instant as text on every row."""
    return rows.select(*columns, instant_text(instant).alias(name))


def with_datestamp(batch: DataFrame, update_column: str = "created", name: str = "datestamp") -> DataFrame:
    """Add the day partition value derived from the update column."""
    return batch.withColumn(name, datestamp(F.col(update_column)))
