"""Full and incremental extracts from a source DataFrame.

The source can be any DataFrame: a JDBC relation, a Parquet table, a catalog
table.  The mark predicate is applied to the bare update column before the
select list, so Catalyst pushes it into the source scan (``PushedFilters`` for
Parquet, a ``WHERE`` clause for JDBC).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesync.functions.marks import MarkError, newer_than, parse_mark


def resolve_column(df: DataFrame, name: str) -> str:
    """The column of ``df`` whose name equals ``name`` ignoring case."""
    wanted = name.strip().lower()
    for column in df.columns:
        if column.lower() == wanted:
            return column
    raise MarkError(f"column {name!r} not found among {df.columns}")


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower case, keeping order, values and types."""
    return df.toDF(*[c.lower() for c in df.columns])


def apply_select_list(spark: SparkSession, df: DataFrame, select: str | None) -> DataFrame:
    """Evaluate a select list (columns and aliased expressions) over the source.

    ``None`` or ``*`` keeps every column.  The list is Spark SQL; for a JDBC
    source whose dialect differs, pass the list to :func:`read_jdbc` instead.
    """
    if select is None or select.strip() in ("", "*"):
        return df
    return spark.sql(f"SELECT {select} FROM {{source}}", source=df)


def full_extract(spark: SparkSession, source: DataFrame, select: str | None = None) -> DataFrame:
    """Every source row through the select list, names lower-cased."""
    return lowercase_columns(apply_select_list(spark, source, select))


def select_newer(
    source: DataFrame, update_column: str, rule: str, mark_text: str | None, collation: str | None = None
) -> DataFrame:
    """Source rows whose update value is strictly past the stored mark by ``rule``.

    A missing mark (``None``) selects every row, NULL update values included.
    A malformed mark raises :class:`MarkError` before anything is read.  Text
    marks compare by code point, or in the order of ``collation``, such as
    ``UNICODE_CI`` for a source that sorts linguistically and ignores case.
    """
    value = parse_mark(mark_text, rule)
    column = resolve_column(source, update_column)
    if value is None:
        return source
    if collation is not None and rule == "string":
        return source.where(F.collate(F.col(column), collation) > F.collate(F.lit(value), collation))
    dtype = source.schema[column].dataType
    update_type = "timestamp" if isinstance(dtype, T.TimestampType) else "number" if isinstance(dtype, T.IntegralType) else None
    return source.where(newer_than(F.col(column), value, rule, update_type))


def incremental_extract(
    spark: SparkSession,
    source: DataFrame,
    update_column: str,
    rule: str,
    mark_text: str | None,
    select: str | None = None,
) -> DataFrame:
    """Rows past the mark, through the select list, names lower-cased."""
    selected = select_newer(source, update_column, rule, mark_text)
    return lowercase_columns(apply_select_list(spark, selected, select))
