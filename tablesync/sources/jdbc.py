"""Relational sources over JDBC, read in parallel slices of a numeric column.

Spark reads a JDBC table through one connection unless told how to split it.
:func:`slice_predicates` splits a numeric column into ranges that together
cover every row exactly once: the first slice is open below and also takes
NULL, the last is open above, so the bounds only steer the split and never
decide which rows are read.  The same predicates serve a JDBC read
(``predicates=``) and any other DataFrame (:func:`extract_in_slices`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _quote(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def slice_bounds(lower: int, upper: int, slices: int) -> list[int]:
    """Inner boundaries splitting ``[lower, upper)`` into at most ``slices`` ranges."""
    if slices < 1:
        raise ValueError("slices must be at least 1")
    if upper < lower:
        lower, upper = upper, lower
    span = upper - lower
    count = max(1, min(slices, span)) if span > 0 else 1
    bounds = [lower + (span * i) // count for i in range(1, count)]
    return sorted(set(bounds))


def slice_predicates(column: str, lower: int, upper: int, slices: int, quote=_quote) -> list[str]:
    """SQL predicates, one per slice, that partition all rows of ``column``.

    Every row, including NULL and values outside ``[lower, upper)``, satisfies
    exactly one predicate.
    """
    return range_predicates(column, slice_bounds(lower, upper, slices), quote)


def balanced_bounds(ids: DataFrame, column: str, slices: int) -> list[int]:
    """Inner boundaries that cut a whole-number column into ranges of about equal row count.

    Gaps between ids do not matter, unlike with :func:`slice_bounds`.  An id that
    fills several ranges gets one of its own.  ``ids`` may be a sample.
    """
    shares = [k / slices for k in range(1, slices)]
    points = ids.agg(F.percentile_approx(column, shares, 100 * 10_000)).first()[0] if shares else None
    bounds = set(points or [])
    bounds |= {p + 1 for p in bounds if points.count(p) > 1}
    return sorted(bounds)


def range_predicates(column: str, bounds: list[int], quote=_quote) -> list[str]:
    """SQL predicates, one per range between ``bounds``; every row satisfies exactly one."""
    name = quote(column)
    if not bounds:
        return ["1 = 1"]
    predicates = [f"{name} < {bounds[0]} OR {name} IS NULL"]
    for low, high in zip(bounds, bounds[1:]):
        predicates.append(f"{name} >= {low} AND {name} < {high}")
    predicates.append(f"{name} >= {bounds[-1]}")
    return predicates


def extract_in_slices(source: DataFrame, column: str, lower: int, upper: int, slices: int) -> DataFrame:
    """All source rows, read as a union of range slices of ``column``.

    Each slice is a separate filtered read whose predicate reaches the scan, the
    way a sliced JDBC read issues one query per slice.
    """
    parts = [source.where(p) for p in slice_predicates(column, lower, upper, slices)]
    return reduce(DataFrame.unionAll, parts)


def extract_balanced(source: DataFrame, column: str, slices: int, name: str = "slice") -> DataFrame:
    """All source rows in ranges of about equal row count, each a read of its own; ``name`` holds its number."""
    predicates = range_predicates(column, balanced_bounds(source, column, slices))
    parts = [source.where(p).withColumn(name, F.lit(k).cast("long")) for k, p in enumerate(predicates, 1)]
    return reduce(DataFrame.unionAll, parts)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    select: str | None = None,
    where: str | None = None,
    slice_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    slices: int = 1,
    fetch_size: int = 10_000,
    schema: str | None = None,
    bounds: list[int] | None = None,
) -> DataFrame:
    """Read a source table over JDBC, optionally in parallel slices.

    ``select`` and ``where`` are in the source's own SQL dialect and run inside
    the database.  A table name without a dot is qualified with ``schema``.
    With ``slice_column`` the read is split into ``slices`` range queries, each
    on its own connection; they do not share one snapshot.  ``bounds``, such as
    :func:`balanced_bounds` of a sample, replace ``lower``, ``upper`` and ``slices``.
    Timestamps without a
    zone stay so, unless ``properties`` say otherwise.
    """
    qualified = table if "." in table or not schema else f"{schema}.{table}"
    columns = select if select else "*"
    query = f"SELECT {columns} FROM {qualified}"
    if where:
        query += f" WHERE {where}"
    dbtable = f"({query}) src"
    props = dict(properties)
    props.setdefault("fetchsize", str(fetch_size))
    props.setdefault("preferTimestampNTZ", "true")
    if slice_column is not None and bounds is not None:
        predicates = range_predicates(slice_column, bounds, quote=lambda c: c)
        return spark.read.jdbc(url, dbtable, predicates=predicates, properties=props)
    if slice_column is None or slices <= 1:
        return spark.read.jdbc(url, dbtable, properties=props)
    if lower is None or upper is None:
        raise ValueError("lower and upper bounds are needed to slice a JDBC read")
    predicates = slice_predicates(slice_column, lower, upper, slices, quote=lambda c: c)
    return spark.read.jdbc(url, dbtable, predicates=predicates, properties=props)
