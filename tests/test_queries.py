"""Every report and extract query against the SQL stating the same result, run by DuckDB.

The tables are registered in DuckDB as views under their names; results are
compared as multisets of rows, floats rounded to six places.
"""

from __future__ import annotations

import decimal
import os

import duckdb
import pytest

from tablesync.plans import audit_reports, selection, vip

MODULES = (selection, audit_reports, vip)


def _queries():
    found = []
    for module in MODULES:
        for name, value in vars(module).items():
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if callable(value) and getattr(value, "__module__", "") == module.__name__ and sql:
                found.append((name, value, sql))
    return found


QUERIES = _queries()


def _norm(value):
    if isinstance(value, (float, decimal.Decimal)):
        return round(float(value), 6)
    return value


def _sorted(result):
    return sorted((tuple(_norm(v) for v in r) for r in result), key=lambda t: tuple((v is None, str(v)) for v in t))


def _duck(folder):
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no tables in {path}")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    return _duck(folder)


def test_every_sql_query_found():
    assert len(QUERIES) >= 35


@pytest.mark.parametrize("name,query,sql", QUERIES, ids=[q[0] for q in QUERIES])
def test_query_matches_its_sql(spark, folder, duck, name, query, sql):
    df = query(spark, folder)
    expected = duck.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in expected.columns]
    assert _sorted(df.collect()) == _sorted(expected.fetchall())


def test_approximate_counts_within_tolerance(spark, folder, duck):
    approx = audit_reports.approx_key_uniqueness(spark, folder).first()
    rows, exact = duck.sql("SELECT count(*), count(DISTINCT audit_id) FROM audit_target").fetchall()[0]
    assert approx["rows"] == rows
    assert abs(approx["approx_distinct_keys"] - exact) <= 0.05 * exact
    assert approx["likely_unique"] == (approx["approx_distinct_keys"] >= 0.95 * rows)
    per = {r["datestamp"]: r for r in audit_reports.approx_distinct_keys_per_partition(spark, folder).collect()}
    truth = duck.sql(
        "SELECT CASE WHEN trim(datestamp) = '' THEN NULL ELSE datestamp END AS d, count(*), count(DISTINCT username) "
        "FROM audit_target GROUP BY 1"
    ).fetchall()
    assert len(per) == len(truth)
    for d, n, accounts in truth:
        assert per[d]["rows"] == n
        assert abs(per[d]["approx_accounts"] - accounts) <= max(0.05 * accounts, 0.5)
