"""Reads from databases: what the reader is asked for, recorded by a stand-in session."""

from types import SimpleNamespace

import pytest

from tablesync.sources import read_jdbc


@pytest.fixture
def asked():
    calls = []
    reader = SimpleNamespace(jdbc=lambda url, table, **options: calls.append((url, table, options)))
    return SimpleNamespace(read=reader, calls=calls)


def test_select_and_filter_run_in_the_database(asked):
    read_jdbc(asked, "jdbc:x", "audit", {"user": "u"}, select="id, created", where="id > 5", schema="app")
    url, table, options = asked.calls[0]
    assert (url, table) == ("jdbc:x", "(SELECT id, created FROM app.audit WHERE id > 5) src")
    assert options == {"properties": {"user": "u", "fetchsize": "10000", "preferTimestampNTZ": "true"}}


def test_given_properties_win(asked):
    read_jdbc(asked, "jdbc:x", "app.audit", {"fetchsize": "7", "preferTimestampNTZ": "false"}, schema="other")
    _, table, options = asked.calls[0]
    assert table == "(SELECT * FROM app.audit) src"
    assert options["properties"] == {"fetchsize": "7", "preferTimestampNTZ": "false"}


def test_slices_become_range_queries(asked):
    read_jdbc(asked, "jdbc:x", "audit", {}, slice_column="id", lower=0, upper=100, slices=4)
    assert len(asked.calls[0][2]["predicates"]) == 4
    with pytest.raises(ValueError):
        read_jdbc(asked, "jdbc:x", "audit", {}, slice_column="id", slices=4)
