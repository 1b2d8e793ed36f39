"""Range slices of a numeric column cover every row exactly once."""

from __future__ import annotations

from table_rows import rows
from hypothesis import given, settings
from hypothesis import strategies as st

from tablesync.sources.jdbc import extract_in_slices, slice_predicates


def _matches(predicate: str, value):
    """Evaluate one generated predicate for a Python value (``x`` is the column)."""
    expr = predicate.replace("`x`", "x").replace(" OR ", " or ").replace(" AND ", " and ")
    expr = expr.replace("x IS NULL", "(x is None)").replace("1 = 1", "True")
    if value is None:
        return "(x is None)" in expr or expr == "True"
    return bool(eval(expr.replace("(x is None)", "False"), {"x": value}))


@settings(max_examples=60, deadline=None)
@given(
    st.integers(-1000, 1000),
    st.integers(-1000, 1000),
    st.integers(1, 40),
    st.lists(st.one_of(st.none(), st.integers(-5000, 5000)), max_size=40),
)
def test_every_value_in_exactly_one_slice(lower, upper, slices, values):
    predicates = slice_predicates("x", lower, upper, slices)
    assert 1 <= len(predicates) <= slices
    for value in values:
        assert sum(_matches(p, value) for p in predicates) == 1


def test_sliced_extract_equals_source(spark):
    data = [(i, f"v{i}") for i in range(-5, 60)] + [(None, "null-id"), (7, "v7")]
    df = spark.createDataFrame(data, "id bigint, v string")
    for lower, upper, n in [(0, 50, 4), (100, 200, 3), (10, 11, 8), (0, 50, 1)]:
        assert rows(extract_in_slices(df, "id", lower, upper, n)) == rows(df)
